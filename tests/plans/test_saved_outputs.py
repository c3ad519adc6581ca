"""Tests for merging and backfilling saved electricity outputs, using synthetic valid and malformed input."""

from datetime import date

import pytest

from skerry.plans import imports
from skerry.plans.power import unit_generation_filled
from skerry.sources.market import ACTUAL_LOAD, GENERATION
from tests.builders import (
    code_document,
    market_document_xml,
    period,
    power_payload,
    series,
)
from tests.support import (
    LandingZone,
    at,
    read_csv_rows,
    read_data_files,
    read_report,
    rows,
    stopped_at_commit,
    stopped_at_move,
)

MONTH_HEADER = "﻿datetime,country,Type,Generation Unit,generation_MW\n"


def frame_row(frame_id, day, cells_by_hour, labels=(("Hydro", "G2"), ("Hydro", "G1"))):
    entries = [
        {"datetime": at(day, hour), "cells": cells}
        for hour, cells in cells_by_hour.items()
    ]
    return (
        frame_id,
        "X",
        date.fromisoformat(day),
        [list(levels) for levels in labels],
        entries,
    )


def test_new_responses_overwrite_saved_rows_in_their_periods(
    spark, download, landing, out
):
    def make_response(payload_id, product, request_day, start_day, *quantities):
        body = market_document_xml(
            series("B01", period(f"2024-01-{start_day}T00:00Z", "PT60M", *quantities))
        )
        return power_payload(payload_id, product, body, day=f"2024-01-{request_day}")

    saved_rows = [
        ("Z1", "bio", "01 05"),
        ("Z1", "", "01 23"),
        ("Z1", "bio", "02 00"),
        ("Z2", "", "01 05"),
    ]
    saved_rows += [
        ("Z1", "bio", "20 00"),
        ("Z1", "wind", "20 00"),
        ("Z1", "bio", "05 00"),
    ]
    lines = "".join(
        f"{zone},{prodtype},2024-01-{time}:00:00+00:00,1\n"
        for zone, prodtype, time in saved_rows
    )
    download(
        "generation.csv", f"bzn,prodtype,timestamp,quantity\n{lines}Z1,bio,2024-01\n"
    )
    source_dir = download(
        "load.csv",
        "﻿bzn,datetime,DayAhead,Actual\n" + "Z1,2024-01-01 00:00:00+00:00,10,11\n" * 2,
    )
    landing.add("lookup_docs", [code_document("production_types", B01="bio")])
    generation_responses = [
        make_response(1, GENERATION, "01", "01", 2),
        make_response(2, GENERATION, "03", "20", 3),
    ]
    no_data_responses = [
        make_response(3, GENERATION, "05", "05"),
        power_payload(4, GENERATION, "<cut", day="2024-01-02"),
    ]
    landing.add(
        "power_payloads",
        [
            *generation_responses,
            *no_data_responses,
            make_response(5, ACTUAL_LOAD, "01", "01", 12),
        ],
    )

    original_files = read_data_files(source_dir)
    for _ in range(2):
        merged_df = imports.merge_power_history(
            spark,
            f"{source_dir}/generation.csv",
            f"{source_dir}/load.csv",
            landing.dir,
            out,
        )
        assert rows(merged_df) == [
            ("actual", "Z1", None, at("2024-01-01"), 12, "new"),
            *[("day_ahead", "Z1", None, at("2024-01-01"), 10, "saved")] * 2,
            ("generation", "Z1", "bio", at("2024-01-01"), 2, "new"),
            ("generation", "Z1", "bio", at("2024-01-02"), 1, "saved"),
            ("generation", "Z1", "bio", at("2024-01-05"), 1, "saved"),
            ("generation", "Z1", "bio", at("2024-01-20"), 3, "new"),
            ("generation", "Z1", "wind", at("2024-01-20"), 1, "saved"),
            ("generation", "Z2", None, at("2024-01-01", 5), 1, "saved"),
        ]
    assert read_report(
        out, "power_history_rows", "product", "bzn", "kept", "displaced", "new"
    ) == [
        ("actual", "Z1", "0", "2", "1"),
        ("day_ahead", "Z1", "2", "0", "0"),
        ("generation", "Z1", "3", "3", "2"),
        ("generation", "Z2", "1", "0", "0"),
    ]
    load_rows = sorted(
        (record["DayAhead"], record["Actual"])
        for record in read_csv_rows(f"{out}/load_history.csv")
    )
    assert (
        load_rows == [("10.0", ""), ("10.0", "12.0")]
        and read_data_files(source_dir) == original_files
    )
    assert read_report(
        out, "power_history_failed_responses", "payload_id", "status"
    ) == [("4", "malformed")]
    assert rows(
        spark.read.parquet(f"{out}/quarantine/generation_history_exports.parquet"),
        "line",
    ) == [("Z1,bio,2024-01",)]
    with pytest.raises(ValueError, match="overlap"):
        imports.merge_power_history(
            spark,
            f"{out}/generation_history.csv",
            f"{out}/load_history.csv",
            landing.dir,
            out,
        )


def test_backfill_rewrites_only_affected_months_and_recovers_from_interruption(
    spark, download, landing, out
):
    january_lines = [
        "2024-01-01 00:00:00+00:00,X,,,",
        "2024-01-01 09:00:00+00:00,X,Wind,W,4",
        "2024-01-01 00:00:00+00:00,Y,,,",
    ]
    download("units_2024-01.csv", MONTH_HEADER + "\n".join(january_lines))
    download(
        "units_2024-02.csv", MONTH_HEADER + "2024-02-01 00:00:00+00:00,X,Wind,W,5\n"
    )
    export_dir = download(
        "units_2024-03.csv",
        MONTH_HEADER + "2024-03-01 00:00:00+00:00,X,Wind,W,6\ntorn\n",
    )
    refetched_frames = [
        frame_row(1, "2024-01-01", {0: ["9", "9"]}),
        frame_row(2, "2024-01-01", {0: ["2", "1"], 24: ["7", "7"]}),
    ]
    skipped_frames = [
        frame_row(3, "2024-01-01", {}),
        frame_row(4, "2024-02-01", {-1: ["8", "8"]}),
        frame_row(5, "2024-03-01", {0: ["8"]}),
    ]
    landing.add(
        "unit_frames",
        [
            *refetched_frames,
            *skipped_frames,
            frame_row(6, "2024-05-01", {0: ["3"]}, [[""]]),
        ],
    )

    def run_backfill():
        return rows(imports.backfill_unit_months(spark, export_dir, landing.dir, out))

    original_files = read_data_files(export_dir)
    with stopped_at_commit():
        run_backfill()
    assert read_data_files(export_dir) == original_files
    assert read_report(out, "rejected_refetched_frames", "frame_id", "reason") == [
        ("3", "no_hours")
    ]
    assert read_report(out, "rows_outside_their_day", "frame_id", "rows") == [
        ("2", "2"),
        ("4", "2"),
    ]
    with stopped_at_move(2):
        run_backfill()
    assert run_backfill() == [
        (at("2024-01-01"), "X", "Hydro", "G1", 1, "refetched"),
        (at("2024-01-01"), "X", "Hydro", "G2", 2, "refetched"),
        (at("2024-01-01"), "Y", None, None, None, "saved"),
        (at("2024-02-01"), "X", "Wind", "W", 5, "saved"),
        (at("2024-03-01"), "X", "Wind", "W", 6, "saved"),
        (at("2024-05-01"), "X", None, "Unknown", 3, "refetched"),
    ]
    hydro_lines = "".join(
        f"2024-01-01 00:00:00+00:00,X,Hydro,G{n},{n}.0\n" for n in (1, 2)
    )
    assert read_data_files(export_dir) == original_files | {
        "units_2024-01.csv": f"{MONTH_HEADER}{hydro_lines}{january_lines[2]}\n".encode(),
        "units_2024-05.csv": f"{MONTH_HEADER}2024-05-01 00:00:00+00:00,X,,Unknown,3.0\n".encode(),
    }
    assert read_report(out, "unreadable_unit_months", "file", "fault") == [
        ("units_2024-03.csv", "broken_lines")
    ]
    assert read_report(out, "refetched_days", "day", "replaced") == [
        ("2024-03-01", "false")
    ]


def test_backfill_of_month_partitioned_export_is_idempotent(
    spark, landing, out, tmp_path
):
    landing.add("unit_frames", [frame_row(1, "2024-02-01", {0: ["1", "1"]})])
    unit_generation_filled(spark, landing.dir, out)
    backfill_landing = LandingZone(tmp_path / "later")
    export_dir = f"{out}/unit_generation_filled.csv"
    backfill_landing.add("unit_frames", [frame_row(2, "2024-02-02", {5: ["2", "3"]})])
    assert imports.backfill_unit_months(
        spark, export_dir, backfill_landing.dir, out
    ).count() == 2 * (2 + 27 * 24)
    assert read_report(
        out, "refetched_days", "day", "saved_rows", "new_rows", "replaced"
    ) == [("2024-02-02", "48", "2", "true")]
    assert [
        record["generation_mw"]
        for record in read_csv_rows(f"{export_dir}/month=2024-02")[:5]
    ] == ["1.0", "1.0", "3.0", "2.0", ""]
    first_run_files = read_data_files(export_dir)
    imports.backfill_unit_months(spark, export_dir, backfill_landing.dir, out)
    assert read_data_files(export_dir) == first_run_files


@pytest.mark.parametrize("flawed", ["01", "02"])
def test_day_spanning_two_monthly_files_is_skipped_if_either_is_malformed(
    spark, download, landing, out, flawed
):
    local_times_by_month = {
        "01": ("01-10 01", "01-31 01"),
        "02": ("02-01 00", "02-10 01"),
    }
    for month, times in local_times_by_month.items():
        lines = "".join(f"2024-{time}:00:00+01:00,X,Wind,W,1\n" for time in times)
        export_dir = download(
            f"units_2024-{month}.csv",
            MONTH_HEADER + lines + "torn\n" * (month == flawed),
        )
    refetched_hours = {"2024-01-10": [0], "2024-01-31": [0, 23], "2024-02-10": [0]}
    for frame_id, (day, hours) in enumerate(refetched_hours.items()):
        landing.add(
            "unit_frames",
            [frame_row(frame_id, day, dict.fromkeys(hours, ["2"]), [("Wind", "W")])],
        )

    updated_df = imports.backfill_unit_months(spark, export_dir, landing.dir, out)
    assert rows(updated_df, "datetime", "generation_mw", "origin") == [
        (at("2024-01-10"), *((1, "saved") if flawed == "01" else (2, "refetched"))),
        (at("2024-01-31"), 1, "saved"),
        (at("2024-01-31", 23), 1, "saved"),
        (at("2024-02-10"), *((1, "saved") if flawed == "02" else (2, "refetched"))),
    ]
    assert (
        read_report(out, "refetched_days", "day", "replaced")[1:3]
        == [("2024-01-31", "false")] * 2
    )
