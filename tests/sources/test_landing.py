"""Tests for reading downloaded files. All file contents are synthetic."""

from pyspark.sql.functions import lit

from skerry.plans.power.units import melt_frames, validate_frames
from skerry.sources import landing
from tests.support import at, rows, table


def test_documents_are_named_after_their_files(spark, tmp_path):
    (tmp_path / "08184.csv").write_text("Tid,08184\n1920,5\n")
    (tmp_path / "codes_at_2020-01-01.csv").write_text("code\n")
    expected = [("08184", "Tid,08184\n1920,5\n"), ("codes_at_2020-01-01", "code\n")]
    assert rows(landing.read_documents(spark, str(tmp_path))) == expected


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    lines = [f"{index:0200d}" for index in range(50_000)]
    (tmp_path / "a.csv").write_text("\n".join(lines[:10]))
    (tmp_path / "b.csv").write_text("\n".join(lines[10:]))
    assert rows(landing.read_lines(spark, str(tmp_path))) == list(
        enumerate(lines, start=1)
    )


def test_hourly_totals_preserve_line_numbers_and_parse_invalid_timestamps_as_null(
    spark, tmp_path, out
):
    (tmp_path / "old.csv").write_text(
        "id,time,volume,coverage\n7,2024-01-01T01:00:00+01:00,0,0.5\n7,junk,,\n7,2024\n"
    )
    expected = [(2, 7, at("2024-01-01"), 0, 0.5), (3, 7, None, None, None)]
    assert (
        rows(landing.read_hourly_totals(spark, f"{tmp_path}/old.csv", out)) == expected
    )
    quarantined_df = spark.read.parquet(f"{out}/quarantine/traffic_lines.parquet")
    assert rows(quarantined_df) == [(1, "id,time,volume,coverage"), (4, "7,2024")]


def test_change_log_preserves_leading_zeros_and_line_order(spark, tmp_path):
    header = "oldCode,oldName,oldShortName,newCode,newName,changeOccurred"
    (tmp_path / "log.csv").write_text(
        f'{header}\n0901,"A, B",,0902,C,2020-01-01\n0101,D,,0102,E,1990-01-01\n'
    )
    assert rows(landing.read_change_log(spark, str(tmp_path))) == [
        (1, "0901", "A, B", "0902", "C", "2020-01-01"),
        (2, "0101", "D", "0102", "E", "1990-01-01"),
    ]


def test_wide_unit_table_melts_to_long_format(spark):
    schema = "country STRING, datetime TIMESTAMP, `Hydro | Unit No. 1` DOUBLE, `Wind Actual Aggregated` STRING"
    frames_df = landing.wide_to_unit_frames(
        table(spark, schema, [("X", at("2024-01-01"), 12.5, "n/a")]), lit(1)
    )
    assert rows(melt_frames(validate_frames(frames_df))) == [
        (at("2024-01-01"), "X", "Hydro", "Unit No. 1", 12.5),
        (at("2024-01-01"), "X", "Wind", "Unknown", None),
    ]
