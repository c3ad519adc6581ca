"""Tests for the statistics jobs, using synthetic valid and malformed input with hand-calculated expected results."""

import json
import logging
import os
from datetime import date

import pytest

from skerry.plans import statistics
from skerry.plans.statistics.codes import ChangeLogEdits
from tests.builders import code_change_row, income_cells, population_cell
from tests.support import (
    LandingZone,
    read_csv_rows,
    read_data_files,
    read_report,
    rows,
    stopped_at_commit,
)

CODE_CHANGES = [
    code_change_row(1, "1001", "1002", "2000-01-01"),
    code_change_row(2, "1002", "1003", "2000-01-01"),
    code_change_row(3, "1003", "1004", "2010-01-01"),
    code_change_row(4, "1005", "1004", "2020-01-01"),
    code_change_row(5, "1004", "1006", "2024-01-01"),
    code_change_row(6, "0114", "0128", "2000-01-01"),
    code_change_row(7, "1001", "9999", "1985-12-31"),
    code_change_row(8, "10x1", "9999", "2000-01-01"),
    code_change_row(9, "1001", "9999", "2000-02-30"),
]


@pytest.fixture(autouse=True)
def change_log(landing):
    landing.add("code_changes", CODE_CHANGES)


def centrality_lookup_document(**classes):
    items = [
        {"sourceCode": code.lstrip("_"), "targetCode": target}
        for code, target in classes.items()
    ]
    return ("centrality", json.dumps({"correspondenceItems": items}))


def test_crosswalk_chains_changes_across_dates_but_not_within_same_date(spark, landing):
    assert rows(statistics.code_crosswalk(spark, landing.dir)) == [
        (1001, 1002, 1002),
        (1002, 1004, 1004),
        (1003, 1004, 1004),
        (1004, 1004, 1004),
        (1005, 1004, 1004),
        (1006, 1006, 1004),
        (1534, 1534, 1534),
        (1580, 1580, 1534),
    ]
    crosswalk_2015_df = statistics.code_crosswalk(
        spark, landing.dir, anchor=date(2015, 1, 1), edits=ChangeLogEdits()
    )
    assert rows(crosswalk_2015_df.filter("munid IN (114, 1006)")) == [
        (114, 128, 128),
        (1006, 1006, 1005),
    ]


def test_custom_edits_are_applied_and_unedited_change_log_is_saved(spark, landing, out):
    edits = ChangeLogEdits(
        removed=[(1001, 1002), (1002, 1003)],
        added=[(1, 2, date(2001, 1, 1)), (3, 4, date(2002, 1, 1))],
    )
    edited_rows = rows(
        statistics.change_log_edited(spark, landing.dir, out, edits=edits),
        "seq",
        "munid_from",
    )
    assert edited_rows == [(3, 1003), (4, 1005), (5, 1004), (6, 114), (10, 1), (11, 3)]
    assert [
        record["old_name"] for record in read_csv_rows(f"{out}/change_log_unedited.csv")
    ] == [row[2] for row in CODE_CHANGES[:6]]


def test_snapshot_export_is_named_by_year_range_and_skipped_when_empty(
    spark, landing, out
):
    landing.add("lookup_docs", [("codes_at_2005-01-01", "code,name\n1001,Unused")])
    assert rows(statistics.code_snapshots(spark, landing.dir, out)) == []
    assert not os.path.exists(out)

    landing.add(
        "lookup_docs",
        [
            ("codes_at_2000-01-01", 'name,code\n"Ås, ""Ø""",0301'),
            ("codes_at_2024-01-01", "code,name\nx,B"),
        ],
    )
    snapshot_rows = rows(statistics.code_snapshots(spark, landing.dir, out))
    assert snapshot_rows == [
        (None, "B", date(2024, 1, 1)),
        (301, 'Ås, "Ø"', date(2000, 1, 1)),
    ]
    assert os.listdir(out) == ["code_snapshots_2000_2024.csv"]


def test_non_integer_centrality_code_raises(spark, landing):
    landing.add("lookup_docs", [centrality_lookup_document(_0301="01", _1004="high")])
    with pytest.raises(Exception, match="centrality document is not an integer: high"):
        statistics.centrality_2020(spark, landing.dir)


def test_population_is_harmonised_and_reconciled(spark, landing, out, caplog):
    cells = [
        ("03", "000", "7"),
        ("0301", "000", "7"),
        ("1001", "000", "0"),
        ("1005", "000", "."),
        ("1004", "105+", "2"),
    ]
    cells += [("1005", "105+", "3"), ("1005", "all", "3"), ("0", "", "13")]
    landing.add(
        "cube_cells",
        [population_cell(region, age, 2019, value) for region, age, value in cells],
    )
    landing.add(
        "cube_cells",
        [
            population_cell("1006", "000", year, "2", part)
            for year in (2024, 2025)
            for part in "AB"
        ],
    )
    with caplog.at_level(logging.INFO, "skerry"):
        panel_df = statistics.population_by_age(spark, landing.dir, out)
    assert rows(panel_df) == [
        (2019, 301, 0, 7),
        (2019, 1004, 0, 0),
        (2019, 1004, 105, 5),
        (2024, 1004, 0, 4),
    ]
    assert read_report(out, "population_reconciliation", "year", "difference") == [
        ("2019", "1"),
        ("2024", ""),
    ]
    assert (
        "Population in 2019: municipalities 12, nation 13, difference 1" in caplog.text
    )


def test_restart_reuses_only_committed_yearly_checkpoints(spark, landing, out):
    landing.add("lookup_docs", [centrality_lookup_document(_1004="02")])
    landing.add(
        "cube_cells",
        [
            population_cell("1005", "000", 2018, "1"),
            *income_cells("1005", 2018, "10", "500"),
        ],
    )
    with stopped_at_commit():
        statistics.municipal_panel(spark, landing.dir, out)
    landing.add("cube_cells", [population_cell("1005", "001", 2018, "2")])
    assert rows(statistics.municipal_panel(spark, landing.dir, out)) == [
        (2018, 1004, 3, 2, 10, 500)
    ]
    row_counts = dict(read_report(out, "municipal_outputs", "output", "rows"))
    assert row_counts == {
        "centrality_2020": "1",
        "code_snapshots": "0",
        "household_income": "1",
        "population_by_age": "2",
    }

    landing.add(
        "cube_cells",
        [population_cell("1005", "002", year, "40") for year in (2018, 2019)],
    )
    resumed_df = statistics.population_by_age(
        spark, landing.dir, out, rebuild_changed=False
    )
    assert rows(resumed_df, "year", "population") == [(2018, 1), (2018, 2), (2019, 40)]
    assert read_report(
        out, "outdated_population_years", "year", "cells", "rebuilt"
    ) == [("2018", "changed", "false")]


def test_only_years_with_changed_cells_are_rebuilt(spark, landing, out, tmp_path):
    def make_cells(values_by_year):
        cell_specs = (
            (f"00{age}", year, value)
            for year in values_by_year
            for age, value in enumerate(values_by_year[year])
        )
        return [population_cell("0301", *spec) for spec in cell_specs]

    landing.add(
        "cube_cells", make_cells({2016: "12", 2017: "12", 2018: "12", 2019: "12"})
    )
    statistics.population_by_age(spark, landing.dir, out)
    original_2017_files = read_data_files(f"{out}/population_checkpoints/part=2017")
    updated_landing = LandingZone(tmp_path / "relanded")
    updated_landing.add(
        "cube_cells", make_cells({2017: "12", 2018: "21", 2019: "123"})[::-1]
    )
    panel_rows = rows(
        statistics.population_by_age(spark, updated_landing.dir, out),
        "year",
        "age",
        "population",
    )
    assert [population for *_, population in panel_rows] == [1, 2, 1, 2, 2, 1, 1, 2, 3]
    assert (
        read_data_files(f"{out}/population_checkpoints/part=2017")
        == original_2017_files
    )
    assert read_report(
        out, "outdated_population_years", "year", "cells", "rebuilt"
    ) == [
        ("2016", "gone", "false"),
        ("2018", "changed", "true"),
        ("2019", "changed", "true"),
    ]


def test_income_is_weighted_by_households(spark, landing):
    values_by_year = {
        2001: ("100", "400", "300", "600"),
        2002: ("100", ":", "300", "600"),
        2003: ("100", ":", "300", "."),
        2004: ("0", "400", "0", "600"),
    }
    for year, values in values_by_year.items():
        landing.add(
            "cube_cells",
            income_cells("1004", year, *values[:2])
            + income_cells("1005", year, *values[2:]),
        )
    landing.add(
        "cube_cells",
        income_cells("1006", 2023, "1", "9")
        + income_cells("1004", 2001, "9", "9", kind="0001"),
    )
    assert rows(statistics.household_income(spark, landing.dir)) == [
        (2001, 1004, 400, 550),
        (2002, 1004, 400, 450),
        (2003, 1004, 400, 0),
        (2004, 1004, 0, None),
        (2023, 1006, 1, 9),
    ]
    matched_weights_df = statistics.household_income(
        spark, landing.dir, roll_back=True, matched_weights=True
    )
    assert rows(matched_weights_df.filter("munid = 1004"), "year", "income") == [
        (2001, 550),
        (2002, 600),
        (2003, None),
        (2004, None),
        (2023, 9),
    ]


def test_income_pivot_raises_on_duplicate_cell(spark, landing):
    landing.add("cube_cells", income_cells("1004", 2001, "1", "2") * 2)
    with pytest.raises(Exception, match="Repeated contentscode cell"):
        rows(statistics.income_cube_wide(spark, landing.dir))


def test_monthly_cpi_is_written_in_date_order(spark, landing, out):
    landing.add(
        "lookup_docs",
        [("08981", "08981,Tid,Maaned\r\n2.5,1921,01\r\n9,1920,90\r\n.,1920,12\r\n")],
    )
    statistics.cpi_monthly(spark, landing.dir, out)
    assert read_csv_rows(f"{out}/cpi_monthly.csv") == [
        {"date": "1920-12-01", "cpi": ""},
        {"date": "1921-01-01", "cpi": "2.5"},
    ]


def land_national_cubes(landing, gdp_quarters, quarterly_population):
    def make_cube(name, header, records):
        return (name, "\n".join([f"{header},ContentsCode,Tid,{name}", *records]))

    yearly_population = {
        1970: 1,
        1996: 100,
        1997: 108,
        **({1998: 999} if quarterly_population else {}),
    }
    cubes = [
        make_cube(
            "09190",
            "Makrost",
            [f"bnpb.nr23_9,FastePriserSesJust,{quarter},5" for quarter in gdp_quarters],
        ),
        make_cube(
            "06913",
            "Region",
            [
                f"0,Folkemengde,{year},{value}"
                for year, value in yearly_population.items()
            ],
        ),
        make_cube(
            "01222",
            "Region",
            [
                f"0,Folketallet11,{quarter},{value}"
                for quarter, value in quarterly_population.items()
            ],
        ),
    ]
    landing.add("lookup_docs", cubes)


def test_population_is_interpolated_to_first_observed_quarter(spark, landing):
    quarters = ["1970K1", "1995K3", "1996K1", "1997K3", "1997K4", "1998K1", "1998K2"]
    land_national_cubes(landing, quarters, {"1997K3": 1, "1997K4": 120, "1998K1": "."})
    spliced_rows = rows(
        statistics.gdp_population(spark, landing.dir), "time", "population"
    )
    assert spliced_rows == [
        ("1995Q3", None),
        ("1996Q1", 102),
        ("1997Q3", 117),
        ("1997Q4", 120),
        ("1998Q1", None),
    ]


def test_missing_splice_value_logs_warning(spark, landing, caplog):
    land_national_cubes(landing, ["1997K3", "1997K4"], {})
    assert rows(statistics.gdp_population(spark, landing.dir)) == [
        ("1997Q3", 5, None, 108)
    ]
    assert "No quarterly population" in caplog.text


def test_duplicate_gdp_cell_raises(spark, landing):
    land_national_cubes(landing, ["1970K1", "1970K1", "1997K3"], {})
    with pytest.raises(Exception, match="Repeated makrost cell"):
        statistics.gdp_population(spark, landing.dir)
