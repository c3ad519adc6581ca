"""Tests for the demographic and income analyses, using synthetic input with hand-calculated expected results."""

from datetime import date

import pytest

from skerry.plans import statistics
from skerry.plans.statistics import population
from tests.builders import (
    single_centrality_document,
    code_change_row,
    income_cells,
    population_cell,
)
from tests.support import rows, table


def land_population(landing, region, year, counts_by_age):
    """Write population counts by age for one region and year to the landing zone."""
    counts_by_age_code = {
        "105+" if age == 105 else f"{age:03d}": count
        for age, count in counts_by_age.items()
    }
    landing.add(
        "cube_cells",
        [
            population_cell(region, age, year, str(count))
            for age, count in counts_by_age_code.items()
        ],
    )


def test_age_structure_computes_age_groups_and_lower_median(spark, landing):
    land_population(landing, "1001", 2020, {19: 5, 20: 3, 67: 1, 105: 1})
    land_population(landing, "1002", 2020, {70: 4})
    assert rows(statistics.age_structure(spark, landing.dir)) == [
        (2020, 1001, 10, 5, 3, 2, 19, 32.7, 7 / 3),
        (2020, 1002, 4, 0, 0, 4, 70, 70, None),
    ]


def test_successors_follow_splits_but_do_not_chain_within_same_date(spark, landing):
    code_changes = [
        ("1001", "1002", 2000),
        ("1001", "1003", 2000),
        ("1002", "1004", 2000),
        ("1003", "1005", 2010),
    ]
    code_changes += [code_changes[-1], ("1005", "1006", 2024)]
    landing.add(
        "code_changes",
        [
            code_change_row(n, old, new, f"{year}-01-01")
            for n, (old, new, year) in enumerate(code_changes)
        ],
    )
    assert rows(statistics.code_successors(spark, landing.dir)) == [
        (1001, 1002, 2, False),
        (1001, 1005, 2, True),
        (1002, 1004, 1, True),
        (1003, 1005, 1, True),
    ]


def test_cohort_change_requires_prior_year_and_ratio_is_null_for_zero_base(
    spark, landing
):
    landing.add("lookup_docs", [single_centrality_document("1001", "03")])
    land_population(landing, "1001", 2019, {0: 10, 104: 1})
    land_population(landing, "1001", 2020, {1: 12, 5: 3, 105: 1})
    land_population(landing, "1002", 2019, {0: 0, 50: 1})
    land_population(landing, "1002", 2020, {1: 4})
    assert rows(statistics.cohort_change_by_centrality(spark, landing.dir)) == [
        (2020, 0, 1, 1, 4, 0, 4, None),
        (2020, 3, 1, 1, 12, 10, 2, 1.2),
    ]


def test_yearly_cpi_keeps_early_years_and_parses_placeholders_as_null(spark, landing):
    landing.add(
        "lookup_docs",
        [("08184", '08184,"Tid",ContentsCode\r\n1.5,1865,K\r\n.,2024,K\r\n7,2024K1,K')],
    )
    assert rows(statistics.cpi_yearly(spark, landing.dir)) == [
        (1865, 1.5),
        (2024, None),
    ]


def test_quality_report_classifies_every_cell(spark, landing):
    landing.add("lookup_docs", [("codes_at_2020-01-01", "code,name\n1001,A\n")])
    values = {
        "1001": "5",
        "1002": "5",
        "1003": ".",
        "1004": ":",
        "1005": None,
        "10": "..",
        "0": "1.5",
    }
    landing.add(
        "cube_cells",
        [
            population_cell(region, "000", 2020, value)
            for region, value in values.items()
        ],
    )
    land_population(landing, "1001", 2019, {0: 1})
    assert rows(statistics.cube_quality_report(spark, landing.dir)) == [
        ("07459", "2019", 1, 0, 0, 0, 0, 0, None),
        ("07459", "2020", 7, 1, 1, 1, 2, 3, 1),
    ]


def test_projection_pools_oldest_age_group_and_defaults_ratio_to_one_for_zero_base(
    spark, landing
):
    land_population(landing, "1001", 2023, {0: 10, 104: 2, 105: 6})
    land_population(landing, "1001", 2024, {0: 8, 1: 5, 105: 4})
    projected_rows = rows(
        statistics.population_projection(spark, landing.dir),
        "year",
        "age",
        "population",
    )
    assert len(projected_rows) == 10 * 106
    assert [row for row in projected_rows if row[0] <= 2026 and row[2]] == [
        (2025, 0, 8),
        (2025, 1, 4),
        (2025, 2, 5),
        (2025, 105, 2),
        (2026, 0, 8),
        (2026, 1, 4),
        (2026, 2, 4),
        (2026, 3, 5),
        (2026, 105, 1),
    ]


def test_real_income_rolls_codes_back_and_drops_incomplete_records(spark, landing):
    landing.add("code_changes", [code_change_row(1, "1001", "1009", "2024-01-01")])
    landing.add(
        "lookup_docs", [("08184", "Tid,08184\n2018,50\n2019,100\n2020,0\n2022,100\n")]
    )
    income_records = [
        ("1001", 2018, "10", "100"),
        ("1009", 2018, "30", "200"),
        ("1001", 2019, "5", "700"),
    ]
    income_records += [
        ("1009", 2019, "5", ":"),
        ("1001", 2020, "1", "9"),
        ("1001", 2022, "1", "9"),
    ]
    landing.add(
        "cube_cells",
        [cell for record in income_records for cell in income_cells(*record)],
    )
    assert rows(statistics.real_income(spark, landing.dir)) == [
        (2018, 1001, 40, 175, 350, None),
        (2019, 1001, 5, 700, 700, 2),
        (2020, 1001, 1, 9, None, None),
        (2022, 1001, 1, 9, 9, None),
    ]


def test_regional_population_is_interpolated_to_first_observed_quarter(spark, landing):
    yearly = [
        ("06913", "Folkemengde", tid, value)
        for tid, value in [("1997", "100"), ("1998", "999")]
    ]
    quarterly = [
        ("01222", "Folketallet11", *cell)
        for cell in [("1997K2", "1"), ("1997K4", "120"), ("1998K1", ".")]
    ]
    landing.add(
        "cube_cells",
        [(cube, "S", "10010101", "", "", *rest) for cube, *rest in yearly + quarterly],
    )
    series = rows(
        statistics.regional_population_quarterly(spark, landing.dir),
        "quarter",
        "population",
        "source",
    )
    assert [value for _, value, _ in series] == [None] * 76 + [
        100,
        105,
        110,
        115,
        120,
        None,
    ]
    assert series[79:81] == [
        (date(1997, 7, 1), 115, "yearly"),
        (date(1997, 10, 1), 120, "quarterly"),
    ]


def test_stable_regions_are_connected_components_of_code_changes(spark, landing):
    edges = [("1003", "1002"), ("1003", "1004"), ("1001", "1004"), ("1004", "1003")]
    landing.add(
        "code_changes",
        [
            code_change_row(n, *edge, f"{2000 + 8 * n}-01-01")
            for n, edge in enumerate(edges)
        ],
    )
    for region, count in {"1002": 5, "1004": 6, "1007": 1, "1008": 0}.items():
        land_population(landing, region, 2020, {0: count})
    assert rows(statistics.stable_region_population(spark, landing.dir)) == [
        (2020, 1001, 4, 11),
        (2020, 1007, 1, 1),
    ]


@pytest.mark.parametrize(("successors", "counted"), [([1002], 7), ([1002, 1003], 14)])
def test_reconciliation_detects_double_counting_from_crosswalk_fan_out(
    spark, landing, monkeypatch, successors, counted
):
    landing.add(
        "cube_cells",
        [
            population_cell("1001", "000", 2020, "7"),
            population_cell("0", "", 2020, "7"),
        ],
    )
    crosswalk_df = table(
        spark,
        "code INT, successor INT",
        [(1001, successor) for successor in successors],
    )
    monkeypatch.setattr(population, "anchor_codes", lambda changes: crosswalk_df)
    assert rows(statistics.population_reconciliation(spark, landing.dir)) == [
        (2020, counted, 7, counted - 7)
    ]
