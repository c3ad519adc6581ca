from datetime import date

from pyspark.sql.functions import lit

from skerry.functions import instants, periods
from tests.support import at, evaluate_column_function


def test_parse_instant_accepts_iso_timestamps_with_offset(spark):
    inputs = [
        "2024-01-01T00:00Z",
        "2024-01-01 01:00:00+01:00",
        "2023-12-31T20:30-0330",
        "2024-01-01T02:00:00.000+02",
    ]
    assert (
        evaluate_column_function(spark, instants.parse_instant, "STRING", inputs)
        == [at("2024-01-01")] * 4
    )


def test_parse_instant_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        "n/a",
        "2024-01-01",
        "2024-01-01T00:00:00",
        "2024-02-30T00:00Z",
        "2024-01-01T00:00Z\n",
        "2024",
    ]
    assert set(
        evaluate_column_function(spark, instants.parse_instant, "STRING", inputs)
    ) == {None}


def test_dst_overlap_yields_two_instants_with_same_local_hour(spark):
    timestamps = evaluate_column_function(
        spark,
        instants.parse_instant,
        "STRING",
        ["2021-10-31T02:00:00+02:00", "2021-10-31T02:00:00+01:00"],
    )
    assert timestamps == [at("2021-10-31"), at("2021-10-31", 1)]
    assert evaluate_column_function(
        spark, instants.local_hour, "TIMESTAMP", timestamps
    ) == [2, 2]
    assert evaluate_column_function(
        spark, instants.day_slot, "TIMESTAMP", timestamps
    ) == [26, 26]


def test_local_days_have_23_to_25_hours(spark):
    days = [date(2024, 3, 31), date(2024, 4, 1), date(2023, 10, 29)]
    assert evaluate_column_function(
        spark, instants.hours_in_local_day, "DATE", days
    ) == [23, 24, 25]


def test_floors_to_day_and_hour_before_and_after_epoch(spark):
    timestamps = [at("1969-12-31T23:30"), at("2023-12-31T23:30")]
    assert evaluate_column_function(
        spark, instants.utc_date, "TIMESTAMP", timestamps
    ) == [date(1969, 12, 31), date(2023, 12, 31)]
    assert evaluate_column_function(
        spark, instants.local_date, "TIMESTAMP", timestamps
    ) == [date(1970, 1, 1), date(2024, 1, 1)]
    assert evaluate_column_function(
        spark, instants.floor_hour, "TIMESTAMP", timestamps
    ) == [at("1969-12-31T23"), at("2023-12-31T23")]


def test_format_hour_at_offset_ignores_dst(spark):
    formatted = evaluate_column_function(
        spark,
        lambda ts: instants.format_hour_at_offset(ts, 1),
        "TIMESTAMP",
        [at("2023-06-30T23:59")],
    )
    assert formatted == ["2023-07-01T00:00:00+01:00"]


def test_add_minutes_returns_null_on_overflow(spark):
    assert evaluate_column_function(
        spark,
        lambda ts: instants.add_minutes(ts, 2**62),
        "TIMESTAMP",
        [at("2024-01-01")],
    ) == [None]


def test_parses_and_formats_quarters(spark):
    inputs = ["1997K4", "1998K1", "1997K5", "1997"]
    labels = evaluate_column_function(
        spark,
        lambda text: periods.quarter_label(periods.parse_quarter(text)),
        "STRING",
        inputs[:2],
    )
    start_dates = evaluate_column_function(
        spark,
        lambda text: periods.quarter_start(periods.parse_quarter(text)),
        "STRING",
        inputs,
    )
    assert labels == ["1997Q4", "1998Q1"]
    assert start_dates == [date(1997, 10, 1), date(1998, 1, 1), None, None]


def test_parses_only_valid_months_and_dates(spark):
    months = evaluate_column_function(
        spark,
        lambda text: periods.parse_month(lit("1920"), text),
        "STRING",
        ["12", "90", "00", "1"],
    )
    assert months == [date(1920, 12, 1), None, None, None]
    dates = evaluate_column_function(
        spark,
        periods.parse_date,
        "STRING",
        ["2020-02-29", "2021-02-29", "2020-1-1", "2020"],
    )
    assert dates == [date(2020, 2, 29), None, None, None]
