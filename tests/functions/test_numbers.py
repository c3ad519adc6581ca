import pytest
from pyspark.sql.functions import lit

from skerry.functions import aggregates, numbers
from tests.support import evaluate_column_function, rows, table


def test_parse_integer_accepts_only_valid_integers(spark):
    inputs = ["007", "-3", " 4 ", "1.0", ".", ":", "..", "", None, "9" * 20, "٣"]
    assert (
        evaluate_column_function(spark, numbers.parse_integer, "STRING", inputs)
        == [7, -3, 4] + [None] * 8
    )


def test_parse_number_accepts_only_finite_numbers(spark):
    inputs = [
        "1.5",
        "-.5",
        "2.",
        "1e3",
        "nan",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "-",
        "1,5",
        "",
    ]
    assert (
        evaluate_column_function(spark, numbers.parse_number, "STRING", inputs)
        == [1.5, -0.5, 2.0, 1000.0] + [None] * 8
    )


def test_parse_code_requires_fixed_width_digits(spark):
    inputs = ["0301", "301", "03011", "K-03", "-301"]
    assert (
        evaluate_column_function(
            spark, lambda text: numbers.parse_code(text, 4), "STRING", inputs
        )
        == [301] + [None] * 4
    )


def test_require_integer_error_includes_invalid_value(spark):
    with pytest.raises(Exception, match="The code is not an integer: 3a"):
        evaluate_column_function(
            spark,
            lambda text: numbers.require_integer(text, "The code"),
            "STRING",
            ["03", "3a"],
        )


def test_integers_returns_null_for_reversed_range(spark):
    assert evaluate_column_function(
        spark, lambda end: numbers.integers(lit(2), end), "INT", [3, 2, 1]
    ) == [[2, 3], [2], None]


def test_has_conflicting_values_is_null_safe(spark):
    groups = {1: [1, 1], 2: [1, 2], 3: [1, None], 4: [None, None]}
    df = table(
        spark,
        "key INT, value INT",
        [(key, value) for key, group in groups.items() for value in group],
    )
    result_df = df.groupBy("key").agg(aggregates.has_conflicting_values("value"))
    assert rows(result_df) == [(1, False), (2, True), (3, True), (4, False)]


def test_correlation_with_constant_column_is_null(spark):
    df = table(
        spark,
        "key INT, x DOUBLE, y DOUBLE",
        [(1, 1.0, 5.0), (1, 2.0, 3.0), (2, 0.1, 1.0), (2, 0.1, 2.0)],
    )
    assert rows(df.groupBy("key").agg(aggregates.correlation("x", "y"))) == [
        (1, pytest.approx(-1)),
        (2, None),
    ]
