"""Parsing and conversion of the year, month and quarter formats used in statistics tables."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import floor, format_string, lit, make_date, substring, when


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_year(text: Column) -> Column:
    """Parse a four-digit year as an integer, returning null if invalid."""
    return when(text.rlike(r"\A\d{4}\z"), text.try_cast("int"))


def parse_month(year: Column, month: Column) -> Column:
    """Parse a four-digit year and a month (``01`` to ``12``) into the month's first day, returning null if invalid."""
    return when(
        month.rlike(r"\A(?:0[1-9]|1[0-2])\z"),
        make_date(parse_year(year), month.try_cast("int"), lit(1)),
    )


def year_start(year: Column) -> Column:
    """Return 1 January of the given year."""
    return make_date(year, lit(1), lit(1))


def to_quarter_index(day: date) -> int:
    """Return a date's quarter index. Quarters are numbered consecutively from the start of year 0."""
    return day.year * 4 + (day.month - 1) // 3


def parse_quarter(text: Column) -> Column:
    """Parse a quarter such as ``1997K4`` into a quarter index, returning null if invalid."""
    quarter_index = (
        substring(text, 1, 4).try_cast("int") * 4
        + substring(text, 6, 1).try_cast("int")
        - 1
    )
    return when(text.rlike(r"\A\d{4}K[1-4]\z"), quarter_index)


def quarter_before_year(year: Column) -> Column:
    """Return the index of the previous year's last quarter, to which counts taken on 1 January are assigned."""
    return year * 4 - 1


def quarter_start(quarter_index: Column) -> Column:
    """Return the first day of the quarter with the given index."""
    return make_date(
        floor(quarter_index / 4).cast("int"),
        (quarter_index % 4 * 3 + 1).cast("int"),
        lit(1),
    )


def quarter_label(quarter_index: Column) -> Column:
    """Format a quarter index as a label such as ``1997Q4``."""
    return format_string("%04dQ%d", floor(quarter_index / 4), quarter_index % 4 + 1)
