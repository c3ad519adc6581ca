"""String expressions for cleaning labels and names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, try_url_decode, when

UNKNOWN = "Unknown"


def non_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def fill_unknown(text: Column) -> Column:
    """Replace null or empty strings with ``Unknown``."""
    return coalesce(non_empty(text), lit(UNKNOWN))


def percent_decode(text: Column) -> Column:
    """Decode the ``%XX`` escapes in a path segment, returning it unchanged if they are malformed."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
