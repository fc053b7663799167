"""Date arithmetic for monthly series, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, make_date, substring, translate


def month_number(year_col: str = "annee", month_col: str = "mois") -> Column:
    """Return the number of months since year 0, so that a one-year lag is an offset of 12."""
    return col(year_col) * 12 + col(month_col) - 1


def month_start(month_index: Column) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    return make_date((month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def format_ingest_id(timestamp: Column) -> Column:
    """Format a timezone-naive UTC timestamp as an ingest id, truncated to seconds."""
    # ``date_format`` would convert through the session time zone and shift times in a DST gap.
    truncated = substring(timestamp.cast("string"), 1, 19)
    return concat(translate(truncated, " :", "T"), lit("Z"))
