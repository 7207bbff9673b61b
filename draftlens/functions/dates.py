"""Date parsing, calendar attributes and patch ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PREFIX = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_NUMBERED_PATCH = r"^\d{1,3}\.\d{2}\z"


def game_day(column_name: str = "date") -> Column:
    """Parse the ``YYYY-MM-DD`` prefix of a string column as a date, or return null if invalid.

    The pattern is checked first because a plain cast would parse ``2026`` as January 1.
    """
    text = F.col(column_name)
    return F.when(text.rlike(_DAY_PREFIX), F.substring(text, 1, 10).try_cast("date"))


def calendar_attributes(date_column: str) -> list[Column]:
    """Return year, month, ISO week and weekday (Sunday is 0), plus full English month and day names."""
    return [
        F.year(date_column).cast("long").alias("year"),
        F.month(date_column).cast("long").alias("month"),
        F.date_format(date_column, "MMMM").alias("month_name"),
        F.weekofyear(date_column).cast("long").alias("week_num"),
        (F.dayofweek(date_column) - 1).cast("long").alias("day_of_week"),
        F.date_format(date_column, "EEEE").alias("day_name"),
    ]


def is_numbered_patch() -> Column:
    """Check whether ``patch`` is a sortable version. ``10.1`` is not: it could be 10.01 or 10.10."""
    return F.col("patch").rlike(_NUMBERED_PATCH)


def patch_sort_key() -> Column:
    """Return a sort key that orders 9.24 before 10.01. Its ``patch`` field holds the original label."""
    return F.struct(F.col("patch").try_cast("decimal(5,2)").alias("version"), "patch")
