"""Reusable Column expressions (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swapkit.config import COMPLETED


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp, as a date (NULL stays NULL)."""
    return F.trunc(col(ts).cast("date"), "month")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def is_completed(event_type: str | Column = "event_type") -> Column:
    return col(event_type) == F.lit(COMPLETED)


def is_failure(event_type: str | Column = "event_type") -> Column:
    return col(event_type) != F.lit(COMPLETED)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false), 0 for none."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


# Day parts used by the service charts, in display order: (label, first hour, last hour).
DAY_PARTS_DISPLAY = (
    ("Morning peak", 6, 10),
    ("Midday", 11, 16),
    ("Evening peak", 17, 21),
)
DAY_PART_REST_DISPLAY = "Night"

# The same day parts as categorical levels of the statistical tests.
DAY_PARTS_LEVELS = (
    ("morning_peak", 6, 10),
    ("midday", 11, 16),
    ("evening_peak", 17, 21),
)
DAY_PART_REST_LEVEL = "night"


def hour_bucket(ts: str | Column, parts=DAY_PARTS_LEVELS, rest=DAY_PART_REST_LEVEL) -> Column:
    """Day part of a timestamp; NULL time falls in the ``rest`` bucket."""
    h = F.hour(col(ts))
    expr = None
    for label, lo, hi in parts:
        cond = h.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(rest)


# Indian seasons by calendar month.
SEASONS = (
    ("winter", (12, 1, 2)),
    ("summer", (3, 4, 5)),
    ("monsoon", (6, 7, 8, 9)),
)
SEASON_REST = "post_monsoon"


def season(ts: str | Column) -> Column:
    """Season of a timestamp's month; NULL time gives the rest season."""
    m = F.month(col(ts))
    expr = None
    for label, months in SEASONS:
        cond = m.isin(*months)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(SEASON_REST)


def band(c: str | Column, bands, unknown: str = "unknown") -> Column:
    """Label of the first (label, upper bound) band whose inclusive bound the
    value does not exceed; a final band with bound None takes larger values
    and NULL gives ``unknown``."""
    x = col(c)
    expr = F.when(x.isNull(), unknown)
    for label, upper in bands:
        expr = expr.otherwise(label) if upper is None else expr.when(x <= upper, label)
    return expr


def starts_with(c: str | Column, prefix: str) -> Column:
    """Case-sensitive prefix test (NULL for NULL input)."""
    return col(c).startswith(prefix)


def strip_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from one timestamp to another, fractions kept, whatever the
    session's time zone."""
    return (col(end) - col(start)).cast("interval second").cast("decimal(20,6)").cast("double")
