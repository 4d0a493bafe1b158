"""Shared measures: reporting instant, day arithmetic, percentages, buckets."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reporting instant used when a caller gives none: the cut of the last
# daily extraction run of the landed data.
DEFAULT_AS_OF = "2026-06-30T02:00:00Z"


def as_of_datetime(as_of: str | datetime | None = None) -> datetime:
    """Parse the reporting instant (ISO text or datetime) as an aware UTC datetime."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def ts_lit(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")


def days_before(as_of: str | datetime | None, days: float) -> Column:
    """The instant ``days`` days before ``as_of``, as a timestamp literal."""
    return ts_lit(as_of_datetime(as_of) - timedelta(days=days))


def hours_before(as_of: str | datetime | None, hours: float) -> Column:
    return ts_lit(as_of_datetime(as_of) - timedelta(hours=hours))


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC (the session runs in UTC)."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def calendar_days(start: Column, end: Column) -> Column:
    """Calendar days from the UTC date of ``start`` to that of ``end``
    (date boundaries crossed, not elapsed time)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def pct(num: Column | str, den: Column | str) -> Column:
    """100 * num / den as a double, 0 when den is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den == 0, F.lit(0.0)).otherwise(F.lit(100.0) * num.cast("double") / den.cast("double"))


def pct2(num: Column | str, den: Column | str) -> Column:
    """100 * num / den rounded half up to 2 decimals, computed exactly on
    integers (no binary rounding error), 0 when den is 0."""
    num = (F.col(num) if isinstance(num, str) else num).cast("long")
    den = (F.col(den) if isinstance(den, str) else den).cast("long")
    hundredths = F.floor((F.lit(20000) * num + den) / (F.lit(2) * den)).cast("long")
    return F.when(den == 0, F.lit(0.0)).otherwise(hundredths.cast("double") / F.lit(100.0))


def round_half_up(c: Column, scale: int) -> Column:
    """Round a double half up, through its decimal text (as a person would)."""
    return F.round(c.cast("decimal(38,10)"), scale).cast("double")


def lower_is(c: Column | str, *values: str) -> Column:
    """Case-insensitive comparison of a cleaned label against fixed values."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(c).isin(list(values))


# First-response buckets: upper bound in seconds (exclusive) and label, in order.
RESPONSE_BUCKETS = [(60, "<1min"), (300, "<5min"), (3600, "<1hr"), (86400, "<1day")]
RESPONSE_LABELS = ["<1min", "<5min", "<1hr", "<1day", ">=1day", "no_reply"]


def response_bucket(seconds: Column) -> Column:
    expr = F.when(seconds.isNull(), F.lit("no_reply"))
    for bound, label in RESPONSE_BUCKETS:
        expr = expr.when(seconds < bound, F.lit(label))
    return expr.otherwise(F.lit(">=1day"))


# Activity-decay buckets: largest day count (inclusive) and label, in order.
DECAY_BUCKETS = [(7, "Hot"), (30, "Warm"), (90, "Cooling"), (180, "Cold")]
DECAY_LABELS = ["Hot", "Warm", "Cooling", "Cold", "Dormant", "NoActivity"]


def decay_bucket(days: Column) -> Column:
    expr = F.when(days.isNull(), F.lit("NoActivity"))
    for bound, label in DECAY_BUCKETS:
        expr = expr.when(days <= bound, F.lit(label))
    return expr.otherwise(F.lit("Dormant"))


def order_index(c: Column, labels: list[str]) -> Column:
    """1-based position of a label in a fixed display order."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), c).cast("int")
