"""Small Column-expression helpers shared by the jobs.

All of them build JVM-side expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fixed reporting clock of the shop data: every "last N days" window ends here.
DEFAULT_AS_OF = datetime(2024, 7, 1, 0, 0, 0)

# Statuses that take an order out of sales, RFM and dashboard totals.
SALES_EXCLUDED_STATUSES = ("cancelled", "returned")

# The eleven behavioural event types of the shop's schema.
EVENT_TYPES = (
    "search", "product_view", "compare", "add_to_cart", "remove_from_cart", "wishlist",
    "checkout_start", "checkout_complete", "purchase", "review", "return_request",
)


def as_datetime(value: str | datetime | date | None, default: datetime = DEFAULT_AS_OF) -> datetime:
    """Normalise a user-given clock value (ISO string, date or datetime)."""
    if value is None:
        return default
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value).replace("T", " "))


def ts_lit(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal (wall clock, no zone shift)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def date_lit(value: datetime | date) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast(T.DateType())


def days_before(as_of: datetime, days: int) -> datetime:
    return as_of - timedelta(days=days)


def yyyymmdd(as_of: datetime) -> str:
    return as_of.strftime("%Y%m%d")


def round_half_up(col: Column, scale: int) -> Column:
    """SQL ``ROUND``: half away from zero, returned as double."""
    return F.round(col, scale).cast("double")


def round_half_even(col: Column, scale: int) -> Column:
    """Banker's rounding (as Python's ``round``), returned as double."""
    return F.bround(col.cast("double"), scale).cast("double")


def pct(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator × 100 as double, 0 when the denominator is not positive."""
    return F.when(denominator > 0, numerator.cast("double") * 100.0 / denominator.cast("double")).otherwise(
        F.lit(0.0)
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, 0 when the denominator is not positive."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double")).otherwise(F.lit(0.0))


def weekday_sunday0(ts: Column) -> Column:
    """Day of week with Sunday = 0 … Saturday = 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def kept_for_sales(status: Column) -> Column:
    """Order statuses counted as sales: anything but exactly 'cancelled' or 'returned'."""
    return ~status.isin(*SALES_EXCLUDED_STATUSES)


def not_cancelled(status: Column) -> Column:
    return status != F.lit("cancelled")


def exact_mean(value: Column) -> Column:
    """Mean of a decimal column kept in decimal arithmetic (exact before rounding)."""
    return F.sum(value) / F.count(value)


def substring_any(text: Column, words: tuple[str, ...] | list[str]) -> Column:
    """True when any word occurs in ``text`` as a plain substring."""
    cond = F.lit(False)
    for w in words:
        cond = cond | F.contains(text, F.lit(w))
    return cond


def matching_words(text: Column, words: tuple[str, ...] | list[str]) -> Column:
    """The words (in list order) that occur in ``text`` as plain substrings."""
    arr = F.array(*[F.when(F.contains(text, F.lit(w)), F.lit(w)) for w in words])
    return F.filter(arr, lambda x: x.isNotNull())


def word_count(text: Column) -> Column:
    """Number of white-space separated words (null or blank text counts 0)."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?U)^\s+|\s+$", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, r"(?U)\s+"))).cast("long")
