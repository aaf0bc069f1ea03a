"""Conversion funnels over the clickstream.

A session reaches a step when it has at least one event of that step's exact type.
Every funnel here first reduces the filtered clickstream to one row per session with
0/1 step flags (repeated deliveries of an event collapse for free, since a flag is a
max), then sums flags per group. Where only steps count, their types are pushed into the
Parquet scan; funnels by device read all types, since they list devices without any step too.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    as_datetime,
    days_before,
    pct,
    round_half_up,
    ts_lit,
)
from shoplens.operators.flags import event_type_flags, flags_per_key, sum_flags
from shoplens.sources.tables import ShopTables, shop_tables

# Funnel steps: output name -> exact event type.
FUNNEL_STEPS = {
    "view_sessions": "product_view",
    "cart_sessions": "add_to_cart",
    "checkout_sessions": "checkout_start",
    "purchase_sessions": "purchase",
}
DEVICE_STEPS = {"views": "product_view", "carts": "add_to_cart", "checkouts": "checkout_start", "purchases": "purchase"}


def _step_events(clickstream: DataFrame, start: datetime | None = None, end: datetime | None = None, only_steps: bool = True) -> DataFrame:
    """Events of a time range; with `only_steps` false also those outside the funnel, so that their sessions are counted as such."""
    cond = F.col("session_id").isNotNull()
    if only_steps:
        cond = cond & F.col("event_type").isin(*FUNNEL_STEPS.values())
    if start is not None:
        cond = cond & (F.col("event_timestamp") >= ts_lit(start))
    if end is not None:
        cond = cond & (F.col("event_timestamp") <= ts_lit(end))
    return clickstream.where(cond).select("session_id", "event_type", "event_timestamp")


def session_step_flags(events: DataFrame, steps: dict[str, str], extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (extra keys, session) with a 0/1 flag per funnel step."""
    return flags_per_key(events, (*extra_keys, "session_id"), event_type_flags(F.col("event_type"), steps))


def funnel_counts(clickstream: DataFrame, as_of: datetime, days: int) -> DataFrame:
    flags = session_step_flags(_step_events(clickstream, start=days_before(as_of, days)), FUNNEL_STEPS)
    return sum_flags(flags, [], list(FUNNEL_STEPS))


def funnel(spark: SparkSession, source: str | ShopTables, as_of=None, days: int = 30) -> DataFrame:
    """Sessions that viewed, added to cart, started checkout and purchased in the last N days."""
    t = shop_tables(spark, source)
    return funnel_counts(t.clickstream, as_datetime(as_of), days)


def funnel_rates_from(counts: DataFrame) -> DataFrame:
    """Display percentages of a one-row funnel (denominators floored at 1, unrounded)."""
    v, c, k, p = (F.greatest(F.col(n), F.lit(1)).cast("double") for n in FUNNEL_STEPS)
    cc, kk, pp = (F.col(n).cast("double") for n in ("cart_sessions", "checkout_sessions", "purchase_sessions"))
    return counts.select(
        (cc * 100.0 / v).alias("cart_pct_of_views"),
        (kk * 100.0 / v).alias("checkout_pct_of_views"),
        (pp * 100.0 / v).alias("purchase_pct_of_views"),
        (cc * 100.0 / v).alias("view_to_cart_pct"),
        (kk * 100.0 / c).alias("cart_to_checkout_pct"),
        (pp * 100.0 / k).alias("checkout_to_purchase_pct"),
    ).select(
        "*",
        (100.0 - F.col("view_to_cart_pct")).alias("cart_drop_pct"),
        (100.0 - F.col("cart_to_checkout_pct")).alias("checkout_drop_pct"),
        (100.0 - F.col("checkout_to_purchase_pct")).alias("purchase_drop_pct"),
        F.col("purchase_pct_of_views").alias("overall_conversion_pct"),
    )


def funnel_rates(spark: SparkSession, source: str | ShopTables, as_of=None, days: int = 30) -> DataFrame:
    """Share of viewers at each step, step-to-step rates, drop-offs and overall conversion."""
    t = shop_tables(spark, source)
    return funnel_rates_from(funnel_counts(t.clickstream, as_datetime(as_of), days))


def _device_funnel(clickstream: DataFrame, visits: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    flags = session_step_flags(_step_events(clickstream, start, end, only_steps=False), DEVICE_STEPS)
    # The per-session frame is already hash-partitioned on session_id; the join only
    # shuffles the two visit columns it needs.
    joined = flags.join(visits.select("session_id", "device"), "session_id", "inner")
    agg = sum_flags(joined, ["device"], list(DEVICE_STEPS))
    return agg.select(
        "device", "views", "carts", "checkouts", "purchases",
        round_half_up(pct(F.col("purchases"), F.col("views")), 2).alias("conversion_pct"),
    ).orderBy(F.col("conversion_pct").desc(), F.col("device").asc_nulls_first())


def funnel_by_device(spark: SparkSession, source: str | ShopTables, as_of=None, days: int = 30) -> DataFrame:
    """Last-N-days funnel per stored session device, with view-to-purchase conversion."""
    t = shop_tables(spark, source)
    return _device_funnel(t.clickstream, t.visits, days_before(as_datetime(as_of), days), None)


def funnel_by_device_range(
    spark: SparkSession,
    source: str | ShopTables,
    start="2024-06-01 00:00:00",
    end="2024-06-30 23:59:59",
) -> DataFrame:
    """Device funnel for a closed [start, end] event-time range (both ends inclusive)."""
    t = shop_tables(spark, source)
    return _device_funnel(t.clickstream, t.visits, as_datetime(start), as_datetime(end))


def device_conversion(spark: SparkSession, source: str | ShopTables, as_of=None, days: int = 7) -> DataFrame:
    """Purchase / view session conversion per device over the last week; null without views."""
    t = shop_tables(spark, source)
    steps = {"views": "product_view", "purchases": "purchase"}
    events = _step_events(t.clickstream, start=days_before(as_datetime(as_of), days), only_steps=False)
    flags = session_step_flags(events, steps)
    joined = flags.join(t.visits.select("session_id", "device"), "session_id", "inner")
    agg = sum_flags(joined, ["device"], list(steps))
    return agg.select(
        "device",
        F.when(F.col("views") > 0, F.col("purchases").cast("double") * 100.0 / F.col("views")).alias("conv_rate"),
    )


def funnel_weekly(spark: SparkSession, source: str | ShopTables, as_of=None, weeks: int = 8) -> DataFrame:
    """Weekly (Monday-start) funnel for the last N weeks with view→cart and cart→purchase %."""
    t = shop_tables(spark, source)
    since = days_before(as_datetime(as_of), 7 * weeks)
    week = F.date_trunc("week", F.col("event_timestamp"))
    # A reported week starts at or after `since`, so its events do too: the plain
    # timestamp bound is pushed into the scan, the week bound does the exact cut.
    ev = t.clickstream.where(
        F.col("session_id").isNotNull() & (F.col("event_timestamp") >= ts_lit(since)) & (week >= ts_lit(since))
    ).select(
        week.cast("date").alias("week_start"), "session_id", "event_type"
    )
    flags = session_step_flags(ev, FUNNEL_STEPS, extra_keys=("week_start",))
    agg = sum_flags(flags, ["week_start"], list(FUNNEL_STEPS))
    return agg.select(
        "week_start", *FUNNEL_STEPS,
        round_half_up(pct(F.col("cart_sessions"), F.col("view_sessions")), 1).alias("view_to_cart_pct"),
        round_half_up(pct(F.col("purchase_sessions"), F.col("cart_sessions")), 1).alias("cart_to_purchase_pct"),
    ).orderBy("week_start")


# Reference SQL (DuckDB) for the default parameters: one row per session and the steps it took.
def _sessions_sql(where: str, *keys: str) -> str:
    by = ", ".join(("session_id", *keys))
    return f"""
  SELECT {by}, bool_or(event_type = 'product_view') AS viewed, bool_or(event_type = 'add_to_cart') AS carted,
    bool_or(event_type = 'checkout_start') AS checked_out, bool_or(event_type = 'purchase') AS bought
  FROM clickstream WHERE session_id IS NOT NULL AND {where} GROUP BY ALL
"""


_LAST_30_DAYS = "event_timestamp >= TIMESTAMP '2024-06-01 00:00:00'"

FUNNEL_SQL = f"""
SELECT count(*) FILTER (WHERE viewed) AS view_sessions, count(*) FILTER (WHERE carted) AS cart_sessions,
  count(*) FILTER (WHERE checked_out) AS checkout_sessions, count(*) FILTER (WHERE bought) AS purchase_sessions
FROM ({_sessions_sql(_LAST_30_DAYS)})
"""

FUNNEL_RATES_SQL = """
WITH f AS (
""" + FUNNEL_SQL + """
), d AS (
  SELECT view_sessions::DOUBLE AS v, cart_sessions::DOUBLE AS c, checkout_sessions::DOUBLE AS k,
         purchase_sessions::DOUBLE AS p FROM f
)
SELECT c * 100 / greatest(v, 1) AS cart_pct_of_views,
       k * 100 / greatest(v, 1) AS checkout_pct_of_views,
       p * 100 / greatest(v, 1) AS purchase_pct_of_views,
       c * 100 / greatest(v, 1) AS view_to_cart_pct,
       k * 100 / greatest(c, 1) AS cart_to_checkout_pct,
       p * 100 / greatest(k, 1) AS checkout_to_purchase_pct,
       100 - c * 100 / greatest(v, 1) AS cart_drop_pct,
       100 - k * 100 / greatest(c, 1) AS checkout_drop_pct,
       100 - p * 100 / greatest(k, 1) AS purchase_drop_pct,
       p * 100 / greatest(v, 1) AS overall_conversion_pct
FROM d
"""


def _device_steps_sql(where: str) -> str:
    return f"""
  SELECT device, count_if(viewed)::BIGINT AS views, count_if(carted)::BIGINT AS carts,
    count_if(checked_out)::BIGINT AS checkouts, count_if(bought)::BIGINT AS purchases
  FROM ({_sessions_sql(where)}) JOIN (SELECT DISTINCT session_id, device FROM visits) USING (session_id)
  GROUP BY device
"""


def _device_sql(where: str) -> str:
    return f"""
SELECT *, coalesce(round(100 * purchases::DOUBLE / nullif(views, 0), 2), 0)::DOUBLE AS conversion_pct
FROM ({_device_steps_sql(where)}) ORDER BY conversion_pct DESC
"""


FUNNEL_BY_DEVICE_SQL = _device_sql(_LAST_30_DAYS)
FUNNEL_BY_DEVICE_RANGE_SQL = _device_sql(
    "event_timestamp BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59'"
)

DEVICE_CONVERSION_SQL = f"""
SELECT device, 100 * purchases::DOUBLE / nullif(views, 0) AS conv_rate
FROM ({_device_steps_sql("event_timestamp >= TIMESTAMP '2024-06-24 00:00:00'")})
"""

FUNNEL_WEEKLY_SQL = f"""
WITH weeks AS (
  SELECT week_start, count_if(viewed)::BIGINT AS view_sessions, count_if(carted)::BIGINT AS cart_sessions,
    count_if(checked_out)::BIGINT AS checkout_sessions, count_if(bought)::BIGINT AS purchase_sessions
  FROM ({_sessions_sql("true", "date_trunc('week', event_timestamp)::DATE AS week_start")})
  WHERE week_start >= DATE '2024-05-06' GROUP BY week_start
)
SELECT *, coalesce(round(100 * cart_sessions::DOUBLE / nullif(view_sessions, 0), 1), 0)::DOUBLE AS view_to_cart_pct,
  coalesce(round(100 * purchase_sessions::DOUBLE / nullif(cart_sessions, 0), 1), 0)::DOUBLE AS cart_to_purchase_pct
FROM weeks ORDER BY week_start
"""
