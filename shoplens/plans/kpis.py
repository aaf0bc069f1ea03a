"""Dashboard KPIs and sales aggregates.

Each KPI is one conditional-aggregate pass per table (map-side partial aggregation, one
row per task crosses the shuffle), and the one-row results are put side by side with
cross joins of single rows. ``order_id`` is unique in ``shop_orders`` and ``cart_id`` in
``carts``, so order and cart counts are plain counts; distinct buyers use one distinct
aggregate, which Spark plans without row expansion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    as_datetime,
    days_before,
    kept_for_sales,
    pct,
    round_half_up,
    ts_lit,
)
from shoplens.plans.funnel import session_step_flags
from shoplens.operators.flags import sum_flags
from shoplens.sources.tables import ShopTables, shop_tables


def _money(col):
    return F.coalesce(col, F.lit(0)).cast("double")


def order_kpis(shop_orders: DataFrame, as_of: datetime, days: int) -> DataFrame:
    cur_start, prev_start = days_before(as_of, days), days_before(as_of, 2 * days)
    o = shop_orders.where(
        kept_for_sales(F.col("order_status")) & (F.col("order_date") >= ts_lit(prev_start))
    ).select(
        "customer_id", "total_amount", (F.col("order_date") >= ts_lit(cur_start)).alias("cur"),
    )
    cur, amt = F.col("cur"), F.col("total_amount")
    return o.agg(
        F.count_if(cur).cast("long").alias("orders"),
        F.count_distinct(F.when(cur, F.col("customer_id"))).cast("long").alias("customers"),
        _money(F.sum(F.when(cur, amt))).alias("revenue"),
        _money(F.avg(F.when(cur, amt))).alias("aov"),
        F.count_if(~cur).cast("long").alias("prev_orders"),
        _money(F.sum(F.when(~cur, amt))).alias("prev_revenue"),
    )


def session_conversion(clickstream: DataFrame, since: datetime) -> DataFrame:
    """Purchase sessions / product-view sessions × 100 since a time, rounded to 2 dp."""
    steps = {"views": "product_view", "purchases": "purchase"}
    ev = clickstream.where(
        F.col("session_id").isNotNull()
        & F.col("event_type").isin(*steps.values())
        & (F.col("event_timestamp") >= ts_lit(since))
    ).select("session_id", "event_type")
    counts = sum_flags(session_step_flags(ev, steps), [], list(steps))
    return counts.select(round_half_up(pct(F.col("purchases"), F.col("views")), 2).alias("conversion_rate"))


def cart_abandonment(carts: DataFrame, since: datetime) -> DataFrame:
    c = carts.where(F.col("created_at") >= ts_lit(since)).select("cart_status")
    return c.agg(
        round_half_up(pct(F.count_if(F.col("cart_status") == "abandoned"), F.count(F.lit(1))), 1).alias(
            "abandonment_rate"
        )
    )


def dashboard_kpis_frame(t: ShopTables, as_of: datetime, days: int = 7) -> DataFrame:
    since = days_before(as_of, days)
    return (
        order_kpis(t.shop_orders, as_of, days)
        .crossJoin(session_conversion(t.clickstream, since))
        .crossJoin(cart_abandonment(t.carts, since))
    )


def dashboard_kpis(spark: SparkSession, source: str | ShopTables, as_of=None, days: int = 7) -> DataFrame:
    """Orders, shoppers, revenue, order value, previous period, conversion and abandonment."""
    return dashboard_kpis_frame(shop_tables(spark, source), as_datetime(as_of), days)


def kpi_deltas(spark: SparkSession, source: str | ShopTables, as_of=None, days: int = 7) -> DataFrame:
    """Revenue change vs the previous period with direction, and the two health flags."""
    from shoplens.plans.reviews import review_summary_frame

    t = shop_tables(spark, source)
    k = dashboard_kpis_frame(t, as_datetime(as_of), days)
    s = review_summary_frame(t.reviews).select("avg_sentiment")
    change = F.when(
        F.col("prev_revenue") > 0, (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue") * 100.0
    ).otherwise(F.lit(0.0))
    return k.crossJoin(s).select(
        change.alias("revenue_change_pct"),
        F.when(change >= 0, F.lit("▲")).otherwise(F.lit("▼")).alias("direction"),
        (F.col("abandonment_rate") < 70).alias("abandonment_ok"),
        F.coalesce(F.col("avg_sentiment") >= 0, F.lit(False)).alias("sentiment_ok"),
    )


def revenue_trend(spark: SparkSession, source: str | ShopTables, as_of=None, days: int = 30) -> DataFrame:
    """Daily revenue and order count of kept orders over the last N days."""
    t = shop_tables(spark, source)
    o = t.shop_orders.where(
        kept_for_sales(F.col("order_status")) & (F.col("order_date") >= ts_lit(days_before(as_datetime(as_of), days)))
    )
    return (
        o.groupBy(F.to_date("order_date").alias("sale_date"))
        .agg(_money(F.sum("total_amount")).alias("revenue"), F.count(F.lit(1)).cast("long").alias("orders"))
        .orderBy("sale_date")
    )


def daily_sales_frame(shop_orders: DataFrame) -> DataFrame:
    o = shop_orders.where(kept_for_sales(F.col("order_status")))
    return o.groupBy(F.to_date("order_date").alias("sale_date")).agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.count_distinct("customer_id").cast("long").alias("unique_customers"),
        _money(F.sum("total_amount")).alias("total_revenue"),
        # Divided as doubles: the mean of decimals would be cut to a few places.
        (F.sum("total_amount").cast("double") / F.count("total_amount")).alias("avg_order_value"),
    )


def daily_sales(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Daily sales mart over all history: orders, distinct buyers, revenue, average order value."""
    return daily_sales_frame(shop_tables(spark, source).shop_orders)


DASHBOARD_KPIS_SQL = """
WITH o AS (
  SELECT * FROM shop_orders WHERE order_status NOT IN ('cancelled', 'returned')
), cur AS (
  SELECT count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers,
         coalesce(sum(total_amount), 0)::DOUBLE AS revenue, coalesce(avg(total_amount), 0)::DOUBLE AS aov
  FROM o WHERE order_date >= TIMESTAMP '2024-07-01' - INTERVAL 7 DAY
), prev AS (
  SELECT count(DISTINCT order_id)::BIGINT AS prev_orders, coalesce(sum(total_amount), 0)::DOUBLE AS prev_revenue
  FROM o WHERE order_date >= TIMESTAMP '2024-07-01' - INTERVAL 14 DAY
           AND order_date < TIMESTAMP '2024-07-01' - INTERVAL 7 DAY
), conv AS (
  SELECT CASE WHEN count(DISTINCT CASE WHEN event_type = 'product_view' THEN session_id END) > 0
         THEN round(count(DISTINCT CASE WHEN event_type = 'purchase' THEN session_id END)::DOUBLE * 100
              / count(DISTINCT CASE WHEN event_type = 'product_view' THEN session_id END), 2)
         ELSE 0 END::DOUBLE AS conversion_rate
  FROM clickstream WHERE event_timestamp >= TIMESTAMP '2024-07-01' - INTERVAL 7 DAY AND session_id IS NOT NULL
), ab AS (
  SELECT CASE WHEN count(*) > 0
         THEN round(count(*) FILTER (WHERE cart_status = 'abandoned')::DOUBLE * 100 / count(*), 1)
         ELSE 0 END::DOUBLE AS abandonment_rate
  FROM carts WHERE created_at >= TIMESTAMP '2024-07-01' - INTERVAL 7 DAY
)
SELECT orders, customers, revenue, aov, prev_orders, prev_revenue, conversion_rate, abandonment_rate
FROM cur, prev, conv, ab
"""

KPI_DELTAS_SQL = """
WITH k AS (
""" + DASHBOARD_KPIS_SQL + """
), s AS (SELECT round(avg(sentiment_score), 2) AS avg_sentiment FROM reviews)
SELECT CASE WHEN prev_revenue > 0 THEN (revenue - prev_revenue) / prev_revenue * 100 ELSE 0 END::DOUBLE
         AS revenue_change_pct,
       CASE WHEN (CASE WHEN prev_revenue > 0 THEN (revenue - prev_revenue) / prev_revenue * 100 ELSE 0 END) >= 0
            THEN '▲' ELSE '▼' END AS direction,
       abandonment_rate < 70 AS abandonment_ok,
       coalesce(avg_sentiment >= 0, false) AS sentiment_ok
FROM k, s
"""

REVENUE_TREND_SQL = """
SELECT order_date::DATE AS sale_date, sum(total_amount)::DOUBLE AS revenue, count(DISTINCT order_id)::BIGINT AS orders
FROM shop_orders
WHERE order_date >= TIMESTAMP '2024-07-01' - INTERVAL 30 DAY AND order_status NOT IN ('cancelled', 'returned')
GROUP BY 1 ORDER BY 1
"""

DAILY_SALES_SQL = """
SELECT order_date::DATE AS sale_date, count(DISTINCT order_id)::BIGINT AS total_orders,
       count(DISTINCT customer_id)::BIGINT AS unique_customers, sum(total_amount)::DOUBLE AS total_revenue,
       avg(total_amount)::DOUBLE AS avg_order_value
FROM shop_orders
WHERE order_status NOT IN ('cancelled', 'returned')
GROUP BY 1
"""
