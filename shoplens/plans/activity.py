"""Shopper activity records: events, orders and reviews normalised to one shape.

The same record builders feed the batch feed here and the streaming feed in
``shoplens.streaming.activity``. The batch feed takes the newest candidates of each
source first and joins only those (``newest_matching``), so a 20-row widget never joins
the whole clickstream with the shopper and visit tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.topk import newest_matching
from shoplens.plans.reviews import catalogue
from shoplens.sources.events import FIRST_DELIVERY_SQL
from shoplens.sources.tables import ShopTables, shop_tables

ACTIVITY_COLUMNS = ("activity_type", "source_id", "activity_time", "action", "details", "actor", "context")


def event_activity(events: DataFrame, shoppers: DataFrame, visits: DataFrame, products: DataFrame, *more: str) -> DataFrame:
    """EVENT records: events of known shoppers in known visits (product name or 'Session Action'), with `more` event columns."""
    e = events.join(shoppers.select("customer_id", "customer_code"), "customer_id").join(
        visits.select("session_id", "device"), "session_id"
    )
    e = e.join(catalogue(products, "product_id", "product_name"), "product_id", "left")
    return e.select(
        F.lit("EVENT").alias("activity_type"),
        F.col("event_id").alias("source_id"),
        F.col("event_timestamp").alias("activity_time"),
        F.col("event_type").alias("action"),
        F.coalesce(F.col("product_name"), F.lit("Session Action")).alias("details"),
        F.col("customer_code").alias("actor"),
        F.col("device").alias("context"),
        *more,
    )


def order_activity(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """ORDER records: '₹<rounded amount> (<payment method>)' for orders of known shoppers."""
    o = orders.join(shoppers.select("customer_id", "customer_code"), "customer_id")
    amount = F.round(F.col("total_amount"), 0).cast("decimal(20,0)").cast("string")
    return o.select(
        F.lit("ORDER").alias("activity_type"),
        F.col("order_id").alias("source_id"),
        F.col("order_date").alias("activity_time"),
        F.lit("purchase_confirmed").alias("action"),
        F.concat(F.lit("₹"), amount, F.lit(" ("), F.coalesce(F.col("payment_method"), F.lit("")), F.lit(")")).alias(
            "details"
        ),
        F.col("customer_code").alias("actor"),
        F.col("shipping_address_city").alias("context"),
    )


def review_activity(reviews: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """REVIEW records: '<rating>★ Review' with the first 60 characters of the text."""
    r = reviews.join(shoppers.select("customer_id", "customer_code"), "customer_id").join(
        catalogue(products, "product_id", "product_name"), "product_id"
    )
    return r.select(
        F.lit("REVIEW").alias("activity_type"),
        F.col("review_id").alias("source_id"),
        F.col("review_date").alias("activity_time"),
        F.concat(F.col("rating").cast("string"), F.lit("★ Review")).alias("action"),
        F.substring(F.col("review_text"), 1, 60).alias("details"),
        F.col("customer_code").alias("actor"),
        F.col("product_name").alias("context"),
    )


def _newest(time_col: str, id_col: str) -> list[Column]:
    return [F.col(time_col).desc(), F.col(id_col).desc()]


def activity_feed(
    spark: SparkSession,
    source: str | ShopTables,
    limit: int = 20,
    events: int = 12,
    orders: int = 6,
    reviews: int = 6,
) -> DataFrame:
    """The newest shopper activities: newest events, orders and reviews merged into one list."""
    t = shop_tables(spark, source)
    out = _newest("activity_time", "source_id")
    ev = newest_matching(
        t.clickstream.select(
            "event_id", "event_timestamp", "event_type", "customer_id", "session_id", "product_id", "ingested_at"
        ),
        _newest("event_timestamp", "event_id"),
        events,
        lambda c: event_activity(c, t.shoppers, t.visits, t.products),
        dedup_key="event_id",
        dedup_first="ingested_at",
        out_order=out,
    )
    od = newest_matching(
        t.shop_orders.select(
            "order_id", "order_date", "customer_id", "total_amount", "payment_method", "shipping_address_city"
        ),
        _newest("order_date", "order_id"),
        orders,
        lambda c: order_activity(c, t.shoppers),
        out_order=out,
    )
    rv = newest_matching(
        t.reviews.select("review_id", "review_date", "customer_id", "product_id", "rating", "review_text"),
        _newest("review_date", "review_id"),
        reviews,
        lambda c: review_activity(c, t.shoppers, t.products),
        out_order=out,
    )
    return (
        ev.unionByName(od)
        .unionByName(rv)
        .orderBy(F.col("activity_time").desc(), F.col("activity_type").asc(), F.col("source_id").desc())
        .limit(limit)
    )


# Activity records of all three sources (the matching rules of the feed).
_ACTIVITY_CTES = """
WITH ev AS (
  SELECT 'EVENT' AS activity_type, e.event_id AS source_id, e.event_timestamp AS activity_time,
    e.event_type AS action, coalesce(p.product_name, 'Session Action') AS details, c.customer_code AS actor,
    s.device AS context
  FROM """ + FIRST_DELIVERY_SQL + """ e JOIN shoppers c ON c.customer_id = e.customer_id
  JOIN visits s ON s.session_id = e.session_id
  LEFT JOIN products p ON p.product_id = e.product_id
), od AS (
  SELECT 'ORDER' AS activity_type, o.order_id AS source_id, o.order_date AS activity_time,
    'purchase_confirmed' AS action,
    '₹' || CAST(round(o.total_amount, 0)::DECIMAL(20,0) AS VARCHAR) || ' (' || coalesce(o.payment_method, '') || ')'
      AS details,
    c.customer_code AS actor, o.shipping_address_city AS context
  FROM shop_orders o JOIN shoppers c ON c.customer_id = o.customer_id
), rv AS (
  SELECT 'REVIEW' AS activity_type, r.review_id AS source_id, r.review_date AS activity_time,
    CAST(r.rating AS VARCHAR) || '★ Review' AS action, substr(r.review_text, 1, 60) AS details,
    c.customer_code AS actor, p.product_name AS context
  FROM reviews r JOIN shoppers c ON c.customer_id = r.customer_id JOIN products p ON p.product_id = r.product_id
)
"""

ACTIVITY_RECORDS_SQL = _ACTIVITY_CTES + """
SELECT * FROM ev UNION ALL SELECT * FROM od UNION ALL SELECT * FROM rv
"""

ACTIVITY_FEED_SQL = _ACTIVITY_CTES + """, cand AS (
  (SELECT * FROM ev ORDER BY activity_time DESC, source_id DESC LIMIT 12)
  UNION ALL (SELECT * FROM od ORDER BY activity_time DESC, source_id DESC LIMIT 6)
  UNION ALL (SELECT * FROM rv ORDER BY activity_time DESC, source_id DESC LIMIT 6)
)
SELECT * FROM cand ORDER BY activity_time DESC, activity_type, source_id DESC LIMIT 20
"""
