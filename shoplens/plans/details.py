"""Lists and pages for people at work: one shopper's page, carts to win back, whom to write to, where a conversion drop comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import as_datetime, date_lit, days_before, ts_lit
from shoplens.functions.text import extract_stars
from shoplens.operators.flags import flags_per_key
from shoplens.operators.ntile import global_sum_before
from shoplens.plans.customers import CUSTOMER_BEHAVIOR_SQL, CUSTOMER_SUMMARY_SQL, customer_behavior, customer_events, customer_summary
from shoplens.plans.features import ABANDONMENT_RISK_SQL, abandonment_risk
from shoplens.plans.problems import DETECT_CONVERSION_DROP_SQL, conversion_drop_frame
from shoplens.plans.upkeep import busiest_shopper
from shoplens.sources.tables import ShopTables, shop_tables


def customer_detail(spark: SparkSession, source: str | ShopTables, customer_id: int | None = None, as_of=None, events: int = 8) -> DataFrame:
    """One shopper's summary, habits and latest events in one row; only that shopper's rows are read."""
    t = shop_tables(spark, source)
    if customer_id is None:
        customer_id = busiest_shopper(t)
    if customer_id is None:
        customer_id = -1
    owned = ("shoppers", "visits", "clickstream", "shop_orders", "reviews", "return_requests", "carts")
    own = t.replace(**{name: t[name].where(F.col("customer_id") == customer_id) for name in owned})
    habits = customer_behavior(spark, own, as_of).select("customer_id", "avg_order_value", "days_since_last_order", "favourite_category")
    latest = customer_events(spark, t, customer_id, events)
    newest = F.sort_array(F.collect_list(F.struct("event_timestamp", "event_id", "event_type", "product_name")), asc=False)
    recent = latest.agg(F.transform(newest, lambda e: F.struct(e["event_timestamp"].alias("event_timestamp"), e["event_type"].alias("event_type"), e["product_name"].alias("product_name"))).alias("recent_events"))
    return customer_summary(spark, own).join(habits, "customer_id").crossJoin(recent)


def cart_recovery_candidates(spark: SparkSession, source: str | ShopTables, as_of=None, days: int = 7) -> DataFrame:
    """Abandoned carts of the last days, the most valuable and riskiest first, with whom to write to."""
    t = shop_tables(spark, source)
    carts = t.carts.where((F.col("cart_status") == "abandoned") & (F.col("created_at") >= ts_lit(days_before(as_datetime(as_of), days))))
    found = carts.select("cart_id", "customer_id", "created_at", "total_value").join(abandonment_risk(spark, t), "cart_id", "left")
    found = found.join(t.shoppers.select("customer_id", "customer_code", "preferred_channel"), "customer_id", "left").withColumn("one", F.lit(1))
    ranked = global_sum_before(found, [F.desc("total_value"), F.desc_nulls_last("abandonment_probability"), F.asc("cart_id")], ["one"])
    return ranked.select(
        (F.col("one_before") + 1).cast("long").alias("recovery_rank"), "cart_id", "customer_id", "customer_code", "preferred_channel", "created_at", "total_value",
        "abandonment_probability", "risk_level", "recommended_action",
    ).orderBy("recovery_rank")


def campaign_audience(spark: SparkSession, source: str | ShopTables, as_of=None) -> DataFrame:
    """Shoppers whom each running campaign still has to reach: of its segment, untouched by it and not unsubscribed from any."""
    t = shop_tables(spark, source)
    touches, day = t.campaign_touches, date_lit(as_datetime(as_of))
    running = touches.where((F.col("campaign_status") == "active") & (F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= day)))
    campaigns = running.groupBy("campaign_id").agg(F.first("campaign_name").alias("campaign_name"), F.first("target_segment").alias("target_segment"))
    unsubscribed = touches.where("interaction_type = 'unsubscribed'").select("customer_id")
    targets = F.explode(F.array_distinct(F.array_compact(F.array("segment", F.lit("All")))))
    open_to = t.shoppers.join(unsubscribed, "customer_id", "left_anti").select("customer_id", "customer_code", "preferred_channel", targets.alias("target_segment"))
    audience = open_to.join(campaigns, "target_segment").join(touches.select("campaign_id", "customer_id"), ["campaign_id", "customer_id"], "left_anti")
    return audience.select("campaign_id", "campaign_name", "customer_id", "customer_code", "preferred_channel")


def conversion_drop_breakdown(spark: SparkSession, source: str | ShopTables, as_of=None) -> DataFrame:
    """Conversion of the last week and of the three weeks before per device and per channel, with the reported problem."""
    t = shop_tables(spark, source)
    at = as_datetime(as_of)
    recent = F.col("event_timestamp") >= ts_lit(days_before(at, 7))
    view, buy = F.col("event_type") == "product_view", F.col("event_type") == "purchase"
    events = t.clickstream.where(F.col("session_id").isNotNull() & (F.col("event_timestamp") >= ts_lit(days_before(at, 28))))
    flags = {"view_sessions": recent & view, "purchase_sessions": recent & buy, "baseline_view_sessions": ~recent & view, "baseline_purchase_sessions": ~recent & buy}
    visits = flags_per_key(events, ["session_id"], flags).join(t.visits.select("session_id", "device", "channel"), "session_id")
    places = F.inline(F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in ("device", "channel")]))
    counts = visits.select(*flags, places).groupBy("dimension", "value").agg(*[F.sum(name).cast("long").alias(name) for name in flags])
    rate = lambda bought, viewed: F.when(F.col(viewed) > 0, F.col(bought) * 100.0 / F.col(viewed))
    rates = counts.withColumns({"conv_rate": rate("purchase_sessions", "view_sessions"), "baseline_rate": rate("baseline_purchase_sessions", "baseline_view_sessions")})
    problem = conversion_drop_frame(t, at).agg(F.max("problem_id").alias("problem_id"))
    return rates.crossJoin(problem).select(
        "dimension", "value", "view_sessions", "purchase_sessions", "conv_rate", "baseline_view_sessions", "baseline_purchase_sessions", "baseline_rate",
        (F.col("conv_rate") - F.col("baseline_rate")).alias("change_points"), "problem_id",
    )


def review_profile_samples(spark: SparkSession, source: str | ShopTables, stars: tuple[int, ...] = (1, 3, 5), each: int = 2, chars: int = 150) -> DataFrame:
    """A few reviews of the raw export for some star ratings, cut short, to read beside the profile."""
    feed = shop_tables(spark, source).review_feed.where("review_text is not null").withColumn("stars", extract_stars(F.col("rating")))
    order = Window.partitionBy("stars").orderBy(F.xxhash64("profile_link", "review_text"))
    chosen = feed.where(F.col("stars").isin(*stars)).withColumn("place", F.row_number().over(order)).where(F.col("place") <= each)
    return chosen.select("stars", "review_title", F.concat(F.substring("review_text", 1, chars), F.lit("...")).alias("review_text"))


CUSTOMER_DETAIL_SQL = f"""
WITH one AS (SELECT customer_id FROM visits GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1), e AS (
  SELECT * FROM clickstream WHERE customer_id = (FROM one) QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), r AS (
  SELECT event_timestamp, event_id, event_type, product_name FROM e JOIN visits USING (session_id) LEFT JOIN products USING (product_id)
  ORDER BY event_timestamp DESC, event_id DESC LIMIT 8
)
SELECT s.*, b.avg_order_value, b.days_since_last_order, b.favourite_category,
  coalesce((SELECT list({{'event_timestamp': event_timestamp, 'event_type': event_type, 'product_name': product_name}} ORDER BY event_timestamp DESC, event_id DESC) FROM r), []) AS recent_events
FROM ({CUSTOMER_SUMMARY_SQL}) s JOIN ({CUSTOMER_BEHAVIOR_SQL}) b USING (customer_id) WHERE s.customer_id = (FROM one)
"""

CART_RECOVERY_CANDIDATES_SQL = f"""
SELECT row_number() OVER (ORDER BY total_value DESC, abandonment_probability DESC NULLS LAST, c.cart_id) AS recovery_rank, c.cart_id, c.customer_id, customer_code,
  preferred_channel, c.created_at, total_value, abandonment_probability, risk_level, recommended_action
FROM carts c LEFT JOIN shoppers s USING (customer_id) LEFT JOIN ({ABANDONMENT_RISK_SQL}) r ON r.cart_id = c.cart_id
WHERE cart_status = 'abandoned' AND c.created_at >= TIMESTAMP '2024-06-24' ORDER BY recovery_rank
"""

CAMPAIGN_AUDIENCE_SQL = """
WITH c AS (
  SELECT DISTINCT campaign_id, campaign_name, target_segment FROM campaign_touches
  WHERE campaign_status = 'active' AND start_date <= DATE '2024-07-01' AND (end_date IS NULL OR end_date >= DATE '2024-07-01')
)
SELECT campaign_id, campaign_name, customer_id, customer_code, preferred_channel FROM c JOIN shoppers s ON target_segment IN ('All', segment)
WHERE NOT EXISTS (
  SELECT 1 FROM campaign_touches i WHERE i.customer_id = s.customer_id AND (i.campaign_id = c.campaign_id OR interaction_type = 'unsubscribed')
)
"""

CONVERSION_DROP_BREAKDOWN_SQL = f"""
WITH e AS (
  SELECT session_id, event_type, event_timestamp >= TIMESTAMP '2024-06-24' AS recent, unnest([{{'d': 'device', 'v': device}}, {{'d': 'channel', 'v': channel}}]) AS place
  FROM clickstream JOIN visits USING (session_id) WHERE event_timestamp >= TIMESTAMP '2024-06-03'
), n AS (
  SELECT place.d AS dimension, place.v AS value, count(DISTINCT session_id) FILTER (recent AND event_type = 'product_view') AS view_sessions,
    count(DISTINCT session_id) FILTER (recent AND event_type = 'purchase') AS purchase_sessions,
    count(DISTINCT session_id) FILTER (NOT recent AND event_type = 'product_view') AS baseline_view_sessions,
    count(DISTINCT session_id) FILTER (NOT recent AND event_type = 'purchase') AS baseline_purchase_sessions
  FROM e GROUP BY ALL
), r AS (
  SELECT *, purchase_sessions * 100 / nullif(view_sessions, 0)::DOUBLE AS conv_rate, baseline_purchase_sessions * 100 / nullif(baseline_view_sessions, 0)::DOUBLE AS baseline_rate FROM n
)
SELECT dimension, value, view_sessions, purchase_sessions, conv_rate, baseline_view_sessions, baseline_purchase_sessions, baseline_rate, conv_rate - baseline_rate AS change_points,
  (SELECT problem_id FROM ({DETECT_CONVERSION_DROP_SQL})) AS problem_id
FROM r
"""
