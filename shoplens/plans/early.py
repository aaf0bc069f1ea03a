"""Features known a few minutes into a visit or after a cart was made, and models on them.

Each row has a moment of its own. What happens from that moment on changes only the label,
so a model learns nothing that it wouldn't know when it is asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import weekday_sunday0
from shoplens.operators.ntile import frozen
from shoplens.plans.features import VISIT_EVENT_COUNTS, cart_history, history_columns, is_test, numeric_matrix, order_history
from shoplens.plans.models import ONE_HOT, train_tabular
from shoplens.sources.events import CLEAN_EVENTS_SQL, clean_deliveries, code_of, event_code
from shoplens.sources.tables import ShopTables, shop_tables

MINUTES = 3
EARLY_PURCHASE_NUMERIC = (
    "day_of_week", "hour_of_day", "early_events", "pages_viewed", "products_viewed", "searches", "cart_adds", "cart_removes", "compares",
    "wishlists", "is_returning_customer", "past_orders", "avg_past_order_value",
)
EARLY_CART_NUMERIC = (
    "cart_value", "num_items", "items_removed", "day_of_week", "hour_of_day", "early_events", "checkout_started", "is_returning_customer",
    "past_abandonment_rate",
)


def _moment(start: str, minutes: int):
    return F.col(start) + F.expr(f"INTERVAL '{int(minutes)}' MINUTE")


def _events(t: ShopTables, *columns: str) -> DataFrame:
    return clean_deliveries(t.clickstream, ["session_id", "event_timestamp", event_code(F.col("event_type")).alias("code"), *columns])


def early_purchase_features(spark: SparkSession, source: str | ShopTables, minutes: int = MINUTES) -> DataFrame:
    """One row for each visit still open, and without a purchase, a few minutes after its start; label: a later purchase."""
    t = shop_tables(spark, source)
    visits = t.visits.withColumn("moment", _moment("session_start", minutes)).where("session_end > moment")
    early, code = F.col("event_timestamp") < F.col("moment"), F.col("code")
    counts = _events(t, "product_id").join(visits.select("session_id", "moment"), "session_id").groupBy("session_id").agg(
        F.count_if(early).alias("early_events"),
        *[F.count_if(early & (code == code_of(kind))).alias(name) for name, kind in VISIT_EVENT_COUNTS.items()],
        F.count_distinct(F.when(early & (code == code_of("product_view")), F.col("product_id"))).alias("products_viewed"),
        F.max(early & (code == code_of("purchase"))).alias("bought_early"),
        F.max(~early & (code == code_of("purchase"))).alias("bought_later"),
    )
    past = order_history(t, visits.select("session_id", "customer_id", "session_start"), "session_id", "customer_id", "session_start").drop("customer_id", "session_start")
    found = visits.join(counts, "session_id", "left").where(~F.coalesce("bought_early", F.lit(False))).join(past, "session_id")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return found.select(
        "session_id", "customer_id", "device", "channel", weekday_sunday0(F.col("session_start")).alias("day_of_week"), F.hour("session_start").alias("hour_of_day"),
        *[number(c) for c in ("early_events", "pages_viewed", "products_viewed", "searches", "cart_adds", "cart_removes", "compares", "wishlists")],
        F.col("is_returning").alias("is_returning_customer"), "past_orders", "avg_past_order_value", F.coalesce("bought_later", F.lit(False)).cast("int").alias("purchased"),
    )


def early_cart_features(spark: SparkSession, source: str | ShopTables, minutes: int = MINUTES) -> DataFrame:
    """One row for each finished cart that had no order yet a few minutes after its creation; label: abandoned."""
    t = shop_tables(spark, source)
    carts = t.carts.where(F.col("cart_status").isin("abandoned", "converted") & F.col("created_at").isNotNull()).withColumn("moment", _moment("created_at", minutes))
    first_order = t.shop_orders.where("cart_id is not null").groupBy("cart_id").agg(F.min("order_date").alias("ordered_at"))
    carts = carts.join(t.visits.select("session_id", "device", "channel"), "session_id").join(first_order, "cart_id", "left").where("ordered_at is null or ordered_at >= moment")
    moments = carts.select("cart_id", "session_id", "moment")
    removed = F.coalesce(F.col("removed_at") < F.col("moment"), F.lit(False))
    lines = t.cart_lines.join(moments, "cart_id").where("added_at < moment").groupBy("cart_id").agg(
        F.count("*").alias("num_items"), F.count_if(removed).alias("items_removed"), F.sum(F.when(~removed, F.col("quantity") * F.col("unit_price"))).alias("cart_value"),
    )
    events = _events(t).join(moments, "session_id").where("event_timestamp < moment").groupBy("cart_id").agg(
        F.count("*").alias("early_events"), F.max(F.col("code") == code_of("checkout_start")).alias("checkout_started")
    )
    found = carts.join(lines, "cart_id", "left").join(events, "cart_id", "left").join(cart_history(t, carts), "cart_id", "left")
    number = lambda name, kind="long": F.coalesce(F.col(name).cast(kind), F.lit(0).cast(kind)).alias(name)
    return found.select(
        "cart_id", "customer_id", number("cart_value", "double"), number("num_items"), number("items_removed"), "device", "channel",
        weekday_sunday0(F.col("created_at")).alias("day_of_week"), F.hour("created_at").alias("hour_of_day"), number("early_events"), number("checkout_started", "int"),
        *history_columns(), (F.col("cart_status") == "abandoned").cast("int").alias("abandoned"),
    )


def train_early_models(spark: SparkSession, source: str | ShopTables, minutes: int = MINUTES, output_dir: str | None = None) -> DataFrame:
    """Train and save both model kinds for both targets on the early features; their figures on the test side."""
    t = shop_tables(spark, source)
    targets = {
        "purchased": (early_purchase_features(spark, t, minutes), "session_id", EARLY_PURCHASE_NUMERIC),
        "abandoned": (early_cart_features(spark, t, minutes), "cart_id", EARLY_CART_NUMERIC),
    }
    rows = None
    for target, (features, key, numeric) in targets.items():
        matrix = frozen(numeric_matrix(features, key, target, numeric))
        sides = matrix.agg(F.count_if(~is_test(F.col(key))).alias("train_rows"), F.count_if(is_test(F.col(key))).alias("test_rows"))
        run = train_tabular(spark, matrix, key, numeric + ONE_HOT, f"early_{target}", output_dir)
        found = run.metrics.crossJoin(sides).select(F.lit(target).alias("target"), "model", "train_rows", "test_rows", "accuracy", "precision", "recall", "f1", "roc_auc")
        rows = found if rows is None else rows.unionByName(found)
    return rows


EARLY_PURCHASE_FEATURES_SQL = f"""
WITH open AS (SELECT *, session_start + INTERVAL {MINUTES} MINUTE AS moment FROM visits), e AS {CLEAN_EVENTS_SQL}
SELECT v.session_id, v.customer_id, device, channel, dayofweek(session_start)::INTEGER AS day_of_week, hour(session_start)::INTEGER AS hour_of_day,
  (SELECT count(*) FROM e WHERE e.session_id = v.session_id AND event_timestamp < moment) AS early_events,
  """ + ",\n  ".join(
    f"(SELECT count({'DISTINCT e.product_id' if name == 'products_viewed' else '*'}) FROM e WHERE e.session_id = v.session_id AND event_timestamp < moment AND event_type = '{kind}') AS {name}"
    for name, kind in {"pages_viewed": "product_view", "products_viewed": "product_view", **VISIT_EVENT_COUNTS}.items()
) + """,
  (SELECT count(*) > 0 FROM shop_orders o WHERE o.customer_id = v.customer_id AND order_date < session_start)::INTEGER AS is_returning_customer,
  (SELECT count(*) FROM shop_orders o WHERE o.customer_id = v.customer_id AND order_date < session_start AND order_status <> 'cancelled') AS past_orders,
  coalesce((SELECT avg(total_amount) FROM shop_orders o WHERE o.customer_id = v.customer_id AND order_date < session_start AND order_status <> 'cancelled'), 0)::DOUBLE
    AS avg_past_order_value,
  (SELECT count(*) > 0 FROM e WHERE e.session_id = v.session_id AND event_timestamp >= moment AND event_type = 'purchase')::INTEGER AS purchased
FROM open v WHERE session_end > moment
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.session_id = v.session_id AND event_timestamp < moment AND event_type = 'purchase')
"""

EARLY_CART_FEATURES_SQL = f"""
WITH k AS (
  SELECT c.*, device, channel, c.created_at + INTERVAL {MINUTES} MINUTE AS moment FROM carts c JOIN visits USING (session_id)
  WHERE cart_status IN ('abandoned', 'converted') AND c.created_at IS NOT NULL
), l AS (
  SELECT cart_id, count(*) AS items, count_if(coalesce(removed_at < moment, false)) AS removed,
    sum(quantity * unit_price) FILTER (WHERE removed_at IS NULL OR removed_at >= moment) AS value
  FROM k JOIN cart_lines USING (cart_id) WHERE added_at < moment GROUP BY cart_id
), e AS {CLEAN_EVENTS_SQL}
SELECT k.cart_id, customer_id, coalesce(value, 0)::DOUBLE AS cart_value, coalesce(items, 0)::BIGINT AS num_items, coalesce(removed, 0)::BIGINT AS items_removed, device, channel,
  dayofweek(created_at)::INTEGER AS day_of_week, hour(created_at)::INTEGER AS hour_of_day,
  (SELECT count(*) FROM e WHERE e.session_id = k.session_id AND event_timestamp < moment) AS early_events,
  (SELECT count(*) > 0 FROM e WHERE e.session_id = k.session_id AND event_timestamp < moment AND event_type = 'checkout_start')::INTEGER AS checkout_started,
  (SELECT count(*) > 0 FROM shop_orders o WHERE o.customer_id = k.customer_id AND order_date < k.created_at)::INTEGER AS is_returning_customer,
  coalesce((SELECT avg((cart_status = 'abandoned')::INTEGER) FROM carts b WHERE b.customer_id = k.customer_id AND b.created_at < k.created_at), 0)::DOUBLE AS past_abandonment_rate,
  (cart_status = 'abandoned')::INTEGER AS abandoned
FROM k LEFT JOIN l ON l.cart_id = k.cart_id
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.cart_id = k.cart_id AND order_date < moment)
"""
