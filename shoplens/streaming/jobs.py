"""Structured Streaming twins that keep derived shop values current as data arrives.

Each job reads its table(s) as a file stream, runs until it has caught up with the input
(``availableNow``) and returns the current state as a DataFrame. With the same ``base``
folder a later call resumes from the checkpoint and only processes new files.

Files may land in any order and rows may be any time late: no job drops rows by a
watermark. Totals follow every batch, in a table of their own and in the shop's table that
stores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import EVENT_TYPES, kept_for_sales
from shoplens.plans.activity import ACTIVITY_COLUMNS, event_activity, order_activity, review_activity
from shoplens.plans.funnel import FUNNEL_STEPS
from shoplens.sources.store import TableStore, key_of
from shoplens.sources.tables import SCHEMAS, ShopTables, has_table, shop_tables
from shoplens.streaming.common import (
    ARRIVAL_COL,
    BATCH_COL,
    FILES_PER_BATCH,
    KeptTotals,
    StreamDirs,
    id_part,
    latest_in_batch,
    read_or_none,
    read_stream,
    run_until_caught_up,
)


def _source_dir(source: str | ShopTables) -> str:
    return source.tables_dir if isinstance(source, ShopTables) else source


# ---------------------------------------------------------------- totals kept in the shop's tables


def _keep_current(
    spark: SparkSession, source: str | ShopTables, table: str, items, totals: KeptTotals, dirs: StreamDirs, files_per_batch: int,
    stored: str | None = None, columns: dict[str, Column] | None = None,
) -> None:
    """Run a stream whose batches ``items`` turns into one row per item, and keep totals of them.

    With ``stored``, each batch also sets ``columns`` of that shop table, in the table store
    ``<base>/shop``, to the new totals.
    """
    store = TableStore(spark, dirs.table("shop"), source) if stored and has_table(spark, _source_dir(source), stored) else None

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = totals.add(items(batch), batch_id)
        if new is not None and store is not None:
            store.update({stored: new.select(key_of(stored), *[value.alias(name) for name, value in columns.items()])})

    run_until_caught_up(read_stream(spark, _source_dir(source), table, files_per_batch).writeStream.foreachBatch(apply), dirs.checkpoint)


def session_totals(spark: SparkSession, dirs: StreamDirs) -> KeptTotals:
    return KeptTotals(spark, dirs.table("session_totals"), ("event_id", "session_id"), ("session_id",), ("total_events",), id_part("event_id"))


def stream_session_event_counts(
    spark: SparkSession, source: str | ShopTables, base: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Distinct events per session, kept current from the clickstream; a re-delivered event counts once."""
    dirs = StreamDirs(spark, "session_event_counts", base)
    totals = session_totals(spark, dirs)

    def items(batch: DataFrame) -> DataFrame:
        known = batch.where("session_id is not null and event_id is not null")
        return known.select("event_id", "session_id").distinct().withColumn("total_events", F.lit(1))

    _keep_current(spark, source, "clickstream", items, totals, dirs, files_per_batch, "visits", {"total_events": F.col("total_events").cast("int")})
    return totals.totals("session_id bigint, total_events bigint")


def rating_totals(spark: SparkSession, dirs: StreamDirs) -> KeptTotals:
    return KeptTotals(spark, dirs.table("rating_totals"), ("review_id",), ("product_id",), ("total_reviews", "stars"), id_part("review_id"))


def stream_product_ratings(
    spark: SparkSession, source: str | ShopTables, base: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Review count and average rating (1–5 only) per product, kept current from reviews."""
    dirs = StreamDirs(spark, "product_ratings", base)
    totals = rating_totals(spark, dirs)

    def items(batch: DataFrame) -> DataFrame:
        rated = batch.where(F.col("rating").between(1, 5)).select("review_id", "product_id", F.col("rating").alias("stars"), ARRIVAL_COL)
        return latest_in_batch(rated, ["review_id"], ARRIVAL_COL).withColumn("total_reviews", F.lit(1))

    mean = F.round(F.when(F.col("total_reviews") > 0, F.col("stars") / F.col("total_reviews")).otherwise(0), 2).cast("decimal(3,2)")
    columns = {"avg_rating": mean, "total_reviews": F.col("total_reviews").cast("int")}
    _keep_current(spark, source, "reviews", items, totals, dirs, files_per_batch, "products", columns)
    rated = totals.totals("product_id bigint, total_reviews bigint, stars decimal(28,2)").where("total_reviews > 0")
    return rated.select("product_id", mean.alias("avg_rating"), "total_reviews")


def cart_totals(spark: SparkSession, dirs: StreamDirs) -> KeptTotals:
    return KeptTotals(spark, dirs.table("cart_totals"), ("cart_item_id",), ("cart_id",), ("total_value",), id_part("cart_item_id"))


def stream_cart_totals(
    spark: SparkSession, source: str | ShopTables, base: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Cart totals (Σ quantity · unit_price of lines not removed) kept current from cart lines; a removal subtracts."""
    dirs = StreamDirs(spark, "cart_totals", base)
    totals = cart_totals(spark, dirs)

    def items(batch: DataFrame) -> DataFrame:
        value = F.when(F.col("removed_at").isNull(), F.col("quantity") * F.col("unit_price")).otherwise(0).alias("total_value")
        return latest_in_batch(batch.select("cart_item_id", "cart_id", value, ARRIVAL_COL), ["cart_item_id"], ARRIVAL_COL)

    _keep_current(spark, source, "cart_lines", items, totals, dirs, files_per_batch, "carts", {"total_value": F.col("total_value")})
    return totals.totals("cart_id bigint, total_value decimal(12,2)")


def shopper_totals(spark: SparkSession, dirs: StreamDirs) -> KeptTotals:
    return KeptTotals(spark, dirs.table("shopper_totals"), ("order_id",), ("customer_id",), ("lifetime_value",), id_part("order_id"))


def stream_customer_ltv(
    spark: SparkSession, source: str | ShopTables, base: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Lifetime value per shopper kept current as orders are placed, cancelled or returned; a cancellation takes its amount out."""
    dirs = StreamDirs(spark, "customer_ltv", base)
    totals = shopper_totals(spark, dirs)

    def items(batch: DataFrame) -> DataFrame:
        amount = F.when(kept_for_sales(F.col("order_status")), F.col("total_amount")).otherwise(0).alias("lifetime_value")
        return latest_in_batch(batch.select("order_id", "customer_id", amount, ARRIVAL_COL), ["order_id"], ARRIVAL_COL)

    _keep_current(spark, source, "shop_orders", items, totals, dirs, files_per_batch, "shoppers", {"lifetime_value": F.col("lifetime_value")})
    return totals.totals("customer_id bigint, lifetime_value decimal(12,2)")


# ---------------------------------------------------------------- funnel windows

WINDOW_UNITS = {1: "day", 7: "week"}


def window_totals(spark: SparkSession, dirs: StreamDirs) -> KeptTotals:
    window = ("window_days", "window_start")
    return KeptTotals(spark, dirs.table("window_totals"), (*window, "session_id"), window, tuple(FUNNEL_STEPS), F.unix_date(F.to_date("window_start")), rising=True)


def stream_funnel_windows(
    spark: SparkSession, source: str | ShopTables, base: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Daily and Monday-start weekly funnels (distinct sessions per step), kept current.

    The steps that each session reached in a window lie in a log partitioned by the window's
    start, so a batch reads only the windows of its own events, late ones included.
    """
    dirs = StreamDirs(spark, "funnel_windows", base)
    totals = window_totals(spark, dirs)

    def items(batch: DataFrame) -> DataFrame:
        windows = F.array(*[F.struct(F.lit(days).alias("window_days"), F.date_trunc(unit, "event_timestamp").cast("timestamp_ntz").alias("window_start")) for days, unit in WINDOW_UNITS.items()])
        placed = batch.where("session_id is not null").select("session_id", "event_type", F.inline(windows))
        return placed.groupBy(*totals.item).agg(*[F.max((F.col("event_type") == kind).cast("int")).alias(name) for name, kind in FUNNEL_STEPS.items()])

    _keep_current(spark, source, "clickstream", items, totals, dirs, files_per_batch)
    state = totals.totals("window_days int, window_start timestamp_ntz, " + ", ".join(f"{name} bigint" for name in FUNNEL_STEPS))
    end = F.col("window_start") + F.make_dt_interval("window_days")
    return state.select("window_days", "window_start", end.alias("window_end"), *FUNNEL_STEPS)


# ---------------------------------------------------------------- compaction

STREAM_TOTALS = {
    stream_session_event_counts: session_totals, stream_product_ratings: rating_totals, stream_cart_totals: cart_totals,
    stream_customer_ltv: shopper_totals, stream_funnel_windows: window_totals,
}


def compact_stream_logs(
    spark: SparkSession, source: str | ShopTables, base: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Catch up with the totals and funnel jobs, then replace what their batches wrote by one row per item and total.

    Each job has its own folder under ``base``, named like its function. Returns the rows of each
    log before and after.
    """
    root, report = StreamDirs(spark, "compacted", base), []
    for job, kept in STREAM_TOTALS.items():
        folder = root.table(job.__name__)
        job(spark, source, folder, files_per_batch)
        report += [(job.__name__, *counts) for counts in kept(spark, StreamDirs(spark, job.__name__, folder)).compact()]
    return spark.createDataFrame(report, "job string, log string, rows_before long, rows_after long")


# ---------------------------------------------------------------- activity feed


def stream_activity_feed(
    spark: SparkSession, source: str | ShopTables, base: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Continuous activity feed: events, orders and reviews as one record each, appended to a feed table.

    Repeats stay in the feed table and are merged here, however far apart they arrive. An
    event's first delivery decides, so one without a shopper or visit is kept as not shown.
    """
    src = _source_dir(source)
    t = shop_tables(spark, src)
    dirs = StreamDirs(spark, "activity_feed", base)
    ev, od, rv = (read_stream(spark, src, name, files_per_batch) for name in ("clickstream", "shop_orders", "reviews"))
    hidden = ev.where("session_id is null or customer_id is null").select(
        F.lit("EVENT").alias("activity_type"), F.col("event_id").alias("source_id"), "ingested_at", F.lit(False).alias("shown")
    )
    feed = (
        event_activity(ev, t.shoppers, t.visits, t.products, "ingested_at")
        .unionByName(order_activity(od, t.shoppers), allowMissingColumns=True)
        .unionByName(review_activity(rv, t.shoppers, t.products), allowMissingColumns=True)
        .withColumn("shown", F.lit(True))
        .unionByName(hidden, allowMissingColumns=True)
    )
    run_until_caught_up(feed.writeStream.outputMode("append").format("parquet").option("path", dirs.table("feed")),
                        dirs.checkpoint)
    keys = ["activity_type", "source_id"]
    record = F.min(F.struct("ingested_at", "shown", *[c for c in ACTIVITY_COLUMNS if c not in keys])).alias("record")
    merged = spark.read.parquet(dirs.table("feed")).groupBy(*keys).agg(record).select(*keys, "record.*")
    return merged.where("shown").select(*ACTIVITY_COLUMNS)


# ---------------------------------------------------------------- ingest counters

# Counter -> (table, id column).
COUNTED = {
    "visits": ("visits", "session_id"),
    "events": ("clickstream", "event_id"),
    "carts": ("carts", "cart_id"),
    "orders": ("shop_orders", "order_id"),
}


def stream_ingest_counters(
    spark: SparkSession, source: str | ShopTables, base: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Running counts of distinct visits, events, carts and orders ingested so far.

    The counts after every batch are appended to the table ``counters`` in the job's folder.
    """
    dirs = StreamDirs(spark, "ingest_counters", base)
    totals = KeptTotals(spark, dirs.table("counter_totals"), ("counter", "id"), ("counter",), ("n",), id_part("id"))
    ids = None
    for counter, (table, key) in COUNTED.items():
        rows = read_stream(spark, _source_dir(source), table, files_per_batch)
        rows = rows.select(F.lit(counter).alias("counter"), F.col(key).alias("id"))
        ids = rows if ids is None else ids.unionByName(rows)

    def apply(batch: DataFrame, batch_id: int) -> None:
        totals.add(batch.where("id is not null").distinct().withColumn("n", F.lit(1)), batch_id)
        counts = totals.totals("counter string, n bigint").withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        counts.coalesce(1).write.mode("append").parquet(dirs.table("counters"))

    run_until_caught_up(ids.writeStream.foreachBatch(apply), dirs.checkpoint)
    counts = totals.totals("counter string, n bigint")
    return counts.agg(*[F.coalesce(F.max(F.when(F.col("counter") == c, F.col("n"))), F.lit(0)).alias(c) for c in COUNTED])


# ---------------------------------------------------------------- clickstream ingest

INGEST_COLUMNS = (
    "event_id", "session_id", "customer_id", "product_id", "event_type", "event_timestamp", "event_data", "page_url",
    "ingested_at",
)


def invalid_reason():
    """First failing validation rule of a raw clickstream row (null when the row is valid)."""
    return (
        F.when(F.col("session_id").isNull(), F.lit("null_session"))
        .when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)), F.lit("bad_event_type"))
    )


def ingest_clickstream(
    spark: SparkSession, source: str | ShopTables, base: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Validate, quarantine and deduplicate the raw clickstream into a clean event table.

    Per micro-batch: invalid rows go unchanged (with their reason) to the quarantine; of the
    valid rows, the earliest-ingested copy of each event_id is appended to the clean table,
    partitioned by event_date, unless that holds a copy ingested no later (only the
    partitions of the batch's event dates are read, since a re-delivery carries the same
    event time). ``clean_events`` leaves out copies that an earlier one has replaced. A batch is recorded in ``_batches`` after both writes; a
    replayed batch that was already recorded is skipped, and one that was not finds its
    earlier rows and adds only what is missing, so nothing is lost or written twice.
    """
    dirs = StreamDirs(spark, "ingest_clickstream", base)
    clean, quarantine, done = dirs.table("clean_events"), dirs.table("quarantine"), dirs.table("_batches")

    def has_batch(path: str, batch_id: int) -> bool:
        log = read_or_none(spark, path)
        return log is not None and log.where(F.col(BATCH_COL) == batch_id).limit(1).count() > 0

    def apply(batch: DataFrame, batch_id: int) -> None:
        if has_batch(done, batch_id):
            return
        tagged = batch.withColumn("reason", invalid_reason())
        bad = tagged.drop(ARRIVAL_COL).where(F.col("reason").isNotNull()).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        if not has_batch(quarantine, batch_id):
            bad.write.mode("append").partitionBy(BATCH_COL).parquet(quarantine)
        good = tagged.where(F.col("reason").isNull()).drop("reason", ARRIVAL_COL)
        first = latest_in_batch(good, ["event_id"], "ingested_at", earliest=True)
        first = first.withColumn("event_date", F.to_date("event_timestamp"))
        dates = first.select("event_date").distinct()
        held = read_or_none(spark, clean)
        new = first
        if held is not None:
            held = held.join(dates, "event_date", "left_semi").select(F.col("event_id").alias("held_id"), F.col("ingested_at").alias("held_at"))
            new = first.join(held, (F.col("event_id") == F.col("held_id")) & (F.col("held_at") <= F.col("ingested_at")), "left_anti")
        new.select(*INGEST_COLUMNS, "event_date").write.mode("append").partitionBy("event_date").parquet(clean)
        spark.createDataFrame([(batch_id,)], f"{BATCH_COL} long").write.mode("append").parquet(done)

    run_until_caught_up(read_stream(spark, _source_dir(source), "clickstream", files_per_batch).writeStream.foreachBatch(apply),
                        dirs.checkpoint)
    return clean_events(spark, dirs.base)


def clean_events(spark: SparkSession, base: str) -> DataFrame:
    """The clean event table in an ingest job's folder: one row per event, its earliest-ingested copy."""
    held = read_or_none(spark, StreamDirs(spark, "ingest_clickstream", base).table("clean_events"))
    if held is None:
        return spark.createDataFrame([], SCHEMAS["clickstream"]).withColumn("event_date", F.lit(None).cast("date"))
    # Few events are held more than once; only their ids and times are gathered.
    repeated = held.groupBy(F.col("event_id").alias("id")).agg(F.min("ingested_at").alias("first_at"), F.count("*").alias("n")).where("n > 1")
    replaced = (F.col("event_id") == F.col("id")) & (F.col("ingested_at") > F.col("first_at"))
    return held.join(repeated, replaced, "left_anti").select(*INGEST_COLUMNS, "event_date")


def read_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined raw rows with their reason, from an ingest job's folder."""
    return spark.read.parquet(StreamDirs(spark, "ingest_clickstream", base).table("quarantine"))


# ---------------------------------------------------------------- batch twins (reference SQL)

STREAM_SESSION_EVENT_COUNTS_SQL = """
SELECT session_id, count(DISTINCT event_id)::BIGINT AS total_events FROM clickstream
WHERE session_id IS NOT NULL GROUP BY session_id
"""

STREAM_PRODUCT_RATINGS_SQL = """
SELECT product_id, round(avg(rating), 2)::DECIMAL(3,2) AS avg_rating, count(DISTINCT review_id)::BIGINT AS total_reviews
FROM reviews WHERE rating BETWEEN 1 AND 5 GROUP BY product_id
"""

STREAM_CART_TOTALS_SQL = """
SELECT cart_id, coalesce(sum(quantity * unit_price) FILTER (WHERE removed_at IS NULL), 0)::DECIMAL(12,2) AS total_value
FROM cart_lines GROUP BY cart_id
"""

STREAM_CUSTOMER_LTV_SQL = """
SELECT customer_id,
  coalesce(sum(total_amount) FILTER (WHERE order_status NOT IN ('cancelled', 'returned')), 0)::DECIMAL(12,2)
    AS lifetime_value
FROM shop_orders GROUP BY customer_id
"""

STREAM_FUNNEL_WINDOWS_SQL = """
WITH e AS (SELECT * FROM clickstream WHERE session_id IS NOT NULL), w AS (
  SELECT 1 AS window_days, date_trunc('day', event_timestamp) AS window_start, session_id, event_type FROM e
  UNION ALL
  SELECT 7, date_trunc('week', event_timestamp), session_id, event_type FROM e
)
SELECT window_days::INTEGER AS window_days, window_start::TIMESTAMP AS window_start,
  (window_start + CASE WHEN window_days = 1 THEN INTERVAL 1 DAY ELSE INTERVAL 7 DAY END)::TIMESTAMP AS window_end,
  count(DISTINCT session_id) FILTER (WHERE event_type = 'product_view')::BIGINT AS view_sessions,
  count(DISTINCT session_id) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS cart_sessions,
  count(DISTINCT session_id) FILTER (WHERE event_type = 'checkout_start')::BIGINT AS checkout_sessions,
  count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase_sessions
FROM w GROUP BY w.window_days, w.window_start
"""

STREAM_INGEST_COUNTERS_SQL = """
SELECT (SELECT count(DISTINCT session_id) FROM visits)::BIGINT AS visits,
  (SELECT count(DISTINCT event_id) FROM clickstream)::BIGINT AS events,
  (SELECT count(DISTINCT cart_id) FROM carts)::BIGINT AS carts,
  (SELECT count(DISTINCT order_id) FROM shop_orders)::BIGINT AS orders
"""

INGEST_CLICKSTREAM_SQL = """
SELECT event_id, session_id, customer_id, product_id, event_type, event_timestamp, event_data, page_url, ingested_at,
  event_timestamp::DATE AS event_date
FROM clickstream
WHERE session_id IS NOT NULL AND customer_id IS NOT NULL AND event_type IN (""" + ", ".join(
    f"'{t}'" for t in EVENT_TYPES
) + """)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
"""
