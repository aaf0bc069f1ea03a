"""Mart refresh, shopper segment updates and the dashboard snapshot.

``refresh_marts`` recomputes the four analytics marts in dependency order — RFM first,
then the shopper segments and lifetime values derived from it, then daily sales, product
performance and segment KPIs on the updated shoppers — and publishes all of them (and
the updated shopper table) as one committed run, so readers switch from the previous
marts to the new ones at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import as_datetime
from shoplens.plans.activity import activity_feed
from shoplens.plans.funnel import funnel_counts, funnel_rates_from
from shoplens.plans.kpis import dashboard_kpis_frame, daily_sales_frame
from shoplens.plans.marts import (
    apply_segment_changes,
    customer_rfm_frame,
    product_performance_frame,
    segment_changes_frame,
    segment_kpis_frame,
)
from shoplens.plans.problems import scored_problems
from shoplens.session import shared_dir
from shoplens.sources.commit import publish, read_committed
from shoplens.sources.tables import ShopTables, shop_tables

MARTS = ("customer_rfm", "daily_sales", "product_performance", "segment_kpis")
CHANGE_COLUMNS = ("customer_id", "old_segment", "new_segment", "old_lifetime_value", "new_lifetime_value")


def _changes_from_rfm(shoppers: DataFrame, rfm: DataFrame) -> DataFrame:
    new = rfm.select(
        "customer_id", F.col("rfm_segment").alias("new_segment"),
        F.col("monetary").cast("decimal(12,2)").alias("new_lifetime_value"),
    )
    cur = shoppers.select(
        "customer_id", F.col("segment").alias("old_segment"), F.col("lifetime_value").alias("old_lifetime_value")
    )
    changed = ~F.col("old_segment").eqNullSafe(F.col("new_segment")) | ~F.col("old_lifetime_value").eqNullSafe(
        F.col("new_lifetime_value")
    )
    return cur.join(new, "customer_id").where(changed).select(*CHANGE_COLUMNS)


def refresh_marts(spark: SparkSession, source: str | ShopTables, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Recompute and publish the four marts in dependency order; one row per mart with its row count."""
    t = shop_tables(spark, source)
    at = as_datetime(as_of)
    root = output_dir or f"{shared_dir(spark)}/shoplens/marts"

    def changes(w):
        return _changes_from_rfm(t.shoppers, w["customer_rfm"])

    def shoppers(w):
        return apply_segment_changes(t.shoppers, w["segment_changes"])

    def on_updated(frame):
        return lambda w: frame(t.replace(shoppers=w["shoppers"]), at)

    run = publish(spark, root, {
        "customer_rfm": customer_rfm_frame(t, at),
        "segment_changes": changes,
        "shoppers": shoppers,
        "daily_sales": daily_sales_frame(t.shop_orders),
        "product_performance": product_performance_frame(t),
        "segment_kpis": on_updated(segment_kpis_frame),
    })
    log = spark.read.parquet(f"{root}/_commits").where(
        (F.col("run_id") == run) & F.col("table_name").isin(*MARTS)
    )
    return log.select(F.col("table_name").alias("mart"), F.col("row_count").cast("long").alias("rows"))


def read_mart(spark: SparkSession, root: str, mart: str) -> DataFrame:
    """The latest committed version of a mart (or of the updated shopper table)."""
    return read_committed(spark, root, mart)


def apply_customer_segments(
    spark: SparkSession, source: str | ShopTables, as_of=None, output_dir: str | None = None
) -> DataFrame:
    """Publish the segment change set with the shopper table it produces; returns the change set."""
    t = shop_tables(spark, source)
    root = output_dir or f"{shared_dir(spark)}/shoplens/segments"
    run = publish(spark, root, {
        "segment_changes": segment_changes_frame(t, as_datetime(as_of)),
        "shoppers": lambda w: apply_segment_changes(t.shoppers, w["segment_changes"]),
    })
    return read_committed(spark, root, "segment_changes", run)


def dashboard_snapshot(spark: SparkSession, source: str | ShopTables, as_of=None) -> DataFrame:
    """Everything the live dashboard shows, as (widget, item, value, text) rows.

    KPIs and their deltas, the 30-day revenue trend, the funnel with its rates, the
    activity feed and the number of fired problems. A dashboard refreshes by calling this
    on a short period; each widget is a small aggregate, and the feed reads only the
    newest rows of each source.
    """
    from shoplens.plans.kpis import kpi_deltas, revenue_trend

    t = shop_tables(spark, source)
    at = as_datetime(as_of)

    def long(df: DataFrame, widget: str, item_col: str | None = None) -> DataFrame:
        cols = [c for c in df.columns if c != item_col]
        rows = []
        for c in cols:
            dtype = dict(df.dtypes)[c]
            numeric = dtype in ("bigint", "int", "double") or dtype.startswith("decimal")
            item = F.lit(c) if item_col is None else F.concat_ws(":", F.col(item_col).cast("string"), F.lit(c))
            rows.append(F.struct(
                F.lit(widget).alias("widget"), item.alias("item"),
                (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("value"),
                (F.lit(None).cast("string") if numeric else F.col(c).cast("string")).alias("text"),
            ))
        return df.select(F.inline(F.array(*rows)))

    counts = funnel_counts(t.clickstream, at, 30)
    problems = scored_problems(t, at).agg(F.count(F.lit(1)).cast("long").alias("fired_problems"))
    feed = activity_feed(spark, t).select(
        F.concat_ws(":", "activity_type", F.col("source_id").cast("string")).alias("item"),
        F.concat_ws(" | ", F.col("activity_time").cast("string"), "action", "details", "actor", "context").alias("t"),
    )
    parts = [
        long(dashboard_kpis_frame(t, at), "kpis"),
        long(kpi_deltas(spark, t, at), "kpi_deltas"),
        long(revenue_trend(spark, t, at), "revenue_trend", "sale_date"),
        long(counts, "funnel"),
        long(funnel_rates_from(counts), "funnel_rates"),
        feed.select(F.lit("activity_feed").alias("widget"), "item", F.lit(None).cast("double").alias("value"),
                    F.col("t").alias("text")),
        long(problems, "problems"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_dashboard(
    spark: SparkSession,
    source: str | ShopTables,
    period_seconds: float = 5.0,
    refreshes: int = 1,
    as_of=None,
    output_dir: str | None = None,
) -> str:
    """Recompute the dashboard snapshot every ``period_seconds`` and append each one, stamped
    with its refresh time, to a snapshot table; returns the table's folder.

    The loop only schedules; every snapshot is an ordinary set of Spark jobs.
    """
    import time
    from datetime import datetime, timezone

    path = output_dir or f"{shared_dir(spark)}/shoplens/dashboard_snapshots"
    for i in range(refreshes):
        started = time.monotonic()
        stamp = datetime.now(timezone.utc).replace(tzinfo=None)
        snap = dashboard_snapshot(spark, source, as_of).withColumn(
            "refreshed_at", F.lit(stamp.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        )
        snap.write.mode("append").parquet(path)
        if i + 1 < refreshes:
            time.sleep(max(0.0, period_seconds - (time.monotonic() - started)))
    return path
