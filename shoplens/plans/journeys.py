"""What shoppers do next in a visit, and where visits end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import EVENT_TYPES
from shoplens.operators.ntile import grouped_median
from shoplens.sources.events import CLEAN_EVENTS_SQL, clean_deliveries, event_code
from shoplens.sources.tables import ShopTables, shop_tables


def event_steps(events: DataFrame) -> DataFrame:
    """(session_id, from_type, to_type, seconds) for every event and the one after it, with 'start' and 'exit' around a visit.

    Each hour of a visit is ordered apart, and then only the hours' first and last events are
    linked, so a visit that never ends isn't one task's work.
    """
    event = F.struct("event_timestamp", "event_id", "event_type")
    events = events.select("session_id", F.date_trunc("hour", F.col("event_timestamp")).alias("hour"), event.alias("event"))
    inside = Window.partitionBy("session_id", "hour").orderBy("event")
    within = events.select("session_id", F.col("event").alias("one"), F.lead("event").over(inside).alias("next")).where("next is not null")
    hours = events.groupBy("session_id", "hour").agg(F.min("event").alias("first"), F.max("event").alias("last"))
    visit = Window.partitionBy("session_id").orderBy("hour")
    hours = hours.select("session_id", "first", "last", F.lag("last").over(visit).alias("before"), F.lead("hour").over(visit).isNull().alias("ends"))
    none = F.lit(None).cast(events.schema["event"].dataType)
    between = hours.select("session_id", F.col("before").alias("one"), F.col("first").alias("next"))
    exits = hours.where("ends").select("session_id", F.col("last").alias("one"), none.alias("next"))
    seconds = (F.col("next.event_timestamp") - F.col("one.event_timestamp")).cast("interval second").cast("decimal(18,6)")
    return within.unionByName(between).unionByName(exits).select(
        "session_id", F.coalesce("one.event_type", F.lit("start")).alias("from_type"), F.coalesce("next.event_type", F.lit("exit")).alias("to_type"), seconds.alias("seconds")
    )


def visit_transitions(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """How often each kind of event follows each other one, in how many visits, and after what time."""
    t = shop_tables(spark, source)
    events = clean_deliveries(t.clickstream, ["session_id", "event_timestamp", event_code(F.col("event_type")).alias("code")])
    steps = event_steps(events.withColumn("event_type", F.element_at(F.lit(list(EVENT_TYPES)), F.col("code"))))
    pair = ["from_type", "to_type"]
    counts = steps.groupBy(*pair, "session_id").agg(F.count("*").alias("n")).groupBy(*pair).agg(F.sum("n").alias("transitions"), F.count("*").alias("sessions"))
    medians = grouped_median(steps.where("seconds is not null"), pair, "seconds", "median_seconds")
    share = F.col("transitions") * 100.0 / F.sum("transitions").over(Window.partitionBy("from_type"))
    return counts.withColumn("share_pct", share).join(medians, pair, "left").select(*pair, "transitions", "sessions", "share_pct", "median_seconds")


VISIT_TRANSITIONS_SQL = f"""
WITH e AS {CLEAN_EVENTS_SQL}, s AS (
  SELECT session_id, event_type AS from_type, coalesce(lead(event_type) OVER w, 'exit') AS to_type, epoch_us(lead(event_timestamp) OVER w) - epoch_us(event_timestamp) AS gap
  FROM e WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp, event_id)
  UNION ALL
  SELECT session_id, 'start', arg_min(event_type, (event_timestamp, event_id)), NULL FROM e GROUP BY session_id
)
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT session_id) AS sessions,
  count(*) * 100 / sum(count(*)) OVER (PARTITION BY from_type)::DOUBLE AS share_pct, median(gap) / 1e6 AS median_seconds
FROM s GROUP BY from_type, to_type
"""
