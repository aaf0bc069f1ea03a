"""The canonical clickstream: one row per event_id.

The raw clickstream is delivered at least once: about 1 % of events arrive twice, and a
late re-delivery may differ from the first copy (a field filled in or blanked). Jobs that
count events per visit, product or shopper ("each event_id once") use the copy that
arrived first (earliest ``ingested_at``), the same rule the ingest job applies to the
clean event table. Copies with equal ``ingested_at`` are exact copies, so the choice is
deterministic.

The reduction is one aggregate keyed by ``event_id`` (uniformly distributed, so it never
concentrates a hot product or shopper), with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import EVENT_TYPES


def event_code(event_type: Column) -> Column:
    """Position (1-based) of an event type in the shop's list, 0 for off-domain values.

    A fixed-width code keeps the per-event reduction in hash aggregation; jobs that only
    test for known types compare codes instead of strings.
    """
    return F.coalesce(F.array_position(F.array(*[F.lit(t) for t in EVENT_TYPES]), event_type), F.lit(0)).cast("int")


def code_of(event_type: str) -> int:
    return EVENT_TYPES.index(event_type) + 1


def first_delivery(clickstream: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """One row per event_id with ``columns`` taken from its earliest-ingested copy.

    Each column is picked with its own ``min_by`` on ``ingested_at``; copies that share
    an ``ingested_at`` are identical, so all columns come from the same copy. With
    fixed-width columns (ids, codes, times) the reduction is a hash aggregate with
    map-side combining.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    named = clickstream.where(F.col("event_id").isNotNull()).select("event_id", "ingested_at", *cols)
    names = [c for c in named.columns if c not in ("event_id", "ingested_at")]
    return named.groupBy("event_id").agg(*[F.min_by(F.col(c), F.col("ingested_at")).alias(c) for c in names])


# The same rule in SQL, for reference queries.
FIRST_DELIVERY_SQL = (
    "(SELECT * FROM clickstream QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1)"
)


def clean_deliveries(clickstream: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """The events of the clean event table: ``first_delivery`` among rows with a visit, a shopper and a known type."""
    valid = F.col("session_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("event_type").isin(*EVENT_TYPES)
    return first_delivery(clickstream.where(valid), columns)


CLEAN_EVENTS_SQL = (
    "(SELECT * FROM clickstream WHERE session_id IS NOT NULL AND customer_id IS NOT NULL AND event_type IN ("
    + ", ".join(f"'{t}'" for t in EVENT_TYPES)
    + ") QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1)"
)
