"""Per-key profiles from several tables in one shuffle.

Profiles such as "per shopper: sessions, events, orders, spend, reviews, returns, carts"
are classically a chain of left joins of pre-aggregated tables (one shuffle per table
plus a join per table), or worse, a fan-out join repaired with ``COUNT(DISTINCT)``.
A fold projects every source to the same wide row (its own measures set, the others
null), unions the projections and aggregates once by key: each map task combines its
rows per key before the single shuffle, so a hot key arrives as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_by_key(key: str | Sequence[str], parts: Sequence[DataFrame], aggs: Sequence[Column]) -> DataFrame:
    """Union ``parts`` by column name (missing columns null) and aggregate once per key."""
    keys = [key] if isinstance(key, str) else list(key)
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p, allowMissingColumns=True)
    return unioned.groupBy(*keys).agg(*aggs)


def one(col_name: str) -> Column:
    """A marker column equal to 1 (summed later to count rows of one source)."""
    return F.lit(1).alias(col_name)
