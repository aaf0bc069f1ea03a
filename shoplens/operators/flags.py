"""Conditional distinct counts without ``Expand``.

``COUNT(DISTINCT CASE WHEN type = X THEN session_id END)`` for k types makes Catalyst
expand every input row k times before the shuffle. Reducing first to one row per
(group, session) holding a 0/1 flag per type and then summing the flags gives the same
numbers with one partially aggregated shuffle and no expansion: the map side keeps at
most one row per session and task, so a large session or a hot group never travels whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flags_per_key(
    df: DataFrame,
    keys: Sequence[str],
    flags: Mapping[str, Column],
) -> DataFrame:
    """One row per ``keys`` with ``max`` of each boolean flag expression as 0/1 int."""
    return df.groupBy(*keys).agg(*[F.max(cond.cast("int")).alias(name) for name, cond in flags.items()])


def sum_flags(df: DataFrame, group: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Sum 0/1 flag columns per group (bigint, 0 for an empty group)."""
    aggs = [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names]
    return df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)


def event_type_flags(event_type: Column, named_types: Mapping[str, str]) -> dict[str, Column]:
    """Flag expressions ``event_type == t`` (exact match) for output names."""
    return {name: event_type == F.lit(t) for name, t in named_types.items()}
