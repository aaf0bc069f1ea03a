"""Top-k of rows that must also match other tables, without joining the whole table.

A dashboard list ("the 12 newest events of known shoppers") only needs a handful of
rows, but an inner join before the top-k shuffles the entire fact table. Instead the
newest few candidates are taken with a per-task top-k (``TakeOrderedAndProject``) and only
they are joined. Because candidates come in the final order and every candidate either
matches or not independently, the result equals the join-then-top-k result exactly.

When too few of them match (say the visits were loaded days before the newest events), the
whole table is joined once, distributed, and the top-k taken from the matches: no task ever
gathers more than the few candidates or k rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_matching(
    candidates: DataFrame,
    order: Sequence[Column],
    k: int,
    match: Callable[[DataFrame], DataFrame],
    dedup_key: str | None = None,
    dedup_first: str | None = None,
    start: int | None = None,
    out_order: Sequence[Column] | None = None,
) -> DataFrame:
    """The first ``k`` rows (in ``order``) of ``match(candidates)``.

    ``match`` must only filter and widen rows (inner/left joins, semi joins) so that each
    candidate yields at most one output row. ``dedup_key`` collapses exact repeats of a
    row: the copy with the smallest ``dedup_first`` value is kept (any copy when it is not
    given; copies must then be identical). ``out_order`` is the same order
    expressed on the matched rows' columns, when ``match`` renames them.
    """
    def one_copy(rows: DataFrame) -> DataFrame:
        if dedup_key and dedup_first:
            others = [c for c in rows.columns if c != dedup_key]
            return rows.groupBy(dedup_key).agg(F.min_by(F.struct(*others), F.col(dedup_first)).alias("_c")).select(
                dedup_key, *[F.col("_c." + c).alias(c) for c in others]
            )
        return rows.dropDuplicates([dedup_key]) if dedup_key else rows

    m = max(start or 4 * k, 1)
    ordering = [*order, F.col(dedup_first).asc()] if dedup_first else list(order)
    newest = candidates.orderBy(*ordering).limit(m)
    matched = match(one_copy(newest))
    # Both counts run over at most m rows.
    if matched.count() < k and newest.count() == m:
        matched = match(one_copy(candidates))
    return matched.orderBy(*(out_order or order)).limit(k)
