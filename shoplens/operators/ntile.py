"""Exact ``NTILE(k) OVER (ORDER BY …)`` over a whole table without a single-task window.

An unpartitioned window moves every row into one task. Here the rows are range-sorted
across all tasks instead; each row's position is read from
``monotonically_increasing_id`` (partition index in the upper 31 bits, position within
the partition in the lower 33), per-partition row counts give each partition's offset
(a frame with one row per partition), and the bucket follows by arithmetic. The sorted
frame is checkpointed to the shared folder first, so that both passes see the same
partition boundaries even if a task is retried on another executor.

Because the order includes a unique tie-break column, a hot sort value (say a third of
all rows with frequency 0) is still split over many range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def frozen(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the cluster's shared folder (cuts lineage, survives lost executors)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_ntile(df: DataFrame, buckets: int, order: Sequence[Column], out_col: str) -> DataFrame:
    """Add ``out_col`` = NTILE(buckets) over the whole frame in the given total order.

    Bucket sizes differ by at most one and larger buckets come first, as in SQL.
    ``order`` must be a total order (end it with a unique key) for a deterministic result.
    """
    positioned = frozen(df.orderBy(*order).withColumn("_ntile_mid", F.monotonically_increasing_id()))
    pid = F.shiftright(F.col("_ntile_mid"), 33)
    counts = positioned.groupBy(pid.alias("_ntile_pid")).agg(F.count(F.lit(1)).alias("_ntile_cnt"))
    # One row per partition: an unpartitioned window over it is tiny by construction.
    w = Window.orderBy("_ntile_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_ntile_pid",
        F.coalesce(F.sum("_ntile_cnt").over(w), F.lit(0)).alias("_ntile_off"),
        F.sum("_ntile_cnt").over(Window.partitionBy()).alias("_ntile_n"),
    )
    pos = positioned.join(F.broadcast(offsets), pid == F.col("_ntile_pid"))
    rank0 = F.col("_ntile_off") + F.col("_ntile_mid").bitwiseAND(F.lit(_LOW_BITS))
    bucket = _bucket(rank0, F.col("_ntile_n"), buckets)
    return pos.withColumn(out_col, bucket).drop("_ntile_mid", "_ntile_pid", "_ntile_off", "_ntile_n")


def _bucket(rank0: Column, n: Column, buckets: int) -> Column:
    """SQL's NTILE of the row at place ``rank0`` (from 0) among ``n``."""
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    return F.when(rank0 < big, F.floor(rank0 / (q + 1)) + 1).otherwise(r + F.floor((rank0 - big) / q) + 1).cast("int")


def _placed(df: DataFrame, groups: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add ``_gn_rank`` (from 0) and ``_gn_n``, a row's place in its group and the group's size, by one sort of all rows.

    Rows are sorted by group first, so a group spans neighbouring partitions; its rows in
    earlier partitions and its first place in this one give a row's place in the group.
    """
    placed = frozen(df.orderBy(*groups, *order).withColumn("_gn_mid", F.monotonically_increasing_id()))
    placed = placed.withColumn("_gn_pid", F.shiftright("_gn_mid", 33))
    # One row for each partition and each group that begins in it.
    runs = placed.groupBy(*groups, "_gn_pid").agg(F.count("*").alias("_gn_cnt"), F.min("_gn_mid").alias("_gn_first"))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_gn_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*groups, "_gn_pid", "_gn_first", F.coalesce(F.sum("_gn_cnt").over(before), F.lit(0)).alias("_gn_off"), F.sum("_gn_cnt").over(whole).alias("_gn_n"))
    rank0 = F.col("_gn_off") + F.col("_gn_mid") - F.col("_gn_first")
    return placed.join(runs, [*groups, "_gn_pid"]).select(*df.columns, rank0.alias("_gn_rank"), "_gn_n")


def grouped_ntile(df: DataFrame, groups: Sequence[str], order: Sequence[Column], buckets: int, out_col: str) -> DataFrame:
    """Add ``out_col`` = NTILE(buckets) within each group, for groups of any size."""
    placed = _placed(df, groups, order)
    return placed.select(*df.columns, _bucket(F.col("_gn_rank"), F.col("_gn_n"), buckets).alias(out_col))


def grouped_median(df: DataFrame, groups: Sequence[str], value: str, out_col: str) -> DataFrame:
    """(groups, out_col) = exact median of ``value`` in each group as double, for groups of any size.

    The mean of the middle two where a group has an even number of rows. Neither groups nor
    values may be null.
    """
    placed = _placed(df.select(*groups, value), groups, [F.col(value)])
    middle = placed.where("_gn_rank in ((_gn_n - 1) div 2, _gn_n div 2)")
    return middle.groupBy(*groups).agg((F.sum(value).cast("double") / F.count("*")).alias(out_col))


def global_sum_before(df: DataFrame, order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """Add ``<v>_before`` = sum of ``v`` over all rows earlier in a total order.

    Same technique as ``global_ntile``: a range sort across tasks, per-partition totals
    (one row per partition) turned into offsets, and a running sum inside each partition.
    """
    positioned = frozen(df.orderBy(*order).withColumn("_cs_mid", F.monotonically_increasing_id()))
    pid = F.shiftright(F.col("_cs_mid"), 33)
    positioned = positioned.withColumn("_cs_pid", pid)
    totals = positioned.groupBy("_cs_pid").agg(*[F.sum(v).alias("_cs_t_" + v) for v in values])
    w = Window.orderBy("_cs_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_cs_pid", *[F.coalesce(F.sum("_cs_t_" + v).over(w), F.lit(0)).alias("_cs_o_" + v) for v in values]
    )
    inside = Window.partitionBy("_cs_pid").orderBy("_cs_mid").rowsBetween(Window.unboundedPreceding, -1)
    running = positioned.select(
        "*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias("_cs_r_" + v) for v in values]
    )
    out = running.join(F.broadcast(offsets), "_cs_pid")
    return out.select(
        *df.columns, *[(F.col("_cs_o_" + v) + F.col("_cs_r_" + v)).alias(v + "_before") for v in values]
    )
