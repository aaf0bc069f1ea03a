"""As-of history: per probe row, totals of a key's facts strictly before the probe time.

"How many orders did this shopper place before this visit started" is a correlated
subquery (``fact.ts < probe.ts``) that Catalyst would plan as a nested-loop join. Here
probes and facts are merged into one timeline and summed with running windows instead,
and the work is split so that a shopper holding a third of all rows does not become one
task:

* rows are cut into (key, time bucket) slices; a running sum inside each slice gives the
  facts earlier in the same slice (at equal times probes sort before facts, so only
  strictly earlier facts count);
* one total per slice is aggregated, and a running sum over a key's slice totals (one
  row per active bucket, bounded by the time span, not by the row count) gives the
  carry from all earlier slices;
* probe result = carry + in-slice sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PROBE, _FACT = 0, 1


def asof_totals(
    probes: DataFrame,
    probe_id: str,
    facts: DataFrame,
    key: str,
    time_col: str,
    measures: Sequence[str],
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Add to each probe the sums of ``measures`` over facts with the same key and an
    earlier ``time_col``.

    ``probes`` has (probe_id, key, time_col); ``facts`` has (key, time_col, *measures).
    Probes with a null key or time get 0 for every measure.
    """
    types = {m: facts.schema[m].dataType for m in measures}
    zero = [F.lit(0).cast(types[m]).alias(m) for m in measures]
    p = probes.select(
        F.col(probe_id).alias("_pid"), F.col(key).alias("_k"), F.col(time_col).alias("_t"), F.lit(_PROBE).alias("_kind"),
        *zero,
    )
    f = facts.where(F.col(key).isNotNull() & F.col(time_col).isNotNull()).select(
        F.lit(None).cast(p.schema["_pid"].dataType).alias("_pid"), F.col(key).alias("_k"), F.col(time_col).alias("_t"),
        F.lit(_FACT).alias("_kind"), *[F.col(m) for m in measures],
    )
    micros = F.unix_micros(F.col("_t").cast("timestamp"))
    timeline = p.where(F.col("_k").isNotNull() & F.col("_t").isNotNull()).unionByName(f).withColumn(
        "_b", F.floor(micros / (bucket_seconds * 1_000_000))
    )
    in_slice = Window.partitionBy("_k", "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    whole_slice = Window.partitionBy("_k", "_b")
    running = timeline.select(
        "_pid", "_k", "_b", "_kind",
        *[F.sum(m).over(in_slice).alias(m) for m in measures],
        *[F.sum(m).over(whole_slice).alias("_s_" + m) for m in measures],
    )
    # Slice totals reuse the window stage's partitioning (no second pass over the timeline).
    slice_totals = running.groupBy("_k", "_b").agg(*[F.first("_s_" + m).alias(m) for m in measures])
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = slice_totals.select("_k", "_b", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias("_c_" + m) for m in measures])
    hits = (
        running.where(F.col("_kind") == _PROBE)
        .join(carry, ["_k", "_b"])
        .select("_pid", *[(F.col(m) + F.col("_c_" + m)).alias(m) for m in measures])
    )
    out = probes.join(hits.withColumnRenamed("_pid", probe_id), probe_id, "left")
    return out.select(*probes.columns, *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures])


def asof_latest(
    probes: DataFrame,
    probe_id: str,
    facts: DataFrame,
    key: str,
    time_col: str,
    tie: str,
    columns: Sequence[str],
    bucket_seconds: int = 86400,
) -> DataFrame:
    """(probe_id, latest) for each probe that has a fact of its key at or before its time.

    ``latest`` is a struct of ``time_col``, ``tie`` and ``columns`` of the latest fact; among
    facts of equal time the largest ``tie`` counts. Slices of time keep a very active key from
    becoming one task, as in ``asof_totals``.
    """
    usable = facts.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    f = usable.select(F.col(key).alias("_k"), F.col(time_col).alias("_t"), F.lit(0).alias("_kind"), F.struct(time_col, tie, *columns).alias("_fact"))
    p = probes.where(F.col(key).isNotNull() & F.col(time_col).isNotNull()).select(
        F.col(probe_id).alias("_pid"), F.col(key).alias("_k"), F.col(time_col).alias("_t"), F.lit(1).alias("_kind")
    )
    timeline = p.unionByName(f, allowMissingColumns=True).withColumn(
        "_b", F.floor(F.unix_micros(F.col("_t").cast("timestamp")) / (bucket_seconds * 1_000_000))
    )
    # At equal times facts come first, so that a probe sees them.
    so_far = Window.partitionBy("_k", "_b").orderBy("_t", "_kind", F.col("_fact")[tie]).rowsBetween(Window.unboundedPreceding, 0)
    running = timeline.select("_pid", "_k", "_b", "_kind", F.last("_fact", ignorenulls=True).over(so_far).alias("_own"))
    slices = running.groupBy("_k", "_b").agg(F.max("_own").alias("_last"))
    before = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.select("_k", "_b", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    found = running.where("_kind = 1").join(carry, ["_k", "_b"]).select(F.col("_pid").alias(probe_id), F.coalesce("_own", "_carry").alias("latest"))
    return found.where("latest is not null")
