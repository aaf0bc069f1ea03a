"""Building blocks of the Structured Streaming jobs.

* ``read_stream``: a table's landing location read as a file stream with the table's
  declared schema (never inferred), a bounded number of files per micro-batch.
* ``KeptTotals``: totals per session, cart, product, shopper or window that follow each
  batch, from append-only logs of which a batch reads only the partitions it touches.
* ``run_until_caught_up``: start a query with the ``availableNow`` trigger, wait for it
  and surface its failure; with a fixed checkpoint folder a later call resumes where the
  previous one stopped.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shoplens.operators.ntile import frozen
from shoplens.session import shared_dir
from shoplens.sources.tables import SCHEMAS, table_path

BATCH_COL = "_batch_id"
ARRIVAL_COL = "_arrival"
FILES_PER_BATCH = 1000


def landing_path(source_dir: str, name: str) -> str:
    """Where a table's files land: ``<dir>/<name>/`` if it is a folder, else the file glob."""
    folder = os.path.join(source_dir, name)
    if os.path.isdir(folder):
        return folder
    return table_path(source_dir, name) + "*"


def read_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A table's new files as a stream; ``_arrival`` orders its rows by file time and place in the file."""
    files = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    place = [F.col(f"_metadata.{c}") for c in ("file_modification_time", "file_path", "row_index")]
    return files.parquet(landing_path(source_dir, name)).withColumn(ARRIVAL_COL, F.struct(*place))


class StreamDirs:
    """Checkpoint and output folders of one streaming job.

    Pass a fixed ``base`` to resume a job across restarts; without one a fresh folder
    under the cluster's shared folder is used, so the call processes all input.
    """

    def __init__(self, spark: SparkSession, job: str, base: str | None = None):
        self.base = base or os.path.join(shared_dir(spark), "shoplens", "streams", f"{job}-{uuid.uuid4().hex[:12]}")
        self.checkpoint = os.path.join(self.base, "_checkpoint")

    def table(self, name: str) -> str:
        return os.path.join(self.base, name)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def latest_in_batch(batch: DataFrame, keys: Sequence[str], order: Column | str, earliest: bool = False) -> DataFrame:
    """One row per key of a micro-batch: the one with the largest (or smallest) order."""
    values = [c for c in batch.columns if c not in keys]
    pick = F.min_by if earliest else F.max_by
    return batch.groupBy(*keys).agg(pick(F.struct(*values), order).alias("_v")).select(*keys, "_v.*")


PART_COL, GENERATION_COL = "_part", "_generation"
ID_BITS = 20


def id_part(column: str) -> Column:
    """Log partition of an id. Ids grow with time, so a batch touches the partitions of recent ids and of few others."""
    return F.coalesce(F.shiftright(F.col(column), ID_BITS), F.lit(0)).cast("long")


@dataclass
class KeptTotals:
    """Totals per owner over the newest values of its items, kept current batch by batch.

    Two logs are only ever appended to: items (their newest values, partitioned by ``part``) and
    totals. A batch reads the partitions of its own items, finds by how much their values
    changed, and adds that to the totals of their owners. Rows carry the batch that wrote them; a
    batch that is replayed after a failure ignores what it wrote before, so nothing counts twice.
    With ``rising``, an item's values never fall: the larger of old and new counts.
    """

    spark: SparkSession
    folder: str
    item: tuple[str, ...]
    owner: tuple[str, ...]
    values: tuple[str, ...]
    part: Column
    rising: bool = False

    def _generation(self) -> int:
        log = read_or_none(self.spark, f"{self.folder}/_generations")
        return 0 if log is None else log.agg(F.max("generation")).first()[0]

    def _rows(self, name: str, before: int | None = None) -> DataFrame | None:
        log = read_or_none(self.spark, f"{self.folder}/{name}")
        if log is None:
            return None
        log = log.where(F.col(GENERATION_COL) == self._generation()).drop(GENERATION_COL)
        return log if before is None else log.where(F.col(BATCH_COL) < before)

    def _append(self, rows: DataFrame, name: str, generation: int, *parts: str) -> None:
        rows.withColumn(GENERATION_COL, F.lit(generation)).write.mode("append").partitionBy(GENERATION_COL, *parts).parquet(f"{self.folder}/{name}")

    def held(self, parts: list[int], before: int | None = None) -> DataFrame | None:
        """Items in some partitions of their log, which are all that is read."""
        rows = self._rows("items", before)
        return None if rows is None else rows.where(F.col(PART_COL).isin(parts)).drop(PART_COL)

    def add(self, items: DataFrame, batch_id: int) -> DataFrame | None:
        """Take in a batch (one row per item); returns the new totals of the owners it touches."""
        keys = list(dict.fromkeys(self.item + self.owner))
        new = frozen(items.select(*keys, *self.values, self.part.alias(PART_COL)))
        parts = [row[0] for row in new.select(PART_COL).distinct().collect()]
        if not parts:
            return None
        changes = new.select(*self.owner, *self.values)
        held = self.held(parts, batch_id)
        if held is not None:
            held = frozen(latest_state(held.join(new.select(*self.item), list(self.item), "left_semi"), self.item))
            if self.rising:
                old = held.select(*self.item, *[F.col(v).alias(f"_old_{v}") for v in self.values])
                larger = [F.greatest(v, F.coalesce(f"_old_{v}", v)).alias(v) for v in self.values]
                new = new.join(old, list(self.item), "left").select(*keys, *larger, PART_COL)
                changes = new.select(*self.owner, *self.values)
            changes = changes.unionByName(held.select(*self.owner, *[(-F.col(v)).alias(v) for v in self.values]))
        totals = changes.groupBy(*self.owner).agg(*[F.sum(v).alias(v) for v in self.values])
        known = self._rows("totals", batch_id)
        if known is not None:
            known = latest_state(known, self.owner).select(*self.owner, *[F.col(v).alias(f"_old_{v}") for v in self.values])
            totals = totals.join(known, list(self.owner), "left").select(*self.owner, *[(F.col(v) + F.coalesce(f"_old_{v}", F.lit(0))).alias(v) for v in self.values])
        wide = [F.col(v).cast("decimal(28,2)").alias(v) for v in self.values]
        totals = frozen(totals.select(*self.owner, *wide))
        stamp = F.lit(batch_id).cast("long").alias(BATCH_COL)
        generation = self._generation()
        self._append(new.select(*keys, *wide, PART_COL, stamp), "items", generation, PART_COL)
        self._append(totals.select("*", stamp), "totals", generation)
        return totals

    def totals(self, schema: str) -> DataFrame:
        """Current totals, as ``schema`` (owner and values)."""
        log = self._rows("totals")
        if log is None:
            return self.spark.createDataFrame([], schema)
        return latest_state(log, self.owner).to(StructType.fromDDL(schema))

    def compact(self) -> list[tuple[str, int, int]]:
        """Replace what all batches wrote by one row per item and owner; (log, rows before, rows after).

        The new rows are written beside the old ones and count from the moment that the new
        generation is named; readers of the old one go on, since nothing is deleted. No batch may
        be taken in meanwhile.
        """
        generation, counts = self._generation() + 1, []
        for name, keys, parts in (("items", self.item, [PART_COL]), ("totals", self.owner, [])):
            log = self._rows(name)
            if log is None:
                return []
            values = [c for c in log.columns if c not in keys]
            newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_v")).select(*keys, "_v.*")
            counts.append((name, log.count(), newest.count()))
            self._append(newest.repartition(*parts) if parts else newest, name, generation, *parts)
        self.spark.createDataFrame([(generation,)], "generation int").coalesce(1).write.mode("append").parquet(f"{self.folder}/_generations")
        return counts


def latest_state(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current values per key: the row of the largest batch id (one aggregate by key)."""
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")).select(*keys, "_v.*")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A written table, or None before anything was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
