"""Shop tables that change in place: a commit rewrites only the parts it touches, in all tables at once.

A part of a table holds the rows of a range of ids (the first column of every table). The
store starts with nothing and reads the shop's own tables; a commit writes new versions of
the parts it changes into a folder of its own and then appends them to the log, in one file.
That append decides: before it readers see no change, after it they see the change in every
table. Nothing is overwritten or deleted, so readers of the older version go on. One job at a
time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import SCHEMAS, ShopTables, shop_tables

PART_BITS = 20
PART = "_part"
LOG_SCHEMA = "version long, table_name string, part long, folder string, row_count long"


def key_of(name: str) -> str:
    """The id column of a shop table."""
    return SCHEMAS[name].fieldNames()[0]


def part_of(name: str) -> Column:
    """The part that a row of a table belongs to; rows without an id share part 0."""
    return F.coalesce(F.shiftright(F.col(key_of(name)), PART_BITS), F.lit(0)).cast("long")


class TableStore:
    """The tables of one store folder on top of a source of shop tables."""

    def __init__(self, spark: SparkSession, root: str, source: str | ShopTables):
        self.spark, self.root, self.source = spark, root, shop_tables(spark, source)

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def version(self) -> int:
        """Number of commits so far."""
        log = self._log()
        return 0 if log is None else log.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def tables(self) -> ShopTables:
        """The shop tables as the last commit left them."""
        log = self._log()
        if log is None:
            return self.source
        # One row for each part that was ever rewritten: the driver only learns which folders to read.
        newest = log.groupBy("table_name", "part").agg(F.max_by(F.struct("folder", "row_count"), "version").alias("at")).select("table_name", "part", "at.*")
        rewritten: dict[str, dict[int, tuple[str, int]]] = {}
        for name, part, folder, rows in newest.collect():
            rewritten.setdefault(name, {})[part] = folder, rows
        return self.source.replace(**{name: self._current(name, parts) for name, parts in rewritten.items()})

    def _current(self, name: str, parts: dict[int, tuple[str, int]]) -> DataFrame:
        kept = self.source[name].where(~part_of(name).isin(list(parts)))
        folders = [f"{folder}/{PART}={part}" for part, (folder, rows) in parts.items() if rows]
        return kept.unionByName(self.spark.read.schema(SCHEMAS[name]).parquet(*folders)) if folders else kept

    def commit(self, rows: dict[str, tuple[DataFrame, list[int]]]) -> None:
        """Replace parts of several tables at once: for each table, a frame with all rows of these parts from now on, and the parts."""
        version, log = self.version() + 1, []
        folder = f"{self.root}/version={version}-{uuid.uuid4().hex[:8]}"
        for name, (table, parts) in rows.items():
            if not parts:
                continue
            inside = table.where(part_of(name).isin(parts)).withColumn(PART, part_of(name))
            inside.repartition(PART).write.partitionBy(PART).parquet(f"{folder}/{name}")
            counts = dict(self._counts(f"{folder}/{name}"))
            log += [(version, name, part, f"{folder}/{name}", counts.get(part, 0)) for part in parts]
        if log:
            self.spark.createDataFrame(log, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def _counts(self, folder: str) -> list[tuple[int, int]]:
        try:
            written = self.spark.read.parquet(folder)
        except AnalysisException as error:
            # All rows of the touched parts are gone.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return []
        return [tuple(row) for row in written.groupBy(F.col(PART).cast("long")).count().collect()]

    def update(self, changes: dict[str, DataFrame]) -> None:
        """Give rows new values in several tables at once.

        Each frame has a table's key, once per row to change, and the columns to set; rows of
        other keys stay as they are, and keys that the table lacks change nothing.
        """
        tables = self.tables()
        parts = {name: [row[0] for row in new.select(part_of(name)).distinct().collect()] for name, new in changes.items()}
        self.commit({name: (_updated(tables[name], key_of(name), new), parts[name]) for name, new in changes.items()})


def _updated(table: DataFrame, key: str, new: DataFrame) -> DataFrame:
    columns = [c for c in new.columns if c != key]
    marked = new.select(key, F.struct(*columns).alias("_new"))
    value = lambda c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
    return table.join(marked, key, "left").select(*[value(c) if c in columns else F.col(c) for c in table.columns])
