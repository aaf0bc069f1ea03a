"""All-or-nothing publication of several tables written by one job run.

Parquet folders have no multi-table transactions, so a run writes each of its tables
into its own run folder first and then appends one row per table to a commit log
(``<root>/_commits``). The append is the commit point: readers only read runs listed in
the log, so they see every table of a run or none of them, and a run that failed half
way leaves only an unlisted folder behind. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_LOG = "_commits"
LOG_SCHEMA = "run_id string, table_name string, row_count long, committed_at timestamp_ntz"


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]],
    run_id: str | None = None,
) -> str:
    """Write ``tables`` in order as one run under ``root`` and commit them together.

    A table may be given as a function of the tables written before it (read back from
    the run folder), so later tables build on materialised earlier ones. Returns the run id.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    base = f"{root}/run={run_id}"
    counts = []
    written: dict[str, DataFrame] = {}
    for name, table in tables.items():
        df = table(written) if callable(table) else table
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
        written[name] = spark.read.parquet(f"{base}/{name}")
        counts.append((run_id, name, written[name].count()))
    stamp = datetime.now(timezone.utc).replace(tzinfo=None)
    log = spark.createDataFrame([(r, n, c, stamp) for r, n, c in counts], LOG_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(f"{root}/{COMMIT_LOG}")
    return run_id


def read_committed(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """Rows of table ``name`` from a committed run (the latest one when ``run_id`` is None)."""
    log = spark.read.parquet(f"{root}/{COMMIT_LOG}").where(F.col("table_name") == name)
    if run_id is None:
        # The log holds one row per run and table: a handful of rows, read on the driver.
        latest = log.orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).first()
        if latest is None:
            raise FileNotFoundError(f"no committed run of {name!r} under {root}")
        run_id = latest["run_id"]
    elif log.where(F.col("run_id") == run_id).first() is None:
        raise FileNotFoundError(f"run {run_id!r} of {name!r} is not committed under {root}")
    return spark.read.parquet(f"{root}/run={run_id}/{name}")


def committed_runs(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log of ``root``, or None before the first commit."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/{COMMIT_LOG}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_all_committed(spark: SparkSession, root: str, name: str, schema: StructType | str) -> DataFrame:
    """Rows of table ``name`` from every committed run; columns a run did not write are null."""
    log = committed_runs(spark, root)
    # One row per run: the driver only learns which folders to read.
    runs = log.where(F.col("table_name") == name).select("run_id").collect() if log is not None else []
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/run={r.run_id}/{name}" for r in runs])
