"""Load the shop's tables into a store that keeps the shop's schema.

Tables are judged in the order of their references, each against the rows that were loaded
of the tables it refers to. Loaded and rejected rows of all tables become visible together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ntile import frozen
from shoplens.plans.quality import FOREIGN_KEYS, UNIQUE_KEYS, row_rules
from shoplens.session import shared_dir
from shoplens.sources.commit import publish, read_committed
from shoplens.sources.tables import ShopTables, shop_tables

# Every table after those that it refers to.
LOADED_TABLES = (
    "products", "shoppers", "visits", "clickstream", "carts", "cart_lines", "shop_orders", "order_lines", "return_requests", "reviews", "campaign_touches",
)
# References that a row can do without: they become null when they lead nowhere.
OPTIONAL_REFERENCES = {("clickstream", "product_id"), ("carts", "session_id"), ("shop_orders", "cart_id"), ("reviews", "order_id")}
BROADCAST_ROWS = 1_000_000


def _if_small(rows: DataFrame) -> DataFrame:
    """A few columns of rows that are rare in clean data, broadcast only if they are in fact few."""
    rows = frozen(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _repeated(rows: DataFrame, keys: list[str], first: Column) -> DataFrame:
    """(_row) of the rows to leave out so that no value of a key column stays twice.

    The row that comes first under all its keys stays and the rows that share a value with
    it go, until no value is shared; so a row only goes for the sake of one that stays.
    """
    def shared(some: DataFrame, key: str) -> DataFrame:
        return some.groupBy(key).agg(F.count("*").alias("_n"), F.min("_order").alias("_first")).where("_n > 1")

    rows = rows.select("_row", *keys, F.struct(first.alias("at"), F.col("_row").alias("row")).alias("_order"))
    out = None
    in_doubt = None
    for key in keys:
        found = rows.join(_if_small(shared(rows, key).select(key)), key, "left_semi")
        in_doubt = found if in_doubt is None else in_doubt.unionByName(found)
    # A row in doubt under one key can stand against any row with the same other key, which is in doubt too.
    in_doubt = frozen(in_doubt.dropDuplicates(["_row"]))
    while not in_doubt.isEmpty():
        stays = in_doubt
        for key in keys:
            stays = stays.join(in_doubt.groupBy(key).agg(F.min("_order").alias("_first")), key).where("_order = _first").drop("_first")
        stays = frozen(stays)
        open_rows = in_doubt.join(stays.select("_row"), "_row", "left_anti")
        goes = None
        for key in keys:
            beaten = open_rows.join(stays.select(key), key, "left_semi").select("_row")
            goes = beaten if goes is None else goes.unionByName(beaten)
        goes = frozen(goes.distinct())
        out = goes if out is None else out.unionByName(goes)
        in_doubt = frozen(open_rows.join(goes, "_row", "left_anti"))
    return rows.select("_row").where("false") if out is None else out


def judged_rows(table: DataFrame, name: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """A table's rows with `_reason` (null: to be loaded) and `_cleared` (a reference was made null).

    Rejected rows keep all their values. `loaded` holds the rows loaded of the tables referred to.
    """
    columns = table.columns
    broken = [F.when(rule, F.lit(f"{column} {text}")) for _, column, text, rule in row_rules({"domain", "range", "key", "length"}).get(name, [])]
    rows = frozen(table.withColumns({"_row": F.monotonically_increasing_id(), "_reasons": F.array_compact(F.array(*broken)), "_lost": F.array().cast("array<string>")}))
    for _, column, target, key in [reference for reference in FOREIGN_KEYS if reference[0] == name]:
        astray = rows.select(column).where(F.col(column).isNotNull()).distinct().join(loaded[target].select(F.col(key).alias(column)), column, "left_anti")
        rows = rows.join(_if_small(astray).withColumn("_astray", F.lit(True)), column, "left")
        to, text = ("_lost", column) if (name, column) in OPTIONAL_REFERENCES else ("_reasons", f"{column} references no loaded row of {target}")
        rows = rows.withColumn(to, F.when(F.col("_astray"), F.array_append(to, F.lit(text))).otherwise(F.col(to))).drop("_astray")
    first = F.col("ingested_at" if name == "clickstream" else columns[0])
    repeated = _repeated(rows.where(F.size("_reasons") == 0), [column for table_name, column in UNIQUE_KEYS if table_name == name], first)
    rows = rows.join(_if_small(repeated).withColumn("_repeated", F.lit(True)), "_row", "left")
    reason = F.when(F.col("_repeated"), F.lit("repeated key")).when(F.size("_reasons") > 0, F.array_join("_reasons", "; "))
    rows = rows.withColumn("_reason", reason).withColumn("_cleared", F.col("_reason").isNull() & (F.size("_lost") > 0))
    value = lambda c: F.when(~(F.col("_cleared") & F.array_contains("_lost", c)), F.col(c)).alias(c) if (name, c) in OPTIONAL_REFERENCES else F.col(c)
    return rows.select(*[value(c) for c in columns], "_reason", "_cleared")


def load_shop_tables(spark: SparkSession, source: str | ShopTables, output_dir: str | None = None) -> DataFrame:
    """Load all tables at once, with bad rows set aside under `<table>_rejected`; one row of counts per table.

    A row is loaded if it keeps the shop's rules and refers to loaded rows only. Of rows with
    the same key one is loaded. `loaded_tables` reads the result.
    """
    t = shop_tables(spark, source)
    judged: dict[str, DataFrame] = {}

    def accepted(name: str):
        def rows(written: dict[str, DataFrame]) -> DataFrame:
            judged[name] = frozen(judged_rows(t[name], name, written))
            return judged[name].where("_reason is null").drop("_reason", "_cleared")

        return rows

    steps = {}
    for name in LOADED_TABLES:
        steps[name] = accepted(name)
        steps[f"{name}_rejected"] = lambda written, name=name: judged[name].where("_reason is not null").drop("_cleared").withColumnRenamed("_reason", "reason")
    publish(spark, output_dir or f"{shared_dir(spark)}/shoplens/shop", steps)
    counts = None
    for name in LOADED_TABLES:
        row = judged[name].agg(
            F.count("*").alias("rows_read"), F.count_if(F.col("_reason").isNull()).alias("rows_loaded"), F.count("_reason").alias("rows_rejected"),
            F.count_if("_cleared").alias("references_cleared"),
        ).select(F.lit(name).alias("table_name"), "*")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def loaded_tables(spark: SparkSession, folder: str) -> ShopTables:
    """The tables of the latest load into a folder."""
    return ShopTables(spark, None, {name: read_committed(spark, folder, name) for name in LOADED_TABLES})
