"""Upkeep of the stored shop tables: repair of derived totals and erasure of shoppers.

Both jobs change several tables in one commit of a table store (``shoplens.sources.store``),
so a run that is interrupted changes nothing, and a second run on the same store finds
nothing left to do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import kept_for_sales
from shoplens.operators.ntile import frozen
from shoplens.session import run_dir
from shoplens.sources.store import TableStore, key_of, part_of
from shoplens.sources.tables import ShopTables

# ---------------------------------------------------------------- stored totals


def true_totals(t: ShopTables) -> dict[str, DataFrame]:
    """What the stored totals of each table should be, by its key; keys where nothing counts are absent."""
    events = t.clickstream.where("session_id is not null and event_id is not null").select("session_id", "event_id").distinct()
    lines = t.cart_lines.where("removed_at is null")
    rated = t.reviews.where(F.col("rating").between(1, 5)).groupBy("product_id").agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    orders = t.shop_orders.where(kept_for_sales(F.col("order_status")))
    return {
        "visits": events.groupBy("session_id").agg(F.count("*").alias("total_events")),
        "carts": lines.groupBy("cart_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("total_value")),
        "products": rated.select("product_id", F.round(F.col("stars").cast("decimal(20,0)") / F.col("n"), 2).alias("avg_rating"), F.col("n").alias("total_reviews")),
        "shoppers": orders.groupBy("customer_id").agg(F.sum("total_amount").alias("lifetime_value")),
    }


def repair_stored_totals(spark: SparkSession, source: str | ShopTables, store: str | None = None) -> DataFrame:
    """Correct the stored totals of visits, carts, products and shoppers; one row for each corrected value.

    ``store`` names the folder that keeps the corrected tables, for later runs and readers
    (``TableStore(...).tables()``); without it the run keeps them in a folder of its own.
    """
    kept = TableStore(spark, store or run_dir(spark, "stored-totals"), source)
    tables = kept.tables()
    money = "decimal(18,2)"
    found, changes = [], {}
    for name, totals in true_totals(tables).items():
        key = key_of(name)
        columns = [c for c in totals.columns if c != key]
        new = totals.select(key, *[F.col(c).cast(money).alias(f"new_{c}") for c in columns])
        both = tables[name].select(key, *[F.col(c).cast(money) for c in columns]).join(new, key, "left")
        values = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), F.coalesce(F.col(f"new_{c}"), F.lit(0)).cast(money).alias("new_value")) for c in columns]
        wrong = F.filter(F.array(*values), lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
        found.append(both.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), F.inline(wrong)))
    corrections = frozen(reduce(DataFrame.unionByName, found))
    for name in true_totals(tables):
        own = corrections.where(F.col("table_name") == name)
        columns = [c for c in ("total_events", "total_value", "avg_rating", "total_reviews", "lifetime_value") if c in tables[name].columns]
        # A value that was right keeps what the table holds.
        new = own.groupBy("row_id").agg(*[F.max(F.when(F.col("column_name") == c, F.col("new_value"))).alias(f"new_{c}") for c in columns])
        held = tables[name].select(key_of(name), *columns).join(new, F.col("row_id") == F.col(key_of(name)))
        changes[name] = held.select(key_of(name), *[F.coalesce(f"new_{c}", c).alias(c) for c in columns]).dropDuplicates([key_of(name)])
    kept.update(changes)
    return corrections


# ---------------------------------------------------------------- erasure

ERASED_TABLES = (
    "shoppers", "visits", "clickstream", "carts", "cart_lines", "shop_orders", "order_lines", "return_requests", "reviews",
    "campaign_touches",
)


def busiest_shopper(t: ShopTables) -> int | None:
    """The shopper with the most visits (ties: the smallest id)."""
    row = t.visits.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").first()
    return row["customer_id"] if row else None


def erase_shoppers(spark: SparkSession, source: str | ShopTables, customer_ids: list[int] | None = None, store: str | None = None) -> DataFrame:
    """Erase shoppers and all that is recorded about them; removed and kept rows of each table.

    Rows go by their shopper, and by the visit, cart or order of an erased shopper. ``store`` is
    the folder that keeps the tables, as in ``repair_stored_totals``. The default is the shopper
    with the most visits.
    """
    kept = TableStore(spark, store or run_dir(spark, "erasure"), source)
    t = kept.tables()
    ids = customer_ids if customer_ids is not None else [busiest_shopper(t)]
    shoppers = spark.createDataFrame([(k,) for k in set(ids) if k is not None], "customer_id long")
    # An erasure request names few shoppers, but what they left may be large: only keys travel.
    of = {name: t[name].join(F.broadcast(shoppers), "customer_id", "left_semi") for name in ("visits", "carts", "shop_orders")}
    linked = {"clickstream": ("session_id", of["visits"]), "cart_lines": ("cart_id", of["carts"]), "order_lines": ("order_id", of["shop_orders"]), "return_requests": ("order_id", of["shop_orders"])}
    rewritten, report = {}, []
    for name in ERASED_TABLES:
        marked, gone = t[name], F.lit(False)
        owned = [("customer_id", F.broadcast(shoppers))] if "customer_id" in t[name].columns else []
        for column, owners in owned + ([linked[name]] if name in linked else []):
            marked = marked.join(owners.select(column).distinct().withColumn(f"_by_{column}", F.lit(True)), column, "left")
            gone = gone | F.coalesce(f"_by_{column}", F.lit(False))
        # One row for each part of the table.
        parts = marked.groupBy(part_of(name).alias("part")).agg(F.count("*").alias("rows"), F.count_if(gone).alias("removed")).collect()
        removed = sum(row["removed"] for row in parts)
        report.append((name, removed, sum(row["rows"] for row in parts) - removed))
        rewritten[name] = marked.where(~gone).select(*t[name].columns), [row["part"] for row in parts if row["removed"]]
    kept.commit(rewritten)
    return spark.createDataFrame(report, "table_name string, removed_rows long, kept_rows long")


# ---------------------------------------------------------------- reference SQL

REPAIR_STORED_TOTALS_SQL = """
WITH pairs AS (
  SELECT 'visits' AS table_name, session_id AS row_id, 'total_events' AS column_name, total_events::DECIMAL(18,2) AS old_value,
    (SELECT count(DISTINCT event_id) FROM clickstream c WHERE c.session_id = v.session_id)::DECIMAL(18,2) AS new_value
  FROM visits v
  UNION ALL
  SELECT 'carts', cart_id, 'total_value', total_value,
    coalesce((SELECT sum(quantity * unit_price) FROM cart_lines l WHERE l.cart_id = k.cart_id AND removed_at IS NULL), 0) FROM carts k
  UNION ALL
  SELECT 'products', product_id, 'total_reviews', total_reviews,
    (SELECT count(*) FROM reviews r WHERE r.product_id = p.product_id AND rating BETWEEN 1 AND 5) FROM products p
  UNION ALL
  SELECT 'products', product_id, 'avg_rating', avg_rating,
    coalesce((SELECT round(avg(rating), 2) FROM reviews r WHERE r.product_id = p.product_id AND rating BETWEEN 1 AND 5), 0) FROM products p
  UNION ALL
  SELECT 'shoppers', customer_id, 'lifetime_value', lifetime_value,
    coalesce((SELECT sum(total_amount) FROM shop_orders o WHERE o.customer_id = s.customer_id AND order_status NOT IN ('cancelled', 'returned')), 0)
  FROM shoppers s
)
SELECT table_name, row_id, column_name, old_value, new_value FROM pairs WHERE old_value IS DISTINCT FROM new_value
"""


def _erased_sql(name: str, gone: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE {gone}) AS removed_rows, count(*) FILTER (WHERE NOT {gone}) AS kept_rows FROM {name}"


_THEIRS = "coalesce(customer_id = (SELECT customer_id FROM visits GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1), false)"
_BY = {
    "clickstream": ("session_id", "visits"), "cart_lines": ("cart_id", "carts"), "order_lines": ("order_id", "shop_orders"),
    "return_requests": ("order_id", "shop_orders"),
}
ERASE_SHOPPERS_SQL = " UNION ALL ".join(
    _erased_sql(name, "(" + " OR ".join(
        ([] if name in ("cart_lines", "order_lines") else [_THEIRS])
        + ([f"coalesce({_BY[name][0]} IN (SELECT {_BY[name][0]} FROM {_BY[name][1]} WHERE {_THEIRS}), false)"] if name in _BY else [])
    ) + ")")
    for name in ERASED_TABLES
)
