"""Set-based checkout and return settlement.

The shop settles carts and returns one at a time inside a database transaction. Here a
whole batch is settled as joins and aggregates, and all resulting tables (orders, lines,
payments, events, status changes, stock) are published together through the commit log
(``shoplens.sources.commit``), so a reader sees the complete settlement or none of it.

Runs that name the same ledger folder build on each other: each works on the shop tables as
the earlier ones left them (``settled_tables``), so nothing is settled twice and no id is
reused. Only committed runs count. One run at a time may write to a ledger.

New ids continue after the largest existing id of their table, numbered in key order
with the distributed running count (``global_sum_before``), so numbering never funnels
the batch through one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import as_datetime, ts_lit
from shoplens.operators.ntile import global_sum_before
from shoplens.session import run_dir
from shoplens.sources.commit import committed_runs, publish, read_all_committed, read_committed
from shoplens.sources.tables import SCHEMAS, ShopTables, shop_tables

CHECKOUT_LINE_COLUMNS = ("cart_item_id", "cart_id", "product_id", "quantity", "unit_price", "subtotal")
RETURN_COLUMNS = ("return_id", "order_id", "product_id", "customer_id", "refund_amount", "event_session_id")
PAYMENT_SCHEMA = (
    "payment_id long, order_id long, payment_method string, payment_status string, amount decimal(12,2), "
    "payment_date timestamp_ntz"
)


def _numbered(df: DataFrame, key: str, **in_use: DataFrame) -> DataFrame:
    """Add id columns that continue, in ``key`` order, after the largest id of the table given for each."""
    out = global_sum_before(df.withColumn("_one", F.lit(1)), [F.col(key).asc()], ["_one"])
    for name, table in in_use.items():
        last = table.agg(F.coalesce(F.max(name), F.lit(0)).alias("_last"))
        out = out.crossJoin(last).withColumn(name, (F.col("_last") + 1 + F.col("_one_before")).cast("long")).drop("_last")
    return out.drop("_one", "_one_before")


def _payments(t: ShopTables) -> DataFrame:
    """Payments of earlier settlements (the shop's tables hold none)."""
    return t.overrides["payments"] if "payments" in t.overrides else t.spark.createDataFrame([], PAYMENT_SCHEMA)


def settled_tables(t: ShopTables, ledger: str) -> ShopTables:
    """The shop tables as the settlements committed in a ledger left them.

    New orders, lines and events are added, settled carts are 'converted', returned orders
    'returned' and settled return requests 'completed'; stock moves by the sum of all
    changes, so the order of the runs does not matter.
    """
    if committed_runs(t.spark, ledger) is None:
        return t

    def rows(name: str, schema) -> DataFrame:
        return read_all_committed(t.spark, ledger, name, schema)

    def with_status(table: DataFrame, key: str, column: str, changed: DataFrame, status: str) -> DataFrame:
        marked = table.join(changed.select(key).distinct().withColumn("_changed", F.lit(True)), key, "left")
        new = F.when(F.col("_changed"), F.lit(status)).otherwise(F.col(column))
        return marked.withColumn(column, new).select(*table.columns)

    orders = t.shop_orders.unionByName(rows("orders", SCHEMAS["shop_orders"]))
    moved = rows("stock", "product_id long, stock_before int, stock_quantity int").groupBy("product_id").agg(
        F.sum(F.col("stock_quantity") - F.col("stock_before")).alias("_moved")
    )
    stock = (F.col("stock_quantity") + F.coalesce("_moved", F.lit(0))).cast("int")
    return t.replace(
        shop_orders=with_status(orders, "order_id", "order_status", rows("order_status", "order_id long"), "returned"),
        order_lines=t.order_lines.unionByName(rows("order_lines", SCHEMAS["order_lines"])),
        clickstream=t.clickstream.unionByName(rows("events", SCHEMAS["clickstream"])),
        carts=with_status(t.carts, "cart_id", "cart_status", rows("cart_status", "cart_id long"), "converted"),
        return_requests=with_status(
            t.return_requests, "return_id", "return_status", rows("returns", "return_id long"), "completed"
        ),
        products=t.products.join(moved, "product_id", "left").withColumn("stock_quantity", stock).select(*t.products.columns),
        payments=rows("payments", PAYMENT_SCHEMA),
    )


def checkout_tables(
    t: ShopTables, carts: DataFrame | None = None, settled_at: datetime | None = None, payment_method: str = "UPI"
) -> dict[str, DataFrame]:
    """Every table change of settling the given carts (default: carts exactly 'active')."""
    at = ts_lit(as_datetime(settled_at))
    chosen = carts.select("cart_id") if carts is not None else t.carts.where(F.col("cart_status") == "active").select(
        "cart_id"
    )
    lines = (
        t.cart_lines.where(F.col("removed_at").isNull())
        .join(chosen.distinct(), "cart_id", "left_semi")
        .select(
            *CHECKOUT_LINE_COLUMNS[:5],
            (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)").alias("subtotal"),
        )
    )
    per_cart = lines.groupBy("cart_id").agg(F.sum("subtotal").cast("decimal(12,2)").alias("total_amount")).join(
        t.carts.select("cart_id", "customer_id", "session_id"), "cart_id"
    )
    orders = _numbered(per_cart, "cart_id", order_id=t.shop_orders, payment_id=_payments(t))
    order_rows = orders.select(
        "order_id", "customer_id", "cart_id", at.alias("order_date"), F.lit("confirmed").alias("order_status"),
        "total_amount", F.lit(0).cast("decimal(10,2)").alias("discount_amount"),
        F.lit(payment_method).alias("payment_method"),
    )
    numbered_lines = _numbered(lines, "cart_item_id", order_item_id=t.order_lines, event_id=t.clickstream)
    with_order = numbered_lines.join(orders.select("cart_id", "order_id", "customer_id", "session_id"), "cart_id")
    order_lines = with_order.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "subtotal")
    payments = orders.select(
        "payment_id", "order_id", F.lit(payment_method).alias("payment_method"),
        F.lit("completed").alias("payment_status"), F.col("total_amount").alias("amount"), at.alias("payment_date"),
    )
    events = with_order.select(
        "event_id", "session_id", "customer_id", "product_id", F.lit("purchase").alias("event_type"),
        at.alias("event_timestamp"), F.lit(None).cast("string").alias("event_data"), F.lit("/checkout").alias("page_url"),
        at.alias("ingested_at"),
    )
    cart_status = orders.select("cart_id", F.lit("converted").alias("cart_status"), at.alias("updated_at"))
    need = lines.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("settled_quantity"))
    stock = need.join(t.products.select("product_id", F.col("stock_quantity").alias("stock_before")), "product_id").select(
        "product_id", "stock_before", "settled_quantity",
        F.when(F.col("stock_before") >= F.col("settled_quantity"), F.col("stock_before") - F.col("settled_quantity"))
        .otherwise(F.col("stock_before")).cast("int").alias("stock_quantity"),
    )
    return {
        "checkout_lines": lines,
        "orders": order_rows,
        "order_lines": order_lines,
        "payments": payments,
        "events": events,
        "cart_status": cart_status,
        "stock": stock,
    }


def settle_checkout(
    spark: SparkSession,
    source: str | ShopTables,
    carts: DataFrame | None = None,
    settled_at=None,
    ledger: str | None = None,
) -> DataFrame:
    """Settle carts into orders; publishes every change together and returns the settled lines.

    ``ledger`` names the folder that keeps the settlements of all runs; carts settled there
    before are left out. Without it the run stands alone in a folder of its own.
    """
    root = ledger or run_dir(spark, "settlement")
    if carts is not None:
        carts = carts.join(read_all_committed(spark, root, "cart_status", "cart_id long"), "cart_id", "left_anti")
    run = publish(spark, root, checkout_tables(settled_tables(shop_tables(spark, source), root), carts, settled_at))
    return read_committed(spark, root, "checkout_lines", run).select(*CHECKOUT_LINE_COLUMNS)


def return_tables(t: ShopTables, settled_at: datetime | None = None) -> dict[str, DataFrame]:
    """Every table change of settling the approved return requests."""
    at = ts_lit(as_datetime(settled_at))
    approved = (
        t.return_requests.where(F.col("return_status") == "approved")
        .dropDuplicates(["return_id"])
        .select("return_id", "order_id", "product_id", "customer_id", "refund_amount")
    )
    last_visit = t.visits.groupBy("customer_id").agg(F.max("session_id").alias("event_session_id"))
    returns = approved.join(last_visit, "customer_id", "left").select(*RETURN_COLUMNS)
    order_status = returns.select("order_id").distinct().select(
        "order_id", F.lit("returned").alias("order_status"), at.alias("updated_at")
    )
    restock = returns.groupBy("product_id").agg(F.count(F.lit(1)).cast("long").alias("returned_quantity")).join(
        t.products.select("product_id", F.col("stock_quantity").alias("stock_before")), "product_id"
    ).select("product_id", "stock_before", "returned_quantity",
             (F.col("stock_before") + F.col("returned_quantity")).cast("int").alias("stock_quantity"))
    numbered = _numbered(returns, "return_id", payment_id=_payments(t), event_id=t.clickstream)
    refunds = numbered.join(t.shop_orders.select("order_id", "payment_method"), "order_id", "left").select(
        "payment_id", "order_id", "payment_method", F.lit("refunded").alias("payment_status"),
        F.col("refund_amount").cast("decimal(12,2)").alias("amount"), at.alias("payment_date"),
    )
    events = numbered.select(
        "event_id", F.col("event_session_id").alias("session_id"), "customer_id", "product_id",
        F.lit("return_request").alias("event_type"), at.alias("event_timestamp"),
        F.lit(None).cast("string").alias("event_data"), F.lit("/returns").alias("page_url"), at.alias("ingested_at"),
    )
    return {"returns": returns, "order_status": order_status, "stock": restock, "payments": refunds, "events": events}


def settle_returns(spark: SparkSession, source: str | ShopTables, settled_at=None, ledger: str | None = None) -> DataFrame:
    """Settle approved returns; publishes every change together and returns the settled returns.

    ``ledger`` is the same folder as for ``settle_checkout``: returns settled there before are left out.
    """
    root = ledger or run_dir(spark, "settlement")
    run = publish(spark, root, return_tables(settled_tables(shop_tables(spark, source), root), settled_at))
    return read_committed(spark, root, "returns", run).select(*RETURN_COLUMNS)


SETTLE_CHECKOUT_SQL = """
SELECT l.cart_item_id, l.cart_id, l.product_id, l.quantity, l.unit_price,
  (l.quantity * l.unit_price)::DECIMAL(12,2) AS subtotal
FROM cart_lines l JOIN carts c ON c.cart_id = l.cart_id
WHERE c.cart_status = 'active' AND l.removed_at IS NULL
"""

SETTLE_RETURNS_SQL = """
SELECT r.return_id, r.order_id, r.product_id, r.customer_id, r.refund_amount,
  (SELECT max(session_id) FROM visits v WHERE v.customer_id = r.customer_id) AS event_session_id
FROM (SELECT DISTINCT * FROM return_requests WHERE return_status = 'approved') r
"""
