"""Data-quality checks of the shop tables: domain, range, key, foreign-key and length rules.

The shop's schema constraints become set-based counts. All per-column rules of a table
(allowed values, numeric ranges, text widths, required values) are counted in one
aggregate pass over that table, and the counts are turned into one row per rule; unique
keys are counted per key column from partially aggregated per-value counts.
Foreign keys are checked with one anti join per *target* table: every referencing
column's values are first reduced to (table, column, value, rows) — a hot value becomes
one row per task before any shuffle — and then anti-joined with the target's keys.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import EVENT_TYPES
from shoplens.session import shared_dir
from shoplens.sources.tables import ShopTables, shop_tables

# Allowed values per (table, column), compared exactly; null passes.
DOMAIN_RULES: list[tuple[str, str, tuple[str, ...]]] = [
    ("shoppers", "age_group", ("18-24", "25-34", "35-44", "45-54", "55+")),
    ("shoppers", "gender", ("M", "F", "Other", "Unknown")),
    ("shoppers", "preferred_channel", ("web", "mobile_app", "mobile_web")),
    ("visits", "device", ("desktop", "mobile", "tablet")),
    ("visits", "channel", ("web", "mobile_app", "mobile_web")),
    ("clickstream", "event_type", EVENT_TYPES),
    ("carts", "cart_status", ("active", "abandoned", "converted")),
    ("shop_orders", "order_status", ("pending", "confirmed", "shipped", "delivered", "cancelled", "returned")),
    ("return_requests", "return_status", ("requested", "approved", "completed", "rejected")),
    ("campaign_touches", "campaign_type", ("email", "sms", "push", "social", "display")),
    ("campaign_touches", "campaign_status", ("draft", "active", "completed", "paused")),
    ("campaign_touches", "interaction_type", ("sent", "opened", "clicked", "converted", "unsubscribed")),
]

# Numeric ranges: (table, column, rule name, low, low inclusive, high, high inclusive).
RANGE_RULES: list[tuple[str, str, str, float | None, bool, float | None, bool]] = [
    ("products", "price", "gt_0", 0, False, None, False),
    ("products", "avg_rating", "between_0_5", 0, True, 5, True),
    ("products", "stock_quantity", "ge_0", 0, True, None, False),
    ("cart_lines", "quantity", "gt_0", 0, False, None, False),
    ("order_lines", "quantity", "gt_0", 0, False, None, False),
    ("shop_orders", "total_amount", "gt_0", 0, False, None, False),
    ("reviews", "rating", "between_1_5", 1, True, 5, True),
]

# Unique id columns per table.
UNIQUE_KEYS: list[tuple[str, str]] = [
    ("products", "product_id"), ("products", "product_code"), ("shoppers", "customer_id"),
    ("shoppers", "customer_code"), ("visits", "session_id"), ("clickstream", "event_id"), ("carts", "cart_id"),
    ("cart_lines", "cart_item_id"), ("shop_orders", "order_id"), ("order_lines", "order_item_id"),
    ("return_requests", "return_id"), ("reviews", "review_id"), ("campaign_touches", "interaction_id"),
]

# Required (NOT NULL) columns beyond the unique keys.
REQUIRED: list[tuple[str, str]] = [
    ("products", "product_name"), ("products", "price"), ("shoppers", "registration_date"),
    ("visits", "customer_id"), ("visits", "session_start"), ("clickstream", "session_id"),
    ("clickstream", "customer_id"), ("clickstream", "event_type"), ("clickstream", "event_timestamp"),
    ("carts", "customer_id"), ("cart_lines", "cart_id"), ("cart_lines", "product_id"), ("cart_lines", "quantity"),
    ("cart_lines", "unit_price"), ("shop_orders", "customer_id"), ("shop_orders", "order_date"),
    ("shop_orders", "total_amount"), ("order_lines", "order_id"), ("order_lines", "product_id"),
    ("order_lines", "quantity"), ("order_lines", "unit_price"), ("order_lines", "subtotal"),
    ("return_requests", "order_id"), ("return_requests", "product_id"), ("return_requests", "customer_id"),
    ("reviews", "customer_id"), ("reviews", "product_id"), ("reviews", "rating"), ("campaign_touches", "campaign_id"),
    ("campaign_touches", "campaign_name"), ("campaign_touches", "start_date"), ("campaign_touches", "customer_id"),
    ("campaign_touches", "interaction_type"),
]

# Declared text widths in characters.
LENGTH_RULES: list[tuple[str, str, int]] = [
    ("shoppers", "customer_code", 20), ("shoppers", "age_group", 10), ("shoppers", "gender", 10),
    ("shoppers", "city", 100), ("shoppers", "state", 100), ("shoppers", "country", 50),
    ("shoppers", "preferred_channel", 20), ("shoppers", "segment", 20),
    ("products", "product_code", 30), ("products", "product_name", 200), ("products", "category", 100),
    ("products", "brand", 100),
    ("visits", "device", 20), ("visits", "channel", 20), ("visits", "browser", 50), ("visits", "landing_page", 200),
    ("visits", "utm_source", 100), ("visits", "utm_campaign", 100),
    ("clickstream", "event_type", 30), ("clickstream", "page_url", 300),
    ("carts", "cart_status", 20),
    ("shop_orders", "order_status", 20), ("shop_orders", "payment_method", 30),
    ("shop_orders", "shipping_address_city", 100),
    ("return_requests", "return_reason", 100), ("return_requests", "return_status", 20),
    ("campaign_touches", "campaign_name", 200), ("campaign_touches", "campaign_type", 30),
    ("campaign_touches", "target_segment", 50), ("campaign_touches", "campaign_status", 20),
    ("campaign_touches", "interaction_type", 20), ("campaign_touches", "channel", 20),
]

# References: (table, column, target table, target key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    *[(t, "customer_id", "shoppers", "customer_id") for t in (
        "visits", "clickstream", "carts", "shop_orders", "return_requests", "reviews", "campaign_touches")],
    ("clickstream", "session_id", "visits", "session_id"),
    ("carts", "session_id", "visits", "session_id"),
    *[(t, "product_id", "products", "product_id") for t in (
        "clickstream", "cart_lines", "order_lines", "return_requests", "reviews")],
    ("cart_lines", "cart_id", "carts", "cart_id"),
    ("shop_orders", "cart_id", "carts", "cart_id"),
    *[(t, "order_id", "shop_orders", "order_id") for t in ("order_lines", "return_requests", "reviews")],
]

REPORT_COLUMNS = ("check", "table_name", "column_name", "rule", "violations")


def _range_violation(col: Column, lo, lo_inc, hi, hi_inc) -> Column:
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((col < lo) if lo_inc else (col <= lo))
    if hi is not None:
        bad = bad | ((col > hi) if hi_inc else (col >= hi))
    return col.isNotNull() & bad


def row_rules(checks: set[str]) -> dict[str, list[tuple[str, str, str, Column]]]:
    """Per table: (check, column, rule, whether a row breaks it)."""
    out: dict[str, list[tuple[str, str, str, Column]]] = {}

    def add(table, check, column, rule, broken):
        out.setdefault(table, []).append((check, column, rule, broken))

    if "domain" in checks:
        for table, column, allowed in DOMAIN_RULES:
            c = F.col(column)
            add(table, "domain", column, "allowed_values", c.isNotNull() & ~c.isin(*allowed))
    if "range" in checks:
        for table, column, rule, lo, lo_inc, hi, hi_inc in RANGE_RULES:
            add(table, "range", column, rule, _range_violation(F.col(column), lo, lo_inc, hi, hi_inc))
    if "key" in checks:
        for table, column in UNIQUE_KEYS + REQUIRED:
            add(table, "key", column, "not_null", F.col(column).isNull())
    if "length" in checks:
        for table, column, n in LENGTH_RULES:
            add(table, "length", column, f"max_length_{n}", F.length(F.col(column)) > n)
    return out


def unique_key_counts(t: ShopTables) -> DataFrame:
    """Duplicated keys per unique column: Σ (rows per value − 1) over non-null values.

    One partially aggregated count per key value, so a value repeated by a third of all
    rows still arrives as one row per task; no multi-distinct expansion of the table.
    """
    frames = []
    for table, column in UNIQUE_KEYS:
        per_value = t[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(per_value.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations")).select(
            F.lit("key").alias("check"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit("unique").alias("rule"), "violations",
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_rule_counts(t: ShopTables, checks: set[str]) -> DataFrame:
    """One aggregate pass per table, one output row per rule."""
    frames = [unique_key_counts(t)] if "key" in checks else []
    for table, rules in row_rules(checks).items():
        agg = t[table].agg(*[F.count_if(broken).alias(f"r{i}") for i, (_, _, _, broken) in enumerate(rules)])
        rows = F.array(*[
            F.struct(
                F.lit(check).alias("check"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"), F.col(f"r{i}").alias("violations"),
            )
            for i, (check, column, rule, _) in enumerate(rules)
        ])
        frames.append(agg.select(F.inline(rows)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def foreign_key_counts(t: ShopTables) -> DataFrame:
    by_target: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for table, column, target, key in FOREIGN_KEYS:
        by_target.setdefault((target, key), []).append((table, column))
    frames = []
    for (target, key), refs in by_target.items():
        values = None
        for table, column in refs:
            v = (
                t[table].where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("_v"))
                .agg(F.count(F.lit(1)).alias("_n"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "_v", "_n")
            )
            values = v if values is None else values.unionByName(v)
        keys = t[target].select(F.col(key).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        orphans = values.join(keys, "_v", "left_anti")
        counted = orphans.groupBy("table_name", "column_name").agg(F.sum("_n").alias("_bad"))
        all_refs = t.spark.createDataFrame(refs, "table_name string, column_name string")
        frames.append(
            all_refs.join(counted, ["table_name", "column_name"], "left").select(
                F.lit("foreign_key").alias("check"), "table_name", "column_name",
                F.lit("references " + target).alias("rule"),
                F.coalesce(F.col("_bad"), F.lit(0)).cast("long").alias("violations"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _only(df: DataFrame) -> DataFrame:
    return df.select("table_name", "column_name", "rule", "violations")


def dq_domain(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Values outside the allowed enumerations, per column (null passes)."""
    return _only(column_rule_counts(shop_tables(spark, source), {"domain"}))


def dq_range(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Numeric values outside the required ranges (null passes)."""
    return _only(column_rule_counts(shop_tables(spark, source), {"range"}))


def dq_key(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Missing required values and duplicated keys."""
    return _only(column_rule_counts(shop_tables(spark, source), {"key"}))


def dq_length(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Text values longer than the declared column widths."""
    return _only(column_rule_counts(shop_tables(spark, source), {"length"}))


def dq_foreign_key(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Orphan references per foreign key (null passes)."""
    return _only(foreign_key_counts(shop_tables(spark, source)))


def quality_report_frame(t: ShopTables) -> DataFrame:
    return column_rule_counts(t, {"domain", "range", "key", "length"}).unionByName(foreign_key_counts(t))


def data_quality_report(
    spark: SparkSession,
    source: str | ShopTables,
    report_date: date | datetime | str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """All quality checks in one result, appended to a table partitioned by report date.

    Each run appends its rows under ``report_date=<date>`` with its own ``run_id``, so
    earlier reports stay readable; the returned frame reads back this run's rows.
    """
    t = shop_tables(spark, source)
    day = str(report_date or date.today())[:10]
    run_id = uuid.uuid4().hex[:12]
    path = output_dir or f"{shared_dir(spark)}/shoplens/data_quality_report"
    report = quality_report_frame(t).select(*REPORT_COLUMNS, F.lit(run_id).alias("run_id"), F.lit(day).alias("report_date"))
    report.write.mode("append").partitionBy("report_date").parquet(path)
    return (
        spark.read.parquet(path)
        .where((F.col("report_date") == day) & (F.col("run_id") == run_id))
        .select(*REPORT_COLUMNS)
    )


def _domain_sql() -> str:
    parts = []
    for table, column, allowed in DOMAIN_RULES:
        vals = ", ".join(f"'{v}'" for v in allowed)
        parts.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'allowed_values' AS rule, "
            f"count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN ({vals}))::BIGINT AS violations FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


def _range_sql() -> str:
    parts = []
    for table, column, rule, lo, lo_inc, hi, hi_inc in RANGE_RULES:
        conds = []
        if lo is not None:
            conds.append(f"{column} {'<' if lo_inc else '<='} {lo}")
        if hi is not None:
            conds.append(f"{column} {'>' if hi_inc else '>='} {hi}")
        parts.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
            f"count(*) FILTER (WHERE {column} IS NOT NULL AND ({' OR '.join(conds)}))::BIGINT AS violations FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


def _key_sql() -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'unique' AS rule, "
        f"(count({column}) - count(DISTINCT {column}))::BIGINT AS violations FROM {table}"
        for table, column in UNIQUE_KEYS
    ] + [
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS rule, "
        f"count(*) FILTER (WHERE {column} IS NULL)::BIGINT AS violations FROM {table}"
        for table, column in UNIQUE_KEYS + REQUIRED
    ]
    return "\nUNION ALL ".join(parts)


def _length_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'max_length_{n}' AS rule, "
        f"count(*) FILTER (WHERE length({column}) > {n})::BIGINT AS violations FROM {table}"
        for table, column, n in LENGTH_RULES
    )


def _fk_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'references {target}' AS rule, "
        f"count(*) FILTER (WHERE s.{column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {target} x WHERE x.{key} = s.{column}))::BIGINT AS violations FROM {table} s"
        for table, column, target, key in FOREIGN_KEYS
    )


DQ_DOMAIN_SQL = _domain_sql()
DQ_RANGE_SQL = _range_sql()
DQ_KEY_SQL = _key_sql()
DQ_LENGTH_SQL = _length_sql()
DQ_FOREIGN_KEY_SQL = _fk_sql()
DATA_QUALITY_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{check}' AS \"check\", * FROM ({sql})"
    for check, sql in (
        ("domain", DQ_DOMAIN_SQL), ("range", DQ_RANGE_SQL), ("key", DQ_KEY_SQL), ("foreign_key", DQ_FOREIGN_KEY_SQL),
        ("length", DQ_LENGTH_SQL),
    )
)
