"""Declared schemas of the twelve shop tables and a reader that never infers.

Every table is read with its ``StructType`` so that a drifting file fails loudly
instead of silently changing a column type, and so that Parquet column pruning and
filter pushdown see the real types. Timestamps are wall-clock UTC without zone
(``timestamp_ntz``); money stays ``decimal`` until a query's final cast.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_B = T.BooleanType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("product_id", _L), ("product_code", _S), ("product_name", _S), ("category", _S),
        ("parent_category", _S), ("brand", _S), ("price", _dec(10, 2)), ("original_price", _dec(10, 2)),
        ("avg_rating", _dec(3, 2)), ("total_reviews", _I), ("stock_quantity", _I), ("is_active", _B),
        ("created_at", _TS),
    ),
    "shoppers": _schema(
        ("customer_id", _L), ("customer_code", _S), ("registration_date", _D), ("age_group", _S),
        ("gender", _S), ("city", _S), ("state", _S), ("country", _S), ("preferred_channel", _S),
        ("segment", _S), ("lifetime_value", _dec(12, 2)), ("created_at", _TS), ("updated_at", _TS),
    ),
    "visits": _schema(
        ("session_id", _L), ("customer_id", _L), ("session_start", _TS), ("session_end", _TS),
        ("device", _S), ("channel", _S), ("browser", _S), ("landing_page", _S), ("utm_source", _S),
        ("utm_campaign", _S), ("total_events", _I), ("session_duration_sec", _I),
    ),
    "clickstream": _schema(
        ("event_id", _L), ("session_id", _L), ("customer_id", _L), ("product_id", _L),
        ("event_type", _S), ("event_timestamp", _TS), ("event_data", _S), ("page_url", _S),
        ("ingested_at", _TS),
    ),
    "carts": _schema(
        ("cart_id", _L), ("customer_id", _L), ("session_id", _L), ("cart_status", _S),
        ("created_at", _TS), ("updated_at", _TS), ("total_value", _dec(12, 2)),
    ),
    "cart_lines": _schema(
        ("cart_item_id", _L), ("cart_id", _L), ("product_id", _L), ("quantity", _I),
        ("unit_price", _dec(10, 2)), ("added_at", _TS), ("removed_at", _TS),
    ),
    "shop_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("cart_id", _L), ("order_date", _TS),
        ("order_status", _S), ("total_amount", _dec(12, 2)), ("discount_amount", _dec(10, 2)),
        ("payment_method", _S), ("shipping_address_city", _S), ("delivery_date", _TS),
    ),
    "order_lines": _schema(
        ("order_item_id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I),
        ("unit_price", _dec(10, 2)), ("subtotal", _dec(12, 2)),
    ),
    "return_requests": _schema(
        ("return_id", _L), ("order_id", _L), ("product_id", _L), ("customer_id", _L),
        ("return_reason", _S), ("return_date", _TS), ("refund_amount", _dec(10, 2)), ("return_status", _S),
    ),
    "reviews": _schema(
        ("review_id", _L), ("customer_id", _L), ("product_id", _L), ("order_id", _L), ("rating", _I),
        ("review_text", _S), ("sentiment_score", _dec(3, 2)), ("review_date", _TS), ("is_verified", _B),
    ),
    # The raw review export: every column is a string exactly as scraped.
    "review_feed": _schema(
        ("reviewer_name", _S), ("profile_link", _S), ("country", _S), ("review_count", _S),
        ("review_date", _S), ("rating", _S), ("review_title", _S), ("review_text", _S),
        ("date_of_experience", _S),
    ),
    "campaign_touches": _schema(
        ("interaction_id", _L), ("campaign_id", _I), ("campaign_name", _S), ("campaign_type", _S),
        ("target_segment", _S), ("campaign_status", _S), ("start_date", _D), ("end_date", _D),
        ("budget", _dec(10, 2)), ("customer_id", _L), ("interaction_type", _S), ("interaction_date", _TS),
        ("channel", _S),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table under a tables folder (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def has_table(spark: SparkSession, tables_dir: str, name: str) -> bool:
    """Whether a tables folder holds a table."""
    try:
        read_table(spark, tables_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


@dataclass
class ShopTables:
    """Lazy handle on the shop tables of one folder.

    Each attribute is read on first use and remembered, so one job that touches a
    table several times builds its plan over one scan definition. Tables can also be
    supplied directly (``overrides``), which is how tests and derived jobs (for example
    marts computed on freshly updated shoppers) swap one table for another frame.
    """

    spark: SparkSession
    tables_dir: str | None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.overrides:
            if self.tables_dir is None:
                raise KeyError(f"table {name!r} was not supplied")
            self.overrides[name] = read_table(self.spark, self.tables_dir, name)
        return self.overrides[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)

    def replace(self, **frames: DataFrame) -> ShopTables:
        """A copy of this handle in which the given tables are replaced by frames."""
        merged = dict(self.overrides)
        merged.update(frames)
        return ShopTables(self.spark, self.tables_dir, merged)


def shop_tables(spark: SparkSession, source: str | ShopTables) -> ShopTables:
    """Accept a tables folder or an existing handle and return a handle."""
    if isinstance(source, ShopTables):
        return source
    return ShopTables(spark, source)


def load_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All twelve tables of a folder as lazily planned DataFrames."""
    return {name: read_table(spark, tables_dir, name) for name in TABLE_NAMES}
