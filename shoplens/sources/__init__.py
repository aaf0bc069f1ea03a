from shoplens.sources.tables import (
    SCHEMAS,
    TABLE_NAMES,
    ShopTables,
    load_tables,
    read_table,
    shop_tables,
    table_path,
)

__all__ = ["SCHEMAS", "TABLE_NAMES", "ShopTables", "load_tables", "read_table", "shop_tables", "table_path"]
