"""Declared schemas of the raw tables. No read relies on schema inference."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SCHEMAS = {
    "shop_orders": """
        id BIGINT, team_id BIGINT, order_mp_id BIGINT, created_by_id BIGINT, created_at TIMESTAMP,
        order_mp_total DECIMAL(18,2), status STRING, is_partial BOOLEAN, is_order_fake BOOLEAN
    """,
    "order_timestamps": "id BIGINT, order_id BIGINT, order_status STRING, timestamp TIMESTAMP",
    "journal_entries": """
        id BIGINT, transaction_id BIGINT, team_id BIGINT, account_id BIGINT, entry_time TIMESTAMP,
        debit DECIMAL(18,2), credit DECIMAL(18,2)
    """,
    "ledger_transactions": "id BIGINT, created TIMESTAMP",
    "transaction_shops": "transaction_id BIGINT, shop_id BIGINT",
    "accounts": "id BIGINT, team_id BIGINT, account_key STRING, coa INT, balance_type STRING",
    "balance_account_histories": """
        id BIGINT, team_id BIGINT, account_id BIGINT, amount DECIMAL(18,2), at TIMESTAMP,
        created_at TIMESTAMP
    """,
    "metric_cells": "seq BIGINT, cell_key STRING, cell_value DECIMAL(18,2), updated_at TIMESTAMP",
    "inventory_log": """
        id BIGINT, action STRING, old_data STRING, new_data STRING, change_at TIMESTAMP
    """,
    "change_events": """
        lsn BIGINT, source_metadata STRUCT<table: STRING, schema: STRING, database: STRING>,
        mod_type STRING, data MAP<STRING, STRING>, old_data MAP<STRING, STRING>, timestamp BIGINT
    """,
    "wal_messages": "lsn BIGINT, payload BINARY",
    # Wholesale orders, line items and products, limited to the columns the sales history needs.
    "orders": "o_orderkey BIGINT, o_orderdate TIMESTAMP_NTZ",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_quantity DOUBLE",
    "part": "p_partkey BIGINT, p_name STRING",
}
# Balance readings and the stock lot audit log for the accounts and lots booked in the journal.
SCHEMAS["bank_readings"] = SCHEMAS["balance_account_histories"]
SCHEMAS["stock_lot_log"] = SCHEMAS["inventory_log"]

# The database schema that holds the raw tables, and the tables that are named differently there.
SOURCE_SCHEMA = "public"
SOURCE_TABLE_NAMES = {
    "shop_orders": "orders",
    "ledger_transactions": "transactions",
    "orders": "wholesale_orders",
}


def get_source_table_name(table: str) -> str:
    """Return the name of ``table`` in the source database and its change feed."""
    return SOURCE_TABLE_NAMES.get(table, table)


def conform_to_source_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match the declared schema of ``table``."""
    declared_schema = StructType.fromDDL(SCHEMAS[table])
    return df.select(
        *(df[column.name].cast(column.dataType) for column in declared_schema)
    )
