"""Warehouse table definitions.

Trade tables are partitioned by retailer and month and sorted by business date within each file, so
queries for one retailer, month or day benefit from partition pruning and data skipping.
"""

from tillworks.sources.tables import TableSpec

BY_RETAILER_AND_MONTH = ("retail_id", "month")

# Inferred members (placeholders for IDs found in transactions but not in the master data) have
# `inferred` set and carry usage statistics.
_INFERRED_COLUMNS = """
    inferred BOOLEAN,
    usage STRUCT<n_rows: BIGINT, first_seen: TIMESTAMP_NTZ, last_seen: TIMESTAMP_NTZ>"""

_SALES_MEASURES = "n_lines BIGINT, units BIGINT, net_sales DECIMAL(32,2)"


def trade_table_spec(name: str, columns: str, key: tuple[str, ...]) -> TableSpec:
    """Build a trade table spec. `columns` must include `retail_id` and `business_date`."""
    return TableSpec(
        name, f"{columns}, month DATE", key, BY_RETAILER_AND_MONTH, ("business_date",)
    )


ITEM_MASTER = TableSpec(
    "item_master",
    f"""item_id BIGINT, item_name STRING, manufacturer_id BIGINT, manufacturer STRING,
        category STRING, size INT, list_price DECIMAL(10,2), {_INFERRED_COLUMNS}""",
    key=("item_id",),
)

OUTLET_MASTER = TableSpec(
    "outlet_master",
    f"""outlet_id BIGINT, retail_id BIGINT, outlet_name STRING, city STRING, country STRING,
        org_id BIGINT, org_name STRING, parent_name STRING, {_INFERRED_COLUMNS}""",
    key=("outlet_id",),
    partition_by=("retail_id",),
)

MANUFACTURER_MASTER = TableSpec(
    "manufacturer_master",
    """manufacturer_id BIGINT, manufacturer STRING, n_items BIGINT, min_price DECIMAL(10,2),
       max_price DECIMAL(10,2)""",
    key=("manufacturer_id",),
)

ORGANIZATION_MASTER = TableSpec(
    "organization_master",
    """org_id BIGINT, org_name STRING, parent_id BIGINT, parent_name STRING, tree_state STRING,
       root_id BIGINT, depth INT, n_outlets BIGINT""",
    key=("org_id",),
)

TRANSACTION_MASTER = trade_table_spec(
    "transaction_master",
    """transaction_id BIGINT, retail_id BIGINT, outlet_id BIGINT, customer_id BIGINT,
       business_date DATE, status STRING, total_amount DECIMAL(12,2)""",
    key=("transaction_id",),
)

MARKET_BASKET = trade_table_spec(
    "market_basket",
    f"""transaction_id BIGINT, retail_id BIGINT, outlet_id BIGINT, business_date DATE,
        items ARRAY<BIGINT>, n_items BIGINT, {_SALES_MEASURES}""",
    key=("transaction_id",),
)

TRANSACTION_LINE_ITEM = trade_table_spec(
    "transaction_line_item",
    """transaction_id BIGINT, line_number INT, retail_id BIGINT, business_date DATE,
       item_id BIGINT, manufacturer STRING, outlet_id BIGINT, outlet_name STRING, units BIGINT,
       gross_sales DECIMAL(22,2), net_sales DECIMAL(22,2)""",
    key=("transaction_id", "line_number"),
)

OUTLETS_BY_DATE = trade_table_spec(
    "outlets_by_date",
    f"""retail_id BIGINT, outlet_id BIGINT, business_date DATE, n_transactions BIGINT,
        {_SALES_MEASURES}""",
    key=("retail_id", "outlet_id", "business_date"),
)

ITEMS_BY_DATE = trade_table_spec(
    "items_by_date",
    f"""retail_id BIGINT, item_id BIGINT, business_date DATE, n_transactions BIGINT,
        {_SALES_MEASURES}""",
    key=("retail_id", "item_id", "business_date"),
)

TRANSACTIONS_BY_DATE = TableSpec(
    "transactions_by_date",
    """retail_id BIGINT, business_date DATE, n_transactions BIGINT, n_customers BIGINT,
       total_amount DECIMAL(22,2)""",
    key=("retail_id", "business_date"),
    partition_by=("retail_id",),
)

DIMENSIONS = (ITEM_MASTER, OUTLET_MASTER, MANUFACTURER_MASTER)
MASTER_TABLES = (*DIMENSIONS, TRANSACTION_MASTER)
RECEIPT_TABLES = (TRANSACTION_MASTER, MARKET_BASKET, TRANSACTION_LINE_ITEM)
TRADE_TABLES = (*RECEIPT_TABLES, OUTLETS_BY_DATE, ITEMS_BY_DATE)

# Tables the warehouse load creates for every tenant.
TENANT_TABLES = (*DIMENSIONS, *TRADE_TABLES)

# Quarantine for daily aggregate rows with a null key column, which a database would reject.
QUARANTINE_TABLES = {
    spec: TableSpec(f"{spec.name}_set_aside", spec.columns, partition_by=("retail_id",))
    for spec in (OUTLETS_BY_DATE, ITEMS_BY_DATE)
}
