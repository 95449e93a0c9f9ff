"""Table specs for the raw layer and its quarantine tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources import schemas
from tillhouse.sources.tables import ORDER_MONTH, TableSpec

# These columns link a raw row to its source feed record, if it has one.
LINEAGE_COLUMNS = ("feed_id", "line_number")

RAW_ORDERS = TableSpec(
    "raw_orders",
    f"feed_id bigint, {schemas.RAW_ORDERS}",
    sort_by=("order_date", "order_id"),
    partition=ORDER_MONTH,
    appended=True,
)
RAW_ORDER_ITEMS = TableSpec(
    "raw_order_items",
    f"feed_id bigint, line_number int, {schemas.RAW_ORDER_ITEMS}",
    sort_by=("order_id", "product_id"),
    appended=True,
)
RAW_CUSTOMERS = TableSpec(
    "raw_customers",
    f"feed_id bigint, {schemas.RAW_CUSTOMERS}",
    sort_by=("customer_id", "created_at"),
    appended=True,
)
RAW_PRODUCTS = TableSpec(
    "raw_products",
    f"feed_id bigint, {schemas.RAW_PRODUCTS}",
    sort_by=("product_id", "created_at"),
    appended=True,
)


def build_quarantine_spec(
    name: str, record_schema: str = schemas.TEXT_FEED
) -> TableSpec:
    """Build the spec for a table that stores rejected records unchanged, with a reject reason."""
    schema = f"{record_schema}, reject_reason string"
    return TableSpec(f"quarantine_{name}", schema, sort_by=("feed_id",), appended=True)


def as_raw_rows(df: DataFrame) -> DataFrame:
    """Add null lineage columns to already typed rows and default `created_at` to the current time."""
    loaded_at = F.coalesce("created_at", F.current_timestamp())
    return df.withColumns(
        {name: F.lit(None) for name in LINEAGE_COLUMNS} | {"created_at": loaded_at}
    )
