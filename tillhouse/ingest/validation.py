"""Parses and validates feed records. These functions never raise on an invalid record.

Each returns the feed's columns plus two more: `typed`, a struct with the raw table's fields,
and `reject_reason`, which is null for a valid record. The reasons, in order of precedence:

* 'malformed': the record can't be parsed into fields.
* 'missing_key' or 'missing_field': a required field is missing or empty.
* 'bad_value': a field's value can't be parsed as its data type.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillhouse.functions import parsing
from tillhouse.functions.labels import first_match
from tillhouse.sources import schemas

MAX_AGE = 255
MAX_QUANTITY = 2**32 - 1

REQUIRED_ORDER_FIELDS = (
    "order_id",
    "order_date",
    "status",
    "total_amount",
    "discount_amount",
)
REQUIRED_LINE_FIELDS = ("product_id", "quantity", "unit_price", "total_price")


def check_products(feed: DataFrame) -> DataFrame:
    """Validate products, parsing each `body` as a CSV record and trimming its fields."""
    fields = _get_source_fields(schemas.RAW_PRODUCTS)
    positions = {field.name: index for index, field in enumerate(fields)}
    records = feed.withColumn(
        "_parts", parsing.parse_csv_fields(F.col("body"), len(fields))
    )
    raw_values = _texts(
        fields, lambda name: parsing.trim_to_null(F.col("_parts")[positions[name]])
    )
    return _validate_records(
        records,
        raw_values,
        fields,
        ["product_id"],
        "missing_key",
        parsing.DECIMAL_PATTERN,
    )


def validate_customers(feed: DataFrame) -> DataFrame:
    """Validate customers whose fields arrive as string columns, trimming each field.

    A record read from a file also has its original CSV line in `body`.
    """
    fields = _get_source_fields(schemas.RAW_CUSTOMERS)
    parts = F.array(*(field.name for field in fields))
    if "body" in feed.columns:
        csv_fields = parsing.parse_csv_fields(F.col("body"), len(fields))
        parts = F.when(F.isnull("body"), parts).otherwise(csv_fields)
    records = feed.withColumn("_parts", parts)
    raw_values = _texts(fields, lambda name: parsing.trim_to_null(F.col(name)))
    return _validate_records(
        records,
        raw_values,
        fields,
        ["customer_id"],
        "missing_key",
        parsing.DECIMAL_PATTERN,
    )


def check_orders(feed: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Validate the JSON order in each `body`. `only` limits the fields that are parsed and checked."""
    fields = [
        f
        for f in _get_source_fields(schemas.RAW_ORDERS)
        if only is None or f.name in only
    ]
    records = feed.withColumn(
        "_parts", parsing.parse_json_object(F.col("body"), _to_string_schema(fields))
    )
    raw_values = _texts(
        fields, lambda name: parsing.empty_to_null(F.col("_parts")[name])
    )
    return _validate_records(
        records,
        raw_values,
        fields,
        REQUIRED_ORDER_FIELDS,
        "missing_field",
        parsing.JSON_NUMBER_PATTERN,
    )


def check_order_lines(feed: DataFrame) -> DataFrame:
    """Explode and validate each order's `items`, giving each its own `line_number` and `body`.

    A document that is malformed or lacks an order id yields no lines; the order load rejects it.
    """
    document_schema = StructType.fromDDL("order_id string, items array<string>")
    documents = feed.withColumn(
        "_document", parsing.parse_json_object(F.col("body"), document_schema)
    )
    order_id = F.col("_document.order_id")
    items = F.when(order_id != "", F.col("_document.items"))
    lines = documents.select(
        *(name for name in feed.columns if name != "body"),
        order_id.alias("order_id"),
        F.posexplode(items).alias("line_number", "body"),
    ).withColumn("line_number", F.col("line_number") + 1)

    fields = _get_source_fields(schemas.RAW_ORDER_ITEMS)
    parsed_item = F.coalesce(
        F.from_json("body", _to_string_schema(fields), parsing.STRICT_JSON_OPTIONS),
        F.from_json(F.lit("{}"), _to_string_schema(fields)),
    )

    def get_raw_value(name: str) -> Column:
        return (
            F.col(name)
            if name == "order_id"
            else parsing.empty_to_null(F.col("_parts")[name])
        )

    records = lines.withColumn("_parts", parsed_item)
    raw_values = _texts(fields, get_raw_value)
    return _validate_records(
        records,
        raw_values,
        fields,
        REQUIRED_LINE_FIELDS,
        "missing_field",
        parsing.JSON_NUMBER_PATTERN,
    )


def _validate_records(
    records: DataFrame,
    raw_values: Column,
    fields: Sequence[StructField],
    required_fields: Sequence[str],
    missing_reason: str,
    number_pattern: str,
) -> DataFrame:
    """Add the `typed` and `reject_reason` columns.

    `records` must have a `_parts` column, null if malformed, from which `raw_values` reads fields.
    """
    raw, typed = F.col("_texts"), F.col("typed")
    parsed_values = (
        _parse_field(raw[f.name], f.dataType, number_pattern).alias(f.name)
        for f in fields
    )
    reject_rules = [
        (F.isnull("_parts"), "malformed"),
        *((raw[name].isNull(), missing_reason) for name in required_fields),
        *(
            (raw[f.name].isNotNull() & typed[f.name].isNull(), "bad_value")
            for f in fields
        ),
    ]
    return (
        records.withColumn("_texts", raw_values)
        .withColumn("typed", F.struct(*parsed_values))
        .withColumn("reject_reason", first_match(reject_rules))
        .drop("_parts", "_texts")
    )


def _parse_field(raw_value: Column, data_type: DataType, number_pattern: str) -> Column:
    match data_type:
        case DecimalType():
            return parsing.parse_decimal(raw_value, data_type, number_pattern)
        case ShortType():
            return parsing.parse_count(raw_value, MAX_AGE).cast(data_type)
        case LongType():
            return parsing.parse_count(raw_value, MAX_QUANTITY)
        case BooleanType():
            return parsing.parse_boolean(raw_value)
        case DateType():
            return parsing.parse_date(raw_value)
        case TimestampType():
            return parsing.parse_utc_time(raw_value)
    return raw_value


def _get_source_fields(schema: str) -> list[StructField]:
    return [field for field in StructType.fromDDL(schema) if field.name != "created_at"]


def _to_string_schema(fields: Sequence[StructField]) -> StructType:
    return StructType([StructField(field.name, StringType()) for field in fields])


def _texts(
    fields: Sequence[StructField], get_raw_value: Callable[[str], Column]
) -> Column:
    return F.struct(*(get_raw_value(field.name).alias(field.name) for field in fields))
