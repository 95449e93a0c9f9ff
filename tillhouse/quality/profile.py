"""Column-level data profiling for the raw layer."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, TimestampType

from tillhouse.operators.surrogates import surrogate_key
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop

PROFILED_TABLES = ("raw_orders", "raw_order_items", "raw_customers", "raw_products")
# Order and product attributes whose values repeat across many rows.
DESCRIPTIVE_COLUMNS = {
    "raw_orders": (
        "status",
        "payment_method",
        "shipping_address_country",
        "device_type",
        "traffic_source",
    ),
    "raw_order_items": (
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
    ),
}


def raw_layer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null, blank, negative and distinct values per raw column, plus duplicate rows."""
    shop = Shop(spark, source_dir)
    profiles = (
        profile_table(shop.table(name), name, DESCRIPTIVE_COLUMNS.get(name, ()))
        for name in PROFILED_TABLES
    )
    return reduce(DataFrame.union, profiles)


def profile_table(
    df: DataFrame, table_name: str, dim_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row of exact statistics per column, even if the table is empty.

    Values are aggregated map-side, while equal values are still co-located. Full rows are
    shuffled only to count duplicates, with a compact surrogate key replacing the descriptive
    columns in `dim_cols`. Those columns are profiled from their distinct combinations.
    """
    fields = df.schema.fields
    other_cols = [name for name in df.columns if name not in dim_cols]
    unpivoted = _unpivot_values(
        df.select(*other_cols, F.lit(1).alias("_copies")), fields
    )
    dedup_input = df
    if dim_cols:
        dim_counts = checkpointed(
            df.groupBy(*dim_cols).agg(F.count("*").alias("_copies"))
        )
        unpivoted = unpivoted.union(_unpivot_values(dim_counts, fields))
        dedup_input = df.select(
            *other_cols, surrogate_key(dim_counts, dim_cols).alias("_key")
        )
    distinct_rows = dedup_input.groupBy(*dedup_input.columns).agg(
        F.count("*").alias("_copies")
    )
    totals = distinct_rows.agg(
        F.zeroifnull(F.sum("_copies")).alias("row_count"),
        F.zeroifnull(F.sum("_copies") - F.count("*")).alias("repeated_rows"),
    )
    profile = _profile_values(unpivoted, fields).crossJoin(F.broadcast(totals))
    return profile.select(
        F.lit(table_name).alias("table_name"),
        F.lit(df.columns)[F.col("position")].alias("column_name"),
        *totals.columns,
        "null_count",
        "blank_count",
        "negative_count",
        "distinct_count",
        "max_length",
    )


def _unpivot_values(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Unpivot the `fields` present in `df` into rows of `position`, `value` and `_copies`."""
    positions = [i for i, field in enumerate(fields) if field.name in df.columns]
    string_values = F.array(*(_cast_to_string(fields[i]) for i in positions))
    return df.select(
        "_copies", F.posexplode(string_values).alias("place", "value")
    ).select(F.lit(positions)[F.col("place")].alias("position"), "value", "_copies")


def _profile_values(unpivoted: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Aggregate unpivoted values into one row of statistics per column `position`.

    Only null, blank and negative values carry a row count through the shuffle.
    """
    position = F.col("position")
    value = F.col("value")

    def has_type(data_type: type) -> Column:
        return position.isin(
            [i for i, f in enumerate(fields) if isinstance(f.dataType, data_type)]
        )

    def count_rows_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("rows"))))

    is_blank = has_type(StringType) & (F.trim(value) == "")
    is_negative = has_type(NumericType) & value.startswith("-")
    flagged_count = F.when(value.isNull() | is_blank | is_negative, F.col("_copies"))
    distinct_values = unpivoted.groupBy(position, value).agg(
        F.sum(flagged_count).alias("rows")
    )
    all_positions = unpivoted.sparkSession.range(0, len(fields), 1, 1).select(
        F.col("id").cast("int").alias("position")
    )
    return (
        distinct_values.unionByName(all_positions, allowMissingColumns=True)
        .groupBy(position)
        .agg(
            count_rows_if(value.isNull()).alias("null_count"),
            count_rows_if(is_blank).alias("blank_count"),
            count_rows_if(is_negative).alias("negative_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(has_type(StringType), F.length(value))).alias("max_length"),
        )
    )


def _cast_to_string(field: StructField) -> Column:
    """Cast a column to string, keeping distinct values distinct.

    Timestamps use epoch microseconds because local time is ambiguous around DST changes.
    """
    is_timestamp = isinstance(field.dataType, TimestampType)
    return (F.unix_micros(field.name) if is_timestamp else F.col(field.name)).cast(
        "string"
    )
