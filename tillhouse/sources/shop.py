"""Batch and streaming readers for the shop's source tables."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import midnight, month_key
from tillhouse.sources.schemas import INPUT_TABLES


@dataclass(frozen=True)
class Shop:
    """A source directory with one `<table>.parquet` file or folder per table.

    A warehouse has the same layout, so every job also runs on a warehouse's raw layer.
    """

    spark: SparkSession
    folder: str

    def orders(self) -> DataFrame:
        return self.table("raw_orders")

    def items(self) -> DataFrame:
        return self.table("raw_order_items")

    def customers(self) -> DataFrame:
        return self.table("raw_customers")

    def products(self) -> DataFrame:
        return self.table("raw_products")

    def table(self, name: str) -> DataFrame:
        """Read an input table, selecting only its declared columns."""
        return self._scan(name).select(_column_names(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def rows_in(self, name: str, file_paths: list[str]) -> DataFrame:
        """Read the given Parquet files using the table's schema."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(*file_paths)

    def orders_placed(self, start_date: date, end_date: date) -> DataFrame:
        """Read the orders placed from `start_date` through `end_date` (UTC, inclusive).

        Spark can't derive the month partition from a filter on the order date, so an explicit
        `order_month` filter is added where that column exists to enable partition pruning.
        """
        order_date = F.col("order_date")
        df = self._scan("raw_orders").filter(
            (order_date >= midnight(start_date))
            & (order_date < midnight(end_date + timedelta(days=1)))
        )
        if "order_month" in df.columns:
            month_range = month_key(F.lit(start_date)), month_key(F.lit(end_date))
            df = df.filter(F.col("order_month").between(*month_range))
        return df.select(_column_names("raw_orders"))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        reader = reader.option("recursiveFileLookup", "true")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single-file path, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))


def _column_names(table_name: str) -> list[str]:
    return StructType.fromDDL(INPUT_TABLES[table_name]).fieldNames()
