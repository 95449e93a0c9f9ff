"""Read folders of incoming text files into the same schema as the feed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.parsing import parse_csv_fields
from tillhouse.sources.folders import Folder
from tillhouse.sources.schemas import CUSTOMER_TEXT


def read_text_records(
    spark: SparkSession, folder: str, files: list[str] | None = None
) -> DataFrame:
    """Read one record per line from `files`, or from every file in `folder` by default.

    `received_at` is the file's modification time. `feed_id` is a hash of the file's relative path,
    the line and its occurrence number, so it is stable when a file is touched, appended to, or
    split across tasks.
    """
    lines = spark.read.text(
        folder if files is None else files, recursiveFileLookup=True
    )
    depth = len(Folder(spark, folder).qualified().path.replace("//", "/").split("/"))
    parts = F.split(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "/+"
    )
    rel_path = F.array_join(
        F.slice(parts, F.least(F.lit(depth + 1), F.size(parts)), F.size(parts)), "/"
    )
    received_at = F.col("_metadata.file_modification_time").alias("received_at")
    return (
        lines.groupBy(
            rel_path.alias("file_name"), received_at, F.col("value").alias("body")
        )
        .count()
        .withColumn("occurrence", F.explode(F.sequence(F.lit(1), "count")))
        .select(
            F.xxhash64("file_name", "body", "occurrence").alias("feed_id"),
            "file_name",
            "received_at",
            "body",
        )
    )


def with_customer_fields(records: DataFrame) -> DataFrame:
    """Ensure customer records have both a CSV `body` column and the parsed field columns.

    All fields are null for an unparseable line; `body` is null if the input didn't include it.
    """
    if "body" not in records.columns:
        records = records.withColumn("body", F.lit(None).cast("string"))
    if "customer_id" in records.columns:
        return records
    field_names = StructType.fromDDL(CUSTOMER_TEXT).fieldNames()
    parsed = records.withColumn(
        "fields", parse_csv_fields(F.col("body"), len(field_names))
    )
    fields = {name: F.col("fields")[index] for index, name in enumerate(field_names)}
    return parsed.withColumns(fields).drop("fields")
