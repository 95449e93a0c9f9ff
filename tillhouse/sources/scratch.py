"""Materializes intermediate results on shared storage so they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder, TemporaryFolder


def shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _local_fallback_folder(spark).path)
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create an empty temporary folder under the shared checkpoint directory."""
    return TemporaryFolder(Folder(spark, shared_dir(spark)), prefix)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to avoid recomputing it when it is reused or iterated on."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, folder: Folder, compression: str | None = None
) -> DataFrame:
    """Write `df` to Parquet under `folder` and read it back in the folder's Spark session.

    This costs more than a checkpoint, but gives readers column pruning and accurate size estimates.
    """
    path = f"{folder.path}/{uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return folder.spark.read.schema(df.schema).parquet(path)


def _local_fallback_folder(spark: SparkSession) -> Folder:
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_root = Folder(spark, f"file:{tempfile.gettempdir()}")
    return TemporaryFolder(temp_root, "tillhouse").discard_at_exit()
