"""Run streaming queries and pass their micro-batches to batch table writers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.scratch import create_scratch_folder, materialize_to_parquet
from tillhouse.sources.warehouse import Warehouse

# State grows with the number of orders, so it is kept on disk rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_session_conf_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size for a file stream.

    By default the stream processes all available files in one batch and stops. If `every` is set,
    for example to '1 minute', it keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    every: str | None = None


DEFAULT_TRIGGER = Pace()


def run_stream(
    stream_df: DataFrame,
    checkpoint_name: str,
    warehouse: Warehouse,
    trigger_config: Pace,
    apply_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Run a streaming query from its checkpoint in the warehouse and block until it terminates.

    `apply_batch` receives each non-empty batch and its name. On restart, Spark replays the last
    batch with the same rows and name, so `apply_batch` must be idempotent. Each batch is first
    materialized to Parquet so that it is computed only once and downstream steps can use adaptive
    query execution, which Spark disables within a stateful stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with create_scratch_folder(warehouse.spark, "batch") as folder:
            batch_df = materialize_to_parquet(batch_df, folder)
            if not batch_df.isEmpty():
                apply_batch(batch_df, f"batch-{batch_id}")

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.progress(checkpoint_name).path)
        .trigger(**trigger)
    )
    with _apply_state_store_defaults(warehouse.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_earliest_order_records(orders: DataFrame, *columns: str) -> DataFrame:
    """Emit each order's earliest record once. Requires update mode and a stream in `created_at` order.

    `dropDuplicates` would keep an arbitrary version when several share a batch. An aggregation
    keeps the earliest, but re-emits it whenever the order reappears. To suppress those updates, it
    also tracks the order's first and last batch timestamps, which are equal only in its first batch.
    """
    return (
        orders.withColumn("batch_time", F.current_timestamp())
        .groupBy("order_id")
        .agg(
            F.min_by(F.struct("created_at", *columns), "created_at").alias("row"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("order_id", "row.*")
    )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set missing state store configs on the session so a starting query can copy them."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _session_conf_lock:
        missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
