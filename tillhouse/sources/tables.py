"""Typed, partitioned and sorted Parquet tables with idempotent writes.

The tables are plain Parquet folders that any engine can read. All changes to them go through
Spark's own writer, and each table expects one writer at a time.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import month_key, utc_date
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.sources.folders import Folder, TemporaryFolder
from tillhouse.sources.writes import run_concurrently

log = logging.getLogger(__name__)

LOAD_ID = "load_id"


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the expression that derives it.

    Its values come from the calendar or a fixed range, so cardinality is low enough to collect.
    """

    name: str
    kind: str
    value: Callable[[], Column]
    many_small: bool = False


def by_month(name: str, timestamp_column: str) -> Partitioning:
    """Partition by the UTC month (yyyyMM) of a timestamp column."""
    return Partitioning(name, "int", lambda: month_key(utc_date(timestamp_column)))


def by_month_of_date(name: str, date_column: str) -> Partitioning:
    """Partition by the month (yyyyMM) of a date column."""
    return Partitioning(name, "int", lambda: month_key(date_column))


def by_hash(name: str, key_column: str, num_buckets: int) -> Partitioning:
    """Partition by a hash of `key_column`, for tables with no natural date column."""
    return Partitioning(
        name, "int", lambda: F.pmod(F.xxhash64(key_column), F.lit(num_buckets))
    )


ORDER_MONTH = by_month("order_month", "order_date")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and physical layout.

    `stamp` names an audit column populated with the write timestamp. An `appended` table stores
    each load in its own partition, so a retried load overwrites its earlier attempt.
    """

    name: str
    columns: str
    sort_by: tuple[str, ...]
    partition: Partitioning | None = None
    stamp: str | None = None
    appended: bool = False

    @property
    def partition_columns(self) -> dict[str, str]:
        columns = {self.partition.name: self.partition.kind} if self.partition else {}
        return columns | ({LOAD_ID: "string"} if self.appended else {})

    @property
    def stored_columns(self) -> str:
        extra_columns = (
            {self.stamp: "timestamp"} if self.stamp else {}
        ) | self.partition_columns
        return ", ".join(
            [
                self.columns,
                *(f"{name} {dtype}" for name, dtype in extra_columns.items()),
            ]
        )


class Table:
    """A warehouse table. Use `Warehouse.table` to obtain an instance."""

    def __init__(
        self,
        root: Folder,
        spec: TableSpec,
        on_change: Callable[["Table", str | None], None],
    ):
        self.spec = spec
        self.spark = root.spark
        self.folder = root / f"{spec.name}.parquet"
        self.columns = StructType.fromDDL(spec.columns).fieldNames()
        self._schema = StructType.fromDDL(spec.stored_columns)
        self._applied = root / f"_applied/{spec.name}"
        self._staging = root / f"_staging/{spec.name}"
        self._on_change = on_change

    def stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions, including the audit timestamp and partition columns."""
        reader = self.spark.read.schema(self._schema)
        if partitions is None:
            return reader.parquet(self.folder.path)
        paths = [
            self._partition_path(value)
            for value in self._present().intersection(partitions)
        ]
        return reader.option("basePath", self.folder.path).parquet(*sorted(paths))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions, with the declared columns only."""
        return self.stored(partitions).select(self.columns)

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows appended by the given load."""
        return self.stored().filter(F.col(LOAD_ID) == load_id).select(self.columns)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partition values for `df`, or its load IDs if the spec has no partitioning."""
        partition_expr = (
            self.spec.partition.value() if self.spec.partition else F.col(LOAD_ID)
        )
        values = df.select(partition_expr.cast("string")).distinct()
        return sorted(value for (value,) in values.collect())

    def partitions_of_load(self, load_id: str) -> list[dict[str, str]]:
        """Return a column-to-value mapping for each partition written by the given load."""
        load_dir = f"{LOAD_ID}={load_id}"
        partition = self.spec.partition
        if partition is None:
            return [{LOAD_ID: load_id}] if (self.folder / load_dir).exists() else []
        return [
            {partition.name: value, LOAD_ID: load_id}
            for value in self._present()
            if (self.folder / f"{partition.name}={value}/{load_dir}").exists()
        ]

    def has_applied(self, change_id: str) -> bool:
        """Return whether the load or other change with this ID has been committed."""
        return self._applied.read_note(change_id) is not None

    def changes_applied(self) -> int:
        """Return the number of committed loads and other changes."""
        return len(self._applied.notes())

    def replace(self, df: DataFrame, change_id: str | None = None) -> None:
        """Overwrite the whole table with `df`, which must not read from this table."""
        self._overwrite(self._conform(df), "static")
        self._record(change_id)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`, which must not read from this table."""
        self._overwrite(self._conform(df), "dynamic")

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append `df` as one load. Retries with the same `load_id` are idempotent."""
        if not self.spec.appended:
            raise ValueError(f"{self.spec.name} doesn't take appends")
        if self.has_applied(load_id):
            log.info("%s already holds load %s", self.spec.name, load_id)
            return
        self._overwrite(
            self._conform(df.withColumn(LOAD_ID, F.lit(load_id))), "dynamic", load_id
        )
        self._record(load_id)

    def upsert(
        self,
        df: DataFrame,
        keys: DataFrame,
        on: Sequence[str],
        change_id: str | None = None,
    ) -> None:
        """Replace the stored rows matching `keys` with `df`, deleting keys that have no new rows.

        `keys` must cover both the old and new partition of every key, so it needs the partition's
        source columns as well as the join keys in `on`. Other partitions aren't touched.
        """
        partitions = self.partitions_of(keys)
        df = self._conform(df)
        if existing_partitions := self._present().intersection(partitions):
            upsert_keys = broadcast_if_small(keys.select(*on))
            df = df.unionByName(
                self.stored(existing_partitions).join(
                    upsert_keys, list(on), "left_anti"
                )
            )
        self.rewrite(df, partitions, change_id)

    def rewrite(
        self, df: DataFrame, partitions: Sequence[str], change_id: str | None = None
    ) -> None:
        """Overwrite `partitions` with `df`, which may read from this table.

        The data is fully staged before any stored row is modified. After a failure, either the
        table is unchanged or the next writer finds the staged data and finishes publishing it.
        If a `change_id` was given, `has_applied` distinguishes the two cases.
        """
        if not partitions:
            return
        if change_id is None and self._present().isdisjoint(partitions):
            self.replace_partitions(df)
            return
        staging_dir = TemporaryFolder(self._staging, "rewrite")
        try:
            self._conform(df).write.parquet((staging_dir / "rows").path)
        except Exception:
            staging_dir.discard()
            raise
        staging_dir.write_note(
            "staged", {"partitions": list(partitions), "change_id": change_id}
        )
        self._publish(staging_dir)
        staging_dir.discard()

    def finish_interrupted_rewrite(self) -> None:
        """Publish rows that an earlier writer staged but didn't finish publishing."""
        for name in self._staging.names():
            staging_dir = self._staging / name
            if staging_dir.read_note("staged") and not self.has_applied(name):
                log.warning("finishing an interrupted rewrite of %s", self.spec.name)
                self._publish(staging_dir)

    def _publish(self, staging_dir: Folder) -> None:
        manifest = staging_dir.read_note("staged")
        staged_df = self.spark.read.schema(self._schema).parquet(
            (staging_dir / "rows").path
        )
        existing_partitions = self._present()
        replaced_partitions = existing_partitions.intersection(manifest["partitions"])
        if replaced_partitions == existing_partitions:
            self._overwrite(staged_df, "static")
        else:
            # Dynamic overwrite only replaces the leaf partitions that receive new rows.
            overwritten_partitions = (
                [] if self.spec.appended else self.partitions_of(staged_df)
            )
            self._empty(replaced_partitions.difference(overwritten_partitions))
            self._overwrite(staged_df, "dynamic")
        self._record(manifest["change_id"])
        self._record(staging_dir.name)

    def _present(self) -> set[str]:
        name_parts = (name.partition("=") for name in self.folder.names())
        return {
            value
            for column, _, value in name_parts
            if column in self.spec.partition_columns
        }

    def _partition_path(self, value: str) -> str:
        top_level_column, *_ = self.spec.partition_columns
        return f"{self.folder.path}/{top_level_column}={value}"

    def _record(self, change_id: str | None) -> None:
        if change_id:
            self._applied.write_note(change_id, {})

    def _empty(self, partitions: Collection[str]) -> None:
        top_level_column, *subpartition_columns = self.spec.partition_columns
        empty_df = self.stored(partitions=[]).drop(top_level_column)

        def truncate_partition(value: str) -> None:
            empty_df.write.parquet(
                self._partition_path(value), "overwrite", subpartition_columns
            )

        run_concurrently(
            self.spark, (partial(truncate_partition, value) for value in partitions)
        )

    def _overwrite(
        self, df: DataFrame, overwrite_mode: str, load_id: str | None = None
    ) -> None:
        writer = self._arrange(df).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.folder.path, "overwrite", list(self.spec.partition_columns))
        self._on_change(self, load_id)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort to avoid small files, splitting large partitions across tasks."""
        partition = self.spec.partition
        if partition is None:
            # A global sort is only possible when the whole table is written at once.
            if not self.spec.appended:
                return df.orderBy(*self.spec.sort_by)
        elif partition.many_small:
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, partition.name
            )
        else:
            df = df.hint("rebalance", partition.name)
        return df.sortWithinPartitions(*self.spec.partition_columns, *self.spec.sort_by)

    def _conform(self, df: DataFrame) -> DataFrame:
        if self.spec.stamp and self.spec.stamp not in df.columns:
            df = df.withColumn(self.spec.stamp, F.current_timestamp())
        if self.spec.partition:
            df = df.withColumn(self.spec.partition.name, self.spec.partition.value())
        return df.select(
            [F.col(field.name).cast(field.dataType) for field in self._schema]
        )
