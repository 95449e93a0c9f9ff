"""Merge-on-read tables keyed by customer.

A batch's customers are spread across all partitions, so updating them in place would cost as much
as a full rewrite. Instead, each batch appends its rows as one revision, readers select the latest
revision per key, and revisions are periodically compacted.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import matching
from tillhouse.sources.tables import LOAD_ID, TableSpec, by_hash
from tillhouse.sources.warehouse import Warehouse

BUCKETS_SETTING = "spark.tillhouse.customerBuckets"
DEFAULT_BUCKETS = 16
FOLD_EVERY = 32
CURRENT_ROWS_SQL = """
    SELECT {columns}
    FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY revision DESC) AS _age FROM {{table}})
    WHERE _age = 1 AND NOT is_deleted
"""


def revision_table_spec(view_name: str, columns: str) -> TableSpec:
    """Build the spec of the table backing `view_name`. `columns` must include `customer_id`."""
    schema_ddl = f"{columns}, revision int, is_deleted boolean"
    partitioning = by_hash("customer_bucket", "customer_id", DEFAULT_BUCKETS)
    return TableSpec(
        f"{view_name}_revisions",
        schema_ddl,
        ("customer_id",),
        partitioning,
        appended=True,
    )


class RevisionTable:
    """A merge-on-read table exposing each key's latest revision, which may have several rows.

    The number of buckets is taken from the session's `BUCKETS_SETTING` when the table is created.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        keys: Sequence[str] = ("customer_id",),
    ):
        metadata = warehouse.progress(spec.name)
        configured_buckets = int(
            warehouse.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        metadata.write_note("layout", {"buckets": configured_buckets})
        partitioning = by_hash(
            "customer_bucket", "customer_id", metadata.read_note("layout")["buckets"]
        )
        self._table = warehouse.table(replace(spec, partition=partitioning))
        self._warehouse = warehouse
        self._keys = list(keys)
        self.name = spec.name.removesuffix("_revisions")
        self.columns = self._table.columns[:-2]

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self._current(self._table.read())

    def offer_view(self) -> DataFrame:
        """Register the current rows as a view under the table's name, and return them."""
        query = CURRENT_ROWS_SQL.format(
            columns=", ".join(self.columns), keys=", ".join(self._keys)
        )
        return self._warehouse.offer_view(self.name, self._table.spec, query)

    def rows_of(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows matching `lookup_keys`, which has a subset of the key columns.

        Unused columns are pruned, as are unneeded buckets if `lookup_keys` has `customer_id`.
        Only the matching rows are sorted.
        """
        buckets = (
            self._table.partitions_of(lookup_keys)
            if "customer_id" in lookup_keys.columns
            else None
        )
        return self._current(matching(self._table.read(buckets), lookup_keys))

    def has_applied(self, change_id: str) -> bool:
        return self._table.has_applied(change_id)

    def revise(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        change_id: str | None = None,
    ) -> None:
        """Upsert `df` by key, and write tombstones for keys in `deleted` that aren't in `df`.

        Safe to retry after a failure, and a no-op if `change_id` has already been applied.
        """
        revision = self._table.changes_applied()
        df = df.select(self.columns).withColumn("is_deleted", F.lit(False))
        if deleted is not None:
            tombstone_keys = deleted.select(self._keys).subtract(df.select(self._keys))
            df = df.unionByName(
                tombstone_keys.withColumn("is_deleted", F.lit(True)), True
            )
        revision_df = df.withColumn("revision", F.lit(revision))
        self._table.append(revision_df, change_id or f"revision-{revision}")
        if (revision + 1) % FOLD_EVERY == 0:
            self.fold()

    def fold(self) -> None:
        """Compact the table, dropping superseded rows and tombstones."""
        stored_df = self._table.read()
        metadata_columns = {
            "revision": F.lit(0),
            "is_deleted": F.lit(False),
            LOAD_ID: F.lit("folded"),
        }
        self._table.rewrite(
            self.read().withColumns(metadata_columns),
            self._table.partitions_of(stored_df),
        )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        """Return the current rows, ignoring any uncommitted revision (a retry overwrites it)."""
        revision_rank = F.rank().over(
            Window.partitionBy(self._keys).orderBy(F.desc("revision"))
        )
        committed_df = stored_df.filter(
            F.col("revision") < self._table.changes_applied()
        )
        current_df = (
            committed_df.withColumn("_age", revision_rank)
            .filter("_age = 1")
            .filter(~F.col("is_deleted"))
        )
        return current_df.select(self.columns)
