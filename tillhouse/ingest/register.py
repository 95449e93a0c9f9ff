"""Tracks the feed records ingested into a raw table, stored separately to survive compaction.

A load records its start, writes its rows, and registers its records last. A load interrupted in
between is unsettled: the rows it wrote are the only evidence that its records were ingested, so
later loads check those rows, and compaction skips them, until the records are registered.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources import schemas
from tillhouse.sources.tables import Table, TableSpec
from tillhouse.sources.warehouse import Warehouse


class IngestRegistry:
    """Registry of the records loaded into one raw table or its quarantine table."""

    def __init__(self, warehouse: Warehouse, raw_spec: TableSpec):
        spec = TableSpec(
            f"loaded_{raw_spec.name}",
            schemas.FEED_ENVELOPE,
            ("file_name", "feed_id"),
            appended=True,
        )
        self._records = warehouse.table(spec)
        self._started = warehouse.progress(f"{spec.name}/started")
        self._settled = warehouse.progress(f"{spec.name}/settled")

    def unknown(self, feed: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the records in `feed` that match no registered record on `key_columns`."""
        if not self._records.changes_applied():
            return feed
        # Record ids and file names follow arrival order, so min/max statistics prune old loads.
        min_key, max_key = feed.agg(
            F.min(key_columns[0]), F.max(key_columns[0])
        ).first()
        registered = self._records.read().filter(
            F.col(key_columns[0]).between(min_key, max_key)
        )
        return feed.join(registered, list(key_columns), "left_anti")

    def start(self) -> str:
        """Record the start of a new load and return its id."""
        load_id = f"feed-{uuid4().hex}"
        self._started.write_note(load_id, {})
        return load_id

    def unsettled(self) -> list[str]:
        """Return the ids of loads that may have written rows for unregistered records."""
        return sorted(set(self._started.notes()) - set(self._settled.notes()))

    def finish(
        self, load_id: str, records: DataFrame | None, tables: Sequence[Table]
    ) -> None:
        """Register a load's records and mark it as settled.

        Also settles any interrupted load whose rows in `tables` are now all registered.
        """
        if records is not None:
            self._records.append(records, load_id)
        self._settled.write_note(load_id, {})
        for unsettled_id in self.unsettled():
            registered, load_dfs = self._records.read(), (
                table.read_load(unsettled_id) for table in tables
            )
            if all(
                df.join(registered, "feed_id", "left_anti").isEmpty() for df in load_dfs
            ):
                self._settled.write_note(unsettled_id, {})
