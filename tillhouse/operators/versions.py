"""Deduplication and change detection for append-only, versioned tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import checkpointed


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group by `order`, with the row number in `place`.

    Spark runs a filtered `row_number` as a window group limit on both sides of the shuffle. Each map
    task emits at most `limit` rows per group, so no task receives all rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)


def get_latest_records(
    rows: DataFrame,
    *keys: str,
    version: str = "created_at",
    ties: Sequence[Column] = ()
) -> DataFrame:
    """Return the row with the highest `version` for each key, using `ties` as tiebreakers."""
    return top_per_group(rows, keys, [F.desc(version), *ties], 1).drop("place")


def get_earliest_records(
    rows: DataFrame, *keys: str, version: str = "created_at"
) -> DataFrame:
    """Return the row with the lowest `version` for each key."""
    return top_per_group(rows, keys, [version], 1).drop("place")


def detect_changes(
    incoming: DataFrame, stored: DataFrame, key: str, version: str = "created_at"
) -> DataFrame:
    """Return the incoming inserts and updates, each with the row it replaces in a `stored` struct.

    Both inputs must have one row per key. The struct is null for new keys. Pass only the stored
    rows that match the incoming keys, projected to the required columns.
    """
    existing = stored.select(key, F.struct(*stored.columns).alias("stored"))
    is_newer = F.isnull("stored") | (F.col(version) > F.col("stored")[version])
    return checkpointed(incoming.join(existing, key, "left").filter(is_newer))


def union_old_and_new(changes: DataFrame) -> DataFrame:
    """Union the old and new rows from `detect_changes`, projected to the stored columns."""
    old_rows = changes.filter(F.isnotnull("stored")).select("stored.*")
    return changes.select(old_rows.columns).union(old_rows)
