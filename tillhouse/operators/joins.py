"""Join helpers that let Spark split skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 * 2**20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a `lookup` table that has few rows per key.

    Adaptive query execution (AQE) broadcasts `lookup` if it is small at runtime, and otherwise
    splits a hot key across tasks. Skew handling requires both sides to come directly from a shuffle,
    but a table just aggregated by the join keys would reuse its partitioning. Adding a hash of the
    keys to the join condition forces a shuffle on both sides without changing the result.
    """
    key_hash = F.hash(*keys)
    left = rows.withColumn("_route", key_hash)
    right = lookup.withColumn("_route", key_hash)
    return left.join(right, ["_route", *keys], how).drop("_route")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the estimated size of `df` is at most `limit` bytes.

    This scans `df`, so it should be cheap to read. AQE only learns one side's size while already
    shuffling the other. When joining a day's keys to years of stored rows, estimating the size up
    front avoids shuffling the stored rows.
    """
    column_sizes = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string"))) for name in df.columns
    )
    (total_bytes,) = df.agg(F.sum(sum(size + 16 for size in column_sizes))).first()
    return F.broadcast(df) if (total_bytes or 0) <= limit else df


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys` on all columns of `keys`, which is read twice."""
    return lookup_join(
        rows, broadcast_if_small(keys), keys.columns, "left_semi"
    ).select(rows.columns)
