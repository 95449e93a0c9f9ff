"""Compact surrogate keys that replace repeated strings to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_key(
    distinct_values: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> Column:
    """Return a key that uniquely identifies the values of `columns` in each `within` group.

    `distinct_values` must have one row per combination of `columns` and `within`. It is evaluated
    eagerly, so pass a checkpoint. A hash is used only if it has no collisions; otherwise the key
    falls back to a struct of the values.
    """
    # Spark's hash functions skip nulls, so hash a null indicator for each column too.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    for key in (F.hash(*hash_inputs), F.xxhash64(*hash_inputs)):
        if (
            distinct_values.groupBy(*within, key)
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        ):
            return key
    return F.struct(*columns)
