"""Exact running totals without sorting a whole table, or a whole group, in one task."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.sources.scratch import checkpointed

BUCKETS_PER_DOUBLING = 32
TIE_SALT_BUCKETS = 1_024
# Groups with up to this many rows are numbered by a plain sort within one task.
SMALL_GROUP = 10_000


def log_bucket(
    value: Column, buckets_per_doubling: int = BUCKETS_PER_DOUBLING
) -> Column:
    """Return a log-scale bucket index that is non-decreasing in `value`.

    Any bigint or amount falls in one of a few thousand buckets, and no pass over the data is
    needed to choose their boundaries.
    """
    as_double = value.cast("double")
    return F.floor(
        F.signum(as_double) * F.log2(F.abs(as_double) + 1) * buckets_per_doubling
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    measures: Sequence[str],
    chunk: Column | None = None,
) -> DataFrame:
    """Add `before_<measure>` (exclusive running total) and `all_<measure>` (group total).

    `df` must have one row per group and value of `order`; aggregate ties first. Each group is split
    into chunks of consecutive rows. Running sums are computed within each chunk, and a second window
    over the chunk totals supplies the offsets. `chunk` must be non-decreasing in `order`; it
    defaults to the log bucket of a numeric `order`. Neither `keys` nor `order` may be null.
    """
    chunked = df.withColumn("_chunk", log_bucket(order) if chunk is None else chunk)
    chunk_totals = chunked.groupBy(*keys, "_chunk").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    group_window = Window.partitionBy(*keys)
    preceding_chunks = group_window.orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = chunk_totals.select(
        *keys,
        "_chunk",
        *(
            F.sum(name).over(preceding_chunks).alias(f"before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"all_{name}") for name in measures),
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(order)
    preceding_rows = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = {
        f"before_{name}": F.zeroifnull(f"before_{name}")
        + F.zeroifnull(F.sum(name).over(preceding_rows))
        for name in measures
    }
    return (
        chunked.join(offsets, [*keys, "_chunk"]).withColumns(prefix_sums).drop("_chunk")
    )


def cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return frequency and cumulative counts for each distinct numeric `value` in each group.

    `rows` counts the value, `before_rows` all smaller values and `all_rows` the whole group.
    Exact ranks and percentiles can be derived from these three columns.
    """
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("rows"))
    return running_totals(checkpointed(counts), keys, F.col(value), ["rows"])


def with_row_number(
    df: DataFrame, order: Column, key: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row `number` by an integer `order`. Tie order is arbitrary but deterministic.

    `key` must be unique within its group. Its hash salts ties, so many rows can share a value.
    """
    salted = df.withColumn(
        "_step", order * TIE_SALT_BUCKETS + F.pmod(F.xxhash64(key), TIE_SALT_BUCKETS)
    )
    output_cols = [*df.columns, "number"]
    if not group_cols:
        return _number_rows_by_step(salted, key, group_cols).select(output_cols)

    salted = salted.filter(reduce(and_, map(F.isnotnull, [*group_cols, "_step"])))
    group_sizes = salted.groupBy(*group_cols).agg(F.count("*").alias("_rows"))
    large_groups = broadcast_if_small(
        checkpointed(group_sizes.filter(F.col("_rows") > SMALL_GROUP))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("_step", key)
    )
    small_group_rows = lookup_join(
        salted, large_groups, group_cols, "left_anti"
    ).withColumn("number", row_number)
    large_group_rows = _number_rows_by_step(
        checkpointed(lookup_join(salted, large_groups, group_cols, "left_semi")),
        key,
        group_cols,
    )
    return large_group_rows.select(output_cols).union(
        small_group_rows.select(output_cols)
    )


def _number_rows_by_step(
    salted: DataFrame, key: str, group_cols: Sequence[str]
) -> DataFrame:
    step_keys = [*group_cols, "_step"]
    offsets = cumulative_value_counts(salted, group_cols, "_step").select(
        *step_keys, "before_rows"
    )
    local_row_number = F.row_number().over(Window.partitionBy(step_keys).orderBy(key))
    return salted.join(offsets, step_keys).withColumn(
        "number", F.col("before_rows") + local_row_number
    )


def pareto_curve(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add each row's `rank` by descending `value`, the `cumulative` value and the `group_total`.

    Tied rows share a rank and a cumulative value, which includes them all. `df` is read
    more than once, so checkpoint it if it is expensive to compute.
    """
    value_totals = df.groupBy(*keys, value).agg(
        F.count("*").alias("rows"), F.sum(value).alias("sum")
    )
    curve = running_totals(value_totals, keys, -F.col(value), ["rows", "sum"]).select(
        *keys,
        value,
        (F.col("before_rows") + 1).alias("rank"),
        (F.col("before_sum") + F.col("sum")).alias("cumulative"),
        F.col("all_sum").alias("group_total"),
    )
    return lookup_join(df, curve, [*keys, value])
