"""Iterative sigma clipping: remove each day's outliers and repeat until none are flagged.

Each pass retains a contiguous range of amounts, so passes run on daily histograms. Order rows
are only read to build the histograms and to label the outliers at the end.
"""

from bisect import bisect_left, bisect_right
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from math import isqrt, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.anomalies.zscores import Z_THRESHOLD
from tillhouse.facts import get_current_sales
from tillhouse.functions.moments import MOMENT_COLUMNS, moment_sums
from tillhouse.functions.money import cents
from tillhouse.operators.calendar import broadcast_dates
from tillhouse.operators.joins import lookup_join
from tillhouse.session import register_module_for_executors
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop

# Approximate limit on the distinct amounts a task receives for one day. The tails are sent in
# full and the middle as aggregated sums. If clipping reaches the middle bin, Spark re-aggregates
# the remaining amounts.
AMOUNTS_PER_TASK = 200_000

# A pass evaluates amounts in [`lowest`, `highest`] and retains those in [`kept_from`, `kept_to`],
# all in cents. `is_open` means Spark must re-aggregate the day before the next pass.
CLIPPING_PASS_SCHEMA = pa.schema(
    {
        "order_day": pa.date32(),
        "round_number": pa.int32(),
        "mean": pa.float64(),
        "stddev": pa.float64(),
        "lowest": pa.int64(),
        "highest": pa.int64(),
        "kept_from": pa.int64(),
        "kept_to": pa.int64(),
        "is_open": pa.bool_(),
    }
)


def order_anomalies_clipped(
    spark: SparkSession, source_dir: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Flag outliers in current orders by sigma clipping, so one extreme can't mask the others."""
    return clip_daily_amounts(
        get_current_sales(Shop(spark, source_dir).orders()), threshold
    )


def clip_daily_amounts(
    sales: DataFrame,
    threshold: float = Z_THRESHOLD,
    amounts_per_task: int = AMOUNTS_PER_TASK,
) -> DataFrame:
    """Return each outlier order with the pass number that flagged it and its z-score in that pass."""
    orders = checkpointed(sales.select("order_id", "order_day", "total_amount"))
    amount = cents("total_amount")
    histogram = orders.groupBy("order_day", amount.alias("amount")).count()
    passes = _run_clipping_passes(histogram, Fraction(str(threshold)), amounts_per_task)

    final_bounds = passes.groupBy("order_day").agg(
        F.max("kept_from").alias("kept_from"), F.min("kept_to").alias("kept_to")
    )
    is_inlier = amount.between(F.col("kept_from"), F.col("kept_to"))
    in_pass_range = amount.between(F.col("lowest"), F.col("highest"))
    outliers = orders.join(broadcast_dates(final_bounds), "order_day").where(~is_inlier)
    score = (amount - F.col("mean")) / F.col("stddev")
    return (
        lookup_join(outliers.select(orders.columns), passes, ["order_day"])
        .where(in_pass_range & ~is_inlier)
        .select(
            "order_id",
            "order_day",
            "total_amount",
            "round_number",
            score.alias("z_score"),
        )
    )


def _run_clipping_passes(
    histogram: DataFrame, threshold: Fraction, amounts_per_task: int
) -> DataFrame:
    """Clip until every day converges and return the passes that flagged outliers."""
    pass_batches = []
    histogram = histogram.withColumn("done", F.lit(0))
    while True:
        histogram = checkpointed(histogram)
        pass_batches.append(
            checkpointed(_compute_next_passes(histogram, threshold, amounts_per_task))
        )
        pending_days = pass_batches[-1].where("is_open")
        if pending_days.isEmpty():
            return reduce(DataFrame.union, pass_batches)
        histogram = (
            histogram.join(broadcast_dates(pending_days), "order_day")
            .where(F.col("amount").between(F.col("kept_from"), F.col("kept_to")))
            .select("order_day", "amount", "count", F.col("round_number").alias("done"))
        )


def _compute_next_passes(
    histogram: DataFrame, threshold: Fraction, amounts_per_task: int
) -> DataFrame:
    """Clip each day using one bin per amount, merging a large day's middle range into one bin."""
    register_module_for_executors(__name__)
    percentiles = F.percentile_approx(
        "amount", [percent / 100 for percent in range(101)]
    )
    tail_percent = F.floor(50 * amounts_per_task / F.count("*")).cast("int")
    middle_ranges = histogram.groupBy("order_day").agg(
        (tail_percent < 50).alias("is_large"),
        F.get(percentiles, tail_percent).alias("middle_from"),
        F.get(percentiles, 100 - tail_percent).alias("middle_to"),
    )
    in_middle = F.col("amount").between(F.col("middle_from"), F.col("middle_to"))
    bin_key = F.when(~(F.col("is_large") & in_middle), F.col("amount")).alias("cell")
    return (
        histogram.join(broadcast_dates(middle_ranges), "order_day")
        .groupBy("order_day", "done", bin_key)
        .agg(
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
            *moment_sums(F.col("amount"), copies=F.col("count")),
        )
        .groupBy("order_day")
        .applyInArrow(
            lambda bins: _clip_day(bins, threshold),
            from_arrow_schema(CLIPPING_PASS_SCHEMA),
        )
    )


def _clip_day(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Clip one day with exact integer arithmetic until it converges or a bin must be split."""
    bins = table.sort_by("lowest").to_pydict()
    day = bins["order_day"][0]
    pass_number = bins["done"][0]
    bin_mins = bins["lowest"]
    bin_maxes = bins["highest"]
    prefix_sums = [
        list(accumulate(map(int, bins[name]), initial=0)) for name in MOMENT_COLUMNS
    ]

    passes, start, stop, needs_rebinning = [], 0, len(bin_mins), False
    while start < stop and not needs_rebinning:
        count, total, sum_squares = (sums[stop] - sums[start] for sums in prefix_sums)
        scaled_variance = count * sum_squares - total**2
        scaled_margin = isqrt(int(threshold**2 * scaled_variance))
        lower_bound = -((scaled_margin - total) // count)
        upper_bound = (total + scaled_margin) // count
        lowest = bin_mins[start]
        highest = bin_maxes[stop - 1]
        if lower_bound <= lowest and highest <= upper_bound:
            break
        start = bisect_left(bin_maxes, lower_bound, start, stop)
        stop = bisect_right(bin_mins, upper_bound, start, stop)
        needs_rebinning = start < stop and (
            bin_mins[start] < lower_bound or bin_maxes[stop - 1] > upper_bound
        )
        pass_number += 1
        mean = total / count
        stddev = sqrt(scaled_variance) / count
        passes.append(
            (
                day,
                pass_number,
                mean,
                stddev,
                lowest,
                highest,
                lower_bound,
                upper_bound,
                needs_rebinning,
            )
        )
    return pa.Table.from_struct_array(pa.array(passes, pa.struct(CLIPPING_PASS_SCHEMA)))
