"""Lag, lead and as-of joins that scale to keys with very long histories.

A window over a key's whole history would run in one task, so histories are bucketed by hour.
Most of the work happens within a bucket, and only one or two rows per bucket enter the per-key window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import SECONDS_PER_HOUR, time_bucket
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.sources.scratch import checkpointed

# Histories with up to this many rows, including duplicates, are searched as an array for each fact.
MAX_SHORT_HISTORY_SIZE = 64


def with_previous(
    df: DataFrame, key: str, time_col: str, value: Column, name: str
) -> DataFrame:
    """Add the `value` of the key's preceding row as `name`. Timestamps must be unique per key."""
    return _with_adjacent_value(df, key, time_col, F.asc(time_col), value, name)


def with_next(
    df: DataFrame, key: str, time_col: str, value: Column, name: str
) -> DataFrame:
    """Add the `value` of the key's following row as `name`. Timestamps must be unique per key."""
    return _with_adjacent_value(df, key, time_col, F.desc(time_col), value, name)


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    version: str = "created_at",
) -> DataFrame:
    """Join each fact to the attributes of its key's latest version at or before `time_col`.

    Returns one row per fact, with null attributes if no version matches. Versions with the same
    key and timestamp must be exact duplicates. The cost is linear in facts plus versions.
    """
    attributes = [name for name in versions.columns if name not in (key, version)]
    state = F.struct(F.col(version).alias("_since"), *attributes).alias("_state")
    states = checkpointed(versions.select(key, state))
    hot_keys = (
        states.groupBy(key)
        .count()
        .filter(F.col("count") > MAX_SHORT_HISTORY_SIZE)
        .select(key)
    )
    output_cols = [*facts.columns, *(f"_state.{name}" for name in attributes)]
    if hot_keys.isEmpty():
        return _lookup_in_histories(
            facts, _collect_histories(states, key), key, time_col
        ).select(output_cols)

    hot_keys = checkpointed(hot_keys)
    # Long histories are never collected into an array. An empty array marks their keys instead.
    histories = _collect_histories(
        lookup_join(states, hot_keys, [key], "left_anti"), key
    ).unionByName(hot_keys.withColumn("_history", F.array()))
    joined = checkpointed(_lookup_in_histories(facts, histories, key, time_col))
    unresolved = joined.filter("_is_long").drop("_state")
    lookup_times = unresolved.select(key, time_col).distinct()
    hot_key_states = lookup_join(states, hot_keys, [key], "left_semi").distinct()
    filled_states = _forward_fill_states(lookup_times, hot_key_states, key, time_col)
    resolved = lookup_join(unresolved, filled_states, [key, time_col], "left")
    return joined.filter(~F.col("_is_long")).unionByName(resolved).select(output_cols)


def _collect_histories(states: DataFrame, key: str) -> DataFrame:
    return states.groupBy(key).agg(F.collect_set("_state").alias("_history"))


def _lookup_in_histories(
    facts: DataFrame, histories: DataFrame, key: str, time_col: str
) -> DataFrame:
    eligible_states = F.filter(
        "_history", lambda state: state["_since"] <= F.col(time_col)
    )
    return lookup_join(
        facts, broadcast_if_small(checkpointed(histories)), [key], "left"
    ).select(
        *facts.columns,
        F.array_max(eligible_states).alias("_state"),
        F.array_size("_history").eqNullSafe(0).alias("_is_long"),
    )


def _forward_fill_states(
    lookup_times: DataFrame, states: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return each key's state as of each of its distinct `lookup_times`."""
    events = (
        lookup_times.withColumn("_is_asked", F.lit(True))
        .unionByName(
            states.withColumn(time_col, F.col("_state._since")),
            allowMissingColumns=True,
        )
        .withColumn("_hour", time_bucket(time_col, SECONDS_PER_HOUR))
    )
    preceding_hours = (
        Window.partitionBy(key)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = (
        events.groupBy(key, "_hour")
        .agg(F.max("_state").alias("_state"))
        .withColumn("_state", F.last("_state", ignorenulls=True).over(preceding_hours))
    )
    # Nulls sort first: each hour starts with its initial state, and versions precede lookups on ties.
    fill_window = (
        Window.partitionBy(key, "_hour")
        .orderBy(time_col, "_is_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.unionByName(initial_states, allowMissingColumns=True)
        .withColumn("_state", F.last("_state", ignorenulls=True).over(fill_window))
        .filter("_is_asked")
        .select(key, time_col, "_state")
    )


def _with_adjacent_value(
    df: DataFrame, key: str, time_col: str, order: Column, value: Column, name: str
) -> DataFrame:
    hour_window = Window.partitionBy(key, "_hour").orderBy(order)
    flagged = df.withColumn(
        "_hour", time_bucket(time_col, SECONDS_PER_HOUR)
    ).withColumns(
        {
            name: F.lag(value).over(hour_window),
            "_opens": F.lag(time_col).over(hour_window).isNull(),
            "_closes": F.lead(time_col).over(hour_window).isNull(),
        }
    )
    is_boundary = F.col("_opens") | F.col("_closes")
    cross_hour_lag = F.lag(value).over(Window.partitionBy(key).orderBy(order))
    boundary_rows = flagged.filter(is_boundary).withColumn(
        name, F.when(F.col("_opens"), cross_hour_lag).otherwise(F.col(name))
    )
    return (
        flagged.filter(~is_boundary)
        .unionByName(boundary_rows)
        .drop("_hour", "_opens", "_closes")
    )
