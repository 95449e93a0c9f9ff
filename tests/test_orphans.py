"""Test orphan key detection on synthetic data."""

from tests.support.comparison import values
from tests.support.runs import get_physical_plan, settings
from tillhouse.quality.consistency import find_orphan_keys


def test_finds_orphan_keys_with_one_shuffle_and_no_sort(spark):
    schema = "key string, created_at int"
    df = spark.createDataFrame(
        [("a", 5), ("a", 3), ("a", 3), ("b", 2), (None, 1)], schema
    )
    reference_df = spark.createDataFrame(
        [("b", 9), ("b", None), ("A", 0), (None, 0)], schema
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        orphans_df = find_orphan_keys("check", df, reference_df, "key")
        plan = get_physical_plan(orphans_df)
    assert values(orphans_df, *orphans_df.columns) == [("check", "a", 3, 3)]
    assert plan.count("Exchange ") == 1 and "Sort" not in plan
