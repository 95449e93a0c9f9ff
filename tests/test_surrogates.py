"""Test surrogate key generation on synthetic string columns."""

import pytest
from pyspark.sql import functions as F

from tillhouse.operators.surrogates import surrogate_key

STRING_PAIRS = [
    ("a", None),
    (None, "a"),
    ("a", ""),
    ("", "a"),
    ("ab", "c"),
    ("a", "bc"),
    (None, None),
]


@pytest.mark.parametrize(
    ("clashing", "kind"),
    [([], "integer"), (["hash"], "long"), (["hash", "xxhash64"], "struct")],
)
def test_selects_narrowest_collision_free_key_type(spark, monkeypatch, clashing, kind):
    for name in clashing:
        monkeypatch.setattr(F, name, lambda column, *other_columns: F.length(column))
    df = spark.createDataFrame(STRING_PAIRS, "name string, category string")
    keys_df = df.select(surrogate_key(df, df.columns))
    assert keys_df.schema[0].dataType.typeName() == kind
    assert keys_df.distinct().count() == len(STRING_PAIRS)


def test_allows_duplicate_keys_across_groups(spark):
    df = spark.createDataFrame(
        [("p", "a"), ("q", "a"), (None, "a")], "id string, name string"
    )
    keys_df = df.select(surrogate_key(df, ["name"], within=["id"]))
    assert keys_df.schema[0].dataType.typeName() == "integer"
