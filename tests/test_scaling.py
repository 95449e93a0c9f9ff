"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.runs import get_physical_plan, settings
from tillhouse.facts import current_lines, get_current_sales
from tillhouse.ingest.merges import CURRENT_CUSTOMERS, merge_customers
from tillhouse.ingest.raw_layer import RAW_ORDERS, as_raw_rows
from tillhouse.operators.joins import broadcast_if_small, lookup_join, matching
from tillhouse.products import mart
from tillhouse.sales.daily import summarise_days
from tillhouse.sources.revisions import RevisionTable
from tillhouse.sources.shop import Shop

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def source(spark, data_dir) -> Shop:
    return Shop(spark, str(data_dir / "sf0.001"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_join_key_is_split_across_tasks(spark, how):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    text = F.md5(F.col("id").cast("string")).alias("text")
    skewed_df = spark.range(0, 90_000, 1, 16).select(key, text)
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
    sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("text")
    )
    partition_shares = [row.rows / 90_000 for row in sizes_df.collect()]
    assert sum(partition_shares) == pytest.approx(1) and max(partition_shares) < 0.1


def test_superseded_versions_are_dropped_before_shuffle(source):
    plan = get_physical_plan(get_current_sales(source.orders()))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_daily_sales_use_predicate_pushdown_and_column_pruning(source):
    plan = get_physical_plan(summarise_days(source.orders(), source.items()))
    assert "EqualTo(status,completed)" in plan
    assert "ReadSchema: struct<order_id:string,quantity:bigint>" in plan


def test_largest_marts_have_no_extra_shuffles(source, monkeypatch):
    monkeypatch.setattr(mart, "with_abc_class", lambda df: df)
    for build, exchanges in ((summarise_days, 4), (mart.classify_products, 6)):
        assert (
            get_physical_plan(build(source.orders(), source.items())).count("Exchange ")
            == exchanges
        )


def test_version_lookup_prunes_columns_and_buckets(spark, source, warehouse):
    merge_customers(spark, source.folder, warehouse)
    key_df = spark.createDataFrame(
        [source.customers().first()[:1]], "customer_id string"
    )
    versions_df = (
        RevisionTable(warehouse, CURRENT_CUSTOMERS).rows_of(key_df).select("created_at")
    )
    assert "email" not in get_physical_plan(versions_df) and versions_df.count() == 1
    assert (
        len({re.search(r"bucket=\d+", file)[0] for file in versions_df.inputFiles()})
        == 1
    )


def test_current_lines_prune_unused_columns(source):
    lines_df = current_lines(get_current_sales(source.orders()), source.items()).select(
        "quantity"
    )
    assert not re.search(
        "product_name|payment_method|total_amount", get_physical_plan(lines_df)
    )


def test_single_day_order_scan_prunes_month_partitions(spark, source, warehouse):
    warehouse.table(RAW_ORDERS).append(as_raw_rows(source.orders()), "all")
    day = date(2025, 12, 31)
    plan = get_physical_plan(Shop(spark, warehouse.root.path).orders_placed(day, day))
    assert re.search(r"PartitionFilters: \[[^]]*order_month#\d+ >= 202512", plan)
    assert "GreaterThanOrEqual(order_date" in plan


def test_keys_are_broadcast_only_within_size_limit(source):
    items_df = source.items()
    keys_df = source.orders().select("order_id")
    assert "Exchange hashpartitioning" not in get_physical_plan(
        matching(items_df, keys_df)
    )
    oversized_keys_df = broadcast_if_small(keys_df, limit=1_000)
    assert "Broadcast" not in get_physical_plan(
        items_df.join(oversized_keys_df, "order_id")
    )
