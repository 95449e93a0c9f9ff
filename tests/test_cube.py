"""Tests for sales cube partitioning."""

from tests.support.comparison import values
from tests.support.shops import make_order
from tests.support.work import collect_plan_metric
from tillhouse.operators import partitions
from tillhouse.sales.dashboards import sales_cube


def test_partition_count_accounts_for_all_sixteen_grouping_sets(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 160)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    shop.land(
        "raw_orders",
        [
            make_order(str(n), customer_id=str(n // 2))
            for n in range(10 * num_partitions)
        ],
    )
    cube_df = sales_cube(spark, shop.path)
    assert collect_plan_metric(cube_df, "REPARTITION_BY_NUM", "numPartitions") == [
        num_partitions
    ]
    counts = values(cube_df, "rollup_level", "order_count", "customer_count")
    assert counts == [
        (level, 10 * num_partitions, 5 * num_partitions) for level in range(16)
    ]
