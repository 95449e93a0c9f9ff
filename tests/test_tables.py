"""Test warehouse table layout, idempotent writes and recovery from interrupted writes."""

import shutil
from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest

from tests.support.comparison import values
from tests.support.runs import (
    assert_files_sorted,
    list_data_files,
    settings,
    stopped,
    table_path,
)
from tillhouse.sources import revisions
from tillhouse.sources.scratch import checkpointed, create_scratch_folder, shared_dir
from tillhouse.sources.tables import TableSpec, by_month_of_date
from tillhouse.sources.warehouse import Warehouse

MONTHLY_SPEC = TableSpec(
    "monthly",
    "key int, day date",
    ("key",),
    by_month_of_date("month", "day"),
    stamp="updated_at",
)
APPEND_SPEC = replace(MONTHLY_SPEC, name="appended", appended=True)


@pytest.fixture
def rows(spark):
    def build_df(*keys_and_months):
        records = [(key, date(2025, month, 1)) for key, month in keys_and_months]
        return spark.createDataFrame(records, MONTHLY_SPEC.columns)

    return build_df


def test_rebuild_overwrites_table_with_sorted_timestamped_rows(warehouse, rows):
    warehouse.rebuild(MONTHLY_SPEC, rows((9, 1)))
    assert values(
        warehouse.rebuild(MONTHLY_SPEC, rows((3, 2), (1, 2), (2, 2))), "key"
    ) == [1, 2, 3]
    assert_files_sorted(warehouse, MONTHLY_SPEC, "key")
    assert None not in values(warehouse.read(MONTHLY_SPEC), "updated_at")
    assert warehouse.rebuild(MONTHLY_SPEC, rows()).isEmpty()


def test_append_is_idempotent_per_load_id(warehouse, rows):
    table = warehouse.table(APPEND_SPEC)
    with stopped(APPEND_SPEC, "_record"):
        table.append(rows((1, 1), (2, 2)), "first")
    for load_id in ("first", "first", "second"):
        table.append(rows((1, 1), (2, 2)), load_id)
    assert values(table.read(), "key") == [1, 1, 2, 2]


def test_upsert_moves_and_deletes_rows_without_rewriting_other_partitions(
    warehouse, rows
):
    table = warehouse.table(MONTHLY_SPEC)
    table.replace(rows((1, 1), (2, 2), (3, 2), (4, 3)))
    files_before = list_data_files(warehouse, MONTHLY_SPEC, "month=202503")
    table.upsert(rows((1, 4)), keys=rows((1, 1), (1, 4), (2, 2)), on=["key"])
    assert values(table.stored(), "key", "month") == [
        (1, 202504),
        (3, 202502),
        (4, 202503),
    ]
    assert list_data_files(warehouse, MONTHLY_SPEC, "month=202503") == files_before


def test_rewrite_interrupted_after_partition_drop_recovers_all_rows(warehouse, rows):
    table = warehouse.table(MONTHLY_SPEC)
    table.replace(rows((1, 1), (2, 2)))
    with stopped(MONTHLY_SPEC):
        table.upsert(rows((3, 1)), keys=rows((3, 1)), on=["key"], change_id="third")
    shutil.rmtree(table_path(warehouse, MONTHLY_SPEC) / "month=202501")
    assert not table.has_applied("third")

    assert values(warehouse.table(MONTHLY_SPEC).read(), "key") == [1, 2, 3]
    assert table.has_applied("third")
    table.upsert(rows(), keys=rows((3, 1)), on=["key"])
    assert values(warehouse.table(MONTHLY_SPEC).read(), "key") == [1, 2]


def test_revision_table_upserts_deletes_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(revisions, "FOLD_EVERY", 3)
    schema = "customer_id string, points int"
    spec = revisions.revision_table_spec("points", schema)
    warehouse = Warehouse(spark, str(tmp_path), "revised")
    with settings(spark, {revisions.BUCKETS_SETTING: "2"}):
        revisions.RevisionTable(warehouse, spec).offer_view()
    table = revisions.RevisionTable(warehouse, spec)

    def apply_revision(points: int, customer_ids: str, deleted: str = "") -> list:
        upserts, deletes = (
            [(c, points) for c in ids] for ids in (customer_ids, deleted)
        )
        table.revise(
            spark.createDataFrame(upserts, schema),
            spark.createDataFrame(deletes, schema),
        )
        return values(spark.table("revised.points"), "customer_id", "points")

    apply_revision(1, "aabc")
    with stopped(spec, "_record"):
        apply_revision(2, "a", deleted="ab")
    assert values(table.read(), "points") == [1] * 4
    assert apply_revision(2, "a", deleted="ab") == [("a", 2), ("c", 1)]
    assert apply_revision(3, "b") == [("a", 2), ("b", 3), ("c", 1)]
    assert (
        len(buckets := values(warehouse.read(spec), "customer_bucket")) == 3
        and max(buckets) < 2
    )
    assert apply_revision(4, "c") == [("a", 2), ("b", 3), ("c", 4)]


def test_catalog_tables_reflect_latest_writes(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "a shop's warehouse"), "declared")
    for key in (1, 2):
        warehouse.rebuild(MONTHLY_SPEC, rows((key, key)))
        assert values(spark.sql("SELECT key FROM declared.monthly"), "key") == [key]
        warehouse.table(APPEND_SPEC).append(
            rows((key, 1), (key, key + 1)), f"load-{key}"
        )
        assert (
            values(spark.table("declared.appended"), "key") == [1, 1, 2, 2][: 2 * key]
        )
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, str(tmp_path), "x`; DROP DATABASE declared")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    rdd_path = (
        checkpointed(spark.range(3))._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    assert checkpoint_dir in rdd_path
    with create_scratch_folder(spark, "trial") as folder:
        folder.write_note("note", {})
        assert folder.path.startswith(checkpoint_dir)
    assert folder.names() == []


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(sparkContext=Mock(master="yarn"))
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(mock_spark)
