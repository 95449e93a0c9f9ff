import pytest

from tests.support.comparison import values
from tests.support.shops import make_order
from tillhouse import __main__ as command_line
from tillhouse.jobs import discover_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(spark, shop, tmp_path):
    shop.land("raw_orders", [make_order("o")])
    output_dir = str(tmp_path / "result")
    warehouse_dir = str(tmp_path / "warehouse")
    location_args = [
        "--source",
        shop.path,
        "--warehouse",
        warehouse_dir,
        "--database",
        "cli",
        "--output",
        output_dir,
    ]
    command_line.main(["customer_rfm", *location_args, "--run-date", "2026-01-10"])
    for df in (
        spark.read.parquet(output_dir),
        spark.table("cli.dwh_customer_360_current"),
    ):
        assert values(df, "days_since_last_order") == [10]


def test_streaming_job_processes_backlog_and_prints_result(shop, capsys):
    shop.land("raw_orders", [make_order("o")])
    options = [
        "--source",
        shop.path,
        "--files-per-batch",
        "2",
        "--run-date",
        "2026-01-01",
    ]
    command_line.main(["stream_customer_state", *options])
    assert "New Customers" in capsys.readouterr().out


def test_run_date_is_required(shop, capsys):
    with pytest.raises(SystemExit):
        command_line.main(["daily_warehouse_run", "--source", shop.path])
    assert "required: --run-date" in capsys.readouterr().err
