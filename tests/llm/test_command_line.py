"""Test running corpus jobs from the command line."""

from tests.support.comparison import values
from tillhouse import __main__ as command_line
from tillhouse.llm.__main__ import main


def test_passes_rules_table_to_url_verdicts_job(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    source, rules, output = map(
        str, (data_dir / "sf0.001", tmp_path / "rules", tmp_path / "out")
    )
    spark.sql("SELECT 'org' AS host, '/' AS path, 'block' AS verdict").write.parquet(
        rules
    )
    main(["url_verdicts", "--source", source, "--rules", rules, "--output", output])
    verdicts = set(values(spark.read.parquet(output), "rule", "verdict"))
    assert verdicts == {(None, "allow"), ("org/", "block")}
