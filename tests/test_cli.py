"""End-to-end CLI tests, from JSON ingestion to query results."""

import json

import pytest

from geoevents import cli
from geoevents.catalog import get_all_queries
from tests.support import record, collect_sorted_rows


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_builds_validates_and_queries_warehouse(spark, tmp_path, capsys):
    source = tmp_path / "places.json"
    warehouse = str(tmp_path / "warehouse")
    output = str(tmp_path / "answer")
    source.write_text(
        json.dumps([record("caves", date="2000-01-01"), record("volcanoes")])
    )
    assert cli.main(["run", str(source), warehouse]) == 0
    assert "region_comparison" in capsys.readouterr().out
    assert cli.main(["test", warehouse]) == 0
    assert cli.main(["dashboard", warehouse, str(tmp_path / "frames")]) == 0
    assert (
        cli.main(
            [
                "sql",
                warehouse,
                "select region, risk_index from region_comparison",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output)) == [("1:1", 50.0)]

    source.write_text(json.dumps([record(None)]))
    assert cli.main(["run", str(source), warehouse]) == 0
    assert cli.main(["test", warehouse]) == 1


def test_missing_or_malformed_input_returns_error_code(tmp_path):
    source = tmp_path / "places.json"
    warehouse = str(tmp_path / "warehouse")
    assert cli.main(["run", str(source), warehouse]) == 2
    source.write_text("[{")
    assert cli.main(["run", str(source), warehouse]) == 2
    assert cli.main(["test", warehouse]) == 2


def test_queries_are_listed_and_run_by_name(awkward_tables, capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_queries())
    assert cli.main(["query", "overview_group_totals", awkward_tables]) == 0
    assert "landmark" in capsys.readouterr().out
