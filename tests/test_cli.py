"""Tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tallylake import cli, queries
from tallylake.sources.schemas import FEED, SALES, SCHEMAS
from tests.samples import arrow_table, make_line, make_message, write_source


def test_lists_reports_with_descriptions(capsys):
    cli.main(["reports"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == queries.by_name().keys()


def test_report_applies_custom_rules(spark, odd_folder, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text('{"frequency": {"steps": {}, "otherwise": 3}}')
    options = [
        "--tables",
        odd_folder,
        "--rules",
        str(rules_path),
        "--output",
        str(tmp_path / "scores"),
    ]
    cli.main(["report", "rfm_scores", "--as-of", "2020-01-01", *options])
    scores = pq.read_table(tmp_path / "scores").to_pydict()
    assert (set(scores["recency_score"]), set(scores["frequency_score"])) == ({1}, {3})


def test_error_message_names_missing_option():
    with pytest.raises(SystemExit, match="--tables"):
        cli.main(["report", "top_cities"])


def test_load_and_merge(spark, tmp_path, capsys):
    tables = {
        SALES: [make_line(price=11)],
        FEED: [make_message(1, 0, make_line(price=77))],
    }
    options = [
        "--tables",
        write_source(tmp_path, tables),
        "--warehouse",
        str(tmp_path / "lake"),
    ]
    cli.main(["load", "--prefix", "merged_", *options])
    assert "|11.00" in capsys.readouterr().out
    feed_path = str(tmp_path / f"{FEED}.parquet")
    cli.main(["merge", "--feed", feed_path, "--prefix", "merged_", *options])
    assert "|77.00" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        arrow_table(SCHEMAS[SALES], [make_line(price=42)] * 2),
        input_dir / "lines.parquet",
    )
    warehouse_dir = tmp_path / "lake"
    cli.main(
        [
            "stream",
            "daily-sales",
            "--inbox",
            str(input_dir),
            "--warehouse",
            str(warehouse_dir),
        ]
    )
    assert "|42.00" in capsys.readouterr().out
