"""Tests for the command-line interface."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from merchlake.cli import build_parser, main
from merchlake.jobs import JOBS
from merchlake.periods import Period
from tests.lakes import NOON, make_stock_event


def test_options_match_job_parameters():
    parser = build_parser()
    options = parser.parse_args(
        ["ledger_incremental_merge", "lake", "--batches", "..2026-03-01", "2026-03-02"]
    )
    assert options.batches == [Period.parse("..2026-03-01"), Period.parse("2026-03-02")]
    assert parser.parse_args(
        ["table_profiles", "lake", "--descriptions", "a=b = c"]
    ).descriptions == [("a", "b = c")]
    with pytest.raises(SystemExit):
        parser.parse_args(["reload_mart_days", "lake"])


def test_all_jobs_are_listed_in_help_and_readme():
    help_text = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_save_writes_sorted_output_and_fails_if_path_exists(lake, out):
    source = lake(
        stock_ro=[dict(sku_id=1), dict(sku_id=2)],
        stock_usage_ro=[make_stock_event(1, NOON, 5, 1, sku_id=2)],
    )
    command = [
        "ledger_period_statement",
        source,
        "--period",
        "2026-03",
        "--save",
        out,
        "--format",
        "csv",
    ]

    main([*command, "--order-by", "opening_stock:desc"])

    saved_rows = [
        row
        for part in sorted(Path(out).glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert [(row["sku_id"], row["opening_stock"]) for row in saved_rows] == [
        ("2", "5"),
        ("1", "1"),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
