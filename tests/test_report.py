"""Tests for the full analysis, its fallback, the report job and the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from postlens import cli
from postlens.sources.files import store_with_staging
from postlens.sources.tables import InputTables


def load_report(output: str) -> dict:
    return json.loads(
        Path(output, "report.json").read_text(), parse_constant=pytest.fail
    )


def test_failed_write_preserves_existing_table(spark, output):
    store_with_staging(spark.range(3), output, "posts")
    failing_df = spark.range(1).filter(raise_error("made up to fail").isNull())
    with pytest.raises(Exception, match="made up to fail"):
        store_with_staging(failing_df, output, "posts")
    assert spark.read.parquet(f"{output}/posts").count() == 3
    assert store_with_staging(spark.range(2), output, "posts").count() == 2


def test_cli_rejects_invalid_options_before_running(output, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["report", "--data", "x", "--output", output, "--communities", "a", "a"]
        )
    assert "distinct names" in capsys.readouterr().err
    assert not Path(output).exists()


def test_cli_runs_queries_and_jobs(spark, odd_data, output, capsys):
    path_args = ["--data", odd_data, "--output", output]
    cli.main(["list"])
    cli.main(["query", "normalize_posts", *path_args, "--format", "json"])
    cli.main(["archive", *path_args, "--max-steps", "1"])
    cli.main(
        ["follow", "ranking", *path_args, "--inbox", f"{odd_data}/post_fetches.parquet"]
    )
    stdout = capsys.readouterr().out
    assert "community_metrics" in stdout
    assert "cleaned: complete\nsentiment: pending" in stdout
    n_posts = InputTables(spark, odd_data).read("posts").count()
    assert spark.read.json(f"{output}/result").count() == n_posts
    assert Path(output, "ranking/versions/1.json").exists()
