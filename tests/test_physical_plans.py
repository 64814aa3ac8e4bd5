"""Physical plan properties that affect scalability."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import struct
from postlens.operators import entities, language, ordering
from postlens.operators.sentiment import score_posts
from postlens.queries.catalog import all_queries
from postlens.sources.schemas import column_names
from postlens.sources.tables import InputTables

# The URL pattern occurs once in the cleaning expression, so counting it in a plan counts evaluations.
CLEANING_REGEX_MARKER = "(?:http|www)"


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_range_partitioning_does_not_recompute_text_cleaning(
    spark, small_data, plan_of, monkeypatch
):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 10)
    plan = plan_of(all_queries()["timeframe_metrics"](spark, small_data))
    assert "_slice" in plan
    assert plan.count(CLEANING_REGEX_MARKER) == 1


def test_unused_analysis_columns_are_pruned(spark, small_data, plan_of):
    tables = InputTables(spark, small_data)
    scored_df = score_posts(tables.read("posts"), tables.words)
    metrics_df = language.with_language_metrics(scored_df, tables.words)
    plan = plan_of(
        entities.with_entities(metrics_df, tables.words).select("community", "score")
    )
    assert CLEANING_REGEX_MARKER not in plan
    assert "ReadSchema: struct<community:string,score:bigint>" in plan


def test_range_boundary_count_does_not_grow_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 10)
    monkeypatch.setattr(ordering, "MAX_SLICES", 20)
    for n_rows in (1_000, 1_000_000):
        assert (
            12
            <= len(ordering._RangeBoundaries(spark.range(n_rows), struct("id")).keys)
            <= 28
        )
