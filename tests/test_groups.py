"""Tests for per-group ranking, joins and aggregation on the small- and large-data code paths."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, repeat, spark_partition_id

from postlens.operators import charts, groups, metrics, ordering, quantiles
from postlens.session import create_literal_df
from tests.compare import collect_by_key

SCORED_SCHEMA = "community string, post_rank int, combined_sentiment double, score bigint, comments bigint"
EXAMPLE_GROUPS = {
    "g1": [
        (0.5, 100, 10),
        (-0.25, 80, 40),
        (0, 60, 20),
        (0.75, 40, 30),
        (0.1, 20, 0),
        (-0.6, 10, 5),
    ],
    "g2": [(0.2, 50, 3), (0.4, 50, 9), (0.2, 50, 6), (0.4, 50, 1), (0.3, 50, 2)],
    "g3": [(0.25, 9, 1), (0.25, 7, 2), (0.25, 5, 4)],
}


@pytest.fixture(params=["small", "large"])
def either_route(request, monkeypatch):
    if request.param == "large":
        monkeypatch.setattr(ordering, "SLICE_ROWS", 2)
        monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 2)


@pytest.fixture
def worked(spark):
    rows = [
        (name, rank, *post)
        for name, posts in EXAMPLE_GROUPS.items()
        for rank, post in enumerate(posts, 1)
    ]
    random.Random(1).shuffle(rows)
    return create_literal_df(spark, rows, SCORED_SCHEMA).repartition(3)


def test_group_metrics_match_hand_computed_values(worked, either_route):
    actual = {row[0]: row[1:] for row in metrics.group_metrics(worked).collect()}
    expected = {
        "g1": (6, 0.083333, 0.490578, 0.022165, -1.101799, 0.450231, 0.449842),
        "g2": (5, 0.3, 0.1, 0, -1.75, None, 0.1),
        "g3": (3, 0.25, 0, None, None, 0.472222, None),
    }
    assert actual == {
        name: pytest.approx(values, abs=1e-6) for name, values in expected.items()
    }


def test_trend_lines_and_box_plots_match_hand_computed_values(worked, either_route):
    trend_lines = {row[0]: row[2:] for row in charts.trend_lines(worked).collect()}
    assert trend_lines["g1"] == pytest.approx((4.778393, 17.101801))
    assert trend_lines["g3"] == (None, None)
    box_plots = {row[0]: row[1:] for row in charts.sentiment_boxes(worked).collect()}
    assert box_plots["g1"] == pytest.approx((6, -0.1875, 0.05, 0.4, -0.6, 0.75, 0))
    assert box_plots["g3"] == (3, 0.25, 0.25, 0.25, 0.25, 0.25, 0)


def test_ranks_by_score_then_id_with_nulls_last(spark, either_route):
    rng = random.Random(2)
    scores = [None, -(2**63), 2**63 - 1, 0, 5, 5]
    rows = [
        (rng.choice(["a", "a", "b", None]), f"{n:03}", rng.choice(scores))
        for n in range(200)
    ]
    posts_df = create_literal_df(
        spark, rows, "community string, id string, score bigint"
    )
    ranked_by_id = collect_by_key(metrics.with_post_rank(posts_df), "id")
    running_counts = Counter()
    for community, id, _ in sorted(
        rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[1])
    ):
        running_counts[community] += 1
        assert ranked_by_id[id]["post_rank"] == running_counts[community]


def test_skewed_group_is_ranked_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    posts_df = session.range(30_000).selectExpr(
        "id", "'hot' AS community", "1 AS score"
    )
    ranked_df = metrics.with_post_rank(posts_df).withColumn(
        "task", spark_partition_id()
    )
    partition_counts_df = ranked_df.groupBy("task").agg(
        count_if(col("post_rank") == col("id") + 1)
    )
    partition_sizes = [row[1] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 10_000


def test_rolling_windows_are_exact_at_max_slice_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 1)
    posts_df = spark.range(2 * ordering.MAX_SLICES).selectExpr(
        "id",
        "string(id % 2) AS community",
        "1 AS score",
        "double(id) AS combined_sentiment",
    )
    rolling_df = metrics.with_rolling_std(metrics.with_post_rank(posts_df))
    is_correct = "post_rank = id DIV 2 + 1 AND (post_rank < 5 OR abs(rolling_std - sqrt(10)) < 1e-9)"
    assert rolling_df.filter(is_correct).count() == 2 * ordering.MAX_SLICES


def test_quantiles_match_numpy(spark, either_route):
    rng = random.Random(3)
    sizes = (1, 2, 5, 150)
    values = {
        n: [rng.choice([0.0, 0.0, rng.gauss(0, 1)]) for _ in range(n)] for n in sizes
    }
    rows = [
        (n, value)
        for n, group_values in values.items()
        for value in [*group_values, None]
    ] + [(0, None)]
    probabilities = {"least": 0.0, "third": 1 / 3, "median": 0.5, "most": 1.0}
    quantiles_df = quantiles.quantiles(
        create_literal_df(spark, rows, "n int, x double"), ["n"], "x", probabilities
    )
    assert {row[0]: row[1:] for row in quantiles_df.collect()} == {
        n: pytest.approx((n, *np.quantile(values[n], list(probabilities.values()))))
        for n in sizes
    }


def test_join_group_values_matches_each_row_once(spark, either_route):
    df = spark.range(90).selectExpr("id", "if(id < 60, -1, id % 10) AS key")
    group_sizes_df = df.filter("key != 3").groupBy("key").count()
    joined_by_id = collect_by_key(
        groups.join_group_values(df, group_sizes_df, ["key"], size="count"), "id"
    )
    expected = {n: 60 if n < 60 else 3 for n in range(90) if n < 60 or n % 10 != 3}
    assert {n: row["count"] for n, row in joined_by_id.items()} == expected


def test_small_table_with_long_keys_is_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(groups, "MAX_BROADCAST_TEXT_BYTES", 1000)
    for key_length, expected_join in (
        (10, "BroadcastHashJoin"),
        (1000, "SortMergeJoin"),
    ):
        keys_df = spark.range(5).select(
            repeat(col("id").cast("string"), key_length).alias("key")
        )
        keys_df.join(groups.broadcast_if_small(keys_df), "key").explain()
        assert expected_join in capsys.readouterr().out


def test_array_and_struct_bytes_count_toward_broadcast_limit(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_TEXT_BYTES", 1000)
    cases = {
        "struct(id)": True,
        "struct(repeat('x', 200))": False,
        "sequence(1, 99)": False,
    }
    for expr, is_broadcast in cases.items():
        lookup_df = groups.broadcast_if_small(
            spark.range(10).selectExpr("id", f"{expr} AS value")
        )
        spark.range(10).join(lookup_df, "id").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
