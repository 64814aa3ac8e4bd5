"""Sarcasm and random forest models: accuracy on the supplied archive, and degenerate inputs."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from postlens.ml.features import FEATURES, with_features
from postlens.ml.forests import PREDICTIONS, Predictor, backtest
from postlens.operators import charts
from postlens.queries import inputs
from postlens.queries.catalog import all_queries
from postlens.queries.sql import load_sql
from postlens.session import checkpoint
from postlens.sources.tables import InputTables
from tests.compare import assert_same_rows, collect_by_key, collect_dicts, run_sql
from tests.plain import area_under_roc
from tests.tables import DAY, NOW, make_post


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows], dtype=float)


def mean_squared_error(rows: list[dict], prediction_col: str, label_col: str) -> float:
    return np.nanmean((column(rows, prediction_col) - column(rows, label_col)) ** 2)


def check_sarcasm(rows, data_dir):
    posts = {row["id"]: row for row in rows}
    labels = run_sql(
        "SELECT DISTINCT * FROM sarcasm_labels WHERE sarcastic IN (0, 1)", data_dir
    )
    score_cols = {"title": "title_sarcasm", "selftext": "text_sarcasm"}
    scores_and_labels = [
        (posts[label["post_id"]][score_cols[label["text_field"]]], label["sarcastic"])
        for label in labels.to_pylist()
        if label["post_id"] in posts
    ]
    assert area_under_roc(scores_and_labels) > 0.9
    damping_factor = (
        1 - 0.3 * column(rows, "title_sarcasm") - 0.7 * column(rows, "text_sarcasm")
    )
    adjusted = column(rows, "combined_sentiment") * damping_factor
    assert column(rows, "sarcasm_adjusted_sentiment") == pytest.approx(adjusted)


def check_cross_validation(rows, _):
    assert len({row["label_id"] for row in rows}) == len(rows)
    fold_by_post = {row["post_id"]: row["fold_no"] for row in rows}
    assert all(row["fold_no"] == fold_by_post[row["post_id"]] for row in rows)
    assert all(
        0.1 < n / len(rows) < 0.3
        for n in Counter(row["fold_no"] for row in rows).values()
    )
    assert (
        area_under_roc([(row["probability"], row["sarcastic"]) for row in rows]) > 0.85
    )


def check_sentiment(rows, _):
    actual = column(rows, "combined_sentiment")
    predicted = column(rows, "predicted_sentiment")
    assert (
        mean_squared_error(rows, "predicted_sentiment", "combined_sentiment")
        < 0.85 * actual.var()
    )
    assert actual.min() <= predicted.min() <= predicted.max() <= actual.max()
    trends = np.where(predicted > actual.mean(), "Positive", "Negative")
    assert [row["trend_direction"] for row in rows] == list(trends)


def check_engagement(rows, _):
    assert not np.isnan(column(rows, "predicted_engagement")).any()
    variance = np.nanvar(column(rows, "engagement"))
    assert mean_squared_error(rows, "predicted_engagement", "engagement") < variance


def check_deep_forests(rows, data_dir):
    check_sentiment(rows, data_dir)
    check_engagement(rows, data_dir)
    actual = column(rows, "combined_sentiment")
    mse = mean_squared_error(rows, "predicted_sentiment", "combined_sentiment")
    # Each post is out-of-bag for a third of the trees, so even fully grown trees leave some error.
    assert 0.05 < mse / actual.var() < 0.25
    assert column(rows, "actual_mean") == pytest.approx(actual.mean())
    (depths,) = {(row["sentiment_depth"], row["engagement_depth"]) for row in rows}
    assert min(depths) > 15


def check_depths(rows, data_dir):
    check_errors(rows, data_dir)
    for target in ("sentiment", "engagement"):
        target_rows = [row for row in rows if row["target"] == target]
        assert Counter(row["max_depth"] for row in target_rows) == {
            5: 1,
            10: 1,
            None: 1,
        }
        assert [row for row in target_rows if row["chosen"]] == [
            min(target_rows, key=lambda row: row["rmse"])
        ]


def check_backtest(rows, data_dir):
    sentiment_rows = [row for row in rows if row["target"] == "sentiment"]
    holdout_sql = "FROM posts WHERE created_utc > (SELECT max(created_utc) - 7 * 86400 FROM posts)"
    assert {row["id"] for row in sentiment_rows} == set(
        run_sql(holdout_sql, data_dir)["id"].to_pylist()
    )
    baseline_mse = mean_squared_error(sentiment_rows, "baseline", "actual")
    assert (
        mean_squared_error(sentiment_rows, "predicted", "actual") < 0.9 * baseline_mse
    )


def check_errors(rows, _):
    assert {row["target"] for row in rows} == {"sentiment", "engagement"}
    for row in rows:
        assert row["mean_absolute_error"] <= row["rmse"]
        assert row["skill"] == pytest.approx(
            1 - (row["rmse"] / row["baseline_rmse"]) ** 2
        )


def check_importance(rows, _):
    importances_by_target = defaultdict(dict)
    for row in sorted(rows, key=lambda row: row["feature_rank"]):
        importances_by_target[row["target"]][row["feature"]] = row["importance"]
    for importances in importances_by_target.values():
        assert list(importances) == sorted(
            FEATURES, key=lambda name: (-importances[name], name)
        )
        assert sum(importances.values()) == pytest.approx(1)
        assert importances["sarcasm_score"] == 0
    assert (
        importances_by_target["sentiment"]["joy"]
        > importances_by_target["sentiment"]["surprise"]
    )


def check_new_posts(rows, data_dir):
    current_posts = run_sql(load_sql("refresh_scored_posts"), data_dir).to_pylist()
    new_posts = [row for row in current_posts if row["refresh_action"] == "new"]
    actual = {row["id"]: row["combined_sentiment"] for row in new_posts}
    assert sorted(row["id"] for row in rows) == sorted(actual)
    predicted = column(rows, "predicted_sentiment")
    assert np.corrcoef(predicted, [actual[row["id"]] for row in rows])[0, 1] > 0.3
    archive_mean = np.nanmean(column(current_posts, "previous_sentiment"))
    assert column(rows, "threshold") == pytest.approx(archive_mean)


def check_box_plots(rows, data_dir):
    post_counts = Counter(run_sql("FROM posts", data_dir)["community"].to_pylist())
    assert len({(row["community"], row["trend_direction"]) for row in rows}) == 2 * len(
        post_counts
    )
    assert sum(row["n_posts"] for row in rows) == post_counts.total()
    for row in rows:
        values = [
            row[name] for name in ("whisker_low", "q1", "median", "q3", "whisker_high")
        ]
        assert row["community_posts"] == post_counts[row["community"]]
        assert values == (sorted(values) if row["n_posts"] else [None] * 5)
        assert row["n_outliers"] < max(1, row["n_posts"])


@pytest.fixture(scope="module")
def results(spark, medium_data, run_ahead):
    def run_query(name: str):
        return collect_dicts(all_queries()[name](spark, medium_data))

    return run_ahead("test_models_learn_from_the_archive", run_query)


def test_forests_do_not_depend_on_partitioning(spark, odd_data):
    posts_df = checkpoint(
        with_features(inputs.load_posts_with_metrics(InputTables(spark, odd_data)))
    )
    single_partition_rows, multi_partition_rows = (
        collect_dicts(
            Predictor.fit(train_df, n_trees=10)
            .with_predictions(posts_df)
            .select("id", *PREDICTIONS)
        )
        for train_df in (posts_df.coalesce(1), posts_df.repartition(7))
    )
    assert_same_rows(single_partition_rows, multi_partition_rows)


def test_feature_importance_reflects_error_reduction_not_tree_count(spark):
    # A third of the trees never sample the single outlier, and gain little from splitting on the hour.
    varying_features = {"post_hour": col("id") % 2, "joy": (col("id") == 0).cast("int")}
    posts_df = spark.range(200).withColumns(
        dict.fromkeys(FEATURES, lit(0)) | varying_features
    )
    posts_df = posts_df.withColumn("engagement", col("post_hour") + 1e4 * col("joy"))
    importances = collect_by_key(
        Predictor.fit(posts_df, ["engagement"]).feature_importance(), "feature"
    )
    assert importances["post_hour"]["importance"] == pytest.approx(
        200 * 0.25 / 1e8, rel=0.3
    )
    assert importances["joy"]["importance"] == pytest.approx(1, abs=1e-5)


def test_save_and_load_preserves_predictions(spark, odd_data, output):
    posts_df = checkpoint(
        with_features(inputs.load_posts_with_metrics(InputTables(spark, odd_data)))
    )
    fitted = Predictor.fit(posts_df, n_trees=5)
    fitted.save(output)
    reloaded = Predictor.load(spark, output)
    assert collect_by_key(reloaded.with_predictions(posts_df), "id") == collect_by_key(
        fitted.with_predictions(posts_df), "id"
    )


def test_forests_handle_single_post_with_null_engagement(spark, make_tables, output):
    tables = make_tables(posts=[make_post("a", title="great", score=None)])
    posts_df = checkpoint(with_features(inputs.load_posts_with_metrics(tables)))
    Predictor.fit(posts_df).save(output)
    predictor = Predictor.load(spark, output)
    predictions_df = predictor.with_predictions(posts_df)
    (row,) = collect_dicts(predictions_df)
    assert row["predicted_sentiment"] == row["combined_sentiment"]
    assert (row["trend_direction"], row["predicted_engagement"]) == ("Negative", None)
    assert {
        row["importance"] for row in collect_dicts(predictor.feature_importance())
    } == {0}
    assert charts.predicted_engagement_boxes(predictions_df).count() == 0


def test_backtest_does_not_train_on_holdout_posts(make_tables):
    train_post = make_post(
        "earlier", title="awful", score=None, created_utc=NOW - 7 * DAY
    )
    tables = make_tables(posts=[train_post, make_post("later", title="great")])
    (row,) = collect_dicts(
        backtest(checkpoint(with_features(inputs.load_posts_with_metrics(tables))))
    )
    assert (row["id"], row["target"]) == ("later", "sentiment")
    assert row["predicted"] == row["baseline"] < 0 < row["actual"]
