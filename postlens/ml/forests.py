"""Random forests that predict a post's sentiment and engagement from time and language features.

Tree splits depend only on the order of feature values, so the features are not standardized.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from postlens.ml.features import FEATURES, TARGETS
from postlens.ml.stored_trees import StoredTrees
from postlens.ml.tree_growth import ForestBuilder
from postlens.ml.trees import TREE_PART_SCHEMA
from postlens.session import create_literal_df, map_concurrently, union_all
from postlens.sources.files import FileDataset

# Forest hyperparameters. A run can override the default depth or remove the limit.
N_TREES = 100
SEED = 42
MAX_DEPTH = 10
# Candidate depths to evaluate on the holdout set.
DEPTHS = (5, MAX_DEPTH, None)
BACKTEST_PERIOD = timedelta(days=7)
PREDICTIONS = (
    "predicted_sentiment",
    "predicted_engagement",
    "threshold",
    "trend_direction",
)

_TARGET_SUMMARY_SCHEMA = (
    "target string, folder string, n_trees int, least double, most double, mean double"
)


@dataclass(frozen=True)
class Forest:
    """Trees with the min, max and mean of their labels. All are None without training data.

    `cuts` maps shallower depths to the same trees truncated at each depth.
    """

    trees: StoredTrees | None
    least: float | None
    most: float | None
    mean: float | None
    cuts: Mapping[int, StoredTrees | None] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        label: str,
        n_trees: int,
        max_depth: int | None,
        cuts: Sequence[int] = (),
    ) -> Forest:
        """Train each tree on its own bootstrap sample, determined solely by the post IDs."""
        for depth in (max_depth, *cuts):
            validate_max_depth(depth)
        numeric_columns = (col(name).cast("double") for name in (label, *FEATURES))
        train_df = features_df.select(
            xxhash64("id", lit(SEED)), *numeric_columns
        ).dropna(subset=label)
        builder = ForestBuilder(train_df, n_trees, max_depth)
        if not builder.n_rows:
            return cls(None, None, None, None, dict.fromkeys(cuts))
        trees, *truncated_trees = (
            StoredTrees(parts, n_trees) for parts in builder.run_with_cuts(cuts)
        )
        return cls(
            trees,
            builder.least,
            builder.most,
            builder.mean,
            dict(zip(cuts, truncated_trees)),
        )

    def cut(self, depth: int) -> Forest:
        return Forest(self.cuts[depth], self.least, self.most, self.mean)

    @property
    def depth(self) -> int | None:
        """Number of splits on the longest root-to-leaf path."""
        return self.trees and self.trees.depth

    def error_reductions(self) -> list[float]:
        """Return each feature's reduction in squared error, summed over all trees."""
        return self.trees.gains() if self.trees else [0.0] * len(FEATURES)

    def with_prediction(self, features_df: DataFrame, output_col: str) -> DataFrame:
        if self.trees is None:
            return features_df.withColumn(output_col, _double_literal(None))
        # Clip to the training range, which floating-point error in the leaf average can exceed.
        clipped = F.least(greatest(output_col, lit(self.least)), lit(self.most))
        return self.trees.with_mean(features_df, FEATURES, output_col).withColumn(
            output_col, clipped
        )


@dataclass(frozen=True)
class Predictor:
    """A multi-target model with one forest per target."""

    spark: SparkSession
    forests: Mapping[str, Forest]

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        targets: Iterable[str] = tuple(TARGETS),
        n_trees: int = N_TREES,
        max_depth: int | None = MAX_DEPTH,
        cuts: Sequence[int] = (),
    ) -> Predictor:
        """Train on `with_features` output, which is scanned repeatedly and should be materialized.

        If `max_depth` is None, a node is split until its posts have identical labels or features.
        Use `cut` to truncate the result to any shallower depth in `cuts` without retraining.
        """

        def fit_forest(target: str) -> tuple[str, Forest]:
            return target, Forest.fit(
                features_df, TARGETS[target], n_trees, max_depth, cuts
            )

        spark = features_df.sparkSession
        return cls(spark, dict(map_concurrently(spark, fit_forest, targets)))

    def cut(self, depth: int) -> Predictor:
        """Return the model that training to `depth` would produce. `depth` must be in `cuts`."""
        forests = {target: forest.cut(depth) for target, forest in self.forests.items()}
        return Predictor(self.spark, forests)

    def with_predictions(self, features_df: DataFrame) -> DataFrame:
        """Add `predicted_<target>` for each forest.

        For sentiment, also add `threshold` (the mean training sentiment) and `trend_direction`,
        which is positive when the prediction exceeds the threshold.
        """
        posts = features_df
        for target, forest in self.forests.items():
            posts = forest.with_prediction(posts, f"predicted_{target}")
        if "sentiment" in self.forests:
            threshold = _double_literal(self.forests["sentiment"].mean)
            is_above_threshold = col("predicted_sentiment") > threshold
            trend = when(is_above_threshold, "Positive").otherwise("Negative")
            posts = posts.withColumns(
                {"threshold": threshold, "trend_direction": trend}
            )
        return posts

    def with_depths(self, posts: DataFrame) -> DataFrame:
        """Add `<target>_depth`: each forest's actual depth, or null if it had no training data."""
        depths = {
            f"{target}_depth": forest.depth for target, forest in self.forests.items()
        }
        return posts.withColumns(
            {name: lit(depth).cast("int") for name, depth in depths.items()}
        )

    def feature_importance(self) -> DataFrame:
        """Return each feature's normalized squared error reduction and its rank, per target."""
        rows = []
        for target, forest in self.forests.items():
            reductions = forest.error_reductions()
            importances = [
                reduction / (sum(reductions) or 1) for reduction in reductions
            ]
            rows += [(target, *pair) for pair in zip(FEATURES, importances)]
        importance_df = create_literal_df(
            self.spark, rows, "target string, feature string, importance double"
        )
        rank_window = Window.partitionBy("target").orderBy(
            desc("importance"), "feature"
        )
        return importance_df.withColumn("feature_rank", row_number().over(rank_window))

    def save(self, path: str) -> None:
        """Write each forest to a new folder, then write the `targets` table that points to them."""

        def save_forest(target: str) -> tuple:
            forest = self.forests[target]
            folder = None
            n_trees = None
            if forest.trees is not None:
                folder = f"{target}-{uuid.uuid4().hex[:8]}"
                n_trees = forest.trees.n_trees
                FileDataset(f"{path}/{folder}").write(forest.trees.parts)
            return target, folder, n_trees, forest.least, forest.most, forest.mean

        rows = map_concurrently(self.spark, save_forest, self.forests)
        FileDataset(f"{path}/targets").write(
            create_literal_df(self.spark, rows, _TARGET_SUMMARY_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Predictor:
        def load_forest(row: Row) -> tuple[str, Forest]:
            target, folder, n_trees, *label_stats = row
            trees = folder and StoredTrees(
                FileDataset(f"{path}/{folder}").read(spark, TREE_PART_SCHEMA), n_trees
            )
            return target, Forest(trees, *label_stats)

        targets = (
            FileDataset(f"{path}/targets").read(spark, _TARGET_SUMMARY_SCHEMA).collect()
        )
        return cls(spark, dict(map_concurrently(spark, load_forest, targets)))


def validate_max_depth(max_depth: int | None) -> None:
    if max_depth is not None and (type(max_depth) is not int or max_depth < 1):
        raise ValueError(
            "The depth must be a whole number of at least 1, or None for no limit"
        )


def backtest(
    features_df: DataFrame,
    period: timedelta = BACKTEST_PERIOD,
    max_depth: int | None = MAX_DEPTH,
) -> DataFrame:
    """Hold out the posts of the last `period` and predict them with forests trained on the rest.

    Returns one row per test post and target, with the training mean as the `baseline` prediction.
    """
    return backtest_depths(features_df, [max_depth], period)[0]


def backtest_depths(
    features_df: DataFrame,
    depths: Sequence[int | None],
    period: timedelta = BACKTEST_PERIOD,
) -> list[DataFrame]:
    """Run a `backtest` for each of `depths`, training only once at the greatest depth."""
    for depth in depths:
        validate_max_depth(depth)
    max_depth = None if None in depths else max(depths)
    cuts = sorted(set(depths) - {max_depth})
    latest_timestamp = features_df.agg(F.max("created_utc").cast("string")).first()[0]
    is_test = col("created_utc") > lit(latest_timestamp).cast("timestamp_ntz") - lit(
        period
    )
    predictor = Predictor.fit(
        features_df.filter(~is_test), max_depth=max_depth, cuts=cuts
    )
    models = (predictor.cut(depth) if depth in cuts else predictor for depth in depths)
    return [_predict_holdout(model, features_df.filter(is_test)) for model in models]


def _predict_holdout(predictor: Predictor, holdout_df: DataFrame) -> DataFrame:
    result_structs = [
        struct(
            lit(target).alias("target"),
            col(TARGETS[target]).alias("actual"),
            _double_literal(forest.mean).alias("baseline"),
            col(f"predicted_{target}").alias("predicted"),
        )
        for target, forest in predictor.forests.items()
    ]
    predictions = predictor.with_predictions(holdout_df)
    return predictions.select("id", inline(array(*result_structs))).dropna(
        subset=["actual", "baseline"]
    )


def backtest_errors(backtest_df: DataFrame) -> DataFrame:
    """Compute per-target error metrics for a `backtest`, with `skill` = 1 - MSE / baseline MSE."""
    error, baseline_error = (
        col(name) - col("actual") for name in ("predicted", "baseline")
    )
    mse = avg(error * error)
    baseline_mse = avg(baseline_error * baseline_error)
    return backtest_df.groupBy("target").agg(
        count("*").alias("n_posts"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        sqrt(mse).alias("rmse"),
        sqrt(baseline_mse).alias("baseline_rmse"),
        (1 - try_divide(mse, baseline_mse)).alias("skill"),
    )


def choose_depth(
    features_df: DataFrame, depths: Sequence[int | None] = DEPTHS
) -> DataFrame:
    """Return the `backtest_errors` for each candidate `max_depth`, where null means unlimited.

    Deeper trees always fit the training data better, so depths are compared on holdout data. For
    each target, the depth with the lowest RMSE is marked `chosen`; ties go to the shallowest.
    """

    def compute_metrics(depth: int | None, backtest_df: DataFrame) -> DataFrame:
        return backtest_errors(backtest_df).select(
            lit(depth).cast("int").alias("max_depth"), "*"
        )

    rank_window = Window.partitionBy("target").orderBy(
        "rmse", asc_nulls_last("max_depth")
    )
    metrics_df = union_all(
        map(compute_metrics, depths, backtest_depths(features_df, depths))
    )
    return metrics_df.withColumn("chosen", row_number().over(rank_window) == 1)


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")
