"""Queries for model predictions of sarcasm, sentiment and engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.ml import forests, sarcasm, sarcasm_network
from postlens.ml.features import FEATURES, TARGETS, standardize, with_features
from postlens.ml.forests import Predictor
from postlens.operators import charts
from postlens.operators.language import with_language_metrics
from postlens.plans.analysis import supplied_sarcasm, train_sarcasm
from postlens.plans.report import SENTIMENT_PREDICTION_COLUMNS
from postlens.queries import inputs
from postlens.session import checkpoint
from postlens.sources.tables import InputTables


def sarcasm_scores(spark: SparkSession, data: str) -> DataFrame:
    """Compute title and body sarcasm probabilities and each post's sarcasm-adjusted sentiment."""
    tables = InputTables(spark, data)
    return sarcasm.with_sarcasm(
        inputs.load_scored_posts(tables), train_sarcasm(tables)
    ).select(
        "id",
        "title_sarcasm",
        "text_sarcasm",
        "combined_sentiment",
        "sarcasm_adjusted_sentiment",
    )


def sarcasm_cross_validation(spark: SparkSession, data: str) -> DataFrame:
    """Return each sarcasm label with its out-of-fold probability, with folds grouped by post."""
    tables = InputTables(spark, data)
    labels = tables.read("sarcasm_labels")
    examples = sarcasm.labelled_texts(tables.texts("posts"), labels, tables.words)
    return sarcasm.cross_validate(examples, labels)


def pretrained_sarcasm_inference(spark: SparkSession, data: str) -> DataFrame:
    """Predict title and body sarcasm probabilities with the pretrained convolutional classifier."""
    tables = InputTables(spark, data)
    scored_df = sarcasm.with_sarcasm_probabilities(
        inputs.load_cleaned_posts(tables), supplied_sarcasm(tables)
    )
    return scored_df.select("id", "title_sarcasm", "text_sarcasm")


def sarcasm_model_audit(spark: SparkSession, data: str) -> DataFrame:
    """Evaluate the pretrained classifier against human labels, per community and overall."""
    tables = InputTables(spark, data)
    labels = tables.read("sarcasm_labels")
    examples = sarcasm.labelled_texts(
        tables.texts("posts"), labels, tables.words, ["community"]
    )
    scored_df = supplied_sarcasm(tables).with_probability(
        examples, "text", "probability"
    )
    return sarcasm_network.audit(scored_df)


def prediction_features(spark: SparkSession, data: str) -> DataFrame:
    """Return the ten model features and both targets for each post."""
    features_df = with_features(
        inputs.load_posts_with_metrics(InputTables(spark, data))
    )
    return features_df.select("id", *FEATURES, *TARGETS.values())


def scaled_features(spark: SparkSession, data: str) -> DataFrame:
    """Return the ten model features, standardized across all posts."""
    return standardize(_load_body_features(InputTables(spark, data)))


def predict_sentiment(spark: SparkSession, data: str) -> DataFrame:
    """Predict each post's sentiment and trend with a random forest on time and text features."""
    posts = _load_training_posts(InputTables(spark, data))
    predictions = Predictor.fit(posts, ["sentiment"]).with_predictions(posts)
    return charts.prediction_analysis(predictions).select(*SENTIMENT_PREDICTION_COLUMNS)


def predict_engagement(spark: SparkSession, data: str) -> DataFrame:
    """Predict engagement (score * comments) with a random forest on time and text features."""
    posts = checkpoint(
        _load_body_features(InputTables(spark, data)).select(
            "id", *FEATURES, "engagement"
        )
    )
    predictions = Predictor.fit(posts, ["engagement"]).with_predictions(posts)
    return predictions.select("id", "engagement", "predicted_engagement")


def deep_forest_predictions(
    spark: SparkSession, data: str, max_depth: int | None = None
) -> DataFrame:
    """Predict sentiment, engagement and trend with fully grown forests and report their depths."""
    posts = _load_training_posts(InputTables(spark, data))
    predictor = Predictor.fit(posts, max_depth=max_depth)
    return predictor.with_depths(predictor.with_predictions(posts)).select(
        "id",
        "combined_sentiment",
        col("threshold").alias("actual_mean"),
        "predicted_sentiment",
        "trend_direction",
        "engagement",
        "predicted_engagement",
        "sentiment_depth",
        "engagement_depth",
    )


def predicted_engagement_boxes(spark: SparkSession, data: str) -> DataFrame:
    """Compute box-plot statistics of predicted engagement by community and predicted trend."""
    posts = _load_training_posts(InputTables(spark, data))
    return charts.predicted_engagement_boxes(
        Predictor.fit(posts).with_predictions(posts)
    )


def prediction_backtest(spark: SparkSession, data: str) -> DataFrame:
    """Backtest the forests by training on earlier posts and predicting the latest week."""
    return forests.backtest(_load_training_posts(InputTables(spark, data)))


def prediction_errors(spark: SparkSession, data: str) -> DataFrame:
    """Compare each forest's error on the latest week with a training-mean baseline."""
    return forests.backtest_errors(prediction_backtest(spark, data))


def forest_depth_selection(spark: SparkSession, data: str) -> DataFrame:
    """Compare forest errors on the latest week across several depths and flag the best depth."""
    return forests.choose_depth(_load_training_posts(InputTables(spark, data)))


def prediction_feature_importance(spark: SparkSession, data: str) -> DataFrame:
    """Return the feature importances of the sentiment and engagement forests."""
    return Predictor.fit(
        _load_training_posts(InputTables(spark, data))
    ).feature_importance()


def predict_new_posts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Train forests on the archive, save and reload them, then score newly fetched posts."""
    tables = InputTables(spark, data)
    model_path = f"{inputs.resolve_output_folder(spark, output)}/forests"
    Predictor.fit(_load_training_posts(tables)).save(model_path)
    new_posts = _load_body_features(tables, inputs.load_new_posts(tables))
    predictions = Predictor.load(spark, model_path).with_predictions(new_posts)
    return predictions.select("id", "community", *forests.PREDICTIONS)


def _load_body_features(
    tables: InputTables, source: DataFrame | None = None
) -> DataFrame:
    return with_features(
        with_language_metrics(inputs.load_cleaned_bodies(tables, source), tables.words)
    )


def _load_training_posts(tables: InputTables) -> DataFrame:
    columns = ["id", "community", "created_utc", *FEATURES, *TARGETS.values()]
    return checkpoint(
        with_features(inputs.load_posts_with_metrics(tables)).select(columns)
    )
