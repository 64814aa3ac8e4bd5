"""Report job: select and analyze posts, then write the post table, charts and JSON report."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from postlens.ml.coherence import TOPIC_COHERENCE, rate_topics
from postlens.ml.topic_shares import TOPIC_DISTRIBUTION, topic_distribution
from postlens.operators import charts
from postlens.operators.metrics import METRICS_SCHEMA, group_metrics
from postlens.operators.posts import engagement, normalize
from postlens.operators.selection import Selection, select_posts
from postlens.plans.analysis import Analysis, Models, analyze
from postlens.session import checkpoint, create_literal_df, map_concurrently, union_all
from postlens.sources.files import store, store_with_staging
from postlens.sources.reports import NO_DATA, Report, read_report_metrics, write_report
from postlens.sources.storage import Storage
from postlens.sources.tables import InputTables

SENTIMENT_PREDICTION_COLUMNS = (
    "id",
    "community",
    "combined_sentiment",
    "predicted_sentiment",
    "trend_direction",
    "actual_min",
    "actual_max",
    "actual_mean",
)


def _prediction_chart(predicted: DataFrame) -> DataFrame:
    return charts.prediction_analysis(predicted).select(
        *SENTIMENT_PREDICTION_COLUMNS,
        engagement().alias("engagement"),
        "predicted_engagement",
    )


# Maps each chart name to its required analysis column and the transform that builds its table.
CHARTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "sentiment_distribution": ("combined_sentiment", charts.sentiment_boxes),
    "engagement_vs_sentiment": ("combined_sentiment", charts.engagement_vs_sentiment),
    "sentiment_time_series": ("combined_sentiment", charts.sentiment_time_series),
    "advanced_metrics": ("subjectivity", charts.language_metric_boxes),
    "emotion_distribution": ("emotion_scores", charts.emotion_distribution),
    "prediction_analysis": ("predicted_sentiment", _prediction_chart),
}
# Topic model outputs, written to the same directory as the chart tables.
TOPIC_TABLES = ("topic_terms", "topic_distribution", "topic_coherence")


def run_report(
    tables: InputTables,
    selection: Selection,
    output: str,
    models: Models | None = None,
    fall_back: bool = True,
) -> DataFrame:
    """Write `analyzed_posts`, `charts` and `report.json` to `output`; return the report metrics.

    If no posts are selected or a stage fails, the report contains partial results and an `error`.
    Tables that this run cannot produce are truncated, so no stale rows remain. If `fall_back` is
    False, a failing stage raises instead and leaves the previous run's output unchanged.
    """
    spark = tables.spark
    charts_dir = f"{output}/charts"
    tables.check_posts()
    selected_df = select_posts(tables.texts("posts"), selection)
    analysis = store_analysis(tables, selected_df, output, models, fall_back)
    posts = analysis.posts
    post_count = analysis.posts.count()

    tasks = [
        lambda: export_charts(posts, charts_dir),
        lambda: _export_topics(analysis, charts_dir),
        lambda: _export_coherence(analysis, charts_dir),
        lambda: _compute_metrics(posts),
        lambda: _resolve_communities(tables, selection),
    ]
    chart_dfs, topic_dfs, coherence_dfs, metrics, communities = map_concurrently(
        spark, lambda task: task(), tasks
    )
    topic_tables = topic_dfs | coherence_dfs
    _clear_stale_tables(spark, charts_dir, chart_dfs | topic_tables)

    def get_topic_table(name: str, schema: str) -> DataFrame:
        return (
            topic_tables[name]
            if name in topic_tables
            else create_literal_df(spark, [], schema)
        )

    report = Report(
        metrics=metrics,
        topic_distribution=get_topic_table("topic_distribution", TOPIC_DISTRIBUTION),
        topic_coherence=get_topic_table("topic_coherence", TOPIC_COHERENCE),
        communities=communities,
        visualizations=[f"{charts_dir}/{chart}" for chart in chart_dfs if post_count],
        timeframe=selection.timeframe,
        total_posts=post_count,
        error=str(analysis.failure or "") if post_count else NO_DATA,
    )
    write_report(report, f"{output}/report.json")
    return read_report_metrics(spark, f"{output}/report.json")


def store_analysis(
    tables: InputTables,
    raw_df: DataFrame,
    output: str,
    models: Models | None = None,
    fall_back: bool = True,
) -> Analysis:
    """Run the full analysis on raw posts and write the result to `analyzed_posts` in `output`.

    If `models` is omitted, the sarcasm classifier is trained on the archive's labelled posts.
    """
    return analyze(
        normalize(raw_df),
        tables.words,
        models or Models.learned_from(tables),
        keep=lambda posts: store_with_staging(posts, output, "analyzed_posts"),
        fall_back=fall_back,
    )


def export_charts(analyzed_df: DataFrame, charts_dir: str) -> dict[str, DataFrame]:
    """Write each chart table whose required column exists; return the stored tables by name."""

    def export_chart(chart: str) -> DataFrame:
        _, transform = CHARTS[chart]
        return store(transform(analyzed_df), charts_dir, chart)

    available = [
        chart for chart, (column, _) in CHARTS.items() if column in analyzed_df.columns
    ]
    return dict(
        zip(
            available,
            map_concurrently(analyzed_df.sparkSession, export_chart, available),
        )
    )


def chart_manifest(chart_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct communities in each table written by `export_charts`."""
    counts = count("*").alias("n_rows"), count_distinct("community").alias(
        "n_communities"
    )
    return union_all(
        df.select(lit(chart).alias("chart"), *counts) for chart, df in chart_dfs.items()
    )


def _export_topics(analysis: Analysis, charts_dir: str) -> dict[str, DataFrame]:
    if analysis.topics is None:
        return {}
    terms_df = store(analysis.topics.top_terms(), charts_dir, "topic_terms")
    distribution_df = store(
        topic_distribution(analysis.posts, terms_df), charts_dir, "topic_distribution"
    )
    return {"topic_terms": terms_df, "topic_distribution": distribution_df}


def _export_coherence(analysis: Analysis, charts_dir: str) -> dict[str, DataFrame]:
    if analysis.topics is None:
        return {}
    coherence_df = rate_topics(analysis.posts, analysis.topics)
    return {"topic_coherence": store(coherence_df, charts_dir, "topic_coherence")}


def _compute_metrics(posts: DataFrame) -> DataFrame:
    if "combined_sentiment" not in posts.columns:
        return create_literal_df(
            posts.sparkSession, [], f"community string, {METRICS_SCHEMA}"
        )
    return checkpoint(group_metrics(posts))


def _clear_stale_tables(
    spark: SparkSession, charts_dir: str, written: Collection[str]
) -> None:
    for name in (*CHARTS, *TOPIC_TABLES):
        if name not in written and Storage(spark).names(f"{charts_dir}/{name}"):
            schema = spark.read.parquet(f"{charts_dir}/{name}").schema.toDDL()
            store(create_literal_df(spark, [], schema), charts_dir, name)


def _resolve_communities(tables: InputTables, selection: Selection) -> DataFrame:
    """Return the requested communities (default: all in the archive) with a `place` sort key."""
    if selection.communities is None:
        communities = checkpoint(tables.read("posts").select("community").distinct())
        return communities.withColumn("place", col("community"))
    rows = [(name, f"{index:09}") for index, name in enumerate(selection.communities)]
    return create_literal_df(tables.spark, rows, "community string, place string")
