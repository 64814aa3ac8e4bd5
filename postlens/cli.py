"""Command-line interface: `postlens report | archive | follow | query | list`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from postlens.ml.forests import MAX_DEPTH
from postlens.ml.tagger import Tagger
from postlens.ml.topics import N_TOPICS
from postlens.operators.selection import (
    DEFAULT_POST_LIMIT,
    DEFAULT_TIMEFRAME,
    TIMEFRAMES,
    Selection,
)
from postlens.plans.analysis import Models, supplied_sarcasm
from postlens.plans.archive import DEFAULT_PARTS, ArchiveScoringJob
from postlens.plans.report import run_report
from postlens.queries.catalog import all_queries
from postlens.session import build_session
from postlens.sources.files import FORMATS, FileDataset
from postlens.sources.tables import InputTables
from postlens.streaming import latest, logs, topics
from postlens.streaming.feeds import follow

STREAM_JOBS = {
    "listings": logs.ListingIngest,
    "scores": logs.FetchScores,
    "hours": logs.HourlySentiment,
    "mentions": logs.EntityMentions,
    "posts": latest.LatestPosts,
    "metrics": latest.CommunityMetrics,
    "ranking": latest.TopPosts,
    "topics": topics.TopicUpdates,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    options = parser.parse_args(argv)
    if options.run is _run_report:
        try:
            options.selection = Selection(
                options.communities, options.timeframe, options.limit
            )
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    options.run(options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "postlens", description="Text analytics for community posts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--output", required=needs_output, help="folder to write to"
        )
        command.set_defaults(run=handler)
        return command

    report = add_command("report", _run_report)
    report.add_argument("--communities", nargs="+", help="default: all")
    report.add_argument("--timeframe", choices=TIMEFRAMES, default=DEFAULT_TIMEFRAME)
    report.add_argument(
        "--limit", type=int, default=DEFAULT_POST_LIMIT, help="posts per community"
    )
    report.add_argument("--topics", type=int, default=N_TOPICS, help="topics to learn")
    report.add_argument(
        "--max-depth",
        type=_depth,
        default=MAX_DEPTH,
        help="of the forests' trees, or 'none'",
    )
    report.add_argument(
        "--supplied-sarcasm",
        action="store_true",
        help="use the ready-made classifier's tables",
    )
    report.add_argument(
        "--supplied-tagger",
        action="store_true",
        help="find names and word classes by its weights",
    )

    archive = add_command("archive", _run_archive)
    archive.add_argument(
        "--parts", type=int, default=DEFAULT_PARTS, help="steps of the scoring"
    )
    archive.add_argument("--max-steps", type=int, help="stop after this many steps")

    stream = add_command("follow", _run_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; default: stop when caught up"
    )
    stream.add_argument("--files-per-batch", type=int)

    query = add_command("query", _run_query, needs_output=False)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see 'postlens list'"
    )
    query.add_argument("--format", choices=FORMATS, default="parquet")

    subparsers.add_parser("list", help=_list_queries.__doc__).set_defaults(
        run=_list_queries
    )
    return parser


def _run_report(options: argparse.Namespace) -> None:
    """Analyze the top posts of the selected communities; write tables, charts and a JSON report."""
    tables = _tables(options)
    models = Models.learned_from(tables, options.topics, options.max_depth)
    if options.supplied_sarcasm:
        models = replace(models, sarcasm=partial(supplied_sarcasm, tables))
    if options.supplied_tagger:
        models = replace(models, tagger=Tagger(tables.read("tagger_weights")))
    run_report(tables, options.selection, options.output, models).show()


def _run_archive(options: argparse.Namespace) -> None:
    """Score the full archive in checkpointed stages, resuming where the previous run stopped."""
    job = ArchiveScoringJob(_tables(options), options.output, options.parts)
    job.run(options.max_steps)
    for stage, status in job.status().items():
        print(f"{stage}: {status}")


def _run_stream(options: argparse.Namespace) -> None:
    """Incrementally update the output tables as feed files arrive in a directory."""
    tables = _tables(options)
    job = STREAM_JOBS[options.job](tables, options.output)
    checkpoint_dir = f"{options.output}/checkpoint"
    follow(
        tables.spark,
        job,
        options.inbox,
        checkpoint_dir,
        options.every,
        options.files_per_batch,
    ).awaitTermination()


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query and show its first rows, or write the full result to OUTPUT/result."""
    query = all_queries()[options.name]
    spark = build_session()
    if "output" in inspect.signature(query).parameters:
        result = query(spark, options.data, options.output)
    else:
        result = query(spark, options.data)
    if options.output:
        FileDataset(f"{options.output}/result", options.format).write(result)
    else:
        result.show()


def _list_queries(options: argparse.Namespace) -> None:
    """List the built-in queries with their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:32}{query.__doc__}")


def _depth(text: str) -> int | None:
    if text == "none":
        return None
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            "must be a whole number of at least 1, or 'none'"
        )
    return int(text)


def _tables(options: argparse.Namespace) -> InputTables:
    return InputTables(build_session(), options.data)
