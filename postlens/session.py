"""Spark session setup, checkpointing and helpers shared by all jobs."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class SizeLimitError(ValueError):
    """Raised when an input exceeds a size limit. Jobs must not suppress it with a fallback."""


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("postlens")
    if master:
        builder = builder.master(master)
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a folder that lasts until exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder shared by the cluster"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="postlens-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising `SizeLimitError` if it has more than `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"There may be at most {limit:,} {description}")
    return rows


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits actions to background threads, and wait for them on exit."""
    with ThreadPoolExecutor() as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that a few short jobs share the cluster."""
    with side_jobs(spark) as submit:
        futures = [submit(action, item) for item in items]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from a JSON literal, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.tvf.inline(from_json(lit(rows_json), ArrayType(struct_type)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def describe_error(error: Exception) -> str:
    """Return a one-line error message for status reports, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
