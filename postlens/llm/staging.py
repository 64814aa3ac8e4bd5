"""Intermediate tables on shared storage, which truncate lineage and survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from postlens.session import make_temp_path
from postlens.sources.storage import Storage

Store = Callable[..., DataFrame]

WRITE_SETTINGS = {
    # Delete shuffle files immediately instead of at the next garbage collection, so a pipeline's
    # peak local disk usage is that of its largest step rather than the sum of all steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default batch sizes assume rows much smaller than documents.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

_LOCK = Lock()
# Per-session stack of the settings saved by each active write, with the originals at the bottom.
_ACTIVE_WRITES: WeakKeyDictionary[SparkSession, list[dict[str, str]]] = (
    WeakKeyDictionary()
)


def store(
    frame: DataFrame, folder: str | None = None, **options: int | str
) -> DataFrame:
    """Write `frame` as Parquet to a new folder with the given writer `options`, and read it back.

    `WRITE_SETTINGS` apply session-wide during the write, so they also affect concurrent queries.
    """
    spark = frame.sparkSession
    folder = folder or make_temp_path(spark, "table")
    with _override_write_settings(spark):
        frame.write.options(**options).parquet(folder, compression="zstd")
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a `store` function whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with Storage(spark).scratch_folder("scratch") as folder:
        yield lambda frame, **options: store(
            frame, f"{folder}/{next(table_ids)}", **options
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _override_write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply `WRITE_SETTINGS` until the session's last concurrent write finishes."""
    with _LOCK:
        saved_settings = _ACTIVE_WRITES.setdefault(spark, [])
        saved_settings.append({name: spark.conf.get(name) for name in WRITE_SETTINGS})
        _apply_settings(spark, WRITE_SETTINGS)
    try:
        yield
    finally:
        with _LOCK:
            _apply_settings(spark, saved_settings.pop())


def _apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)
