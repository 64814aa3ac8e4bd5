"""Readers and writers for Parquet, JSON Lines and CSV datasets."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postlens.session import (
    checkpoint,
    describe_error,
    create_literal_df,
    map_concurrently,
    union_all,
)
from postlens.sources import schemas
from postlens.sources.storage import Storage

log = logging.getLogger(__name__)

SOURCE_REPORT_SCHEMA = (
    "source string, source_format string, status string, error string"
)

# Options for a lossless CSV round trip: null is an unquoted empty field and '' is a quoted one.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": _CSV_OPTIONS,
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    # Fields equal to `nullValue` are read as null, so use a sentinel that never occurs in the data.
    "csv": _CSV_OPTIONS
    | {"mode": "FAILFAST", "multiLine": "true", "nullValue": uuid.uuid4().hex},
}
FORMATS = tuple(_WRITE_OPTIONS)


@dataclass(frozen=True)
class FileDataset:
    """A directory of data files in one of the supported `FORMATS`."""

    path: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(f"The format must be one of {', '.join(FORMATS)}")

    def write(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the dataset with `rows`. Raise if the directory contains unrelated files."""
        prefixes = ("part-", f"{partition_by}=") if partition_by else "part-"
        if not all(
            name.startswith(prefixes)
            for name in Storage(rows.sparkSession).names(self.path)
        ):
            raise FileExistsError(
                f"{self.path} holds files that are not part of a written table"
            )
        options = _WRITE_OPTIONS[self.format]
        rows.write.save(self.path, self.format, "overwrite", partition_by, **options)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.load(
            self.path, self.format, schema, **_READ_OPTIONS[self.format]
        )


def store(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write `rows` to the Parquet table `name` in `output_dir` and read it back."""
    path = f"{output_dir}/{name}"
    FileDataset(path).write(rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_with_staging(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Like `store`, but preserve an existing table if computing `rows` fails.

    The data is written twice only if the table exists: first as a checkpoint, then to the target.
    """
    table_exists = bool(Storage(rows.sparkSession).names(f"{output_dir}/{name}"))
    return store(checkpoint(rows) if table_exists else rows, output_dir, name)


def read_post_folders(
    spark: SparkSession, sources: Sequence[FileDataset]
) -> tuple[DataFrame, DataFrame]:
    """Return the raw posts of all readable sources with their `source_format`, and a status report.

    The report follows `SOURCE_REPORT_SCHEMA`. Each source is validated with a full scan first, so
    a source with a corrupt file is skipped instead of failing the downstream job.
    """

    def try_read(source: FileDataset) -> tuple[DataFrame | None, str | None]:
        try:
            posts = source.read(spark, schemas.RAW_POST_SCHEMA)
            posts.write.save(format="noop", mode="overwrite")
        except (PySparkException, Py4JJavaError) as error:
            log.warning("Skipping %s: %s", source.path, describe_error(error))
            return None, describe_error(error)
        return posts.select(lit(source.format).alias("source_format"), "*"), None

    results = map_concurrently(spark, try_read, sources)
    statuses = [
        (source.path, source.format, "ok" if error is None else "failed", error)
        for source, (_, error) in zip(sources, results)
    ]
    empty_df = create_literal_df(
        spark, [], f"source_format string, {schemas.RAW_POST_SCHEMA}"
    )
    valid_dfs = [posts for posts, error in results if error is None]
    return union_all([empty_df, *valid_dfs]), create_literal_df(
        spark, statuses, SOURCE_REPORT_SCHEMA
    )
