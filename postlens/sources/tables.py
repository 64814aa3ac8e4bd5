"""Read input tables from a directory where each is stored as `<name>.parquet`."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from postlens.sources import schemas
from postlens.sources.storage import Storage
from postlens.sources.words import WordLookups

# Parquet only splits at row group boundaries, and text cleaning costs far more than the scan.
MIN_BYTES_PER_CORE = 16 * 2**20
BYTES_PER_REPARTITION_TASK = 128 * 2**10


class InputTables:
    """Reads the input tables using their declared schemas.

    `locations` overrides the paths of individual tables, e.g. `lexicon="s3a://words/finance"`.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **locations: str):
        unknown_tables = sorted(locations.keys() - schemas.TABLE_SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"Unknown tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self._locations = locations

    @cached_property
    def words(self) -> WordLookups:
        return WordLookups(self.spark, self.read)

    def location(self, name: str) -> str:
        return self._locations.get(name, f"{self.folder}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table as stored. Declared columns missing from the files are null."""
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            self.location(name)
        )

    def texts(self, name: str) -> DataFrame:
        """Read a table for text processing, repartitioning small tables to increase parallelism."""
        df = self.read(name)
        n_cores = self.spark.sparkContext.defaultParallelism
        size_bytes = Storage(self.spark).size(self.location(name))
        n_partitions = min(n_cores, size_bytes // BYTES_PER_REPARTITION_TASK)
        if n_partitions < 2 or size_bytes >= n_cores * MIN_BYTES_PER_CORE:
            return df
        return df.repartition(n_partitions)

    def fingerprint(self, *names: str) -> str:
        """Hash the tables' file metadata to detect added, removed or rewritten files without a scan."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(list(map(self.location, names)))
        return fingerprint(files_df.select("path", "length", "modificationTime"))

    def check_posts(self) -> None:
        """Raise `ValueError` if a required column of the posts table is missing or contains nulls."""
        location = self.location("posts")
        required = schemas.REQUIRED_POST_COLUMNS
        actual_columns = self.spark.read.parquet(location).columns
        missing = [name for name in required if name not in actual_columns]
        if not missing:
            # Parquet statistics include null counts, so this reads little more than the footers.
            is_incomplete = " OR ".join(f"{name} IS NULL" for name in required)
            invalid_post = (
                self.read("posts").select(*required).filter(is_incomplete).first()
            )
            missing = [
                name for name in required if invalid_post and invalid_post[name] is None
            ]
        if missing:
            raise ValueError(
                f"Posts at {location} lack the columns: {', '.join(missing)}"
            )


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of all rows."""
    n_rows, hash_sum = df.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    return f"{n_rows}:{hash_sum or 0}"
