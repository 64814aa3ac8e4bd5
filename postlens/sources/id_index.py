"""Secondary index for looking up a few posts in a very large table without scanning all ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from postlens.operators.groups import broadcast_if_small
from postlens.sources.snapshots import SnapshotTable, Step

ID_BUCKETS = 65_536
# Parquet skips data by row group, so reading a bucket scans at least roughly this many entries.
ROW_GROUP_ENTRIES = 2_000_000


class IdIndex:
    """A narrow projection of `table`, hash-bucketed by id.

    `entries` transforms table rows into index entries with the given `schema`. Ids may move between
    partitions but must not be deleted. The index is refreshed lazily before each read, so an
    interrupted job cannot leave it inconsistent, and batches too large to use it incur no
    maintenance cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: SnapshotTable,
        schema: str,
        entries: Step = lambda df: df,
    ):
        bucket = pmod(xxhash64("id"), lit(ID_BUCKETS))
        self._buckets = SnapshotTable(spark, path, schema, bucket)
        self._table = table
        self._entries = entries

    def find(self, posts: DataFrame) -> DataFrame:
        """Return the entries matching the ids in `posts`, using the index or else a full scan."""
        matched_df = self._look_up(posts)
        return (
            _filter_by_post_ids(self._written_after(0), posts)
            if matched_df is None
            else matched_df
        )

    def partitions_with(self, posts: DataFrame) -> set[int] | None:
        """Return the partitions containing any of `posts`, or None if a full scan is cheaper."""
        matched_df = self._look_up(posts)
        return None if matched_df is None else self._table.partitions_of(matched_df)

    def _look_up(self, posts: DataFrame) -> DataFrame | None:
        table_version = self._table.version()
        # Each bucket is read twice: once for this batch, and later to index the batch's changes.
        max_buckets = min(ID_BUCKETS, table_version.n_rows() // ROW_GROUP_ENTRIES) // 2
        if (
            not max_buckets
            or len(buckets := self._buckets.partitions_of(posts)) > max_buckets
        ):
            return None
        unindexed_df = self._written_after(self._buckets.version().source_version)
        stale_buckets = self._buckets.partitions_of(unindexed_df)
        self._buckets.upsert(
            unindexed_df,
            lambda _, updates: updates,
            stale_buckets,
            source_version=table_version.number,
        )
        return _filter_by_post_ids(self._buckets.read(buckets), posts)

    def _written_after(self, version: int) -> DataFrame:
        return self._entries(self._table.read(after=version)).select(
            self._buckets.columns
        )


def _filter_by_post_ids(entries: DataFrame, posts: DataFrame) -> DataFrame:
    return entries.join(broadcast_if_small(posts.select("id")), "id", "left_semi")
