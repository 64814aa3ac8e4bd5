"""Tree aggregation of per-task vectors, which are the only output of a training pass."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

VECTOR_SCHEMA = "vector binary"
# Each merge task reads about this many vectors, and the driver collects at most this many.
FAN_IN = 16
# If the collected vectors would exceed this many values in total, executors merge them into one.
MAX_COLLECTED_VALUES = 500_000


def to_vector_row(values: np.ndarray) -> pa.RecordBatch:
    """Serialize a task's array of doubles to one `VECTOR_SCHEMA` row."""
    return pa.record_batch({"vector": [values.tobytes()]})


def is_cheap_to_collect(n_tasks: int, size: int) -> bool:
    """Return whether `n_tasks` vectors of length `size` are cheap to collect on every pass."""
    return min(n_tasks, FAN_IN) * size <= MAX_COLLECTED_VALUES


def sum_vectors(parts: DataFrame, n_tasks: int, size: int) -> np.ndarray:
    """Return the element-wise sum of the length-`size` vectors produced by `n_tasks` tasks."""
    vectors_df = merge_vectors(
        parts, n_tasks, size, FAN_IN if is_cheap_to_collect(n_tasks, size) else 1
    )
    return _sum_vectors(vectors_df.toArrow().to_batches(), size)


def merge_vectors(
    parts: DataFrame, n_tasks: int, size: int, max_vectors: int
) -> DataFrame:
    """Sum the vectors of `n_tasks` tasks by tree reduction until at most `max_vectors` remain."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_vector_row(_sum_vectors(batches, size))

    vectors_df = parts.select("vector").dropna()
    while n_tasks > max_vectors:
        n_tasks = -(-n_tasks // FAN_IN)
        # Sum in task order to keep floating-point rounding deterministic across runs.
        tagged_df = vectors_df.withColumn("task", spark_partition_id())
        shuffled_df = tagged_df.repartitionById(n_tasks, "task").sortWithinPartitions(
            "task"
        )
        vectors_df = shuffled_df.mapInArrow(sum_partition, VECTOR_SCHEMA)
    return vectors_df


def _sum_vectors(batches: Iterable[pa.RecordBatch], size: int) -> np.ndarray:
    total = np.zeros(size)
    for batch in batches:
        for vector in batch["vector"]:
            total += np.frombuffer(vector.as_buffer())
    return total
