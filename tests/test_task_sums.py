"""The data collected to the driver in each pass does not grow with the number of tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, repeat, unhex

from postlens.ml.task_sums import sum_vectors


@pytest.mark.parametrize("n_tasks", [4, 20])
def test_large_vectors_are_reduced_to_one_row_before_collect(
    spark, monkeypatch, n_tasks
):
    def to_arrow_spy(df):
        collected.append(to_arrow(df))
        return collected[-1]

    size = 2**18
    value_hex = lit(np.float64(1.5).tobytes().hex())
    vector = unhex(repeat(value_hex, (col("id") * 0 + size).cast("int")))
    vectors_df = spark.range(0, n_tasks, 1, n_tasks).select(vector.alias("vector"))
    collected, to_arrow = [], type(vectors_df).toArrow
    monkeypatch.setattr(type(vectors_df), "toArrow", to_arrow_spy)
    assert np.array_equal(
        sum_vectors(vectors_df, n_tasks, size), np.full(size, 1.5 * n_tasks)
    )
    assert list(map(len, collected)) == [1]
