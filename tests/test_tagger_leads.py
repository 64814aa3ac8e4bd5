"""Tagger optimizations, which must not change the predicted tags."""

from __future__ import annotations

from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from postlens.functions.arrays import PackedScan


@pytest.mark.parametrize("start", [1, 15, 16, 256])
def test_packed_scan_matches_python_accumulate(spark, start):
    def step(state, index):
        return (3 * state + index) % (start + 1)

    scan = PackedScan(start)
    length = col("id").cast("int")
    states = scan.states(scan.run(length, step), length, lambda state: state)
    for n_steps, actual in (
        spark.range(130, numPartitions=1).select("id", states).collect()
    ):
        assert actual == list(accumulate(range(n_steps), step, initial=start))[1:]
