from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from postlens.llm import hot_keys
from postlens.llm.hot_keys import salted_join


def make_skewed_data(spark):
    """Return skewed rows (a third with key 0, a third with null) and a lookup table of even keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    lookup_df = spark.range(0, 3000, 2).selectExpr(
        "id AS key", "concat('value ', id) AS value"
    )
    return spark.range(3000).selectExpr(key_expr, "id"), lookup_df


@pytest.mark.parametrize(
    ("how", "max_hot_keys"), [("inner", 1000), ("left", 1000), ("left", 2)]
)
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how, max_hot_keys):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", max_hot_keys)
    skewed_df, lookup_df = make_skewed_data(spark)
    actual_df = salted_join(skewed_df, lookup_df, "key", "id", how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_salted_join_spreads_hot_keys_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 30)
    joined_df = salted_join(*make_skewed_data(session), "key", "id", "left")
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in joined_df.select(spark_partition_id(), "value").collect()
    )
    assert (len(partition_sizes), partition_sizes.total()) == (30, 3000)
    assert max(partition_sizes.values()) < 300
