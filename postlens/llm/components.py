"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum followed by a join, so a node's neighbours are never collected into
one list. To reduce the number of iterations, each task first contracts a bounded subset of the
edges locally.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from postlens.llm.hot_keys import salted_join
from postlens.llm.staging import Store

LINKS_PER_TASK = 1_000_000


def connected_components(edge_list: DataFrame, store: Store) -> DataFrame:
    """Label each `node` in a two-column numeric edge list with the smallest id in its `component`.

    The smallest node of each component is omitted from the output.
    """
    input_edges = store(_orient_edges(edge_list))
    bucket = pmod(xxhash64("high"), lit(1 + input_edges.count() // LINKS_PER_TASK))
    edges = store(
        input_edges.groupBy(bucket).applyInArrow(_contract_to_stars, input_edges.schema)
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    return edges.filter(col("high") > col("low"))


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Contract `edges` to a star forest with the same components, by hooking and pointer jumping."""
    nodes, endpoints = np.unique(
        np.array([edges["high"], edges["low"]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while np.any(roots[endpoints[0]] != roots[endpoints[1]]):
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return pa.table({"high": nodes, "low": nodes[roots]}).filter(nodes > nodes[roots])


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(
        edges, _min_neighbours(edges).toDF("low", "lowest"), "low", "high", "left"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    endpoints = explode(array("high", "low")).alias("end")
    return _orient_edges(
        edges.join(_min_neighbours(edges), "high").select(endpoints, "lowest")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        (F.max("is_high") * count("*")).alias("degree")
    )
    return (degrees.agg(F.max("degree")).first()[0] or 0) <= 1
