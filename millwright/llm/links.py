"""Group linked documents into connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.components import connected_components

EDGE_SCHEMA = "one long, other long"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return a minimal edge list with the same components, linking each id to the smallest id in its component."""
    ids, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(ids))
    edges = edges.reshape(2, len(src))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
    is_non_root = ids[roots] != ids
    return pa.table({"one": ids[is_non_root], "other": ids[roots[is_non_root]]})


def find_connected_components(
    edges: DataFrame, edges_per_bucket: int = 500_000
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``edges`` must be materialized and have two id columns. Buckets of about ``edges_per_bucket`` edges are first
    contracted to stars, leaving fewer edges and shorter paths for the distributed steps. Edges are hash-partitioned
    by their first id, so put high-degree nodes in the second column to avoid skew.
    """

    def contract_edges(bucket: pa.Table) -> pa.Table:
        return to_star_edges(bucket["one"].to_numpy(), bucket["other"].to_numpy())

    num_buckets = edges.count() // edges_per_bucket + 1
    bucketed_edges = edges.toDF("one", "other").withColumn(
        "part", F.pmod(F.xxhash64("one"), F.lit(num_buckets))
    )
    return connected_components(
        bucketed_edges.groupBy("part").applyInArrow(contract_edges, EDGE_SCHEMA)
    )
