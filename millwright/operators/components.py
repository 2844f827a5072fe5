"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the length of the longest path, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.lookup import lookup
from millwright.sources.scratch import materialize, temporary_results


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's ``root``, the smallest id in the component.

    Roots and isolated nodes have no output row.
    """
    oriented_df = df.select(
        F.greatest(*df.columns).alias("high"), F.least(*df.columns).alias("low")
    )
    with temporary_results(df.sparkSession) as persist_result:
        edges_df = materialize(
            oriented_df.filter(F.col("high") != F.col("low")).distinct(), "edges"
        )
        while not _has_converged(edges_df):
            edges_df = materialize(
                _small_star(materialize(_large_star(edges_df), "edges")), "edges"
            )
        return persist_result(
            edges_df.select(F.col("high").alias("node"), F.col("low").alias("root")),
            "components",
        )


def _min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min(edges_df["low"]).alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup(edges_df, _min_neighbours(edges_df, "low"), ["low"])
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges_df, _min_neighbours(edges_df, "high"), ["high"])
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        edges_df.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            F.count("*").alias("neighbours"),
            F.bool_or(F.col("end") == "high").alias("has_lower"),
        )
    )
    return degrees_df.filter(F.col("has_lower") & (F.col("neighbours") > 1)).isEmpty()
