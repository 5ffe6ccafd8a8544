"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, nullif

from mienframe.operators.joins import lookup_join, store
from mienframe.storage import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for each non-root node, where the root is its component's minimum ID.

    ``df`` is an edge list with two ID columns. Each iteration reconnects the smaller or larger
    neighbors of every node to its minimum neighbor, so the edge count never grows. Adjacency lists
    are never collected, and each iteration is checkpointed to shared storage, so losing an
    executor requires recomputing at most one iteration.
    """
    id_cols = df.columns
    edges = df.select(greatest(*id_cols).alias("high"), least(*id_cols).alias("low"))
    edges = edges.filter(col("high") != col("low"))
    for node_col, neighbor_col in cycle([("high", "low"), ("low", "high")]):
        symmetric_edges = edges.toDF("node", "neighbour").union(
            edges.select("low", "high")
        )
        node_stats = symmetric_edges.groupBy("node").agg(
            F.min("neighbour").alias("lowest"),
            F.max("neighbour").alias("highest"),
            count("*").alias("n"),
        )
        # Nodes excluded by this filter are already the root or a leaf of a star.
        internal_nodes = store(
            node_stats.filter("lowest < node AND lowest < highest").drop("highest")
        )
        if not internal_nodes.n_rows:
            return edges.distinct().toDF("id", "root")

        directed_edges = edges.select(
            col(node_col).alias("node"), col(neighbor_col).alias("neighbour")
        )
        joined = lookup_join(
            directed_edges, internal_nodes, ["node"], "neighbour", "left", counts="n"
        )
        target = coalesce(nullif("lowest", "neighbour"), "node")
        updated_edges = joined.select(
            greatest("neighbour", target), least("neighbour", target)
        )
        edges = materialize(updated_edges.toDF("high", "low").distinct())
