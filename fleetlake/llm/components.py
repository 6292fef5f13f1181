"""Distributed and in-memory connected components algorithms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import store
from fleetlake.operators.frames import splittable_join


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to its root, the smallest id it is connected to, as ``component``.

    ``pairs_df`` is an edge list with two integer columns. Large-star and small-star steps (Kiveris
    et al., 2014) alternate until every component is a star. The edge count never grows, the number
    of iterations is logarithmic in component size, and adjacency lists are never materialized.
    """
    endpoints = F.greatest(*pairs_df.columns).alias("child"), F.least(
        *pairs_df.columns
    ).alias("parent")
    edges_df = store(pairs_df.select(*endpoints).filter("child != parent").distinct())
    while not _is_star_forest(edges_df):
        edges_df = store(_small_star(_large_star(edges_df)))
    return edges_df.toDF("id", "component")


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes`` - 1 with the smallest node id in its component."""
    labels = np.arange(n_nodes)
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every child node's only edge is the one to its parent."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("child", "parent")).alias("side", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return nodes_df.filter("side = 0 AND degree > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parents_df = edges_df.groupBy(F.col("child").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    joined_df = splittable_join(edges_df, min_parents_df, ["parent"], "left")
    return joined_df.select("child", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    min_parents_df = edges_df.groupBy("child").agg(F.min("parent").alias("least"))
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined_df = splittable_join(edges_df, min_parents_df, ["child"], "inner")
    return joined_df.select(
        new_child.alias("child"), F.col("least").alias("parent")
    ).distinct()
