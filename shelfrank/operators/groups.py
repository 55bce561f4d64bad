"""Group products by connected components of the similarity graph."""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    stack,
)

from shelfrank.operators.joins import lookup
from shelfrank.operators.neighbors import LINK_KEY, filter_similarities
from shelfrank.session import truncate_lineage

# Products above this similarity are treated as variants of the same product.
NEAR_IDENTICAL_THRESHOLD = 0.8

# Number of Arrow batches a task processes at a time: two million edges by default.
_BATCHES_PER_CHUNK = 200


def find_similar_groups(
    lists: DataFrame, threshold: float = NEAR_IDENTICAL_THRESHOLD
) -> DataFrame:
    """Label every product that has a clean list or a similarity edge with its group's minimum id and size."""
    members = truncate_lineage(
        connected_components(filter_similarities(lists, threshold).select(LINK_KEY))
        .toDF("product_id", "component")
        .join(lists.select("product_id"), "product_id", "full")
        .withColumn("component", coalesce("component", "product_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(members, groups, "component").drop("component")


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Label each ``node`` in an edge list with ``component``, the id of its component's representative node.

    Each task finds the local components of its own edges and picks a representative node for each.
    Local components that share a node are linked, forming a smaller graph that is labelled recursively.
    As in randomised contraction (Bögeholz, Brand and Todor, 2020), representatives are chosen by
    hash, so the graph shrinks by a constant factor at every level regardless of its diameter.
    """
    both_directions = stack(lit(2), *edges.columns, *reversed(edges.columns)).alias(
        "node", "other"
    )
    nodes = truncate_lineage(
        edges.select(both_directions)
        .hint("rebalance", "node")
        .mapInArrow(
            partial(_find_local_components, level=level), "node bigint, piece bigint"
        )
        # A node belongs to at most one local component per task, regardless of its degree.
        .groupBy("node")
        .agg(F.min("piece").alias("piece"), collect_set("piece").alias("pieces"))
    )
    contracted_edges = nodes.select(
        "piece", explode(array_remove("pieces", col("piece"))).alias("other_piece")
    )
    if contracted_edges.isEmpty():
        return nodes.select("node", col("piece").alias("component"))
    merged_components = connected_components(
        contracted_edges.distinct(), level + 1
    ).toDF("piece", "component")
    labelled = lookup(nodes, merged_components, "piece", "left")
    return labelled.select("node", coalesce("component", "piece").alias("component"))


def _find_local_components(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    for edges in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
        nodes, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
        )
        hash_order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(level))
        )
        nodes, (src, dst) = nodes[hash_order], np.argsort(hash_order)[endpoints]
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "piece": nodes[root]})
