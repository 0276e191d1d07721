"""Connected components of an edge list, for grouping near duplicates."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from statmirror.llm.tables import checkpoint_step
from statmirror.operators.joins import join_materialized, materialize_and_join

LINK_SCHEMA = "node bigint, parent bigint"
LINKS_PER_TASK = 1_000_000


def compute_star_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one link from each non-root node to its root, the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = node_indices[: len(left)]
    dst = node_indices[len(left) :]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _contract_links(links: pa.Table) -> pa.Table:
    node, parent = compute_star_links(
        links["node"].to_numpy(), links["parent"].to_numpy()
    )
    return pa.table({"node": node, "parent": parent})


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints_df = links.select(
        posexplode(array("node", "parent")).alias("is_parent", "node")
    )
    role_count = count_if(col("is_parent") == 0) + F.max("is_parent")
    return (
        endpoints_df.groupBy("node")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def _compress_paths(links: DataFrame) -> DataFrame:
    """Point each node at its grandparent, which halves the length of every path."""
    grandparents_df = (
        links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return materialize_and_join(links, grandparents_df, "parent").select(
        "node", coalesce("grandparent", "parent").alias("parent")
    )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each node in a (`node`, `parent`) edge list to the smallest node in its component.

    The smallest node itself has no output row. Each iteration hash-partitions the links into groups
    of about `links_per_task`, contracts each group to a star forest, and compresses paths across
    groups. Partitioning by the larger endpoint spreads even a giant component over all groups.
    """
    links = checkpoint_step(
        links.select(greatest("node", "parent"), least("node", "parent")).toDF(
            "node", "parent"
        )
    )
    num_links = links.count()
    for iteration in itertools.count():
        num_groups = max(1, math.ceil(num_links / links_per_task))
        bucketed_df = links.withColumn(
            "group", pmod(xxhash64("node", lit(iteration)), lit(num_groups))
        )
        links = checkpoint_step(
            bucketed_df.groupBy("group").applyInArrow(_contract_links, LINK_SCHEMA)
        )
        if num_groups == 1 or _is_star_forest(links):
            return links
        num_links = links.count()
        links = _compress_paths(links)


def label_components(
    nodes: DataFrame, links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add `component_id`, the minimum `least_id` in each node's component.

    `nodes` must be a materialized DataFrame with `node` and `least_id` columns.
    """
    roots_df = connected_components(links, links_per_task)
    node_roots_df = join_materialized(nodes, roots_df, "node", "left")
    node_roots_df = checkpoint_step(
        node_roots_df.withColumn("parent", coalesce("parent", "node"))
    )
    component_ids_df = node_roots_df.groupBy("parent").agg(
        F.min("least_id").alias("component_id")
    )
    return materialize_and_join(node_roots_df, component_ids_df, "parent").select(
        *nodes.columns, "component_id"
    )
