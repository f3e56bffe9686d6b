"""Distributed connected components for graphs that are too large for one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from aislerank.operators.lookup import Lookup, lookup_join
from aislerank.operators.staging import stage, stage_with_metrics

EDGE_SCHEMA = "node long, root long"

# Maximum number of edges contracted by one task, at 16 bytes each.
EDGES_PER_TASK = 1_000_000


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots, where a root is its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Run a distributed `contract_to_stars` over undirected (`node`, `root`) edges.

    In each iteration, every task contracts its edges to stars, then pointer jumping redirects each
    edge to its root's parent. Edges are partitioned by their larger endpoint to avoid skew on the
    root of a giant component. Once at most `edges_per_task` remain, a single task finishes. Each
    iteration is staged to shared storage, which truncates lineage and makes executor loss cheap.
    """
    oriented = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    forest, metrics = stage_with_metrics(oriented, links=count("*"))
    while metrics["links"] > edges_per_task:
        num_partitions = -(-metrics["links"] // edges_per_task)
        partitioned = forest.mapInArrow(_contract_each_batch, EDGE_SCHEMA).repartition(
            num_partitions, "node"
        )
        stars = stage(partitioned.mapInArrow(_contract_all_batches, EDGE_SCHEMA))
        by_node = stars.selectExpr("node AS root", "root AS parent").groupBy("root")
        parents = Lookup(
            by_node.agg(
                F.min("parent").alias("parent"), F.max("parent").alias("rival")
            ),
            ["root"],
            torn=count_if(col("parent") != col("rival")),
        )
        updated = parents.join(stars, "left").selectExpr(
            "node", "coalesce(parent, root) AS root", "parent IS NOT NULL AS moved"
        )
        forest, metrics = stage_with_metrics(
            updated, links=count("*"), moved=count_if("moved")
        )
        forest = forest.drop("moved")
        if not parents.metrics["torn"] and not metrics["moved"]:
            return stage(forest.distinct())
    return stage(forest.coalesce(1).mapInArrow(_contract_all_batches, EDGE_SCHEMA))


def assign_component_ids(groups: DataFrame, stars: DataFrame) -> DataFrame:
    """Return the `groups` that have duplicates or an edge, with their `root` and `component_id`.

    Each group has a `node`, a row count (`copies`) and a `first_id`. The remaining groups are
    singleton components and are omitted to keep the table small.
    """
    roots = stars.selectExpr("root AS node", "root").distinct()
    with_roots = groups.join(stars.unionByName(roots), "node", "left")
    non_singletons = with_roots.filter("copies > 1 OR root IS NOT NULL")
    members = stage(non_singletons.withColumn("root", coalesce("root", "node")))
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return lookup_join(members, component_ids, ["root"])


def _contract_each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, roots = contract_to_stars(
            batch["node"].to_numpy(), batch["root"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})


def _contract_all_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield from _contract_each_batch([pa.concat_batches(all_batches)])
