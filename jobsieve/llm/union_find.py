"""Distributed union-find over 64-bit ids.

The forest is a table of parent pointers, each pointing to a smaller id. Tasks run union-find on
their own edges in memory, which may leave a node with one parent per task. Each iteration then
halves all paths with a self-join, groups the pointers by node and unions them again. As with star
contraction (Kiveris et al., SoCC 2014), the table never grows and a chain converges in a
logarithmic number of iterations. Children are never grouped by root, so a huge component does not
cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from jobsieve.llm.arrays import find_run_starts
from jobsieve.llm.tables import store_with_metrics
from jobsieve.llm.tasks import map_groups, numbers
from jobsieve.operators.joins import lookup_join

POINTERS_SCHEMA = "node bigint, parent bigint"


def union_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find in memory. Return the non-root ids and their roots (each set's smallest id)."""
    ids, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = indices[: len(left)], indices[len(left) :]
    parent = np.arange(len(ids))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    children = np.flatnonzero(parent != np.arange(len(ids)))
    return ids[children], ids[parent[children]]


def find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve per-task parent pointers from `union_edges` into ``(node, root)`` rows.

    ``pointers`` must match `POINTERS_SCHEMA`. The root is the smallest id in a node's component.
    Roots themselves have no row.
    """
    forest, metrics = store_with_metrics(pointers, unsettled=count("*"))
    while metrics["unsettled"]:
        schema = f"{POINTERS_SCHEMA}, moved boolean"
        merged = map_groups(_halve_paths(forest), "node", _union_parents, schema)
        forest, metrics = store_with_metrics(merged, unsettled=count_if("moved"))
    return forest.select("node", col("parent").alias("root"))


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the root of ``node_col`` as ``output_col``, defaulting to the node itself."""
    joined = lookup_join(df, roots.toDF(node_col, output_col), [node_col])
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def merge_links(roots: DataFrame, pointers: DataFrame) -> DataFrame:
    """Incrementally update ``roots`` with new pointers, iterating only on edges between roots."""
    endpoints = with_root(
        with_root(pointers, roots, "node", "a"), roots, "parent", "b"
    ).filter("a != b")
    root_edges = endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    merged = find_roots(root_edges.distinct())
    return merged.union(
        with_root(roots, merged, "root", "merged").select("node", "merged")
    )


def _halve_paths(forest: DataFrame) -> DataFrame:
    grandparents = (
        forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return lookup_join(
        forest.select("node", "parent"), grandparents, ["parent"]
    ).select(
        "node",
        coalesce("grandparent", "parent").alias("parent"),
        col("grandparent").isNotNull().alias("moved"),
    )


def _union_parents(batch: pa.RecordBatch) -> Iterator[tuple]:
    nodes, parents, moved = numbers(batch, "node", "parent", "moved")
    has_multiple_parents = len(find_run_starts(nodes, parents)) > len(
        find_run_starts(nodes)
    )
    nodes, parents = union_edges(nodes, parents)
    yield nodes, parents, np.full(len(nodes), has_multiple_parents or moved.any())
