"""Near-duplicate embedding detection with an epsilon grid order join (Böhm et al., SIGMOD 2001).

Unit vectors with cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of each
other, as do their projections onto any orthonormal axes. Vectors are sorted by their cell in a grid
of that width over the leading principal axes, then split into blocks. Intervals of the sorted
sequence are joined recursively, pruning pairs whose bounding boxes are more than epsilon apart.
Spark runs the recursion down to block pairs, and tasks continue it within each pair.

The join is exact. Pruning effectiveness depends on the data: when variance is spread evenly over
many dimensions, nearly all blocks with the same label are compared.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    expr,
    forall,
    hypot,
    lit,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from jobsieve.llm.arrays import listed
from jobsieve.llm.tables import read_corpus_table, store, store_with_metrics
from jobsieve.llm.tasks import Batches, iter_groups, map_batches
from jobsieve.llm.union_find import POINTERS_SCHEMA, find_roots, union_edges, with_root
from jobsieve.operators.joins import lookup_join

# Each interval of blocks splits into at most 2 ** FAN_OUT_BITS subintervals.
FAN_OUT_BITS = 5
# Intervals with at most this many vectors are compared in a single matrix multiplication.
LEAF_SIZE = 256
# Rounding error must never make two bounding boxes appear further apart than their vectors.
_ROUNDING_MARGIN = 1e-6

EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
), reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reach.vec_id, links.other FROM reach JOIN links ON reach.other = links.vec_id
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(other) AS component_id,
    min(other) = vec_id AS kept
FROM reach
GROUP BY vec_id
"""


class ProjectionGrid(NamedTuple):
    """Orthonormal projection ``axes`` (as columns) and the cosine similarity ``threshold``."""

    axes: np.ndarray
    threshold: float

    @property
    def epsilon(self) -> float:
        return (2 - 2 * self.threshold) ** 0.5 + _ROUNDING_MARGIN

    def place(self, values: pa.Array, count: int) -> tuple[np.ndarray, np.ndarray]:
        """L2-normalise ``count`` equal-length vectors and return them with their projections."""
        vectors = values.to_numpy().astype(np.float64).reshape(count, -1)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        shared_dims = min(vectors.shape[1], len(self.axes))
        return vectors, vectors[:, :shared_dims] @ self.axes[:shared_dims]


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    dimensions: int = 8,
    block_size: int = 2048,
    axes_sample: int = 4096,
) -> DataFrame:
    """Cluster vectors (``vec_id``, ``embedding``, ``label``) by cosine similarity within each label.

    Returns ``vec_id``; ``n_links``, the number of other vectors with similarity of at least
    ``threshold``; ``component_id``, the smallest id in the connected component; and ``kept``, true
    for the vector with that id. The grid's ``dimensions`` axes are fitted on ``axes_sample``
    vectors and only affect performance.

    A vector has no matches if its label is null, or if it is null, empty, all zeros or has a null
    or non-finite element. Vectors of different lengths never match. Exact duplicates are compared
    once but each is counted, so duplicate rows match each other. Rows with a null ``vec_id`` are
    dropped, other columns are ignored, and empty input gives an empty result.
    """
    hashed_df = vectors.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("bigint"),
        "embedding",
        "label",
        _content_hash().alias("content"),
    )
    group_key = xxhash64("label", size("embedding")).alias("group")
    distinct_df = hashed_df.dropna(subset="content").groupBy(
        "content", group_key, "embedding"
    )
    distinct_df = store(
        distinct_df.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    grid = ProjectionGrid(
        _fit_principal_axes(distinct_df, dimensions, axes_sample), threshold
    )
    blocks_df, max_block_number = _build_ordered_blocks(distinct_df, grid, block_size)
    pairs_df = _find_candidate_block_pairs(blocks_df, max_block_number, grid)
    for side in ("a", "b"):
        block = struct("nodes", "copies", "values").alias(f"{side}_block")
        block_data_df = blocks_df.select(col("number").alias(side), block)
        pairs_df = lookup_join(pairs_df, block_data_df, [side], "inner")
    matches_df = store(
        map_batches(
            pairs_df,
            partial(_join_blocks, grid=grid),
            f"{POINTERS_SCHEMA}, links bigint",
        )
    )

    roots_df = find_roots(matches_df.filter("node != parent").select("node", "parent"))
    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = lookup_join(
        distinct_df.select("content", "node", "copies"), link_counts_df, ["node"]
    )
    nodes_df = with_root(
        nodes_df.filter("copies > 1 OR links > 0"), roots_df, "node", "root"
    )
    component_id = coalesce("root", "vec_id")
    return lookup_join(
        hashed_df.select("vec_id", "content"), nodes_df, ["content"]
    ).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _content_hash() -> Column:
    """Return a 128-bit hash of the label and vector, or null if either is invalid."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    hashes = (xxhash64(lit(salt), "label", "embedding") for salt in range(2))
    return when(is_valid, struct(*hashes))


def _fit_principal_axes(
    distinct_df: DataFrame, dimensions: int, sample_size: int
) -> np.ndarray:
    """Fit the leading principal axes on the sampled vectors of the most common length."""
    sample = (
        distinct_df.orderBy("content").limit(sample_size).select("embedding").toArrow()
    )
    vectors = sample["embedding"].to_numpy()
    if not len(vectors):
        return np.ones((1, 1))
    modal_length = np.bincount([len(vector) for vector in vectors]).argmax()
    matrix = np.stack([vector for vector in vectors if len(vector) == modal_length])
    normalised, _ = ProjectionGrid(np.ones((1, 1)), 1).place(
        pa.array(matrix.ravel()), len(matrix)
    )
    normalised -= normalised.mean(axis=0)
    return np.linalg.eigh(normalised.T @ normalised)[1][:, ::-1][:, :dimensions].copy()


def _build_ordered_blocks(
    distinct_df: DataFrame, grid: ProjectionGrid, block_size: int
) -> tuple[DataFrame, int]:
    """Return blocks with bounding boxes, numbered in grid order, and an upper bound on ``number``."""
    embedding_type = dict(distinct_df.dtypes)["embedding"]
    vectors_df = distinct_df.select("group", "node", "copies", "embedding")

    def add_grid_cells(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for group in iter_groups(batch.sort_by("group"), "group"):
                _, points = grid.place(group["embedding"].flatten(), group.num_rows)
                cells = np.floor(points / grid.epsilon).astype(np.int32)
                offsets = np.arange(len(cells) + 1) * cells.shape[1]
                yield *group.columns, listed(cells.ravel(), offsets)

    def split_into_blocks(batches: Batches) -> Iterator[list]:
        groups = (group for batch in batches for group in iter_groups(batch, "group"))
        blocks = (
            group.slice(start, block_size)
            for group in groups
            for start in range(0, len(group), block_size)
        )
        for block_index, block in enumerate(blocks):
            values = block["embedding"].flatten()
            _, points = grid.place(values, block.num_rows)
            array_fields = (
                points.min(axis=0),
                points.max(axis=0),
                block["node"],
                block["copies"],
                values,
            )
            key_fields = (
                [TaskContext.get().partitionId()],
                [block_index],
                block["group"][:1],
            )
            yield [
                *key_fields,
                *(listed(items, np.array([0, len(items)])) for items in array_fields),
            ]

    schema = f"group bigint, node bigint, copies bigint, embedding {embedding_type}, cells array<int>"
    sort_keys = ["group", "cells", "node"]
    partitioned_df = map_batches(vectors_df, add_grid_cells, schema).repartitionByRange(
        *sort_keys
    )
    schema = (
        "part bigint, place bigint, group bigint, low array<double>, high array<double>, "
        f"nodes array<bigint>, copies array<bigint>, values {embedding_type}"
    )
    blocks_df = map_batches(
        partitioned_df.sortWithinPartitions(sort_keys), split_into_blocks, schema
    )
    blocks_df, maxima = store_with_metrics(
        blocks_df, part=F.max("part"), place=F.max("place")
    )
    stride = maxima["place"] + 1
    numbered_df = blocks_df.withColumn("number", col("part") * stride + col("place"))
    return numbered_df, maxima["part"] * stride + maxima["place"]


def _find_candidate_block_pairs(
    blocks_df: DataFrame, max_block_number: int, grid: ProjectionGrid
) -> DataFrame:
    """Return the block number pairs ``a <= b`` left after hierarchical bounding-box pruning."""
    axes = range(grid.axes.shape[1])
    low, high = (
        array(*(agg_func(col(corner)[axis]) for axis in axes)).alias(corner)
        for agg_func, corner in ((F.min, "low"), (F.max, "high"))
    )
    gaps = (
        f"greatest(0, a_low[{axis}] - b_high[{axis}], b_low[{axis}] - a_high[{axis}])"
        for axis in axes
    )
    within_epsilon = reduce(hypot, map(expr, gaps)) <= grid.epsilon

    pairs_df = blocks_df.select(
        "group", lit(0).alias("a"), lit(0).alias("b")
    ).distinct()
    for shift in reversed(range(0, max_block_number.bit_length(), FAN_OUT_BITS)):
        bounds_df = blocks_df.groupBy(
            "group", shiftright("number", shift).alias("part")
        ).agg(low, high)
        bounds_df = bounds_df.select("*", shiftright("part", FAN_OUT_BITS))
        for side in ("a", "b"):
            side_df = bounds_df.toDF(
                "group", f"{side}_part", f"{side}_low", f"{side}_high", side
            )
            pairs_df = pairs_df.join(side_df, ["group", side])
        pairs_df = pairs_df.filter((col("a_part") <= col("b_part")) & within_epsilon)
        pairs_df = pairs_df.selectExpr("group", "a_part AS a", "b_part AS b")
    return store(pairs_df.drop("group"))


def find_close_intervals(
    left: np.ndarray, right: np.ndarray, epsilon: float, same: bool
) -> Iterator[tuple[slice, slice]]:
    """Bisect two point sequences down to `LEAF_SIZE`, pruning pairs more than ``epsilon`` apart."""

    def join_intervals(a: slice, b: slice) -> Iterator[tuple[slice, slice]]:
        if same and a.start >= b.stop:
            return
        gaps = np.maximum(
            left[a].min(0) - right[b].max(0), right[b].min(0) - left[a].max(0)
        )
        if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
            return
        if max(len(left[a]), len(right[b])) <= LEAF_SIZE:
            yield a, b
            return
        for a_half in _bisect_interval(a):
            for b_half in _bisect_interval(b):
                yield from join_intervals(a_half, b_half)

    return join_intervals(slice(0, len(left)), slice(0, len(right)))


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= LEAF_SIZE:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]


class _Block(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    points: np.ndarray

    @classmethod
    def read(cls, block: pa.StructScalar, grid: ProjectionGrid) -> "_Block":
        nodes, copies = (block[name].values.to_numpy() for name in ("nodes", "copies"))
        return cls(nodes, copies, *grid.place(block["values"].values, len(nodes)))


def _join_blocks(batches: Batches, grid: ProjectionGrid) -> Iterator[tuple]:
    """Yield each block pair's matched nodes with their spanning-forest parents and link counts."""
    for batch in batches:
        for a, b, *blocks in zip(
            *(batch[name] for name in ("a", "b", "a_block", "b_block"))
        ):
            left, right = (_Block.read(block, grid) for block in blocks)
            forests, link_counts = [], []
            for rows, columns in find_close_intervals(
                left.points, right.points, grid.epsilon, a == b
            ):
                adjacency = (
                    left.vectors[rows] @ right.vectors[columns].T >= grid.threshold
                )
                if a == b:
                    adjacency = np.triu(adjacency, rows.start - columns.start + 1)
                if adjacency.any():
                    left_indices, right_indices = np.nonzero(adjacency)
                    forests.append(
                        union_edges(
                            left.nodes[rows][left_indices],
                            right.nodes[columns][right_indices],
                        )
                    )
                    link_counts.append(
                        (left.nodes[rows], adjacency @ right.copies[columns])
                    )
                    link_counts.append(
                        (right.nodes[columns], left.copies[rows] @ adjacency)
                    )
            if forests:
                yield _summarise_links(np.hstack(forests), *np.hstack(link_counts))


def _summarise_links(forest: np.ndarray, nodes: np.ndarray, links: np.ndarray) -> tuple:
    linked_nodes, node_indices = np.unique(nodes[links > 0], return_inverse=True)
    link_counts = np.zeros(len(linked_nodes), np.int64)
    parents = linked_nodes.copy()
    np.add.at(link_counts, node_indices, links[links > 0])
    children, roots = union_edges(*forest)
    parents[np.searchsorted(linked_nodes, children)] = roots
    return linked_nodes, parents, link_counts


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate count and connected component of each stored embedding."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))
