"""Exact top-k inner product search over M-trees that Spark builds and searches in parallel.

The top level of the index is a bounded set of pivots with covering radii. Each vector is assigned
to the cell of its nearest pivot, and each cell is stored as one or more trees of bounded size. A
query block first searches one tree in its own cell to get a score threshold for each query. Each
query is then routed only to the cells that could contain vectors meeting its threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.llm import ragged
from wirehouse.llm.mtree import (
    LEAF_ENTRIES,
    NO_SCORE_THRESHOLD,
    TopKResults,
    MTree,
    MetricSpace,
    pairwise_distances,
)
from wirehouse.operators.ranking import top_per_group
from wirehouse.scratch import materialize
from wirehouse.session import get_shuffle_partitions

VECTORS_PER_TREE = 8192
QUERIES_PER_BLOCK = 1024
MAX_PIVOTS = 1024


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component to `floor(scale * x)`. Return null if any is null or non-finite."""
    return F.when(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


@dataclass(frozen=True)
class _PivotIndex:
    """Top-level index holding the metric space and the pivot of each cell."""

    space: MetricSpace
    pivots: np.ndarray

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        return _to_matrix(vectors, self.pivots.shape[1] - 1)

    def cell_of(self, vector_column: str) -> Column:
        def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
            points = self.space.points(self.matrix(vectors))
            chunks = np.array_split(points, len(points) // QUERIES_PER_BLOCK + 1)
            return pa.array(
                np.hstack(
                    [
                        pairwise_distances(chunk, self.pivots).argmin(axis=1)
                        for chunk in chunks
                    ]
                )
            )

        return F.arrow_udf(find_nearest_pivots, "long")(vector_column)


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    values, offsets = ragged.from_lists(vectors)
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = F.col(vector_column).cast("array<long>")
    projected = df.select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    return projected.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top `k`.

    Duplicates tie on score and ties go to the smaller id, so only the `k` smallest ids are needed,
    plus one in case the query's own id is excluded.
    """
    return top_per_group(vectors, ["vector"], ["id"], k + 1, "copy").select(
        "id", "vector"
    )


def _build_pivot_index(
    vectors: DataFrame, queries: DataFrame, vectors_per_tree: int
) -> _PivotIndex:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    dimensions, max_squared_norm = (
        vectors.unionByName(queries)
        .agg(F.max(F.size("vector")), F.max(squared_norm))
        .first()
    )
    space = MetricSpace(max_squared_norm or 0.0)
    if space.max_square >= 2.0**63:
        raise ValueError(
            "The inner products of these vectors do not fit into 64-bit integers"
        )
    num_cells = min(MAX_PIVOTS, 1 + vectors.count() // vectors_per_tree)
    sample = (
        vectors.orderBy(F.xxhash64("id"), "id").limit(num_cells).toArrow()["vector"]
    )
    pivots = _to_matrix(sample.combine_chunks(), dimensions or 0)
    # Queries need at least one cell, even when there are no vectors.
    pivots = np.resize(pivots, (max(1, len(pivots)), pivots.shape[1]))
    return _PivotIndex(space, space.points(pivots))


def _partition_by_cell(
    df: DataFrame, pivot_index: _PivotIndex, group_size: int
) -> DataFrame:
    """Group rows into `members` by `cell` and `part`, salting large cells into multiple parts."""
    assigned = materialize(df.withColumn("cell", pivot_index.cell_of("vector")))
    part_counts = assigned.groupBy("cell").agg(
        F.ceil(F.count("*") / group_size).alias("parts")
    )
    return (
        assigned.join(F.broadcast(part_counts), "cell")
        .groupBy("cell", F.pmod(F.hash("id"), "parts").alias("part"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("members"))
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    for batch in batches:
        yield from zip(*batch.columns, strict=True)


def _build_trees(
    groups: DataFrame, pivot_index: _PivotIndex, leaf_entries: int
) -> DataFrame:
    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell, part, members in _rows(batches):
            ids, vectors = members.values.flatten()
            matrix = pivot_index.matrix(vectors)
            pivot = pivot_index.pivots[[cell.as_py()]]
            tree = MTree.build(pivot_index.space, ids.to_numpy(), matrix, leaf_entries)
            radius = pairwise_distances(pivot_index.space.points(matrix), pivot).max()
            yield pa.record_batch(
                {
                    "cell": [cell],
                    "part": [part],
                    "radius": [radius],
                    "tree": [tree.to_bytes()],
                }
            )

    return materialize(
        groups.mapInArrow(
            build_partition_trees, "cell long, part long, radius double, tree binary"
        )
    )


@dataclass(frozen=True)
class _TreeSearcher:
    """Runs the routing and search phases, each over (query block, tree) rows."""

    directory: _PivotIndex
    radii: np.ndarray
    k: int
    skip_own_id: bool

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each query to the cells that could match or improve on its initial results."""
        space = self.directory.space
        for members, tree in _rows(batches):
            ids, vectors = members.values.flatten()
            queries = self.directory.matrix(vectors)
            thresholds = np.full(len(ids), NO_SCORE_THRESHOLD)
            if tree.is_valid:
                thresholds = self._hits(tree, ids, queries, thresholds).floors
            min_distances = (
                pairwise_distances(space.query_points(queries), self.directory.pivots)
                - self.radii
            )
            is_candidate = min_distances <= space.reach(queries, thresholds)[:, None]
            fields = {"id": ids, "vector": vectors, "floor": pa.array(thresholds)}
            block = pa.StructArray.from_arrays(fields.values(), list(fields))
            for cell in np.flatnonzero(is_candidate.any(axis=0)):
                routed_queries = ragged.to_lists(
                    block.filter(is_candidate[:, cell]),
                    [0, is_candidate[:, cell].sum()],
                )
                yield pa.record_batch({"cell": [cell], "members": routed_queries})

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query's top matches in the tree that meet its score threshold."""
        for members, tree in _rows(batches):
            ids, vectors, thresholds = members.values.flatten()
            top_k = self._hits(
                tree, ids, self.directory.matrix(vectors), thresholds.to_numpy()
            )
            query_indices, vector_ids, scores = map(np.ascontiguousarray, top_k.best())
            yield pa.record_batch(
                {
                    "query_id": ids.take(query_indices),
                    "vec_id": vector_ids,
                    "score": scores,
                }
            )

    def _hits(
        self,
        tree: pa.Scalar,
        ids: pa.Array,
        queries: np.ndarray,
        thresholds: np.ndarray,
    ) -> TopKResults:
        top_k = TopKResults(ids.to_numpy(), thresholds, self.k, self.skip_own_id)
        MTree.from_bytes(tree.as_py()).search(self.directory.space, queries, top_k)
        return top_k


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    vectors_per_tree: int = VECTORS_PER_TREE,
    queries_per_block: int = QUERIES_PER_BLOCK,
    leaf_entries: int = LEAF_ENTRIES,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need an integer id and an integer array. Ties go to the smaller id, and
    `skip_own_id` excludes the vector with the same id as the query. Rows with a null id, vector or
    component are dropped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. The pivots are a sample of at most `MAX_PIVOTS` vectors. They
    and the three size parameters affect performance but never the result.
    """
    min_vector = F.min("vector").alias("vector")
    queries, vectors = (
        materialize(
            _select_valid_vectors(df, id_column, vector_column)
            .groupBy("id")
            .agg(min_vector)
        )
        for df in (queries, vectors)
    )
    vectors = materialize(_prune_duplicate_vectors(vectors, k))
    pivot_index = _build_pivot_index(vectors, queries, vectors_per_tree)
    trees = _build_trees(
        _partition_by_cell(vectors, pivot_index, vectors_per_tree),
        pivot_index,
        leaf_entries,
    )
    cells = trees.groupBy("cell").agg(
        F.max("radius").alias("radius"), F.max("part").alias("last")
    )
    radii = np.full(len(pivot_index.pivots), -np.inf)
    for cell, radius, _ in cells.collect():
        radii[cell] = radius
    searcher = _TreeSearcher(pivot_index, radii, k, skip_own_id)

    def join_trees(query_blocks: DataFrame, part: Column, how: str) -> DataFrame:
        keyed_blocks = query_blocks.join(F.broadcast(cells), "cell", how).select(
            "cell", "members", part
        )
        joined = keyed_blocks.join(trees, ["cell", "part"], how)
        # Rows are expensive to process for their size, so spread them out with a per-row key.
        first_query_id = F.col("members")[0]["id"]
        repartitioned = joined.repartition(
            get_shuffle_partitions(query_blocks.sparkSession),
            "cell",
            "part",
            first_query_id,
        )
        return repartitioned.select("members", "tree")

    query_blocks = _partition_by_cell(queries, pivot_index, queries_per_block)
    initial_probes = join_trees(
        query_blocks, F.pmod("part", F.col("last") + 1).alias("part"), "left"
    )
    routed_blocks = initial_probes.mapInArrow(
        searcher.route,
        "cell long, members array<struct<id long, vector array<long>, floor long>>",
    )
    all_parts = F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("part")
    candidates = join_trees(routed_blocks, all_parts, "inner").mapInArrow(
        searcher.answer, "query_id long, vec_id long, score long"
    )
    top_k = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")
