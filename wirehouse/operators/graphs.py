"""Connected components and PageRank over edge tables."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.scratch import materialize, temporary_folder
from wirehouse.session import get_shuffle_partitions

EDGES_PER_SALT = 50_000

_CHECKPOINT_INTERVAL = 5


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    directions = F.array(
        F.struct(F.col("left").alias("node"), F.col("right").alias("neighbour")),
        F.struct(F.col("right").alias("node"), F.col("left").alias("neighbour")),
    )
    return edges.select(F.inline(directions), *extra_cols)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("left") != F.col("right"))
        .select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        .distinct()
    )


def _select_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_neighbour = F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour"))
    return _symmetrize_edges(edges).groupBy("node").agg(min_neighbour.alias("parent"))


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def _resolve_parents(pointers: DataFrame) -> DataFrame:
    # Every pointer chain ends in a two-node cycle, and both nodes must resolve to the same parent.
    second_hop = _remap_column(pointers, "parent", pointers).withColumn(
        "second", F.col("parent")
    )
    third_hop = _remap_column(second_hop, "parent", pointers)
    return third_hop.select("node", F.least("second", "parent").alias("parent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node with an edge (`left`, `right`) to another node.

    A component is labelled with an arbitrary one of its nodes. The graph is contracted, much as in
    Boruvka's algorithm, until no edges remain: each node points to its neighbour with the lowest
    hash, reseeded every iteration, and merges into the node reached after a few pointer hops. One
    iteration collapses a star and shrinks a path to about a third of its length. Both sides of each
    join are materialized, so adaptive query execution can split the skew from high-degree nodes.
    """
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        levels = []
        remaining_edges = materialize(_canonicalize_edges(edges), temp_dir)
        while not levels or not remaining_edges.isEmpty():
            pointers = materialize(
                _select_min_neighbours(remaining_edges, seed=len(levels)), temp_dir
            )
            parents = materialize(_resolve_parents(pointers), temp_dir)
            contracted = _remap_column(
                _remap_column(remaining_edges, "left", parents), "right", parents
            )
            remaining_edges = materialize(_canonicalize_edges(contracted), temp_dir)
            levels.append(parents)
        roots = levels.pop()
        for parents in reversed(levels):
            roots = _remap_column(parents, "parent", roots)
        return materialize(roots.toDF("node", "component"))


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Compute weighted PageRank over undirected edges (`left`, `right`, `weight`).

    Returns `node`, `neighbour_count` and `score`. Each node distributes its score to its neighbours
    in proportion to the edge weights, and scores sum to 1. Edges are mapped to numeric node ids and
    partitioned once, with salting for high-degree nodes. After that, only scores and their partial
    sums are shuffled.
    """
    spark = edges.sparkSession
    degree_aggs = [
        F.count("*").alias("neighbour_count"),
        F.sum("weight").alias("total_weight"),
    ]
    salt_count = F.ceil(F.col("neighbour_count") / links_per_salt)
    with temporary_folder(spark, "page-rank") as temp_dir:
        directed_edges = _symmetrize_edges(materialize(edges, temp_dir), "weight")
        node_degrees = materialize(
            directed_edges.groupBy("node").agg(*degree_aggs), temp_dir
        )
        node_count = node_degrees.count()
        hash_node = _find_collision_free_hash(node_degrees, node_count)
        nodes = node_degrees.withColumn("node", hash_node("node"))
        salted_edges = (
            directed_edges.withColumns(
                {endpoint: hash_node(endpoint) for endpoint in ("node", "neighbour")}
            )
            .join(
                nodes.filter(salt_count > 1).select("node", salt_count.alias("salts")),
                "node",
                "left",
            )
            .withColumn("salt", F.pmod("neighbour", F.coalesce("salts", F.lit(1))))
            .drop("salts")
            .repartition(get_shuffle_partitions(spark), "node", "salt")
            .persist()
        )
        uniform_score = 1 / max(node_count, 1)
        incoming_score = F.sum(F.col("weight") * F.col("score_per_weight"))
        new_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
            "score"
        )
        contribution_cols = [
            F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("salt"),
            (F.col("score") / F.col("total_weight")).alias("score_per_weight"),
        ]
        try:
            scores = nodes.withColumn("score", F.lit(uniform_score))
            for iteration in range(iterations):
                if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                    scores = materialize(scores, temp_dir)
                # Edges are symmetric, so a node's incoming edges also give its degree and total weight.
                scores = (
                    salted_edges.join(
                        scores.select("node", *contribution_cols).hint("shuffle_hash"),
                        ["node", "salt"],
                    )
                    .groupBy(F.col("neighbour").alias("node"))
                    .agg(*degree_aggs, new_score)
                )
            node_scores = node_degrees.select(
                "node", hash_node("node").alias("number")
            ).join(scores.withColumnRenamed("node", "number"), "number")
            return materialize(node_scores.select("node", "neighbour_count", "score"))
        finally:
            salted_edges.unpersist()


def _find_collision_free_hash(
    nodes: DataFrame, node_count: int
) -> Callable[[str], Column]:
    """Return a hash function verified to have no collisions among the distinct `nodes`."""

    def make_hash_fn(seed: int) -> Callable[[str], Column]:
        return lambda column: F.xxhash64(F.lit(seed), column)

    return next(
        hash_fn
        for hash_fn in map(make_hash_fn, count())
        if nodes.select(hash_fn("node")).distinct().count() == node_count
    )
