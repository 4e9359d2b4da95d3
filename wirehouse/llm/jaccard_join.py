"""Exact Jaccard similarity self-join of documents over their word shingles.

Similar pairs (links) are found with R-trees of count vectors and verified against the shingle sets
(`count_tree`). This module distributes that work across the cluster with no false negatives:

1. Filter out documents with too many unique shingles to match any other. This removes most of a
   corpus and only shuffles a sample of the hash range.
2. Deduplicate documents with identical shingle sets into a single point.
3. Partition points into pages of bounded size, co-locating likely matches. The pages and their
   bounding boxes form the upper level of the R-tree.
4. Compare two pages only if they share one of the rarest shingles of their sets, as any two similar
   sets must (the prefix filter), and their bounding boxes allow a link. A shorter prefix suffices
   for the smaller set, which prunes texts that share a passage but otherwise differ too much.
5. For each page pair, emit per-point link counts and a spanning forest instead of the pairs.

A large group of near-duplicates would require comparing all of its pages pairwise. To avoid this,
its *core* is found first: the sets so close to the group's common text that they must form a
clique. Links within a core are counted without comparing the sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wirehouse.files import ManagedDirectory
from wirehouse.functions.arrays import total
from wirehouse.llm import count_tree, ragged
from wirehouse.llm.count_tree import NUM_GROUPS, HashedSets
from wirehouse.llm.frames import broadcast_if_small, iter_with_memory_release
from wirehouse.llm.numbering import DocumentIdMapper
from wirehouse.llm.shingles import shingle_sets
from wirehouse.operators.graphs import connected_components
from wirehouse.scratch import materialize, temporary_folder
from wirehouse.session import get_shuffle_partitions

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SETS_PER_PAGE = 512

# When sizing pages, a larger set counts as multiple sets of this size.
_TYPICAL_SET_SIZE = 512
# The sampling rate is this multiple of the fraction of a set's shingles that a match may lack.
_SAMPLE_FACTOR = 2

_PROFILE_SCHEMA = "doc_id long, size long, sample array<long>"
_SET_SCHEMA = (
    "doc_id long, size long, digest binary, point array<int>, shingles array<long>"
)
_LINK_SCHEMA = "doc_id long, root long, links long"


def _members_to_sets(members: pa.StructArray) -> HashedSets:
    points = members.field("point").flatten().to_numpy().reshape(-1, NUM_GROUPS)
    return HashedSets(*ragged.from_lists(members.field("shingles")), points)


@dataclass(frozen=True)
class _JoinTasks:
    """The `mapInArrow` functions that the join runs on executors."""

    shingle_words: int
    threshold: Fraction

    def profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each set's size and the shingles that fall in the sampled hash range."""
        max_hash = (
            int(min(1, _SAMPLE_FACTOR * (1 - self.threshold)) * (2**64 - 1)) - 2**63
        )
        for ids, shingles, offsets in self._shingled(batches):
            sampled = np.flatnonzero(shingles <= max_hash)
            sample = ragged.to_lists(
                shingles[sampled], np.searchsorted(sampled, offsets)
            )
            yield pa.record_batch(
                {"doc_id": ids, "size": np.diff(offsets), "sample": sample}
            )

    def sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each full shingle set with its digest and count vector."""
        for ids, shingles, offsets in self._shingled(batches):
            points = count_tree.count_vectors(shingles, offsets)
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "size": np.diff(offsets),
                    "digest": [
                        xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
                    ],
                    "point": ragged.to_lists(
                        points.ravel(), NUM_GROUPS * np.arange(len(offsets))
                    ),
                    "shingles": ragged.to_lists(shingles, offsets),
                }
            )

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the component root and link count of each linked point, per page pair."""
        for batch in iter_with_memory_release(batches):
            page_pairs = zip(batch["members"], batch["other_members"], strict=True)
            links = np.hstack(
                [self._meet(left.values, right.values) for left, right in page_pairs]
            )
            yield pa.record_batch(
                list(np.ascontiguousarray(links)), ["doc_id", "root", "links"]
            )

    def _shingled(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in iter_with_memory_release(batches):
            for rows in ragged.slice_bounds(batch["text"]):
                yield batch["doc_id"][rows], *shingle_sets(
                    batch["text"][rows], self.shingle_words
                )

    def _meet(
        self, left_page: pa.StructArray, right_page: pa.StructArray | None
    ) -> np.ndarray:
        pages = [left_page] if right_page is None else [left_page, right_page]
        sets = [_members_to_sets(page) for page in pages]
        ids = np.hstack([page.field("doc_id") for page in pages])
        copies = np.hstack([page.field("copies") for page in pages])
        left, right = count_tree.similar_pairs(sets[0], sets[-1], self.threshold)
        right = right + len(ids) - len(pages[-1])
        links = sum(
            np.bincount(a, copies[b], len(ids))
            for a, b in ((left, right), (right, left))
        )
        roots = ids[count_tree.find_component_roots(len(ids), left, right)]
        return np.stack([ids, roots, links.astype(np.int64)])[:, links > 0]


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of `size` must share with any similar set."""
    scaled = F.col("size") * threshold.numerator + threshold.denominator - 1
    return F.call_function("div", scaled, F.lit(threshold.denominator))


def _find_isolated_docs(texts: DataFrame, tasks: _JoinTasks) -> DataFrame:
    """Return `doc_id` and `size` of documents with too many unique shingles to have a match."""
    return (
        texts.mapInArrow(tasks.profiles, _PROFILE_SCHEMA)
        .select("doc_id", "size", F.explode("sample").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(c).alias(c) for c in ("doc_id", "size")),
        )
        .filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.max("size").alias("size"), F.count("*").alias("own"))
        .filter(F.col("size") - F.col("own") < _min_overlap(tasks.threshold))
        .select("doc_id", "size")
    )


def _compute_prefixes(
    points: DataFrame, threshold: Fraction, folder: ManagedDirectory
) -> DataFrame:
    """Compute each point's `prefix`: its rarest shingles, which must overlap any match's prefix.

    Shingles unique to one point are dropped, as are points whose prefix is then empty. A match of
    equal or greater size contains one of the first `lead` prefix shingles. `family` is the minimum
    id among points containing any prefix shingle, and is usually the same for near-duplicates.
    """
    exploded = points.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    doc_frequencies = exploded.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first")
    )
    shared_shingles = materialize(doc_frequencies.filter(F.col("holders") > 1), folder)
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "shingle", "first")))
    return (
        exploded.join(shared_shingles, "shingle")
        .groupBy("doc_id", "size")
        .agg(rarest_first.alias("shared"))
        .withColumn("length", F.size("shared") - _min_overlap(threshold) + 1)
        .filter(F.col("length") > 0)
        .withColumn("rarest", F.slice("shared", 1, "length"))
        .select(
            "doc_id",
            "size",
            F.col("rarest.shingle").alias("prefix"),
            (
                F.size("shared") - _min_overlap(2 * threshold / (1 + threshold)) + 1
            ).alias("lead"),
            F.array_min("rarest.first").alias("family"),
        )
    )


def _assign_groups(prefixes: DataFrame, folder: ManagedDirectory) -> DataFrame:
    """Assign each row of `prefixes` a `group` based on its family and size bucket.

    Buckets are centred on the family's modal size so that boundaries do not split near-duplicates.
    """
    modes = prefixes.groupBy("family").agg(
        F.mode("size", deterministic=True).alias("usual")
    )
    group = F.xxhash64("family", F.floor(F.log2(F.col("size") / F.col("usual")) + 0.5))
    with_mode = prefixes.join(broadcast_if_small(materialize(modes, folder)), "family")
    return with_mode.select("doc_id", "size", "prefix", "lead", group.alias("group"))


def _find_core_cliques(
    points: DataFrame, threshold: Fraction, folder: ManagedDirectory
) -> DataFrame:
    """Return `doc_id`, `core` (the group id) and `copies` of points in each group's core clique.

    A group's template is the shingles found in a majority of its points. The overlap of two sets is
    at least the template size minus the number of template shingles each one lacks. This bound is
    linear in both sets, so if each meets the threshold when paired with itself, so does the pair.
    """
    templates = (
        points.select("group", "points", F.explode("shingles").alias("shingle"))
        .groupBy("group", "points", "shingle")
        .count()
        .filter(2 * F.col("count") > F.col("points"))
        .groupBy("group")
        .agg(F.collect_list("shingle").alias("template"))
    )
    template_overlap = F.size(F.array_intersect("shingles", "template")).cast("long")
    min_overlap = 2 * template_overlap - F.size("template")
    return (
        points.join(materialize(templates, folder), "group")
        .filter(
            count_tree.meets_jaccard_threshold(
                min_overlap, F.col("size"), F.col("size"), threshold
            )
        )
        .select("doc_id", F.col("group").alias("core"), "copies")
    )


def _assign_pages(
    points: DataFrame, threshold: Fraction, sets_per_page: int, folder: ManagedDirectory
) -> DataFrame:
    """Return each candidate point's `prefix` and `page`, plus `core` and `copies` for core members.

    Each group maps to one page. Oversized groups are split across as many pages as needed, with
    core members on separate pages.
    """
    prefixes = materialize(_compute_prefixes(points, threshold, folder), folder)
    prefixes = materialize(_assign_groups(prefixes, folder), folder)
    load = F.sum(F.greatest("size", F.lit(_TYPICAL_SET_SIZE))) / (
        sets_per_page * _TYPICAL_SET_SIZE
    )
    sizes = prefixes.groupBy("group").agg(
        F.count("*").alias("points"), F.ceil(load).alias("parts")
    )
    large_groups = broadcast_if_small(
        materialize(sizes.filter(F.col("parts") > 1), folder)
    )
    members = materialize(
        prefixes.select("doc_id", "group").join(large_groups, "group"), folder
    )
    cores = _find_core_cliques(
        points.join(broadcast_if_small(members), "doc_id"), threshold, folder
    )
    page = F.xxhash64("group", "core", F.pmod(F.xxhash64("doc_id"), "parts"))
    return (
        prefixes.join(large_groups, "group", "left")
        .join(broadcast_if_small(materialize(cores, folder)), "doc_id", "left")
        .select("doc_id", "prefix", "lead", page.alias("page"), "core", "copies")
    )


def _core_links(paged: DataFrame, folder: ManagedDirectory) -> DataFrame:
    """Compute roots and link counts within each core without comparing its pages."""
    members = paged.dropna(subset="core")
    cores = members.groupBy("core").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("all")
    )
    links = (F.col("all") - F.col("copies")).alias("links")
    linked = members.join(materialize(cores, folder), "core").select(
        "doc_id", "root", links
    )
    return linked.filter(F.col("links") > 0)


def _build_pages(points: DataFrame, paged: DataFrame) -> DataFrame:
    """Build one row per page, with its `members` and their bounding box."""
    upper_corner = F.aggregate(
        "members.point",
        F.array_repeat(F.lit(0), NUM_GROUPS),
        lambda acc, point: F.zip_with(acc, point, lambda a, b: F.greatest(a, b)),
    )
    return (
        points.join(paged.select("doc_id", "page", "core"), "doc_id")
        .groupBy("page", "core")
        .agg(
            F.collect_list(F.struct("doc_id", "copies", "point", "shingles")).alias(
                "members"
            ),
            F.min("size").alias("min_size"),
        )
        .withColumn("corner", upper_corner)
    )


def _add_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def _candidate_page_pairs(paged: DataFrame) -> DataFrame:
    """Return page pairs where a leading shingle of one page is a prefix shingle of the other.

    Pairs within the same core are excluded.
    """

    def build_inverted_index(shingles: Column) -> DataFrame:
        unit = F.coalesce("core", "page").alias("unit")
        return paged.select(
            "page", unit, F.explode(shingles).alias("shingle")
        ).distinct()

    lead_index = build_inverted_index(
        F.slice("prefix", 1, F.greatest("lead", F.lit(0)))
    )
    prefix_index = _add_other_prefix(build_inverted_index(F.col("prefix")), "shingle")
    pair_columns = "page", "other_page"
    return (
        lead_index.drop("page")
        .distinct()
        .join(prefix_index.drop("other_page").distinct(), "shingle")
        .filter(F.col("unit") != F.col("other_unit"))
        .join(lead_index, ["shingle", "unit"])
        .join(prefix_index, ["shingle", "other_unit"])
        .select(F.least(*pair_columns), F.greatest(*pair_columns))
        .toDF(*pair_columns)
        .distinct()
    )


def _meetings(pages: DataFrame, paged: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `members` and `other_members` (null for a self-join) of each page pair to compare."""
    boxes = pages.select("page", "min_size", "corner")
    contents = pages.select("page", "members")
    self_join_pages = pages.filter(F.col("core").isNull() & (F.size("members") > 1))
    max_overlap = total(
        F.zip_with("corner", "other_corner", lambda a, b: F.least(a, b))
    )
    page_pairs = (
        _candidate_page_pairs(paged)
        .join(boxes, "page")
        .join(_add_other_prefix(boxes), "other_page")
        .filter(
            count_tree.meets_jaccard_threshold(
                max_overlap, F.col("min_size"), F.col("other_min_size"), threshold
            )
        )
        .join(_add_other_prefix(contents), "other_page")
        .join(contents, "page")
    )
    # Page pairs are compute-heavy for their size, so repartition by pair to balance the load.
    return (
        page_pairs.unionByName(self_join_pages, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(pages.sparkSession), "page", "other_page")
        .select("members", "other_members")
    )


def _connected_components(links: DataFrame, folder: ManagedDirectory) -> DataFrame:
    """Return `doc_id`, `component_id` and the number of `links` for each linked point."""
    nodes = connected_components(links.select("doc_id", "root").toDF("left", "right"))
    roots = materialize(
        nodes.groupBy("component").agg(F.min("node").alias("component_id")), folder
    )
    components = nodes.join(roots, "component").withColumnRenamed("node", "doc_id")
    return (
        links.groupBy("doc_id")
        .agg(F.sum("links").alias("links"))
        .join(components, "doc_id")
    )


def _compute_classes(
    texts: DataFrame, tasks: _JoinTasks, sets_per_page: int
) -> DataFrame:
    """Compute `jaccard_classes` for input where each `doc_id` maps to exactly one `text`."""
    with temporary_folder(texts.sparkSession, "jaccard") as folder:
        isolated = materialize(_find_isolated_docs(texts, tasks), folder)
        candidate_ids = materialize(
            texts.select("doc_id").join(isolated, "doc_id", "left_anti"), folder
        )
        candidates = texts.join(
            broadcast_if_small(candidate_ids), "doc_id", "left_semi"
        )
        sets = materialize(candidates.mapInArrow(tasks.sets, _SET_SCHEMA), folder)

        doc_digests = materialize(
            sets.select("doc_id", "digest", "size").distinct(), folder
        )
        grouped = doc_digests.filter(F.col("size") > 0).groupBy("digest")
        representatives = grouped.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
        representatives = materialize(representatives, folder)
        points = sets.join(broadcast_if_small(representatives), ["doc_id", "digest"])
        if sets.count() > doc_digests.count():
            points = points.dropDuplicates(["doc_id"])

        paged = _assign_pages(points, tasks.threshold, sets_per_page, folder)
        pages = materialize(_build_pages(points, paged), folder)
        page_links = _meetings(pages, paged, tasks.threshold).mapInArrow(
            tasks.links, _LINK_SCHEMA
        )
        links = materialize(page_links.union(_core_links(paged, folder)), folder)

        by_digest = representatives.join(
            _connected_components(links, folder), "doc_id", "left"
        ).select(
            "digest",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        )
        all_docs = doc_digests.join(by_digest, "digest", "left").unionByName(
            isolated, True
        )
        return materialize(
            all_docs.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("component_id", "doc_id").alias("component_id"),
                F.coalesce("links", F.lit(0)).alias("n_links"),
            )
        )


def _compute_numbered_classes(
    id_mapper: DocumentIdMapper,
    shingle_words: int,
    threshold: float,
    sets_per_page: int,
) -> DataFrame:
    """Compute `jaccard_classes` with surrogate keys.

    `number` is the key of the document, and `leader` is the key of its class representative.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle have a word at least"
        )
    tasks = _JoinTasks(shingle_words, Fraction(threshold).limit_denominator(10_000))
    classes = _compute_classes(
        id_mapper.texts().toDF("doc_id", "text"), tasks, sets_per_page
    )
    classes = classes.withColumns(
        {"number": F.col("doc_id"), "leader": F.col("component_id")}
    )
    if not id_mapper.has_repeats:
        return classes
    with_ids = classes.drop("doc_id").join(materialize(id_mapper.ids()), "number")
    min_ids = with_ids.groupBy("leader").agg(
        F.min(F.struct("doc_id", "number")).alias("least")
    )
    return with_ids.join(materialize(min_ids), "leader").withColumns(
        {"component_id": F.col("least.doc_id"), "leader": F.col("least.number")}
    )


def jaccard_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
    sets_per_page: int = SETS_PER_PAGE,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `n_links`.

    Two documents are linked if the Jaccard similarity of their shingle sets (see `shingle_sets`) is
    at least `threshold`. `component_id` is the minimum id in the document's connected component.
    Null, empty and blank texts have no shingles or links. Ids must be integers, and rows with a
    null id are ignored. Rows with the same id and text count as one document, while different
    texts that share an id count as separate documents.
    """
    id_mapper = DocumentIdMapper(docs, id_column, text_column)
    classes = _compute_numbered_classes(
        id_mapper, shingle_words, threshold, sets_per_page
    )
    return classes.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the minimum id per `jaccard_classes` component.

    Documents with no words and rows with a null id never match, so they are all kept.
    """
    id_mapper = DocumentIdMapper(docs, id_column, text_column)
    classes = _compute_numbered_classes(
        id_mapper, shingle_words, threshold, SETS_PER_PAGE
    )
    duplicate_keys = classes.filter(F.col("number") != F.col("leader")).select("number")
    return id_mapper.documents_except(materialize(duplicate_keys))
