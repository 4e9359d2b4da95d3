"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import row_multiset, collect_sorted
from tests.llm.corpora import create_documents_df, random_text
from wirehouse.llm import count_tree, jaccard_join
from wirehouse.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from wirehouse.llm.shingles import shingle_sets


def reference_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(
    sets: list[set], threshold: Fraction
) -> set[tuple[int, int]]:
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and b and len(a & b) >= threshold * len(a | b)
    }


def make_near_duplicate_texts(
    rng: random.Random, num_clusters: int, cluster_size: int
) -> list[str]:
    """Generate clusters by making small edits to earlier members. Seed texts share a prefix."""
    prefix, texts = random_text(rng, 25), []
    for _ in range(num_clusters):
        cluster = [f"{prefix} {random_text(rng, rng.choice([2, 10, 40, 110]))}".split()]
        for _ in range(cluster_size - 1):
            words = list(rng.choice(cluster))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 3)] = random_text(
                rng, rng.randint(0, 2)
            ).split()
            cluster.append(words)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


def build_shingle_sets(texts: list[str]) -> count_tree.HashedSets:
    shingles = shingle_sets(pa.array(texts), 3)
    return count_tree.HashedSets(*shingles, count_tree.count_vectors(*shingles))


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\v ", max_size=25), min_size=1),
    st.integers(1, 5),
)
def test_hashed_shingle_cardinalities_match_reference(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    assert np.diff(offsets).tolist() == [
        len(reference_shingles(text, width)) for text in texts
    ]
    assert len(set(hashes)) == len(
        set().union(*(reference_shingles(text, width) for text in texts))
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(9, 10), Fraction(1)])
def test_count_tree_finds_all_similar_pairs_within_and_across_pages(threshold):
    texts = make_near_duplicate_texts(random.Random(1), 12, 25)
    expected = reference_similar_pairs(
        [reference_shingles(text, 3) for text in texts], threshold
    )
    page = build_shingle_sets(texts)
    self_join_pairs = zip(*count_tree.similar_pairs(page, page, threshold), strict=True)
    assert sorted(tuple(sorted(pair)) for pair in self_join_pairs) == sorted(expected)
    left, right = count_tree.similar_pairs(
        build_shingle_sets(texts[:10]), build_shingle_sets(texts[10:]), threshold
    )
    assert set(zip(left, right + 10, strict=True)) == {
        (i, j) for i, j in expected if i < 10 <= j
    }


def test_bound_prunes_unrelated_sets_before_verification():
    rng = random.Random(2)
    page = build_shingle_sets([random_text(rng, 200) for _ in range(300)])
    assert not any(
        len(left) for left, _ in count_tree.candidate_pairs(page, page, Fraction(9, 10))
    )


@pytest.mark.parametrize(
    ("width", "threshold", "sets_per_page"), [(3, "0.9", 512), (5, "0.8", 4)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, sets_per_page
):
    rng = random.Random(width)
    long_text = random_text(rng, 60_000)
    words = [f"w{i}" for i in range(9 + width)]
    threshold_cases = [
        " ".join(words[: len(words) - num_dropped]) for num_dropped in range(4)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        " \n",
        "One two",
        "one\tTWO ",
        "É",
        "é",
        long_text,
        f"{long_text} and more",
    ]
    texts = [
        *make_near_duplicate_texts(rng, 6, 20),
        *[random_text(rng, 30)] * 40,
        *threshold_cases,
        *edge_cases,
    ]
    sets = [reference_shingles(text, width) for text in texts]
    links = reference_similar_pairs(sets, Fraction(threshold))
    components = [{doc_id} for doc_id in range(len(texts))]
    for left, right in links:
        for member in (merged := components[left] | components[right]):
            components[member] = merged

    docs = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    )
    result = jaccard_classes(docs, width, float(threshold), sets_per_page=sets_per_page)
    assert row_multiset(result, "doc_id", "n_shingles", "component_id", "n_links") == {
        (
            doc_id,
            len(sets[doc_id]),
            min(components[doc_id]),
            sum(doc_id in link for link in links),
        ): 1
        for doc_id in range(len(texts))
    }


@pytest.fixture
def meeting_counts(monkeypatch) -> list[int]:
    """Record the number of page pairs compared by each join in a test."""
    get_page_pairs = jaccard_join._meetings
    counts = []

    def counting_wrapper(*args):
        counts.append(get_page_pairs(*args).count())
        return get_page_pairs(*args)

    monkeypatch.setattr(jaccard_join, "_meetings", counting_wrapper)
    return counts


# With 260 words, the near duplicates' shingle set sizes fall on both sides of a power of two.
@pytest.mark.parametrize(("length", "most_replaced"), [(200, 1), (260, 2)])
def test_large_near_duplicate_cluster_needs_no_page_comparisons(
    spark, meeting_counts, length, most_replaced
):
    rng = random.Random(4)
    words = random_text(rng, length).split()

    def make_near_duplicate(doc_id: int) -> tuple[int, str]:
        pos = rng.randrange(len(words))
        suffix = words[pos + 1 + doc_id % most_replaced :]
        return doc_id, " ".join([*words[:pos], f"own{doc_id}", *suffix])

    result = jaccard_classes(
        create_documents_df(spark, map(make_near_duplicate, range(3_000))),
        sets_per_page=16,
    )
    assert row_multiset(result, "component_id", "n_links") == {
        (0, 2_999): 3_000
    } and meeting_counts == [0]


def test_page_comparisons_stay_linear_for_texts_with_shared_passage(
    spark, meeting_counts
):
    passage = random_text(random.Random(5), 104)
    # Each text matches the passage itself (Jaccard 100 / 120) but no other text (100 / 140).
    texts = [
        " ".join([passage, *(f"own{n}x{pos}" for pos in range(20))])
        for n in range(1_600)
    ]
    result = jaccard_classes(
        create_documents_df(spark, enumerate([passage, *texts])), sets_per_page=16
    )
    assert row_multiset(result, "component_id", "n_links") == {
        (0, 1_600): 1,
        (0, 1): 1_600,
    }
    num_pages = len(texts) // 16 + 1
    assert meeting_counts[0] <= 2 * num_pages


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(random.Random(3), 100)
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (7, ""),
        (8, ""),
        (None, text),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and collect_sorted(
        deduplicated_df, "doc_id"
    ) == [None, 2, 7, 8]


def test_different_texts_with_same_id_are_distinct_documents(spark):
    rng = random.Random(6)
    first = random_text(rng, 30)
    second = random_text(rng, 60)
    third = random_text(rng, 200)
    rows = [
        (4, first),
        (4, second),
        (4, second),
        (4, third),
        (4, None),
        (1, first),
        (9, second),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {"number": F.lit(0), "repeated": F.lit(0)}
    )
    assert row_multiset(
        jaccard_classes(docs), "doc_id", "n_shingles", "component_id", "n_links"
    ) == {
        (1, 26, 1, 1): 1,
        (4, 26, 1, 1): 1,
        (4, 56, 4, 1): 1,
        (9, 56, 4, 1): 1,
        (4, 196, 4, 0): 1,
        (4, 0, 4, 0): 1,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(1, first), (4, second), (4, third), (4, None)]
    )
