"""Test article and entity linking against brute-force pairwise results. All names are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, permutations
from string import ascii_lowercase

import pytest

from tests.builders import (
    days_before_now,
    article,
    row_multiset,
    create_df,
    collect_map,
)
from wirehouse.operators import graphs, links, related
from wirehouse.operators.related import related_articles
from wirehouse.schemas import LONG, STRING, struct

NAMES = [f"Ana B{letter}" for letter in ascii_lowercase]


def make_article_with_mentions(article_id, names, **fields) -> dict:
    return article(
        article_id, description=" and ".join(sorted(names)) or None, **fields
    )


def random_names(rng: random.Random, size_limit: int) -> set[str]:
    weights = [1 / rank for rank in range(1, len(NAMES) + 1)]
    return set(rng.choices(NAMES, weights, k=rng.randrange(size_limit)))


def reference_connected_components(nodes, is_linked) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in combinations(nodes, 2):
        if is_linked(left, right):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def reference_page_rank(weights: dict[tuple[str, str], int]) -> dict[str, float]:
    out_weights = Counter()
    for (node, _neighbour), weight in weights.items():
        out_weights[node] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _iteration in range(20):
        contributions = Counter()
        for (node, neighbour), weight in weights.items():
            contributions[neighbour] += scores[node] * weight / out_weights[node]
        scores = {
            node: 0.15 / len(out_weights) + 0.85 * contributions[node]
            for node in out_weights
        }
    return scores


@pytest.mark.parametrize("short_tail", [1, 4, 12])
def test_related_articles_match_brute_force_with_either_strategy(
    spark, short_tail, monkeypatch
):
    monkeypatch.setattr(related, "SUBSETS_PER_RIVAL", 0.25)
    monkeypatch.setattr(related, "TAILS_PER_BLOCK", 3)
    rng = random.Random(short_tail)
    entities = {f"{i:03}": random_names(rng, 16) for i in range(90)}
    entities |= {f"copy {i}": set(NAMES[:9]) for i in range(20)}
    expected = Counter()
    for left in entities:
        overlaps = sorted(
            (-len(entities[left] & entities[right]), right)
            for right in entities
            if right != left
        )
        top_matches = [
            (right, -neg_overlap)
            for neg_overlap, right in overlaps
            if -neg_overlap >= 2
        ][:5]
        expected.update(
            (left, *match, rank) for rank, match in enumerate(top_matches, 1)
        )
    articles_df = create_df(
        spark, (make_article_with_mentions(*pair) for pair in entities.items())
    )
    related_df = related_articles(articles_df, short_tail=short_tail)
    assert (
        row_multiset(related_df, "id", "related_id", "shared_entities", "rank_no")
        == expected
    )


def test_intermediate_rows_grow_subquadratically_for_frequent_entities(
    spark, monkeypatch
):
    row_counts = Counter()

    def count_output_rows(step):
        def wrapper(tails_df):
            row_counts[article_count] += step(tails_df).count()
            return step(tails_df.limit(0))

        return wrapper

    for step_name in ("_subsets", "_meetings"):
        monkeypatch.setattr(
            related, step_name, count_output_rows(getattr(related, step_name))
        )
    rng = random.Random(1)
    for article_count in (500, 1000):
        rows = (
            make_article_with_mentions(str(i), rng.sample(NAMES, 11))
            for i in range(article_count)
        )
        related_articles(create_df(spark, rows))
    assert row_counts[1000] < 2.5 * row_counts[500]


def test_story_threads_link_articles_sharing_two_entities_within_two_days(spark):
    rng = random.Random(3)
    entities = {f"{i:03}": random_names(rng, 6) for i in range(150)}
    times = {
        article_id: days_before_now(hours=12 * rng.randrange(60))
        for article_id in entities
    }
    edge_case_times = {
        "x": days_before_now(90),
        "y": days_before_now(92),
        "z": days_before_now(94, microseconds=1),
        "undated": None,
    }
    entities |= dict.fromkeys(edge_case_times, set(NAMES[:2]))
    times |= edge_case_times

    def is_linked(left, right) -> bool:
        within_window = (
            times[left]
            and times[right]
            and abs(times[left] - times[right]) <= timedelta(days=2)
        )
        return within_window and len(entities[left] & entities[right]) >= 2

    rows = [
        make_article_with_mentions(
            article_id, entities[article_id], published=times[article_id]
        )
        for article_id in entities
    ]
    superseded = make_article_with_mentions(
        "z", NAMES, published=days_before_now(93), processing_timestamp=None
    )
    threads_df = links.story_threads(
        create_df(spark, [*rows, superseded, make_article_with_mentions(None, NAMES)])
    )
    expected = Counter()
    for article_id, component in reference_connected_components(
        list(entities), is_linked
    ).items():
        dates = sorted(times[member] for member in component)
        expected[article_id, min(component), len(component), dates[0], dates[-1]] += 1
    assert row_multiset(threads_df, *threads_df.columns) == expected


def test_identity_groups_resolve_long_transitive_chains(spark):
    chain = [
        article(f"c{n:03}", url=f"a/{url_id}?ref={n}")
        for n in range(300)
        for url_id in (n, n + 1)
    ]
    singletons = [
        article(f"loner {url_index} {copy_index}", url=url)
        for url_index, url in enumerate(
            [None, "", "?ref=feed", "front/", "front/?ref=feed"]
        )
        for copy_index in range(2)
    ]
    groups_df = links.identity_groups(
        create_df(spark, [*chain, *singletons, article(None, url="a/1")])
    )
    assert set(row_multiset(groups_df, "id", "group_id", "group_size").items()) == {
        *(((row["id"], "c000", 300), 1) for row in chain),
        *(((row["id"], row["id"], 1), 1) for row in singletons),
    }


def test_entity_rank_weights_cooccurrences_by_distinct_articles(spark):
    rng = random.Random(5)
    rows = [(f"id{rng.randrange(25)}", random_names(rng, 6)) for _ in range(60)] * 2
    article_ids_by_pair = defaultdict(set)
    for article_id, names in rows:
        for pair in permutations(names, 2):
            article_ids_by_pair[pair].add(article_id)
    edge_cases = [
        make_article_with_mentions(None, NAMES),
        make_article_with_mentions("alone", ["Only Once"]),
    ]
    ranked_df = links.entity_rank(
        create_df(
            spark, [*(make_article_with_mentions(*row) for row in rows), *edge_cases]
        )
    )
    expected = reference_page_rank(
        {pair: len(ids) for pair, ids in article_ids_by_pair.items()}
    )
    assert collect_map(ranked_df, "entity", "score") == pytest.approx(
        expected, rel=1e-9
    )
    assert collect_map(ranked_df, "entity", "neighbour_count") == Counter(
        name for name, _ in article_ids_by_pair
    )


def test_salting_high_degree_node_preserves_page_rank_scores(spark):
    weights = {("hub", name): i + 1 for i, name in enumerate(NAMES)} | {("x", "y"): 2}
    rows = (
        {"left": left, "right": right, "weight": weight}
        for (left, right), weight in weights.items()
    )
    edges_df = create_df(spark, rows, struct(left=STRING, right=STRING, weight=LONG))
    symmetric_weights = weights | {
        pair[::-1]: weight for pair, weight in weights.items()
    }
    scores = collect_map(graphs.page_rank(edges_df, links_per_salt=4), "node", "score")
    assert scores == pytest.approx(reference_page_rank(symmetric_weights), rel=1e-9)
