"""Tests for enrichment against a Python reference, with dictionaries broadcast, joined, or both."""

import math
import random
import re
from collections import Counter

import pytest

from tests.builders import article, row_multiset, collect_dicts, create_df
from wirehouse.operators import enrichment
from wirehouse.operators.dictionary import MAX_BROADCAST_BYTES
from wirehouse.schemas import ENRICHMENT, SENTIMENT_TERM, TOPIC_TERM
from wirehouse.settings import EnrichmentSwitches

VOCABULARY = [
    "good",
    "bad",
    "été",
    "год",
    "zed",
    "émile",
    *("w" + "o" * n for n in range(20)),
]
WEIGHTS = {"good": 2, "bad": -3, "été": 1, "год": 0, "unused": 3}
TOPIC_TERMS = [
    {"topic": f"topic {index % 5}", "term": term, "weight": 1 + index % 3}
    for index, term in enumerate(VOCABULARY[:12] * 2)
]

parametrize_max_bytes = pytest.mark.parametrize(
    "max_bytes", [0, 400, MAX_BROADCAST_BYTES]
)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    zipf_weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    samples = [
        ", ".join(rng.choices(VOCABULARY, zipf_weights, k=rng.randrange(14)))
        for _ in range(60)
    ]
    return [
        *samples,
        *samples[:10],
        "GOOD5Good-ÉTÉ",
        "zed " * 5000 + "bad",
        "123",
        "",
        None,
        None,
    ]


@pytest.fixture
def articles(spark, texts):
    return create_df(spark, (article("a", description=text) for text in texts))


def reference_tokenize(text: str | None) -> list[str]:
    return [word.lower() for word in re.findall(r"[^\W\d_]+", text or "")]


def best(scores: dict[str, float], k: int) -> tuple[str, ...]:
    return tuple(
        sorted(scores, key=lambda label: (-round(scores[label], 9), label))[:k]
    )


def lexicon(spark):
    rows = ({"term": term, "weight": weight} for term, weight in WEIGHTS.items())
    return create_df(spark, rows, SENTIMENT_TERM)


@parametrize_max_bytes
def test_sentiment_sums_every_occurrence(spark, texts, articles, max_bytes):
    def build_expected_row(text):
        score = sum(WEIGHTS.get(word, 0) for word in reference_tokenize(text))
        label = "positive" if score > 0 else "negative" if score < 0 else "neutral"
        return (None, None, None) if text is None else (text, score, label)

    weights = enrichment.sentiment_dictionary(lexicon(spark), max_bytes)
    result_df = enrichment.with_sentiment(articles, weights)
    assert row_multiset(result_df, "description", "score", "sentiment") == Counter(
        map(build_expected_row, texts)
    )


@parametrize_max_bytes
def test_topics_are_top_three_by_weighted_score(spark, texts, articles, max_bytes):
    def build_expected_row(text):
        scores = Counter()
        for entry in TOPIC_TERMS:
            scores[entry["topic"]] += entry["weight"] * reference_tokenize(text).count(
                entry["term"]
            )
        return text, best(+scores, 3), max(scores.values()) or None

    topic_weights = enrichment.topic_dictionary(
        create_df(spark, TOPIC_TERMS, TOPIC_TERM), max_bytes
    )
    result_df = enrichment.with_topics(articles, topic_weights)
    assert row_multiset(result_df, "description", "topics", "top_score") == Counter(
        map(build_expected_row, texts)
    )


@parametrize_max_bytes
def test_keywords_use_idf_from_separate_corpus(spark, texts, articles, max_bytes):
    corpus = [*texts[:12], texts[0], ""]
    doc_freqs = Counter(
        word for text in corpus for word in set(reference_tokenize(text))
    )

    def build_expected_row(text):
        term_freqs = Counter(reference_tokenize(text)).items()
        scores = {
            word: tf * math.log((len(corpus) + 1) / (doc_freqs[word] + 1))
            for word, tf in term_freqs
        }
        return text, best(scores, 5)

    corpus_df = create_df(
        spark, (article("c", description=text) for text in [*corpus, None])
    )
    result_df = enrichment.with_keywords(
        articles, enrichment.WordStatistics.of(corpus_df, max_bytes)
    )
    assert row_multiset(result_df, "description", "keywords") == Counter(
        map(build_expected_row, texts)
    )


def test_most_frequent_words_are_broadcast_within_size_limit(articles):
    idf_dictionary = enrichment.WordStatistics.of(articles, max_bytes=400).rarities
    terms, values = idf_dictionary.shipped.value
    assert "good" in terms
    assert sum(len(term.encode()) + 4 for term in terms) + values.nbytes <= 400
    assert len(terms) + idf_dictionary.rare.count() == len(VOCABULARY)


@pytest.mark.parametrize(
    "off", ["enabled", "entities", "sentiment", "topics", "keywords"]
)
def test_disabled_field_keeps_default_value(spark, off):
    articles_df = create_df(spark, [article("a", description="Ana Bel is good.")])
    settings = EnrichmentSwitches(**{off: False})
    terms_df = create_df(spark, TOPIC_TERMS, TOPIC_TERM)
    enricher = enrichment.Enricher.of(settings, lexicon(spark), terms_df, articles_df)
    [enriched] = collect_dicts(enricher(articles_df))
    default_fields = [name for name in ENRICHMENT.names if enriched[name] in (None, [])]
    assert default_fields == (ENRICHMENT.names if off == "enabled" else [off])


def test_enabled_field_without_lexicon_raises_value_error():
    with pytest.raises(ValueError, match="enrichment.sentiment is on"):
        enrichment.Enricher.of(EnrichmentSwitches())
