"""Fields derived from an article's description.

The definitions are specific to this library and deterministic, so reprocessing an article gives
the same result. Each operator returns one output row per input row.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirehouse.functions import text
from wirehouse.functions.arrays import empty_string_array
from wirehouse.operators import tallies
from wirehouse.operators.dictionary import (
    MAX_BROADCAST_BYTES,
    VOTES_TYPE,
    TermDictionary,
)
from wirehouse.schemas import ENRICHMENT, LONG, STRING_ARRAY
from wirehouse.scratch import materialize
from wirehouse.settings import EnrichmentSwitches

TOPICS_PER_ARTICLE = 3
KEYWORDS_PER_ARTICLE = 5


def sentiment_dictionary(
    lexicon: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> TermDictionary:
    """Build the dictionary for `with_sentiment` from rows of `term` and `weight`."""
    return TermDictionary.of(
        lexicon.withColumnRenamed("weight", "value"), max_bytes=max_bytes
    )


def topic_dictionary(
    topic_terms: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> TermDictionary:
    """Build the dictionary for `with_topics` from rows of `topic`, `term` and `weight`."""
    topic_weights = F.collect_list(
        F.struct(F.col("topic").alias("label"), "weight")
    ).alias("value")
    return TermDictionary.of(
        topic_terms.groupBy("term").agg(topic_weights), max_bytes=max_bytes
    )


@dataclass(frozen=True)
class WordStatistics:
    """Inverse document frequency (IDF) per word: log((documents + 1) / (document frequency + 1))."""

    rarities: TermDictionary
    unseen_rarity: float

    @classmethod
    def of(cls, corpus: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> Self:
        """Compute IDF statistics from the descriptions in `corpus`."""
        documents = corpus.dropna(subset=["description"])
        term = F.explode(F.array_distinct(text.words(F.col("description")))).alias(
            "term"
        )
        doc_frequencies = materialize(documents.select(term).groupBy("term").count())
        doc_count = documents.count()
        entries = doc_frequencies.withColumn(
            "value", F.log((doc_count + 1) / (F.col("count") + 1))
        )
        return cls(
            TermDictionary.of(entries, F.col("count"), max_bytes),
            math.log(doc_count + 1),
        )


def with_entities(articles: DataFrame) -> DataFrame:
    """Add `entities`: names of two or more capitalized words extracted from the description."""
    return articles.withColumn("entities", text.entities(F.col("description")))


def with_readability(articles: DataFrame) -> DataFrame:
    """Add the word, sentence and syllable counts, and the Flesch `readability_score`."""
    counts = text.readability_counts(F.col("description"))
    score = text.flesch_reading_ease(**{name: F.col(name) for name in counts})
    return articles.withColumns(counts).withColumn("readability_score", score)


def with_sentiment(articles: DataFrame, weights: TermDictionary) -> DataFrame:
    """Add `score`, the sum of all word weights, and a `sentiment` label based on its sign."""
    scored = weights.summarize(
        articles, "description", text.words, tallies.total, "score", LONG
    )
    score = F.when(F.col("description").isNotNull(), F.col("score"))
    label = (
        F.when(score > 0, "positive")
        .when(score < 0, "negative")
        .when(score == 0, "neutral")
    )
    return scored.withColumns({"score": score, "sentiment": label})


def with_topics(articles: DataFrame, topic_weights: TermDictionary) -> DataFrame:
    """Add the description's highest-scoring `topics`, and the highest score as `top_score`."""
    top_labels = partial(tallies.best_labels, limit=TOPICS_PER_ARTICLE, priors={})
    scored = topic_weights.summarize(
        articles, "description", text.words, top_labels, "_topics", VOTES_TYPE
    )
    top_topics = F.filter("_topics", lambda topic: topic["weight"] > 0)
    return scored.select(
        *articles.columns,
        top_topics["label"].alias("topics"),
        F.get(top_topics["weight"], 0).cast("long").alias("top_score"),
    )


def with_keywords(articles: DataFrame, statistics: WordStatistics) -> DataFrame:
    """Add `keywords`: the description's words with the highest TF-IDF against a corpus."""
    top_terms = partial(
        tallies.best_terms,
        limit=KEYWORDS_PER_ARTICLE,
        unknown_weight=statistics.unseen_rarity,
    )
    scored = statistics.rarities.summarize(
        articles, "description", text.words, top_terms, "keywords", VOTES_TYPE
    )
    return scored.withColumn("keywords", F.col("keywords.label"))


@dataclass(frozen=True)
class Enricher:
    """Adds all derived fields. Disabled enrichments are skipped and their fields get defaults."""

    switches: EnrichmentSwitches
    weights: TermDictionary | None = None
    votes: TermDictionary | None = None
    statistics: WordStatistics | None = None

    @classmethod
    def of(
        cls,
        settings: EnrichmentSwitches,
        lexicon: DataFrame | None = None,
        topic_terms: DataFrame | None = None,
        corpus: DataFrame | None = None,
    ) -> Self:
        """Build an enricher from the sentiment lexicon, topic terms and TF-IDF reference corpus."""
        sources = {
            "sentiment": (lexicon, sentiment_dictionary),
            "topics": (topic_terms, topic_dictionary),
            "keywords": (corpus, WordStatistics.of),
        }
        lookups = []
        for name, (source, build_lookup) in sources.items():
            if settings.is_on(name) and source is None:
                raise ValueError(
                    f"enrichment.{name} is on, but its input was not given"
                )
            lookups.append(build_lookup(source) if settings.is_on(name) else None)
        return cls(settings, *lookups)

    def __call__(self, articles: DataFrame) -> DataFrame:
        base = enriched = articles.drop(*ENRICHMENT.names)
        if self.statistics:
            enriched = with_keywords(enriched, self.statistics)
        if self.weights:
            enriched = with_sentiment(enriched, self.weights)
        if self.votes:
            enriched = with_topics(enriched, self.votes)
        if self.switches.is_on("entities"):
            enriched = with_entities(enriched)
        if self.switches.enabled:
            enriched = with_readability(enriched)
        defaults = {
            field.name: (
                empty_string_array()
                if field.dataType == STRING_ARRAY
                else F.lit(None).cast(field.dataType)
            )
            for field in ENRICHMENT
            if field.name not in enriched.columns
        }
        return enriched.withColumns(defaults).select(*base.columns, *ENRICHMENT.names)
