"""Predict an article's category, sentiment or tags from its words.

The models are tables of word counts. They are trained by aggregation in a single pass, with no cap
on vocabulary size or label count, and are applied row by row. Rarer tags have too many votes
(word-label weights) for that, so they are scored in blocks.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.functions.fields import distinct_tags, known_category
from wirehouse.learning.features import split_by_time
from wirehouse.learning.vote_blocks import (
    VOTES_PER_BLOCK,
    VoteBlocks,
    partial_label_counts,
)
from wirehouse.operators import tallies
from wirehouse.operators.dictionary import VOTES_TYPE, TermDictionary
from wirehouse.operators.ranking import with_global_rank, top_per_group
from wirehouse.operators.versions import current_articles
from wirehouse.scratch import materialize
from wirehouse.session import get_shuffle_partitions

NUM_SUGGESTED_TAGS = 3
# Number of most frequent tags to score first. This value does not affect the results.
NUM_LEADING_TAGS = 32

# Pseudocount added to each word's counts, distributed according to the overall label frequencies.
_SMOOTHING = 8
# A word is informative if its chi-square statistic is at least this multiple of the chance value.
_MIN_CHI_SQUARE_RATIO = 2
# A tag vote shrinks to zero as its G statistic falls to this value (two standard deviations).
_MIN_G_STATISTIC = 4

# Above this many tags, use a shuffle join instead of a broadcast join.
_MAX_BROADCAST_TAGS = 500_000
_PAIRS_PER_TASK = 1 << 20


def _explode_words(examples: DataFrame) -> DataFrame:
    return examples.withColumn("term", F.explode("words"))


@dataclass(frozen=True)
class LinearTextClassifier:
    """A linear model that scores each label as its prior plus the votes of a text's words.

    Each vote also stores its label's prior. `priors` has the columns `label` and `prior`.
    """

    votes: TermDictionary
    priors: DataFrame

    def predict(self, examples: DataFrame, k: int) -> DataFrame:
        """Add a `labels` column with the top `k` labels for each row's `words`, best first."""
        return self.weigh(examples, k).withColumn("labels", F.col("labels.label"))

    def weigh(self, examples: DataFrame, k: int) -> DataFrame:
        """Like `predict`, but each element of `labels` is a struct of `label` and `weight`."""
        sorted_priors = self.priors.orderBy(F.desc("prior"), "label").select(
            "label", "prior"
        )
        select_top = partial(
            tallies.best_labels, limit=k, priors=dict(sorted_priors.take(k))
        )
        return self.votes.summarize(
            examples, "words", lambda words: words, select_top, "labels", VOTES_TYPE
        )


@dataclass(frozen=True)
class Tagger:
    """A `LinearTextClassifier` for label sets too large to copy each word's votes to its texts.

    The top `leading` labels set the score threshold that labels in `others` must reach.
    """

    leading: LinearTextClassifier
    others: VoteBlocks | None

    def predict(self, examples: DataFrame, k: int) -> DataFrame:
        """Add a `labels` column with the top `k` labels for each row's `words`, best first."""
        if self.others is None:
            return self.leading.predict(examples, k)

        def sort_key(label: Column, weight: Column) -> Column:
            return F.struct((-weight).alias("order"), label.alias("label"))

        scored = self.leading.weigh(examples, k)
        scored = materialize(
            scored.withColumn("_text_no", F.monotonically_increasing_id())
        )
        threshold = F.zeroifnull(F.get("labels.weight", k - 1)).alias("floor")
        texts = scored.select(F.col("_text_no").alias("text_no"), "words", threshold)
        candidates = self.others.contenders(texts, k)
        top_candidates = (
            top_per_group(candidates, ["text_no"], [F.desc("weight"), "label"], k)
            .groupBy(F.col("text_no").alias("_text_no"))
            .agg(
                F.collect_list(sort_key(F.col("label"), F.col("weight"))).alias(
                    "_rivals"
                )
            )
        )
        leading_labels = F.transform(
            "labels", lambda vote: sort_key(vote["label"], vote["weight"])
        )
        ranked = F.sort_array(
            F.concat(leading_labels, F.coalesce("_rivals", F.array()))
        )
        top_labels = F.slice(F.array_distinct(ranked["label"]), 1, k)
        joined = scored.join(top_candidates, "_text_no", "left")
        return joined.withColumn("labels", top_labels).drop("_text_no", "_rivals")


def _collect_votes() -> Column:
    return F.collect_list(F.struct("label", "weight", "prior")).alias("value")


def train_classifier(examples: DataFrame, label_col: str) -> LinearTextClassifier:
    """Train a Naive Bayes classifier for `label_col` with chi-square feature selection.

    Votes are relative to a class in which the word never occurs, so only observed pairs are stored.
    """
    examples = examples.withColumnRenamed(label_col, "label")
    priors = materialize(
        examples.groupBy("label").agg(F.log(F.count("*")).alias("prior"))
    )
    counts = materialize(_explode_words(examples).groupBy("label", "term").count())
    share = F.sum("count") / (counts.agg(F.sum("count")).first()[0] or 1)
    class_stats = materialize(
        counts.groupBy("label").agg(share.alias("share")).join(priors, "label")
    )
    observed = F.col("count")
    chi_square = F.sum(observed**2 / F.col("share")) / F.sum(observed) - F.sum(observed)
    selected_terms = (
        counts.join(class_stats, "label")
        .withColumn("weight", F.log1p(observed / (F.col("share") * _SMOOTHING)))
        .groupBy("term")
        .agg(
            F.sum(observed).alias("articles"),
            chi_square.alias("chi_square"),
            _collect_votes(),
        )
        .filter(F.col("chi_square") >= _MIN_CHI_SQUARE_RATIO * (priors.count() - 1))
    )
    return LinearTextClassifier(
        TermDictionary.of(materialize(selected_terms), F.col("articles")), priors
    )


def train_tagger(
    examples: DataFrame,
    tags_col: str,
    num_leading_tags: int = NUM_LEADING_TAGS,
    votes_per_block: int = VOTES_PER_BLOCK,
) -> Tagger:
    """Train a tagger in which each word votes for the tags it is positively associated with.

    A vote is the increase in the tag's probability given the word, shrunk according to statistical
    significance. A tag's prior is the fraction of articles that have it.
    """
    total_pairs = F.zeroifnull(
        F.sum(F.array_size("words").cast("long") * F.array_size(tags_col))
    )
    article_count, pair_count = examples.agg(F.count("*"), total_pairs).first()
    tagged = examples.withColumn("label", F.explode(tags_col))
    share = F.count("*") / max(article_count, 1)
    priors = materialize(tagged.groupBy("label").agg(share.alias("prior")))
    label_index = with_global_rank(priors, [F.desc("prior"), "label"])
    label_index = label_index.select(
        F.col("rank_no").cast("int").alias("label_no"), "label", "prior"
    )
    if priors.count() <= _MAX_BROADCAST_TAGS:
        label_index = F.broadcast(label_index)
    doc_freqs = (
        _explode_words(examples).groupBy("term").agg(F.count("*").alias("articles"))
    )
    num_partitions = max(
        get_shuffle_partitions(examples.sparkSession), pair_count // _PAIRS_PER_TASK
    )
    # Shuffle the word-tag pairs once, as arrays. The join and aggregation reuse that partitioning.
    cooccurrences = (
        partial_label_counts(tagged.join(label_index, "label"))
        .repartition(num_partitions, "term")
        .join(doc_freqs, "term")
        .select("term", "articles", F.inline(F.arrays_zip("label_nos", "counts")))
        .groupBy("term", "articles", F.col("label_nos").alias("label_no"))
        .agg(F.sum("counts").alias("count"))
    )
    observed = F.col("count")
    expected = F.col("articles") * F.col("prior")
    g_statistic = 2 * (observed * F.log(observed / expected) - (observed - expected))
    shrinkage_factor = 1 - _MIN_G_STATISTIC / F.greatest(
        g_statistic, F.lit(_MIN_G_STATISTIC)
    )
    votes = materialize(
        cooccurrences.join(label_index, "label_no")
        .withColumn(
            "weight",
            shrinkage_factor**2
            * (observed - expected)
            / (F.col("articles") + _SMOOTHING),
        )
        .filter(F.col("weight") > 0)
        .select("term", "articles", "label_no", "weight")
    ).join(label_index, "label_no")
    is_leading = F.col("label_no") <= num_leading_tags
    entries = materialize(
        votes.filter(is_leading).groupBy("term", "articles").agg(_collect_votes())
    )
    leading_model = LinearTextClassifier(
        TermDictionary.of(entries, F.col("articles")), priors
    )
    return Tagger(
        leading_model,
        VoteBlocks.of(votes.filter(~is_leading).drop("articles"), votes_per_block),
    )


def _predict_class(
    articles: DataFrame, label_col: str, prediction_col: str, train_before: datetime
) -> DataFrame:
    train_df, inference_df = split_by_time(
        articles, label_col, F.col(label_col).isNotNull(), train_before
    )
    predictions = train_classifier(train_df, label_col).predict(inference_df, 1)
    return predictions.select("id", label_col, F.get("labels", 0).alias(prediction_col))


def predict_categories(articles: DataFrame, train_before: datetime) -> DataFrame:
    """Train on older articles with a valid category and predict a category for the rest."""
    examples = current_articles(articles).withColumn(
        "known_category", known_category(F.col("category"))
    )
    return _predict_class(
        examples, "known_category", "predicted_category", train_before
    )


def predict_sentiment(
    articles: DataFrame, labels: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on older articles with unanimous annotations and predict sentiment for the rest."""
    unanimous = F.when(F.min("sentiment") == F.max("sentiment"), F.min("sentiment"))
    consensus_labels = labels.groupBy(F.col("article_id").alias("id")).agg(
        unanimous.alias("known_sentiment")
    )
    examples = current_articles(articles).join(consensus_labels, "id", "left")
    return _predict_class(
        examples, "known_sentiment", "predicted_sentiment", train_before
    )


def suggest_tags(articles: DataFrame, train_before: datetime) -> DataFrame:
    """Train on older tagged articles and suggest three tags for each remaining article."""
    examples = current_articles(articles).withColumn(
        "known_tags", F.sort_array(distinct_tags(F.col("tags")))
    )
    train_df, inference_df = split_by_time(
        examples, "known_tags", F.size("known_tags") > 0, train_before
    )
    predictions = train_tagger(train_df, "known_tags").predict(
        inference_df, NUM_SUGGESTED_TAGS
    )
    return predictions.select(
        "id", "known_tags", F.col("labels").alias("suggested_tags")
    )
