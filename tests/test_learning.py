"""Tests for held-out model accuracy and edge cases. All entity names are fictional."""

import math
import random
import time
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product
from statistics import mean

import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam

from tests.builders import (
    days_before_now,
    article,
    row_multiset,
    collect_dicts,
    create_df,
    collect_map,
)
from wirehouse.learning import casing, labels, topics
from wirehouse.learning.features import article_text
from wirehouse.learning.names import NameModel, accuracy_by_form
from wirehouse.operators import dictionary
from wirehouse.plans import learning
from wirehouse.schemas import SENTIMENT_LABEL
from wirehouse.scratch import materialize

TRAIN_BEFORE = days_before_now(7)
CATEGORY_KEYWORDS = {
    "sports": ["goal", "match", "team", "coach"],
    "health": ["nurse", "clinic", "dose", "virus"],
    "science": ["atom", "orbit", "laser", "fossil"],
}


def make_training_articles(count: int) -> list[dict]:
    """Build training articles whose keywords identify their category and tag."""
    rng = random.Random(1)
    return [
        article(
            f"{category} {i}",
            title=None,
            description=" ".join(["the", *rng.sample(keywords, 3)]),
            category=category.upper(),
            tags=category.title(),
            published=days_before_now(20),
        )
        for category, keywords in CATEGORY_KEYWORDS.items()
        for i in range(count)
    ]


def compute_accuracy(rows: list[dict], target: str) -> float:
    labelled_rows = (row for row in rows if row[f"known_{target}"])
    return mean(
        row[f"known_{target}"] == row[f"predicted_{target}"] for row in labelled_rows
    )


def test_held_out_category_accuracy_meets_threshold(spark, large_export):
    assert (
        compute_accuracy(
            collect_dicts(learning.learn_category(spark, large_export)), "category"
        )
        >= 0.65
    )


def test_held_out_sentiment_accuracy_meets_threshold(spark, large_export):
    assert (
        compute_accuracy(
            collect_dicts(learning.learn_sentiment(spark, large_export)), "sentiment"
        )
        >= 0.5
    )


def test_suggested_tags_outperform_most_frequent_tags_baseline(spark, large_export):
    tagged_rows = [
        row
        for row in collect_dicts(learning.suggest_tags(spark, large_export))
        if row["known_tags"]
    ]
    tag_counts = Counter(tag for row in tagged_rows for tag in row["known_tags"])
    baseline_tags = {tag for tag, _count in tag_counts.most_common(3)}
    hit_rate = mean(
        not set(row["suggested_tags"]).isdisjoint(row["known_tags"])
        for row in tagged_rows
    )
    assert hit_rate >= 0.05 + mean(
        not baseline_tags.isdisjoint(row["known_tags"]) for row in tagged_rows
    )


def test_discovered_topics_align_with_categories(spark, large_export):
    counts_by_topic = defaultdict(Counter)
    for row in collect_dicts(learning.discover_topics(spark, large_export).dropna()):
        counts_by_topic[row["topic_no"]][row["known_category"]] += 1
    category_counts = sum(counts_by_topic.values(), Counter())
    gain = sum(max(counts.values()) for counts in counts_by_topic.values()) - max(
        category_counts.values()
    )
    assert gain / category_counts.total() >= 0.1
    assert counts_by_topic.keys() <= set(range(topics.MAX_TOPICS))


def test_held_out_category_labels_do_not_leak_into_predictions(spark):
    mislabelled_rows = [
        article(
            f"new {i}",
            description="goal team",
            category="health",
            published=TRAIN_BEFORE,
        )
        for i in range(100)
    ]
    unknown_category_row = article(
        "old", description="atom", category="weather", published=days_before_now(20)
    )
    blank_row = article("blank", title=None, description=None, published=None)
    articles_df = create_df(
        spark,
        [
            *make_training_articles(20),
            *mislabelled_rows,
            unknown_category_row,
            blank_row,
            article(None),
        ],
    )
    predictions = collect_map(
        labels.predict_categories(articles_df, TRAIN_BEFORE), "id", "predicted_category"
    )
    assert predictions.pop("blank") in CATEGORY_KEYWORDS
    assert predictions == {
        "old": "science",
        **{row["id"]: "sports" for row in mislabelled_rows},
    }


def test_predictions_are_empty_without_training_data(spark):
    articles_df = create_df(spark, [article("new")])
    predictions_df = labels.predict_categories(articles_df, TRAIN_BEFORE)
    assert collect_map(predictions_df, "id", "predicted_category") == {"new": None}
    assert collect_map(
        labels.suggest_tags(articles_df, TRAIN_BEFORE), "id", "suggested_tags"
    ) == {"new": []}


def test_training_articles_without_tokens_contribute_to_category_prior(spark):
    tokenless_row = article(
        "old",
        title="1",
        description=None,
        category="health",
        published=days_before_now(20),
    )
    predictions_df = labels.predict_categories(
        create_df(spark, [tokenless_row, article("new")]), TRAIN_BEFORE
    )
    assert collect_map(predictions_df, "id", "predicted_category") == {"new": "health"}


def test_sentiment_model_trains_only_on_unanimous_labels(spark):
    votes = [
        *[("agreed", "positive"), ("agreed", "positive"), ("agreed", None)],
        *[
            ("split", "negative"),
            ("split", "neutral"),
            ("skipped", None),
            ("unknown", "negative"),
        ],
    ]
    label_rows = (
        {"label_id": 0, "article_id": article_id, "sentiment": vote}
        for article_id, vote in votes
    )
    unlabelled_ids = ["skipped", "split"]
    articles_df = create_df(
        spark,
        (
            article(article_id, published=days_before_now(9))
            for article_id in ["agreed", *unlabelled_ids]
        ),
    )
    predictions_df = labels.predict_sentiment(
        articles_df, create_df(spark, label_rows, SENTIMENT_LABEL), TRAIN_BEFORE
    )
    assert sorted(predictions_df.collect()) == [
        (article_id, None, "positive") for article_id in unlabelled_ids
    ]


def test_suggests_top_three_training_tags_in_score_order(spark):
    new_rows = [
        article("new", description="nurse dose", tags="B, a, b"),
        article("blank", title=None),
    ]
    suggestions_df = labels.suggest_tags(
        create_df(spark, make_training_articles(40) + new_rows), TRAIN_BEFORE
    )
    rows_by_id = {row["id"]: row for row in collect_dicts(suggestions_df)}
    assert rows_by_id["new"]["known_tags"] == ["a", "b"]
    assert rows_by_id["new"]["suggested_tags"][0] == "health"
    assert [sorted(row["suggested_tags"]) for row in rows_by_id.values()] == [
        sorted(CATEGORY_KEYWORDS)
    ] * 2


def test_word_contributes_to_any_number_of_tag_scores(spark):
    def make_tagged_articles(word: str, tags: list[str]) -> list[dict]:
        fields = {
            "title": None,
            "description": word,
            "tags": ",".join(tags),
            "published": days_before_now(20),
        }
        return [article(f"{word} {i}", **fields) for i in range(20)]

    # Each word has twelve unique tags that sort before the shared tag.
    training_rows = [
        row
        for word in "ab"
        for row in make_tagged_articles(word, [*(f"{word}{n}" for n in range(12)), "z"])
    ]
    training_rows += [
        row for word in "cdefgh" for row in make_tagged_articles(word, ["w", "x", "y"])
    ]
    suggestions_df = labels.suggest_tags(
        create_df(spark, [*training_rows, article("new", description="a b")]),
        TRAIN_BEFORE,
    )
    assert collect_map(suggestions_df, "id", "suggested_tags")["new"][0] == "z"


@pytest.mark.parametrize("leading_tags", [2, 8])
def test_tagger_scores_rare_tags_exactly_with_bounded_per_word_lookups(
    spark, leading_tags
):
    rng = random.Random(2)

    def sample_terms(prefix: str, vocab_size: int, count: int) -> list[str]:
        return sorted(
            {f"{prefix}{int(vocab_size * rng.random() ** 2)}" for _ in range(count)}
        )

    training_rows = [
        (sample_terms("w", 150, 6), sample_terms("t", 80, 3)) for _ in range(400)
    ]
    test_docs = [
        *(sample_terms("w", 170, rng.randrange(9)) for _ in range(200)),
        ["unheard"],
        ["w1"],
        ["w1"],
    ]
    tag_counts = Counter(tag for _words, tags in training_rows for tag in tags)
    doc_freq = Counter(word for words, _tags in training_rows for word in words)
    cooccurrences = Counter(
        (word, tag) for words, tags in training_rows for word in words for tag in tags
    )

    def score_tag(words: list[str], tag: str) -> float:
        score = prior = tag_counts[tag] / len(training_rows)
        for word in (word for word in words if cooccurrences[word, tag]):
            observed = cooccurrences[word, tag]
            expected = doc_freq[word] * prior
            g_statistic = 2 * (
                observed * math.log(observed / expected) - (observed - expected)
            )
            shrinkage_factor = 1 - 4 / max(g_statistic, 4)
            score += (
                shrinkage_factor**2 * max(observed - expected, 0) / (doc_freq[word] + 8)
            )
        return round(score, 9)

    def get_top_tags(words: list[str]) -> tuple[str, ...]:
        return tuple(
            sorted(tag_counts, key=lambda tag: (-score_tag(words, tag), tag))[:3]
        )

    training_df = spark.createDataFrame(
        training_rows, "words array<string>, tags array<string>"
    )
    tagger = labels.train_tagger(training_df, "tags", leading_tags, votes_per_block=30)
    assert tagger.others.blocks.count() > 2
    assert all(
        len(row.value) <= leading_tags for row in tagger.leading.votes.common.collect()
    )
    predictions_df = tagger.predict(
        spark.createDataFrame(zip(test_docs), "words array<string>"), 3
    )
    assert row_multiset(predictions_df, "words", "labels") == Counter(
        (tuple(doc), get_top_tags(doc)) for doc in test_docs
    )


def test_classifier_supports_many_classes(spark):
    training_df = spark.range(600).selectExpr(
        "string(id % 150) AS class", "array(class, 'the') AS words"
    )
    predictions_df = labels.train_classifier(training_df, "class").predict(
        training_df, 1
    )
    assert all(row["labels"] == [row["class"]] for row in collect_dicts(predictions_df))


def test_held_out_entity_precision_and_recall_meet_threshold_for_every_form(
    spark, large_export
):
    metrics = {
        row["form"]: row
        for row in collect_dicts(learning.entity_accuracy(spark, large_export))
    }
    for form in ("any", "one word", "lower case", "all capitals"):
        assert metrics[form]["marked_count"] >= 100, metrics
        assert min(metrics[form]["precision"], metrics[form]["recall"]) >= 0.7, metrics


def test_every_article_with_tokens_is_assigned_a_topic_with_keywords(spark):
    edge_case_rows = [
        article(title, title=title, description=None) for title in ["unheard", "123"]
    ]
    articles_df = create_df(spark, make_training_articles(10) + edge_case_rows).select(
        "id", "title", "description"
    )
    assignments = collect_dicts(topics.discover_topics(articles_df))
    assert len(assignments) == 31
    categories_by_topic = defaultdict(set)
    for row in assignments:
        assert 1 <= len(set(row["topic_words"])) == len(row["topic_words"]) <= 10
        categories_by_topic[row["topic_no"]] |= (
            CATEGORY_KEYWORDS.keys() & row["id"].split()
        )
    [outlier] = (row for row in assignments if row["id"] == "unheard")
    assert outlier["topic_words"] == ["unheard"] and not categories_by_topic.pop(
        outlier["topic_no"]
    )
    assert all(len(categories) == 1 for categories in categories_by_topic.values())


@pytest.mark.parametrize("count", [40, 60, 1000])
def test_discovered_topics_are_stable_across_dataset_sizes(spark, count):
    rows = make_training_articles(count)[: 2 * count + 3]
    assignments = collect_dicts(
        topics.discover_topics(
            create_df(spark, rows).select("id", "title", "description")
        )
    )
    assert len(assignments) == len(rows)
    for row in assignments:
        keywords = CATEGORY_KEYWORDS[row["id"].split()[0]]
        assert row["topic_words"][0] in keywords and set(row["topic_words"]) <= {
            "the",
            *keywords,
        }


def test_duplicate_texts_form_one_topic(spark):
    articles_df = create_df(
        spark,
        (article(article_id, title="Only", description=None) for article_id in "abcd"),
    )
    topics_df = topics.discover_topics(articles_df.select("id", "title", "description"))
    assert row_multiset(topics_df, "topic_no", "topic_words") == {(0, ("only",)): 4}


def test_names_are_extracted_without_capitalization_cues(spark):
    sentences = [
        "We met Ana Belor in the town.",
        "The town of Kemri is near.",
        "So we met the mayor.",
    ]
    model = NameModel.train(
        create_df(
            spark,
            (article("a", title=None, description=text) for text in sentences * 5),
        ),
        article_text(),
    )
    expected_names = {
        "Kemri is near. The town met Ana Belor.": ["Kemri", "Ana Belor"],
        "we met ana belor in kemri": ["ana belor", "kemri"],
        "THE MAYOR OF KEMRI MET ANA BELOR": ["KEMRI", "ANA BELOR"],
        "We met Zuvo Tal in the town.": ["Zuvo Tal"],
        "The town is near.": [],
        "": [],
        None: [],
    }
    test_df = create_df(
        spark, (article("b", title=None, description=text) for text in expected_names)
    )
    assert (
        collect_map(model.with_names(test_df, article_text()), "description", "names")
        == expected_names
    )


def test_non_broadcast_name_model_looks_up_only_known_unigrams_and_bigrams(
    spark, monkeypatch
):
    words = [first + second for first in "bcdfgh" for second in "aeiou"]
    sentences = [" ".join([*words, "Ana Belor"]), "So ana is near belor."]
    training_df = create_df(
        spark, (article("a", title=None, description=text) for text in sentences)
    )
    model = NameModel.train(training_df, article_text())
    non_broadcast_model = replace(
        model, counts=dictionary.TermDictionary.of(model.counts.common, max_bytes=0)
    )
    text = " ".join(
        [*(f"{first} {second}" for first in words for second in words), "ana belor"]
    )
    test_df = create_df(spark, [article("b", title=None, description=text)])
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(dictionary, "materialize", materialize_spy)
    for model_variant in (model, non_broadcast_model):
        names_df = model_variant.with_names(test_df, article_text())
        assert collect_map(names_df, "id", "names") == {"b": ["ana belor"]}
    assert 0 < sum(df.count() for df in materialized_dfs) < 3 * len(words)


def test_non_broadcast_model_evaluates_long_text_within_time_limit(spark):
    sentence = "We met Ana Belor in the town. "
    model = NameModel.train(
        create_df(spark, [article("a", description=sentence)]), article_text()
    )
    non_broadcast_model = replace(
        model, counts=dictionary.TermDictionary.of(model.counts.common, max_bytes=0)
    )
    rows = [(sentence * 1500, ["Ana Belor"])]
    annotations_df = spark.createDataFrame(
        rows, "description string, names array<string>"
    )
    start_time = time.monotonic()
    assert accuracy_by_form(non_broadcast_model, annotations_df).collect() == [
        ("any", 1, 1, 1.0, 1.0)
    ]
    assert time.monotonic() - start_time < 60


def test_name_model_training_limits_text_per_task(spark, monkeypatch):
    texts_by_task = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )
    count_uses = casing.count_uses

    def count_uses_spy(batches):
        for batch in batches:
            texts_by_task.add(Counter({TaskContext.get().partitionId(): len(batch)}))
            yield from count_uses([batch])

    monkeypatch.setattr(casing, "count_uses", count_uses_spy)
    # Limit each task to 100 texts of 24 bytes each.
    monkeypatch.setattr(
        "wirehouse.learning.names._TEXT_BYTES_PER_TASK", 2400, raising=False
    )
    training_df = spark.range(100_000, 103_000, 1, 1).selectExpr(
        "string(id) AS title", "'We met Ana Belor.' AS description"
    )
    model = NameModel.train(training_df, article_text())
    assert model.counts.common.filter("term = 'ana belor'").first().value.named == 3000
    assert (
        texts_by_task.value.total() == 3000 and max(texts_by_task.value.values()) <= 100
    )


def test_evaluation_distributes_single_partition_input_across_all_cores(
    spark, monkeypatch
):
    texts_by_task = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )
    find_names = casing.find_names
    num_cores = spark.sparkContext.defaultParallelism

    def find_names_spy(texts, look_up, **totals):
        texts_by_task.add(Counter({TaskContext.get().partitionId(): len(texts)}))
        return find_names(texts, look_up, **totals)

    monkeypatch.setattr(casing, "find_names", find_names_spy)
    sentence = "We met Ana Belor in the town."
    model = NameModel.train(
        create_df(spark, [article("a", description=sentence)]), article_text()
    )
    rows = [(sentence, ["Ana Belor"])] * (10 * num_cores)
    annotations_df = spark.createDataFrame(
        rows, "description string, names array<string>"
    ).coalesce(1)
    assert accuracy_by_form(model, annotations_df).collect() == [
        ("any", len(rows), len(rows), 1.0, 1.0)
    ]
    assert list(texts_by_task.value.values()) == [10] * num_cores


def test_evaluation_deduplicates_large_name_list_within_time_limit(spark):
    training_df = create_df(
        spark, [article("a", description="We met Ana Belor in the town.")]
    )
    model = NameModel.train(training_df, article_text())
    names = [f"Ana B{''.join(letters)}" for letters in product("abcdefghij", repeat=5)]
    annotated_names = [*names[20_000:], names[-1], None]
    rows = [(f"we met {', '.join(names[:60_000])}", annotated_names)]
    annotations_df = spark.createDataFrame(
        rows, "description string, names array<string>"
    )
    start_time = time.monotonic()
    assert accuracy_by_form(model, annotations_df).collect() == [
        ("any", 80_000, 60_000, 2 / 3, 0.5)
    ]
    assert time.monotonic() - start_time < 30
