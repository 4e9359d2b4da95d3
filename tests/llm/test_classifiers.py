"""Tests for the toxicity and quality models on held-out and edge-case texts, all synthetic."""

import random
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import apply_column_function, create_df, collect_sorted, collect_map
from tests.llm.corpora import LABEL_SCHEMA, create_documents_df, random_text
from wirehouse.llm import quality, toxicity, training
from wirehouse.llm.quality import fit_quality
from wirehouse.llm.toxicity import fit_toxicity
from wirehouse.schemas import LONG

EDGE_CASE_TEXTS = [None, "", " ", "a", "😀\x00"]


def create_labelled_data(spark, label_col: str, examples: list[tuple[str, int]]):
    """Create document and label DataFrames, each with a duplicate row and some nulls."""
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    labels = [
        {"doc_id": doc_id, label_col: label}
        for doc_id, (_, label) in enumerate(examples)
    ]
    labels += [
        labels[0],
        {"doc_id": None, label_col: 1},
        {"doc_id": -1, label_col: 0},
        {"doc_id": -2},
    ]
    docs = create_documents_df(
        spark, [*rows, rows[0], (None, "no id"), (-1, None), (-2, "no label")]
    )
    return docs, create_df(spark, labels, LABEL_SCHEMA)


def test_folds_are_assigned_by_crc32_of_id(spark):
    ids = [0, 7, -3, 2**40]
    expected = [crc32(str(doc_id).encode()) % 4 for doc_id in ids]
    assert (
        apply_column_function(spark, lambda column: training.fold(column, 4), ids, LONG)
        == expected
    )


def test_optimizer_converges_to_minimum():
    scales = np.array([1.0, 10.0, 100.0])
    target = np.array([3.0, -2.0, 0.5])
    solution = training.minimize(
        lambda x: (scales @ (x - target) ** 2, 2 * scales * (x - target)), np.zeros(3)
    )
    assert solution == pytest.approx(target, abs=1e-2)


def test_detects_toxicity_in_unseen_texts_of_any_length(spark):
    rng = random.Random(1)

    def make_toxic_text(num_sentences: int) -> str:
        insults = rng.choices(["snarfwit", "glümphead"], k=num_sentences)
        return " ".join(f"{random_text(rng, 30)} {insult}" for insult in insults)

    examples = [(make_toxic_text(3), 1) for _ in range(40)] + [
        (random_text(rng, 90), 0) for _ in range(200)
    ]
    model = fit_toxicity(*create_labelled_data(spark, "toxic", examples))
    toxic = [
        make_toxic_text(3),
        make_toxic_text(3).upper(),
        random_text(rng, 5_000) + make_toxic_text(5_000),
    ]
    clean = [random_text(rng, 90), random_text(rng, 400_000), *EDGE_CASE_TEXTS]
    scores = apply_column_function(spark, model.score, toxic + clean)
    assert [score >= 0.3 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert (
        len(
            set(
                apply_column_function(
                    spark, model.score, ["snarf", "wit", "snarf", "xx"]
                )[::2]
            )
        )
        == 1
    )


def random_toxic_text(rng: random.Random) -> str:
    return " ".join(f"{random_text(rng, 30)} snarfwit" for _ in range(3))


def make_toxicity_examples(rng: random.Random) -> list[tuple[str, int]]:
    return [(random_toxic_text(rng), 1) for _ in range(40)] + [
        (random_text(rng, 90), 0) for _ in range(200)
    ]


@pytest.mark.parametrize("label", [0, 1])
def test_toxicity_training_deduplicates_heavily_repeated_text(spark, label):
    rng = random.Random(4)
    repeated_text = random_text(rng, 5_000) + " snarfwit" * 150 * label
    examples = [*make_toxicity_examples(rng), (repeated_text, label)]
    duplicates = [(repeated_text, label)] * 118 + [(repeated_text, 1 - label)]
    model = fit_toxicity(*create_labelled_data(spark, "toxic", examples + duplicates))
    held_out = [random_toxic_text(rng) for _ in range(20)] + [
        random_text(rng, 90) for _ in range(20)
    ]
    scores = apply_column_function(spark, model.score, held_out)
    assert [score >= 0.3 for score in scores] == [True] * 20 + [False] * 20
    baseline_model = fit_toxicity(*create_labelled_data(spark, "toxic", examples))
    assert np.array_equal(model.buckets, baseline_model.buckets)
    assert model.weights == pytest.approx(baseline_model.weights, abs=1e-3)


def test_distributed_training_matches_driver_training(spark, monkeypatch):
    training_data = create_labelled_data(
        spark, "toxic", make_toxicity_examples(random.Random(5))
    )
    driver_model = fit_toxicity(*training_data)
    monkeypatch.setattr(toxicity, "_MAX_COLLECTED_BYTES", 0)
    distributed_model = fit_toxicity(*training_data)
    assert distributed_model.weights == pytest.approx(driver_model.weights, abs=1e-4)
    assert distributed_model.bias == pytest.approx(driver_model.bias, abs=1e-4)


def test_feature_selection_keeps_all_discriminative_ngrams(spark):
    rng = random.Random(6)
    toxic, clean = ("".join(rng.choices(ascii_lowercase, k=30_000)) for _ in range(2))
    examples = [
        (f"{text} {n}", int(text == toxic))
        for n in range(20)
        for text in (toxic, clean)
    ]
    model = fit_toxicity(*create_labelled_data(spark, "toxic", examples))
    texts, labels = zip(*examples, strict=True)
    text_indices, buckets, _ = toxicity._count_occurrences(pa.array(texts))
    class_count_diff = np.bincount(buckets, 2 * np.array(labels)[text_indices] - 1)
    discriminative_buckets = np.flatnonzero(np.abs(class_count_diff) == 20)
    assert (
        len(discriminative_buckets) > 200_000
        and np.isin(discriminative_buckets, model.buckets).all()
    )


@pytest.mark.parametrize("stretch", [1, 7, 8, 100])
def test_ngram_counts_are_independent_of_slice_size(monkeypatch, stretch):
    texts = pa.array([f"Ünï😀 {random_text(random.Random(3), 60)}\nEND"])
    expected = toxicity._count_occurrences(texts)
    monkeypatch.setattr(toxicity, "_SLICE_BYTES", stretch)
    assert np.array_equal(toxicity._count_occurrences(texts), expected)


def test_quality_model_separates_junk_from_prose_at_any_position(spark):
    rng = random.Random(2)

    def make_junk(num_words: int) -> str:
        return random_text(rng, num_words).replace(" ", rng.choice([" | ", "### "]))

    examples = [(make_junk(80), 0) for _ in range(40)] + [
        (random_text(rng, 80), 1) for _ in range(100)
    ]
    model = fit_quality(*create_labelled_data(spark, "quality", examples), steps=100)
    texts = [
        random_text(rng, 20),
        random_text(rng, 400_000),
        make_junk(20),
        random_text(rng, 2_000) + make_junk(20_000),
    ]
    scores = apply_column_function(spark, model.score, texts + EDGE_CASE_TEXTS)
    assert [score >= 0.3 for score in scores[:4]] == [True, True, False, False]
    assert all(0 <= score <= 1 for score in scores) and scores[4] == scores[5]


def test_quality_model_learns_junk_from_any_part_of_long_text(spark):
    rng = random.Random(7)

    def make_text(label: int) -> str:
        prose = random_text(rng, 1_000)[:4_000]
        return prose if label else prose[:350] + "### | " * 50 + prose[650:]

    examples = [(make_text(label), label) for label in [0, 1] * 40]
    model = fit_quality(*create_labelled_data(spark, "quality", examples), steps=100)
    scores = apply_column_function(
        spark, model.score, [make_text(label) for label in [0, 1] * 10]
    )
    assert [score >= 0.3 for score in scores] == [False, True] * 10


def test_gradients_are_independent_of_block_size(monkeypatch):
    model = quality.init_model()._replace(output=np.full(2 * quality.HIDDEN_UNITS, 0.1))
    batch = *quality._chunk_texts(
        pa.array([random_text(random.Random(8), 500), "short"])
    ), np.array([0, 1])
    expected_gradients = model.gradients(*batch)
    monkeypatch.setattr(quality, "_CHUNKS_PER_BLOCK", 3)
    for gradient, expected in zip(
        model.gradients(*batch), expected_gradients, strict=True
    ):
        assert gradient == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("size", [255, 256, 257, 496, 497, 3000])
def test_chunks_cover_every_byte_window(size):
    text = random_text(random.Random(size), size)[:size]
    chunks, offsets = quality._chunk_texts(pa.array(["before", text, "after"]))
    text_chunks = [
        chunk.tobytes().decode() for chunk in chunks[offsets[1] : offsets[2]]
    ]
    windows = (text[start : start + quality.CHUNK_OVERLAP] for start in range(size))
    assert all(any(window in chunk for chunk in text_chunks) for window in windows)


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    model = quality.QualityModel(
        *(param + rng.normal(0, 0.1, param.shape) for param in quality.init_model())
    )
    chunks = rng.integers(256, size=(4, quality.CHUNK_BYTES), dtype=np.uint8)
    offsets = np.array([0, 3, 4])
    labels = np.array([1, 0])

    def loss(network: quality.QualityModel) -> float:
        return -np.log(
            np.abs(1 - labels - network.probabilities(chunks, offsets))
        ).mean()

    for name, gradient in zip(
        model._fields, model.gradients(chunks, offsets, labels), strict=True
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = model._replace(**{name: getattr(model, name) + delta})
        assert loss(perturbed) - loss(model) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


@pytest.mark.parametrize(("fit", "expected"), [(fit_toxicity, 0), (fit_quality, 0.5)])
def test_score_is_constant_without_labels(spark, fit, expected):
    empty_df = create_documents_df(spark, [])
    score_col = fit(empty_df, create_df(spark, [], LABEL_SCHEMA)).score("text")
    scored_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).withColumn(
        "score", score_col
    )
    assert collect_sorted(scored_df, "score") == pytest.approx(
        [expected] * len(EDGE_CASE_TEXTS), abs=1e-6
    )
    assert collect_map(empty_df.withColumn("score", score_col), "doc_id", "score") == {}
