"""Toxicity scoring with a linear model over character n-grams, weighted by naive Bayes.

Each feature is an n-gram's rate in a text, scaled by its log-count ratio between toxic and clean
texts (Wang and Manning, "Baselines and Bigrams", 2012). Spark computes the ratios over all distinct
labelled texts. A logistic regression is then fitted on a sample of those texts.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.llm import ragged
from wirehouse.llm.frames import map_texts, iter_with_memory_release
from wirehouse.llm.training import (
    Objective,
    binary_labels,
    minimize,
    sample_by_id,
    sigmoid,
    join_texts,
)
from wirehouse.scratch import materialize, temporary_folder

NGRAM_LENGTHS = range(3, 9)
BUCKET_BITS = 22
MAX_TRAINING_ROWS = 20_000
# Rates are occurrences per this many characters. Shorter texts are treated as having this length.
RATE_CHARACTERS = 1_000

# A ratio is shrunk to zero unless its G statistic exceeds this (about three standard deviations).
_MIN_G_STATISTIC = 10.0
_MIN_LOG_COUNT_RATIO = 0.25
_SMOOTHING = 2.0
_REGULARIZATION_STRENGTH = 1.0
# Larger samples stay distributed, which is slower per optimizer step but gives the same sums.
_MAX_COLLECTED_BYTES = 96 << 20
_FEATURE_DTYPE = np.dtype([("number", np.int32), ("rate", np.float32)])
_NUM_BLOCKS = 1024
# Smaller than the default because sorting a slice's n-grams needs about 300x its size in memory.
_SLICE_BYTES = 128 << 10
_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the text index and hash bucket at every character position.

    Hashing is case-insensitive. N-grams that cross a text boundary are assigned to bucket 0.
    """
    lowercased = pc.utf8_lower(texts)
    lengths = pc.utf8_length(lowercased).to_numpy()
    data, _ = ragged.encode_utf8(lowercased)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    code_points = np.maximum(code_points, ord(" "))
    text_indices = ragged.segment_ids(lengths)
    ends = np.cumsum(lengths)
    hashes = code_points * _ROLLING_HASH_MULTIPLIER
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = hashes[:-1]
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[length - 1 :]
        ) * _ROLLING_HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            buckets = hashes >> (32 - BUCKET_BITS)
            cross_boundary = (ends[:, None] - np.arange(1, length)).ravel()
            buckets[
                cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(buckets))]
            ] = 0
            yield text_indices[: len(buckets)], buckets


def _count_long_text(text: str) -> np.ndarray:
    """Count a text's n-grams per bucket, using overlapping chunks to bound memory usage."""
    counts = np.zeros(1 << BUCKET_BITS, np.int32)
    for start in range(0, len(text), _SLICE_BYTES):
        chunk = text[start : start + _SLICE_BYTES + max(NGRAM_LENGTHS) - 1]
        for _, buckets in _ngram_buckets(pa.array([chunk])):
            np.add.at(counts, buckets[:_SLICE_BYTES], np.int32(1))
    counts[0] = 0
    return counts


def _count_occurrences(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return sparse (text index, bucket, count) arrays, optionally filtered by `bucket_mask`."""
    padded = pc.binary_join_element_wise("", texts, "", " ")
    if len(texts) == 1 and texts.nbytes > _SLICE_BYTES:
        counts = _count_long_text(padded[0].as_py())
        buckets = np.flatnonzero(
            counts if bucket_mask is None else bucket_mask & (counts > 0)
        )
        return (
            np.zeros(len(buckets), np.int8),
            buckets.astype(np.int32),
            counts[buckets],
        )
    packed_keys = []
    for text_indices, buckets in _ngram_buckets(padded):
        keep_indices = np.flatnonzero(
            buckets if bucket_mask is None else bucket_mask[buckets]
        )
        packed_keys.append(
            text_indices[keep_indices] << BUCKET_BITS | buckets[keep_indices]
        )
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return unique_keys >> BUCKET_BITS, unique_keys & ((1 << BUCKET_BITS) - 1), counts


class _FeatureExtractor:
    """Extracts n-gram rate features for a sorted array of hash buckets."""

    def __init__(self, buckets: np.ndarray):
        self._buckets = buckets
        self._wanted = np.zeros(1 << BUCKET_BITS, bool)
        self._wanted[buckets] = True

    def entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, feature index and rate of each nonzero feature."""
        text_indices, buckets, counts = _count_occurrences(texts, self._wanted)
        scales = RATE_CHARACTERS / np.maximum(pc.utf8_length(texts), RATE_CHARACTERS)
        return (
            text_indices,
            np.searchsorted(self._buckets, buckets),
            counts * scales[text_indices],
        )

    def vectors(self, texts: pa.Array) -> pa.Array:
        """Return a sparse feature vector for each text, serialized as `_FEATURE_DTYPE` records."""
        text_indices, feature_indices, rates = self.entries(texts)
        entries = np.empty(len(text_indices), _FEATURE_DTYPE)
        entries["number"], entries["rate"] = feature_indices, rates
        return ragged.to_binary(
            entries, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose logit is `bias` plus the dot product of `weights` and the bucket rates."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, using only the bias if null or empty.

        Features are length-normalized, so a single insult has little effect on a long text. Score
        individual paragraphs to detect such cases.
        """

        def make_scorer():
            extractor = _FeatureExtractor(self.buckets)

            def predict_proba(texts: pa.Array) -> pa.Array:
                text_indices, feature_indices, rates = extractor.entries(texts)
                weighted_sums = np.bincount(
                    text_indices, self.weights[feature_indices] * rates, len(texts)
                )
                return pa.array(sigmoid(self.bias + weighted_sums))

            return predict_proba

        return map_texts(text, make_scorer, "double")


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's clean and toxic document frequencies per bucket as compressed blocks."""
    counts = np.zeros(2 << BUCKET_BITS, np.int32)
    for batch in iter_with_memory_release(batches):
        for row_slice in ragged.slice_bounds(batch["text"], _SLICE_BYTES):
            text_indices, buckets, _ = _count_occurrences(batch["text"][row_slice])
            np.add.at(
                counts,
                2 * buckets + batch["label"][row_slice].to_numpy()[text_indices],
                np.int32(1),
            )
    blocks = [
        pa.compress(block, "zstd", asbytes=True)
        for block in np.split(counts, _NUM_BLOCKS)
    ]
    yield pa.record_batch({"block": np.arange(_NUM_BLOCKS), "counts": blocks})


def _merge_block_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each block's partial counts from all tasks and yield totals for non-empty buckets."""
    block_size = (1 << BUCKET_BITS) // _NUM_BLOCKS
    totals = defaultdict(lambda: np.zeros(2 * block_size, np.int64))
    for batch in batches:
        for block, counts in zip(*batch.to_pydict().values(), strict=True):
            totals[block] += np.frombuffer(
                pa.decompress(counts, 8 * block_size, "zstd"), np.int32
            )
    for block, counts in totals.items():
        clean, toxic = counts[0::2], counts[1::2]
        nonzero = np.flatnonzero(clean + toxic)
        buckets = block * block_size + nonzero
        yield pa.record_batch(
            {"bucket": buckets, "clean": clean[nonzero], "toxic": toxic[nonzero]}
        )


def _smoothed_log_count_ratio(toxic_prior: float) -> Column:
    """Return a bucket's log-count ratio with shrinkage, given the toxic fraction of all counts."""
    classes = (F.col("clean"), 1 - toxic_prior), (F.col("toxic"), toxic_prior)
    total = F.col("clean") + F.col("toxic")
    g_statistic = 2 * sum(
        n * F.log(F.greatest(n, F.lit(1)) / (total * prior)) for n, prior in classes
    )
    shrinkage_factor = 1 - F.sqrt(
        _MIN_G_STATISTIC / F.greatest(g_statistic, F.lit(_MIN_G_STATISTIC))
    )
    log_clean, log_toxic = (F.log(n / prior + _SMOOTHING) for n, prior in classes)
    return shrinkage_factor * (log_toxic - log_clean)


def _log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted informative buckets and their ratios. `BUCKET_BITS` bounds their number."""
    with temporary_folder(examples.sparkSession, "ngram-counts") as temp_dir:
        counts = materialize(
            examples.select("label", "text")
            .mapInArrow(_count_buckets, "block long, counts binary")
            .repartition("block")
            .mapInArrow(_merge_block_counts, "bucket long, clean long, toxic long"),
            temp_dir,
        )
        totals = counts.agg(F.sum("clean"), F.sum("toxic")).first()
        if not all(totals):
            return np.zeros(0, int), np.zeros(0)
        selected_features = (
            counts.select(
                "bucket",
                _smoothed_log_count_ratio(totals[1] / sum(totals)).alias("ratio"),
            )
            .filter(F.abs("ratio") >= _MIN_LOG_COUNT_RATIO)
            .toArrow()
            .sort_by("bucket")
        )
    return selected_features["bucket"].to_numpy(), selected_features["ratio"].to_numpy()


def _log_loss(
    batches: Iterable[pa.RecordBatch], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the total log loss and its gradient. The last element of `weights` is the bias."""
    loss, gradient = 0.0, np.zeros(len(weights))
    for batch in batches:
        for row_slice in ragged.slice_bounds(batch["vector"]):
            labels = batch["label"][row_slice].to_numpy()
            data, offsets = ragged.encode_utf8(batch["vector"][row_slice])
            entries = data.view(_FEATURE_DTYPE)
            text_indices = ragged.segment_ids(
                np.diff(offsets) // _FEATURE_DTYPE.itemsize
            )
            feature_indices = entries["number"].astype(int)
            rates = entries["rate"].astype(float)
            logits = weights[-1] + np.bincount(
                text_indices, weights[feature_indices] * rates, len(labels)
            )
            errors = sigmoid(logits) - labels
            np.add.at(gradient, feature_indices, errors[text_indices] * rates)
            gradient[-1] += errors.sum()
            loss += np.sum(np.logaddexp(0, logits) - labels * logits)
    return loss, gradient


def _distributed_log_loss(
    sample: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the log loss and gradient per partition and sum them with Spark."""
    sc = sample.sparkSession.sparkContext
    broadcast_weights = sc.broadcast(weights)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.append(
            *_log_loss(iter_with_memory_release(batches), broadcast_weights.value)
        )
        nonzero = np.flatnonzero(sums)
        yield pa.record_batch({"place": nonzero, "share": sums[nonzero]})

    try:
        aggregated = (
            sample.coalesce(sc.defaultParallelism)
            .mapInArrow(compute_partial_sums, "place long, share double")
            .groupBy("place")
            .agg(F.sum("share").alias("total"))
            .toArrow()
        )
    finally:
        broadcast_weights.destroy()
    totals = np.zeros(1 + len(weights))
    totals[aggregated["place"].to_numpy()] = aggregated["total"].to_numpy()
    return totals[0], totals[1:]


def _fit_logistic(log_loss: Objective, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the L2-regularized log loss."""
    scales = np.append(ratios, 1)

    def regularized_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = log_loss(params * scales)
        return (
            loss + _REGULARIZATION_STRENGTH / 2 * (params @ params),
            gradient * scales + _REGULARIZATION_STRENGTH * params,
        )

    fitted_params = minimize(regularized_loss, np.zeros(len(ratios) + 1))
    return fitted_params[:-1] * ratios, float(fitted_params[-1])


def _text_digest() -> Column:
    return F.unhex(F.md5("text"))


def _summarize_distinct_texts(examples: DataFrame) -> DataFrame:
    """Return each distinct text's `digest`, minimum `id`, count of `copies` and majority `label`."""
    return examples.groupBy(_text_digest().alias("digest")).agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        (F.avg("label") >= 0.5).cast("int").alias("label"),
    )


def _deduplicate_examples(
    text_summary: DataFrame, docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one `label` and `text` per row of `_summarize_distinct_texts`.

    Only duplicated texts are shuffled.
    """

    def select_examples(condition: Column) -> DataFrame:
        joined = join_texts(
            text_summary.filter(condition), docs, id_column, text_column
        )
        return joined.filter(F.col("digest") == _text_digest()).select("label", "text")

    is_unique = F.col("copies") == 1
    return select_examples(is_unique).union(select_examples(~is_unique).distinct())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a toxicity model on the `docs` that have a 0 or 1 label in `labels`.

    Texts are deduplicated and labelled by majority vote, with ties resolved to 1. The log-count
    ratios use all examples, while the regression uses at most `max_training_rows` untruncated ones.
    Null labels and ids are ignored. If no document is labelled, all scores are close to 0.
    """
    valid_labels = binary_labels(labels, label_column, id_column)
    corpus_args = (docs, id_column, text_column)
    with temporary_folder(docs.sparkSession, "examples") as temp_dir:
        text_summary = materialize(
            _summarize_distinct_texts(join_texts(valid_labels, *corpus_args)), temp_dir
        )
        buckets, ratios = _log_count_ratios(
            _deduplicate_examples(text_summary, *corpus_args)
        )
        vector = map_texts("text", lambda: _FeatureExtractor(buckets).vectors, "binary")
        sampled_examples = _deduplicate_examples(
            materialize(sample_by_id(text_summary, max_training_rows), temp_dir),
            *corpus_args,
        )
        sample = materialize(
            sampled_examples.select("label", vector.alias("vector")), temp_dir
        )
        row_count, total_bytes = sample.agg(
            F.count("*"), F.sum(F.octet_length("vector"))
        ).first()
        if not row_count:
            return ToxicityModel(buckets[:0], ratios[:0], bias=-20.0)
        if total_bytes <= _MAX_COLLECTED_BYTES:
            log_loss = partial(_log_loss, sample.toArrow().to_batches())
        else:
            log_loss = partial(_distributed_log_loss, sample)
        return ToxicityModel(buckets, *_fit_logistic(log_loss, ratios))
