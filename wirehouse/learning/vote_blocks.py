"""Count and apply votes (word-label weights) for very large label sets.

A word can vote for thousands of labels, so copying its votes to every text that contains it would
take far more space than the texts. Instead, label blocks are cross joined with text batches, as in
block matrix multiplication, and each task emits only the candidates for a text's top labels.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirehouse.operators import tallies
from wirehouse.scratch import materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOTES_PER_BLOCK = 1 << 20
WORDS_PER_BATCH = 1 << 20

# Score texts in slices of about this many votes and sums so each slice fits in the CPU cache.
_SLICE_SIZE = 1 << 16

_BLOCK_SCHEMA = """
    terms array<string>, vote_counts array<int>, label_nos array<int>, weights array<double>,
    labels array<string>, priors array<double>"""
_BATCH_SCHEMA = """
    text_nos array<long>, floors array<double>, word_counts array<int>, word_nos array<int>,
    words array<string>"""


def partial_label_counts(examples: DataFrame) -> DataFrame:
    """Pre-aggregate rows of `words` and `label_no` into `label_nos` and `counts` per `term`.

    The arrays take much less space than one row per term-label pair.
    """
    schema = "term string, label_nos array<int>, counts array<int>"
    return examples.select("words", "label_no").mapInArrow(_count_term_labels, schema)


@dataclass(frozen=True)
class VoteBlocks:
    """A table of votes with one row per block. All votes for a label are in the same block."""

    blocks: DataFrame

    @classmethod
    def of(
        cls, votes: DataFrame, votes_per_block: int = VOTES_PER_BLOCK
    ) -> Self | None:
        """Pack votes into blocks, or return None if there are no votes.

        Expects the columns `term`, `label`, `label_no`, `prior` and a positive `weight`.
        """
        num_blocks = ceil(votes.count() / votes_per_block)
        if not num_blocks:
            return None
        partitioned = votes.repartitionById(num_blocks, F.col("label_no") % num_blocks)
        return cls(materialize(partitioned.mapInArrow(_pack_vote_block, _BLOCK_SCHEMA)))

    def contenders(self, texts: DataFrame, limit: int) -> DataFrame:
        """Find candidate labels whose score reaches each text's threshold.

        Expects a unique `text_no`, `words` and the threshold in `floor`. Returns rows of `text_no`,
        `label` and `weight`, which include each text's top `limit` candidates.
        """
        word_count = texts.agg(F.sum(F.array_size("words"))).first()[0] or 0
        num_cores = texts.sparkSession.sparkContext.defaultParallelism
        non_empty = texts.select("text_no", "floor", "words").filter(
            F.array_size("words") > 0
        )
        non_empty = non_empty.repartition(
            max(num_cores, ceil(word_count / WORDS_PER_BATCH)), "text_no"
        )
        batches = materialize(non_empty.mapInArrow(_pack_text_batch, _BATCH_SCHEMA))
        # This hint makes tasks read both tables in place, avoiding a shuffle or broadcast.
        block_batch_pairs = self.blocks.hint("shuffle_replicate_nl").crossJoin(batches)
        schema = "text_no long, label string, weight double"
        return block_batch_pairs.mapInArrow(
            partial(_select_candidate_labels, limit=limit), schema
        )


def _count_term_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label_ids = batch["label_no"].take(pc.list_parent_indices(batch["words"]))
        pairs = pa.table({"term": batch["words"].flatten(), "label_no": label_ids})
        counts = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        counts = counts.append_column("count", counts["count_all"].cast(pa.int32()))
        by_term = counts.group_by("term", use_threads=False)
        aggregated = by_term.aggregate([("label_no", "list"), ("count", "list")])
        yield from aggregated.rename_columns(
            ["term", "label_nos", "counts"]
        ).to_batches()


def _to_single_row_batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(items)], items)
            for name, items in columns.items()
        }
    )


def _pack_vote_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if input_batches := list(batches):
        votes = pa.concat_batches(input_batches)
        terms = votes["term"].dictionary_encode()
        labels = votes["label"].dictionary_encode()
        term_order = pc.sort_indices(terms.indices)
        yield _to_single_row_batch(
            terms=terms.dictionary,
            vote_counts=pa.array(np.bincount(terms.indices), pa.int32()),
            label_nos=labels.indices.take(term_order),
            weights=votes["weight"].take(term_order),
            labels=labels.dictionary,
            priors=votes["prior"].take(pc.index_in(labels.dictionary, votes["label"])),
        )


def _pack_text_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if input_batches := list(batches):
        texts = pa.concat_batches(input_batches)
        words = texts["words"].flatten().dictionary_encode(null_encoding="encode")
        yield _to_single_row_batch(
            text_nos=texts["text_no"],
            floors=texts["floor"],
            word_counts=pc.list_value_length(texts["words"]),
            word_nos=words.indices,
            words=words.dictionary,
        )


def _select_candidate_labels(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            arrays = {name: batch[name][i].values for name in batch.column_names}
            rows, label_ids, sums = map(
                np.concatenate, zip(*_scores_above_threshold(arrays), strict=True)
            )
            labels, priors = (
                arrays[name].take(label_ids) for name in ("labels", "priors")
            )
            text_ids = arrays["text_nos"]
            top_labels = tallies.top_labels(
                tallies.build_vote_table(rows, labels, pa.array(sums), priors), limit
            )
            candidates = top_labels.add_column(
                0, "text_no", text_ids.take(top_labels["row_no"])
            )
            yield from candidates.drop_columns("row_no").to_batches()


def _scores_above_threshold(
    arrays: dict[str, pa.Array],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield text indices, label indices and vote sums per slice where sum + prior >= threshold."""
    vote_counts, label_ids, weights, priors, word_counts, word_ids = (
        arrays[name].to_numpy()
        for name in (
            "vote_counts",
            "label_nos",
            "weights",
            "priors",
            "word_counts",
            "word_nos",
        )
    )
    # Allow a tolerance, since a score just below the threshold may round up to a tie.
    thresholds = arrays["floors"].to_numpy() - 10.0**-tallies.TIE_DECIMALS
    # Words with no votes in this block map to an empty sentinel entry at the end.
    term_idx = (
        pc.index_in(arrays["words"], arrays["terms"]).fill_null(-1).to_numpy()[word_ids]
    )
    vote_counts = np.append(vote_counts, 0)
    vote_starts = _start_offsets(vote_counts)
    word_starts = _start_offsets(word_counts)
    # Prune texts by an upper bound: no vote sum can exceed the sum of each word's maximum weight.
    max_weights = np.maximum.reduceat(np.append(weights, 0), vote_starts)
    min_sums = np.maximum(thresholds - priors.max(), 0)
    candidate_rows = np.flatnonzero(
        np.add.reduceat(max_weights[term_idx], word_starts) > min_sums
    )
    sizes = np.add.reduceat(vote_counts[term_idx], word_starts)[candidate_rows] + len(
        priors
    )
    for rows in np.split(
        candidate_rows,
        np.flatnonzero(np.diff(_start_offsets(sizes) // _SLICE_SIZE)) + 1,
    ):
        slice_terms = term_idx[_concat_ranges(word_starts[rows], word_counts[rows])]
        vote_idx = _concat_ranges(vote_starts[slice_terms], vote_counts[slice_terms])
        row_offsets = np.repeat(np.arange(len(rows)) * len(priors), word_counts[rows])
        flat_idx = (
            np.repeat(row_offsets, vote_counts[slice_terms]) + label_ids[vote_idx]
        )
        sums = np.bincount(flat_idx, weights[vote_idx], len(rows) * len(priors))
        candidate_idx = np.flatnonzero(
            sums.reshape(-1, len(priors)) > min_sums[rows, None]
        )
        text_idx = rows[candidate_idx // len(priors)]
        label_idx = candidate_idx % len(priors)
        sums = sums[candidate_idx]
        meets_threshold = sums + priors[label_idx] >= thresholds[text_idx]
        yield text_idx[meets_threshold], label_idx[meets_threshold], sums[
            meets_threshold
        ]


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    return np.repeat(starts - _start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )
