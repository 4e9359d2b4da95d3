"""Compute word shingle sets for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wirehouse.llm import ragged


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    word_counts = ragged.segment_sums(is_word, word_lists.offsets.to_numpy())
    return hashes[encoded.indices.to_numpy()[is_word]], word_counts


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 64-bit hashes of each text's distinct `width`-word shingles, with offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    word_hashes, word_counts = _hash_words(texts)
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position, multiplier in enumerate(
        ragged.mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    ):
        hashes += padded[position : position + len(hashes)] * multiplier

    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    padded_offsets = ragged.lengths_to_offsets(word_counts + width)
    offsets = ragged.lengths_to_offsets(shingle_counts)
    shingles = np.empty(offsets[-1], np.int64)
    for padded_start, (start, stop) in zip(
        padded_offsets.tolist(), pairwise(offsets.tolist()), strict=False
    ):
        shingles[start:stop] = hashes[padded_start : padded_start + stop - start].view(
            np.int64
        )
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        ragged.lengths_to_offsets(is_first_occurrence[:-1])[offsets],
    )
