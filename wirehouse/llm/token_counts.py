"""Vectorized token counting for byte-level BPE tokenizers.

Each task splits its texts into pre-tokens and stores the distinct ones as a ragged array of
symbols. In each iteration, every sequence merges all occurrences of its lowest-ranked pair. Once a
sequence has no mergeable pair, its length is its token count. Tokens are never materialized.
"""

import json
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Regex, pre_tokenizers

from wirehouse.llm import ragged
from wirehouse.llm.frames import map_texts

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Suffixes that form a separate pre-token together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SURROGATES = range(0xD800, 0xE000)
_NO_MERGE = np.iinfo(np.uint32).max


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the `tokenizers` library's own Unicode tables."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    code_points[_SURROGATES] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in matcher.pre_tokenize_str(all_chars):
            classes[start:end] = char_class
    return classes


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible bytes to themselves, others to U+0100 and up."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    substitutes = (char for char in alphabet if ord(char) > 255)
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Tokens can be counted only for plain byte-level BPE tokenizers"
        )


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using BPE merge rules stored as arrays, with `pairs` ordered by merge rank."""

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged_symbols: np.ndarray
    joinable_bytes: np.ndarray
    special_tokens: tuple[str, ...]
    character_classes: np.ndarray

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        segments = texts
        text_indices = np.arange(len(texts))
        for special_token in self.special_tokens:
            parts = pc.split_pattern(segments, special_token)
            segments = parts.flatten()
            text_indices = text_indices[parts.value_parent_indices().to_numpy()]
        data, offsets = ragged.encode_utf8(segments)
        starts = self._pre_token_starts(data, offsets)
        pre_tokens = ragged.to_binary(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        counts = self._surviving_symbols(*ragged.encode_utf8(pre_tokens.dictionary))
        segment_counts = ragged.segment_sums(
            counts[pre_tokens.indices], np.searchsorted(starts, offsets)
        )
        # Count one special token between each pair of consecutive segments in a text.
        text_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return pa.array(ragged.segment_sums(segment_counts + 1, text_offsets) - 1)

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        classes = self.character_classes[:256].take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes[non_ascii] = self.character_classes[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _pre_token_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets where the byte-level regex splits runs of letters, digits and so on."""
        classes = self._byte_classes(data)
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[offsets] = True
        is_start = is_boundary.copy()
        transitions = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        is_start[transitions] = True

        # Split off the last character of non-trailing whitespace. A plain space joins the next run.
        after_space = transitions[
            (classes[transitions - 1] == _SPACE) & ~is_boundary[transitions]
        ]
        last_space = after_space - 1
        is_start[after_space[data[last_space] == ord(" ")]] = False
        for _ in range(2):
            last_space -= (data[last_space] & 0xC0) == 0x80
        is_start[last_space] = True

        apostrophes = np.flatnonzero(data == ord("'"))
        apostrophes = apostrophes[is_start[apostrophes]]
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return np.flatnonzero(is_start[: len(data)])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # get_indexer returns -1 for an unknown pair, which wraps to _NO_MERGE as a uint32.
        return self.pairs.get_indexer(left.astype(np.int64) * _NO_MERGE + right).astype(
            np.uint32
        )

    def _surviving_symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the symbols remaining in each non-empty byte sequence after all merges."""
        # Split long sequences into independent chunks at byte pairs that no merge rule can span.
        is_start = np.ones(len(data), bool)
        is_start[1:] = ~self.joinable_bytes[data[:-1].astype(np.int32) << 8 | data[1:]]
        is_start[offsets[:-1]] = True
        chunk_starts = np.flatnonzero(is_start)
        counts = np.zeros(len(chunk_starts), np.int64)
        active = np.arange(len(chunk_starts))

        symbols = self.byte_symbols[data]
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[chunk_starts - 1] = _NO_MERGE
        while len(active):
            starts = np.flatnonzero(is_start)
            counts[active] = lengths = np.diff(starts, append=len(symbols))
            min_ranks = np.minimum.reduceat(ranks, starts)
            active = active[min_ranks != _NO_MERGE]
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            merge_indices = _drop_overlapping_merges(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_indices] = self.merged_symbols[ranks[merge_indices]]
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_indices], keep_mask[merge_indices + 1] = True, False
            keep_indices = np.flatnonzero(keep_mask)
            symbols, ranks, is_start, is_merged = (
                a[keep_indices] for a in (symbols, ranks, is_start, is_merged)
            )

            left = np.flatnonzero(is_merged | np.roll(is_merged, -1))
            right = np.where(left + 1 < len(symbols), left + 1, 0)
            new_ranks = self._ranks(symbols[left], symbols[right])
            ranks[left] = np.where(is_start[right], _NO_MERGE, new_ranks)
        return ragged.segment_sums(counts, np.searchsorted(chunk_starts, offsets))


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so `aaa` merges only its first pair."""
    run_starts = np.where(np.diff(positions, prepend=-2) != 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) & 1 == 0]


def load_counter(tokenizer_json: str) -> TokenCounter:
    """Build a `TokenCounter` from a tokenizer definition, which must be plain byte-level BPE."""
    config = json.loads(tokenizer_json)
    _require_byte_level_bpe(config)
    vocab = config["model"]["vocab"]
    byte_chars = _bytes_to_unicode()
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
    joinable = np.zeros(1 << 16, bool)
    joinable[
        [char_to_byte[left[-1]] << 8 | char_to_byte[right[0]] for left, right in merges]
    ] = True
    special_tokens = (token["content"] for token in config["added_tokens"])
    return TokenCounter(
        np.array([vocab[char] for char in byte_chars], np.int32),
        pd.Index([vocab[left] * _NO_MERGE + vocab[right] for left, right in merges]),
        np.array([vocab[left + right] for left, right in merges], np.int32),
        joinable,
        tuple(sorted(special_tokens, key=len, reverse=True)),
        _character_classes(),
    )


def token_count(text: Column | str, tokenizer_json: str) -> Column:
    """Count the tokens in the full text, matching the `tokenizers` library's encoding.

    No special tokens are added, but each one that appears in the text counts as one token. Null
    and empty texts return 0.
    """
    counter = load_counter(tokenizer_json)
    return map_texts(text, lambda: counter.count, "long")
