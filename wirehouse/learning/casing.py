"""Vectorized training and inference for the name model, applied to Arrow batches of texts."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from wirehouse.operators import tallies

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Placeholder for each word in a text's `shape`. It is a letter, so no separator can contain it.
WORD_MARKER = "w"

# The per-term counters produced by `count_uses`.
USAGE_TYPES = (
    "named",
    "plain",
    "opens",
    "continues",
    "closes",
    "goes_on",
    "leads",
    "followed",
)

_SENTENCE_BREAK = r"[.!?:\n>…。]"
_ONE_SPACE = r"\A[ \x{a0}]\z"

# Smoothing pseudocounts for a word's name and non-name occurrences.
_PRIOR_NAMED = 0.05
_PRIOR_PLAIN = 0.45
# Multipliers on the name odds for a word that is capitalized mid-sentence, or is lowercase.
_CAPITAL_EVIDENCE = 20.0
_LOWERCASE_EVIDENCE = 0.5
# Pseudocount that smooths a word's rate of preceding a name toward the corpus-wide rate.
_PRIOR_FOLLOWED = 10


class _Tokens(NamedTuple):
    """The flattened tokens of a batch. `adjoins` flags those one space after the previous token.

    A token is neither `capital` nor `small` when its case is uninformative, e.g. if all words in
    the text start with the same case. In annotated texts, the annotations override capitalization.
    """

    row_nos: np.ndarray
    written: pa.Array
    terms: pa.Array
    adjoins: np.ndarray
    capital: np.ndarray
    small: np.ndarray

    def pairs_ending_at(self, indices: np.ndarray) -> pa.Array:
        first = self.terms.take(indices - 1)
        second = self.terms.take(indices)
        return pc.binary_join_element_wise(first, second, " ")


def count_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count `USAGE_TYPES` per batch for words with informative case and bigrams within names."""
    for batch in batches:
        tokens = _parse_tokens(batch["text"])
        adjoins = tokens.adjoins
        is_upper = tokens.capital
        is_lower = tokens.small
        continues_name = is_upper & adjoins & _lag(is_upper)
        precedes_name = _lead(adjoins & is_upper)
        masks = {
            "named": is_upper,
            "plain": is_lower,
            "opens": is_upper & (~adjoins | _lag(is_lower)),
            "continues": continues_name,
            "closes": is_upper & _lead(~adjoins | is_lower),
            "goes_on": is_upper & precedes_name,
            "leads": precedes_name,
            "followed": _lead(adjoins & (is_upper | is_lower)),
        }
        unigram_idx = np.flatnonzero(is_upper | is_lower)
        bigram_idx = np.flatnonzero(continues_name)
        terms = pa.concat_arrays(
            [tokens.terms.take(unigram_idx), tokens.pairs_ending_at(bigram_idx)]
        )
        terms, token_idx = terms.dictionary_encode(), np.concatenate(
            [unigram_idx, bigram_idx]
        )
        term_ids, num_terms = terms.indices.to_numpy(), len(terms.dictionary)
        counts = {
            usage: np.bincount(term_ids[masks[usage][token_idx]], minlength=num_terms)
            for usage in USAGE_TYPES
        }
        yield pa.record_batch({"term": terms.dictionary, **counts})


def find_names(
    texts: pa.StructArray,
    look_up: tallies.TermLookup,
    plain_total: int,
    usual_lead: float,
) -> pa.ListArray:
    """Return the names in each text, as written and in order of appearance."""
    tokens = _parse_tokens(texts)
    counts = look_up(tokens.terms)
    name_counts = _get_count_field(counts, "named")
    plain_counts = _get_count_field(counts, "plain")
    # Training only counts a bigram when both of its words are counted as names.
    bigram_idx = np.flatnonzero(
        tokens.adjoins & (name_counts > 0) & _lag(name_counts > 0)
    )
    # Estimate non-name bigram counts by assuming the two words are independent.
    expected_counts = (
        plain_counts[bigram_idx - 1] / plain_total * plain_counts[bigram_idx]
    )
    bigram_odds = np.zeros(len(name_counts))
    bigram_counts = look_up(tokens.pairs_ending_at(bigram_idx))
    bigram_odds[bigram_idx] = _get_count_field(bigram_counts, "named") / (
        expected_counts + _PRIOR_PLAIN
    )
    unigram_odds = (name_counts + _PRIOR_NAMED) / (plain_counts + _PRIOR_PLAIN)
    odds = np.maximum.reduce([unigram_odds, bigram_odds, _lead(bigram_odds)])
    odds[tokens.capital] *= _CAPITAL_EVIDENCE
    odds[tokens.small] *= _LOWERCASE_EVIDENCE
    is_name = (
        odds
        * np.where(tokens.adjoins, _lag(_context_odds_factors(counts, usual_lead)), 1)
        > 1
    )
    is_boundary = (
        _lag(_get_count_field(counts, "closes", 0.5))
        + _get_count_field(counts, "opens", 0.5)
        > 1
    )
    continues_name = tokens.adjoins & _lag(is_name) & ~is_boundary
    name_idx = np.flatnonzero(is_name)
    starts = np.flatnonzero(~continues_name[name_idx])
    offsets = np.append(starts, len(name_idx)).astype(np.int32)
    names = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.written.take(name_idx)), " "
    )
    return tallies.collect_per_row(names, tokens.row_nos[name_idx[starts]], len(texts))


def _context_odds_factors(counts: pa.StructArray, usual_lead: float) -> np.ndarray:
    """Return the factor by which each word scales the odds that the next word is a name."""
    before_name = _get_count_field(counts, "leads")
    before_any = _get_count_field(counts, "followed")
    scaled_before_plain = (before_any - before_name) / (1 - usual_lead)
    return (before_name / usual_lead + _PRIOR_FOLLOWED) / (
        scaled_before_plain + _PRIOR_FOLLOWED
    )


def _parse_tokens(texts: pa.StructArray) -> _Tokens:
    (row_idx, surface_forms), (_, terms) = _split_field(
        texts, "written", " "
    ), _split_field(texts, "terms", " ")
    separator_rows, separators = _split_field(texts, "shape", WORD_MARKER)
    # Drop each text's trailing separator, which does not precede a word.
    separators = separators.filter(
        np.diff(separator_rows, append=-1) == 0
    ).dictionary_encode()
    words = surface_forms.dictionary_encode()
    is_first = np.diff(row_idx, prepend=-1) > 0
    is_all_caps = ~_regex_mask(words, r"\p{Ll}")
    follows_all_caps = ~is_first & _lag(is_all_caps)
    in_all_caps_run = is_all_caps & (follows_all_caps | _lead(~is_first & is_all_caps))
    is_informative = (
        ~is_first & ~_regex_mask(separators, _SENTENCE_BREAK) & ~in_all_caps_run
    )
    starts_lower = _to_bool_array(pc.equal(surface_forms, terms)) | ~_regex_mask(
        words, r"\A\p{Lu}"
    )
    is_cased = _to_bool_array(texts.field("is_cased"))[row_idx]
    is_upper = is_cased & ~starts_lower & is_informative
    is_lower = is_cased & starts_lower
    annotated_idx = np.flatnonzero(
        _to_bool_array(texts.field("marked").is_valid())[row_idx]
    )
    name_keys = _row_term_keys(*_split_field(texts, "marked", " "))
    is_name = _to_bool_array(
        pc.is_in(
            _row_term_keys(row_idx[annotated_idx], terms.take(annotated_idx)), name_keys
        )
    )
    is_upper[annotated_idx], is_lower[annotated_idx] = is_name, ~is_name
    return _Tokens(
        row_idx,
        surface_forms,
        terms,
        ~is_first & _regex_mask(separators, _ONE_SPACE),
        is_upper,
        is_lower,
    )


def _split_field(
    texts: pa.StructArray, field: str, separator: str
) -> tuple[np.ndarray, pa.Array]:
    """Split a field and return the row indices and flattened parts, skipping empty values."""
    values = texts.field(field).cast(pa.string())
    non_empty_idx = np.flatnonzero(_to_bool_array(pc.not_equal(values, "")))
    parts = pc.split_pattern(values.take(non_empty_idx), separator)
    return non_empty_idx[pc.list_parent_indices(parts).to_numpy()], parts.flatten()


def _row_term_keys(row_idx: np.ndarray, terms: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(pa.array(row_idx).cast(pa.string()), terms, " ")


def _regex_mask(texts: pa.DictionaryArray, pattern: str) -> np.ndarray:
    return _to_bool_array(pc.match_substring_regex(texts.dictionary, pattern))[
        texts.indices.to_numpy()
    ]


def _to_bool_array(mask: pa.BooleanArray) -> np.ndarray:
    return mask.fill_null(False).to_numpy(zero_copy_only=False)


def _get_count_field(
    counts: pa.StructArray, name: str, default: float = 0
) -> np.ndarray:
    return pc.struct_field(counts, name).fill_null(default).to_numpy()


# `_lag` and `_lead` wrap around. This is safe because `adjoins` is false for a batch's first token.
def _lag(values: np.ndarray) -> np.ndarray:
    return np.roll(values, 1)


def _lead(values: np.ndarray) -> np.ndarray:
    return np.roll(values, -1)
