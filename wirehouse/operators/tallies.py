"""Per-row aggregations of `TermDictionary` lookup results, computed one Arrow batch at a time."""

import sys
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Weights that are equal when rounded to this many decimal places are treated as tied.
TIE_DECIMALS = 9

# Maps an array of terms to their values, with null for unknown terms.
TermLookup = Callable[[pa.Array], pa.Array]


class TermMatches(NamedTuple):
    """The flattened terms of a batch, each with its row index and lookup value (or null)."""

    row_count: int
    row_nos: np.ndarray
    terms: pa.Array
    values: pa.Array


def lookup_values(
    terms: pa.Array,
    index: pd.Index,
    index_values: pa.Array,
    fetched: pa.ListArray | None = None,
) -> pa.Array:
    """Map each term to `index_values` through `index`, falling back to the `fetched` entries.

    The index caches its hash table on first use, so a batch's cost depends only on its own terms.
    """
    encoded = terms.dictionary_encode()
    positions = index.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))
    values = index_values.take(pa.array(positions, mask=positions < 0))
    if fetched is not None:
        fetched_terms, fetched_values = fetched.flatten().flatten()
        fallback_values = fetched_values.take(
            pc.index_in(encoded.dictionary, fetched_terms)
        )
        values = pc.coalesce(values, fallback_values.cast(values.type))
    return values.take(encoded.indices)


def lookup_terms(term_lists: pa.ListArray, lookup_func: TermLookup) -> TermMatches:
    """Flatten the per-row term lists and look up each term."""
    terms = term_lists.flatten()
    row_indices = pc.list_parent_indices(term_lists).to_numpy()
    return TermMatches(len(term_lists), row_indices, terms, lookup_func(terms))


def total(found: TermMatches) -> pa.Array:
    """Sum the integer term values for each row."""
    totals = np.zeros(found.row_count, np.int64)
    np.add.at(
        totals, found.row_nos, found.values.cast(pa.int64()).fill_null(0).to_numpy()
    )
    return pa.array(totals)


def best_labels(
    found: TermMatches, limit: int, priors: Mapping[str, float]
) -> pa.ListArray:
    """Return each row's top labels by total weight, given lists of (`label`, `weight`) votes.

    A label's prior is added once. Votes may include it as `prior`. Among labels with no votes, only
    the `limit` with the highest priors can rank in the result, so `priors` may omit the rest.
    """
    votes = found.values.flatten()
    row_indices = found.row_nos[pc.list_parent_indices(found.values).to_numpy()]
    vote_tables = [build_vote_table(row_indices, *votes.flatten())]
    for label, prior in priors.items():
        columns = (pa.repeat(value, found.row_count) for value in (label, 0.0, prior))
        vote_tables.append(build_vote_table(np.arange(found.row_count), *columns))
    return _top_labels_per_row(pa.concat_tables(vote_tables), found.row_count, limit)


def best_terms(found: TermMatches, limit: int, unknown_weight: float) -> pa.ListArray:
    """Return each row's top terms, ranked by their value summed over all occurrences."""
    votes = build_vote_table(
        found.row_nos, found.terms, found.values.fill_null(unknown_weight)
    )
    return _top_labels_per_row(votes, found.row_count, limit)


def build_vote_table(
    row_indices: np.ndarray,
    labels: pa.Array,
    weights: pa.Array,
    priors: pa.Array | None = None,
) -> pa.Table:
    """Build a table of weighted label votes by row. Priors default to zero."""
    return pa.table(
        {
            "row_no": row_indices,
            "label": labels.cast(pa.string()),
            "weight": weights.cast(pa.float64()),
            "prior": np.zeros(len(row_indices)) if priors is None else priors,
        }
    )


def top_labels(votes: pa.Table, limit: int) -> pa.Table:
    """Aggregate a vote table into each row's top labels: ranked `row_no`, `label` and `weight`."""
    by_label = votes.group_by(["row_no", "label"], use_threads=False)
    totals = by_label.aggregate([("weight", "sum"), ("prior", "max")])
    weight = pc.round(pc.add(totals["weight_sum"], totals["prior_max"]), TIE_DECIMALS)
    ranked = totals.append_column("weight", weight).sort_by(
        [("row_no", "ascending"), ("weight", "descending"), ("label", "ascending")]
    )
    row_indices = ranked["row_no"].to_numpy()
    within_limit = (
        np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices) < limit
    )
    return ranked.select(["row_no", "label", "weight"]).filter(within_limit)


def _top_labels_per_row(votes: pa.Table, row_count: int, limit: int) -> pa.ListArray:
    row_indices, *columns = (
        column.combine_chunks() for column in top_labels(votes, limit)
    )
    weighted_labels = pa.StructArray.from_arrays(columns, ["label", "weight"])
    return collect_per_row(weighted_labels, row_indices.to_numpy(), row_count)


def collect_per_row(
    items: pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group `items` into one list per row. They must already be sorted by `row_indices`."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, items)
