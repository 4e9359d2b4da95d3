"""Joining two bounded pages of sets by Jaccard similarity, through R-trees of count vectors.

Elements are hashed into groups, and a set becomes the point of its counts per group. Two sets share
at most the sum of the smaller count in each group. The same sum over the upper corners of two boxes
bounds every pair within them (Zhang et al., "An Efficient Framework for Exact Set Similarity Search
Using Tree Structure Indexes", 2017). Pairs that survive down to the points are verified exactly.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from wirehouse.llm import ragged

NUM_GROUPS = 64
FANOUT = 16

_VALUES_PER_CHUNK = 1 << 19

Pairs = tuple[np.ndarray, np.ndarray]


class HashedSets(NamedTuple):
    """Non-empty sets of hashes as a ragged array, and their count vectors."""

    elements: np.ndarray
    offsets: np.ndarray
    points: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


class _Boxes(NamedTuple):
    """One level of a tree. Box `i` bounds the `FANOUT` boxes from `i * FANOUT` one level down."""

    upper_corners: np.ndarray
    min_sizes: np.ndarray
    max_sizes: np.ndarray

    def parents(self) -> "_Boxes":
        firsts = np.arange(0, len(self.min_sizes), FANOUT)
        return _Boxes(
            np.maximum.reduceat(self.upper_corners, firsts),
            np.minimum.reduceat(self.min_sizes, firsts),
            np.maximum.reduceat(self.max_sizes, firsts),
        )


def count_vectors(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per set, with the number of its elements in each group."""
    cells = (
        ragged.segment_ids(np.diff(offsets)) * NUM_GROUPS
        + (elements >> 32) % NUM_GROUPS
    )
    counts = np.bincount(cells, minlength=(len(offsets) - 1) * NUM_GROUPS)
    return counts.astype(np.int32).reshape(-1, NUM_GROUPS)


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Whether sets of these sizes with this overlap are similar. Takes arrays or columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _packing_order(keys: np.ndarray, members: np.ndarray, capacity: int) -> np.ndarray:
    """Orders points so that each aligned run is compact, by halving along the widest axis."""
    if len(members) <= FANOUT:
        return members
    own = keys[members]
    members, half = (
        members[np.argsort(own[:, np.ptp(own, axis=0).argmax()])],
        capacity // 2,
    )
    return np.hstack(
        [_packing_order(keys, side, half) for side in np.split(members, [half])]
    )


class CountTree:
    """A packed R-tree of count vectors. Level 0 holds the points, and the last level the root."""

    def __init__(self, points: np.ndarray, height: int):
        sizes = points.sum(axis=1)
        keys = np.column_stack([sizes, points])
        self.order = _packing_order(keys, np.arange(len(points)), FANOUT**height)
        self.levels = [_Boxes(points[self.order], sizes[self.order], sizes[self.order])]
        for _ in range(height):
            self.levels.append(self.levels[-1].parents())


def candidate_pairs(
    left: HashedSets, right: HashedSets, threshold: Fraction
) -> Iterator[Pairs]:
    """In portions, the pairs that the bound cannot rule out. A page meets itself once per pair."""
    height = 0
    while FANOUT**height < max(len(left.points), len(right.points)):
        height += 1
    ours = CountTree(left.points, height)
    theirs = ours if right is left else CountTree(right.points, height)
    our_child, their_child = np.divmod(np.arange(FANOUT**2), FANOUT)
    portion = max(1, _VALUES_PER_CHUNK // NUM_GROUPS // FANOUT**2)

    def descend(level: int, one: np.ndarray, other: np.ndarray) -> Iterator[Pairs]:
        a, b = ours.levels[level], theirs.levels[level]
        wanted = (one < len(a.min_sizes)) & (other < len(b.min_sizes))
        if right is left:
            wanted &= one <= other if level else one < other
        one, other = one[wanted], other[wanted]
        bound = np.minimum(a.upper_corners[one], b.upper_corners[other]).sum(axis=1)
        bound = np.minimum(bound, np.minimum(a.max_sizes[one], b.max_sizes[other]))
        possible = meets_jaccard_threshold(
            bound, a.min_sizes[one], b.min_sizes[other], threshold
        )
        one, other = one[possible], other[possible]
        if not level:
            yield ours.order[one], theirs.order[other]
            return
        for start in range(0, len(one), portion):
            ones = (one[start : start + portion, None] * FANOUT + our_child).ravel()
            others = (
                other[start : start + portion, None] * FANOUT + their_child
            ).ravel()
            yield from descend(level - 1, ones, others)

    return descend(height, np.zeros(1, int), np.zeros(1, int))


def _build_bitsets(sets: HashedSets, universe: np.ndarray) -> np.ndarray:
    """One row of bits per set, for those of its elements that the sorted `universe` has."""
    columns = np.searchsorted(universe, sets.elements).clip(max=len(universe) - 1)
    present = universe[columns] == sets.elements
    rows = ragged.segment_ids(sets.sizes)[present]
    columns = columns[present]
    bits = np.zeros((len(sets.points), len(universe) // 64 + 1), np.uint64)
    ones = np.uint64(1) << (columns % 64).astype(np.uint64)
    np.add.at(bits.reshape(-1), rows * bits.shape[1] + columns // 64, ones)
    return bits


def similar_pairs(left: HashedSets, right: HashedSets, threshold: Fraction) -> Pairs:
    """The places of all pairs of sets whose Jaccard similarity is at least `threshold`."""
    everything = np.sort(
        left.elements if right is left else np.hstack([left[0], right[0]])
    )
    repeats = everything[1:][everything[1:] == everything[:-1]]
    found = [np.zeros((2, 0), np.int32)]
    if not len(repeats):
        return tuple(found[0])
    universe = repeats[np.append(True, repeats[1:] != repeats[:-1])]
    ours = _build_bitsets(left, universe)
    theirs = ours if right is left else _build_bitsets(right, universe)
    our_sizes, their_sizes = left.sizes, right.sizes
    for pairs in candidate_pairs(left, right, threshold):
        portions = 1 + len(pairs[0]) * ours.shape[1] // _VALUES_PER_CHUNK
        for portion in np.array_split(np.array(pairs, np.int32), portions, axis=1):
            one, other = portion
            overlap = np.bitwise_count(ours[one] & theirs[other]).sum(
                axis=1, dtype=np.int64
            )
            is_similar = meets_jaccard_threshold(
                overlap, our_sizes[one], their_sizes[other], threshold
            )
            found.append(portion[:, is_similar])
    return tuple(np.hstack(found))


def find_component_roots(nodes: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of the nodes 0, 1, ..., the least node that the links connect it to."""
    roots = np.arange(nodes)
    while len(one):
        np.minimum.at(
            roots, np.maximum(one, other), np.minimum(one, other).astype(roots.dtype)
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
        apart = roots[one] != roots[other]
        one = roots[one[apart]]
        other = roots[other[apart]]
    return roots
