"""Min-max hash signatures and exact Jaccard comparison for sets of word shingles.

Min-max hashing (Ji et al., ICDM 2013) takes both the minimum and the maximum under each
permutation. Each collides between two sets with a probability equal to their Jaccard similarity,
so it needs half as many permutations as MinHash. The two collisions are slightly anticorrelated,
which lowers the variance of the estimate.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from trailkeep.llm.hashing import ngram_hashes, mix_bits, hash_words

_PERMUTATIONS_PER_BAND = 3
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``."""

    threshold: Fraction
    shingle_words: int

    def shingles(self, text: str) -> np.ndarray:
        """Return sorted, distinct word n-gram hashes. A text of under n words is one shingle."""
        word_hashes = hash_words(text.encode().lower().split())
        hashes = np.sort(
            ngram_hashes(word_hashes, min(self.shingle_words, len(word_hashes)))[-1]
        )
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def is_reached(self, intersection_size, left_size, right_size):
        """Return whether the given intersection and set sizes meet the Jaccard threshold."""
        union_size = left_size + right_size - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def are_alike(self, left_text: str, right_text: str) -> bool:
        """Return whether two texts meet the Jaccard threshold. Both must contain words."""
        left_shingles = self.shingles(left_text)
        right_shingles = self.shingles(right_text)
        intersection_size = len(
            np.intersect1d(left_shingles, right_shingles, assume_unique=True)
        )
        return self.is_reached(
            intersection_size, len(left_shingles), len(right_shingles)
        )

    def link_up(
        self, texts: Sequence[str], rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Match texts at ``rows`` against those at ``columns`` and find connected components.

        Return the lowest index in each text's component.
        """
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection_sizes = _intersection_sizes(shingle_sets, rows, columns)
        left, right = np.nonzero(
            self.is_reached(intersection_sizes, sizes[rows, None], sizes[columns])
        )
        return _component_roots(len(texts), rows[left], columns[right])


class MinMaxHasher:
    """Builds signatures with enough LSH bands to miss at most ``miss_rate`` of matching pairs."""

    def __init__(self, threshold: float, miss_rate: float) -> None:
        band_miss_rate = 1 - threshold ** (2 * _PERMUTATIONS_PER_BAND)
        self.bands = (
            math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1
        )
        shape = (self.bands * _PERMUTATIONS_PER_BAND, 3)
        odd_multipliers = np.random.default_rng(0).integers(
            0, 2**64, shape, np.uint64
        ) | np.uint64(1)
        # Multiplying by an odd number permutes the 64-bit values.
        self.permutations = odd_multipliers[:, :1]
        self.weights = odd_multipliers[:, 1:]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one (min, max) row per permutation of a non-empty shingle set."""
        extrema = []
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = self.permutations * shingles[start : start + _SHINGLE_BATCH_SIZE]
            extrema += [permuted.min(axis=1), permuted.max(axis=1)]
        return np.stack([np.min(extrema, axis=0), np.max(extrema, axis=0)], axis=1)

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per LSH band of the signature, or an empty array for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        terms = mix_bits(self.signature(shingles)) * self.weights
        return terms.reshape(self.bands, -1).sum(axis=1).view(np.int64)


def _intersection_sizes(
    shingle_sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes by multiplying membership matrices. Not valid for self-pairs."""
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_duplicate = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[order][is_shared]
    shingle_ids = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    sizes = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, shingle_ids.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(shingle_ids, [start, start + _SHINGLE_BATCH_SIZE])
        )
        membership = np.zeros(
            (len(shingle_sets), shingle_ids[batch][-1] - start + 1), np.float32
        )
        membership[set_ids[batch], shingle_ids[batch] - start] = 1
        sizes += (membership[rows] @ membership[columns].T).astype(np.int64)
    return sizes


def _component_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
