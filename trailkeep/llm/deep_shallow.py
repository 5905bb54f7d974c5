"""Vectorized deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 40(1), 2004).

Multikey quicksort orders the suffixes to a shallow depth. Groups that are still tied share long
prefixes, which quicksort would scan repeatedly. Each is inserted into a blind trie, which inspects
only the branching bits and reads each suffix in full just once. As in the paper, a group too large
for a trie is first partitioned further by quicksort. All groups are processed in lockstep, so every
step is a single array operation.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WORD_BYTES = 8

_SHALLOW_BYTES = 24
_MAX_TRIE_SIZE = 32


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a uint64 that preserves lexicographic order."""
    return np.ndarray(len(data) - WORD_BYTES + 1, ">u8", data, strides=1).astype(
        np.uint64
    )


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's zero-based rank, ordered by bucket and then its first ``depth`` bytes.

    This is the inverse suffix array, except that suffixes tied up to ``depth`` share a rank.
    ``depth`` must be at least eight, and every suffix must be at least ``depth`` bytes long.
    """
    sizes = np.bincount(buckets)
    ranks = (np.cumsum(sizes) - sizes)[buckets]
    prefix_lengths = _multikey_quicksort(
        sliding_uint64_words(data), starts, ranks, depth
    )
    tied = np.flatnonzero((np.bincount(ranks)[ranks] > 1) & (prefix_lengths < depth))
    if len(tied):
        tied = tied[np.argsort(ranks[tied])]
        tails = sliding_window_view(data, depth - _SHALLOW_BYTES)
        ranks[tied] += _BlindTries(
            tails, starts[tied] + _SHALLOW_BYTES, ranks[tied]
        ).ranks()
    return ranks


def _multikey_quicksort(
    words: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Refine ``ranks`` in place and return how many prefix bytes each suffix shares with its group.

    Each group is partitioned three ways around a pivot word. The equal partition advances one word.
    """
    count = len(starts)
    prefix_lengths = np.zeros(count, np.int64)
    pivots = np.zeros(count, np.uint64)
    # The last write per group sets its pivot, so a random order gives random pivots.
    active = np.random.default_rng(0).permutation(count)
    while True:
        groups = ranks[active]
        offsets = prefix_lengths[active]
        sizes = np.bincount(groups)[groups]
        pending = (offsets < depth) & (
            sizes > np.where(offsets < _SHALLOW_BYTES, 1, _MAX_TRIE_SIZE)
        )
        if not pending.any():
            return prefix_lengths
        active = active[pending]
        groups = groups[pending]
        offsets = offsets[pending]
        keys = words[starts[active] + np.minimum(offsets, depth - WORD_BYTES)]
        pivots[groups] = keys
        is_less = keys < pivots[groups]
        is_greater = keys > pivots[groups]
        is_equal = ~(is_less | is_greater)
        num_less = np.bincount(groups[is_less], minlength=count)[groups]
        num_equal = np.bincount(groups[is_equal], minlength=count)[groups]
        ranks[active] = groups + num_less * ~is_less + num_equal * is_greater
        prefix_lengths[active] = offsets + WORD_BYTES * is_equal


class _BlindTries:
    """One binary blind trie for each run of equal ``groups``, over the strings ``tails[starts]``.

    Given n strings, string i is leaf i and may create branch node n + i. ``links`` stores two child
    pointers per branch node, followed by the root of each trie.
    """

    def __init__(
        self, tails: np.ndarray, starts: np.ndarray, groups: np.ndarray
    ) -> None:
        self.tails = tails
        self.starts = starts
        self.count = len(starts)
        group_starts = np.flatnonzero(np.diff(groups, prepend=-1))
        sizes = np.diff(group_starts, append=self.count)
        self.root_links = 2 * self.count + np.repeat(
            np.arange(len(group_starts)), sizes
        )
        self.links = np.concatenate([np.zeros(2 * self.count, np.int64), group_starts])
        self.end_bit = 8 * tails.shape[1]
        self.branch_bits = np.full(2 * self.count, self.end_bit)
        self.strings_below = np.ones(2 * self.count, np.int64)
        for offset in range(1, sizes.max()):
            self._insert(group_starts[sizes > offset] + offset)

    def ranks(self) -> np.ndarray:
        """Return each string's rank: the number of smaller strings in its trie."""
        ranks = np.zeros(self.count, np.int64)
        strings = np.arange(self.count)
        nodes = self.links[self.root_links]
        while (is_branch := nodes >= self.count).any():
            strings = strings[is_branch]
            nodes = nodes[is_branch]
            left = 2 * (nodes - self.count)
            side = self._bit(strings, self.branch_bits[nodes])
            ranks[strings] += side * self.strings_below[self.links[left]]
            nodes = self.links[left + side]
        return ranks

    def _insert(self, strings: np.ndarray) -> None:
        """Insert at most one string per trie, branching where it differs from the leaf reached."""
        leaves = self.links[
            self._descend(strings, np.full(len(strings), self.end_bit), joins=0)
        ]
        bits = self._first_difference(strings, leaves)
        links = self._descend(strings, bits, joins=1)
        is_new = bits < self.end_bit
        self.strings_below[leaves[~is_new]] += 1
        strings = strings[is_new]
        bits = bits[is_new]
        links = links[is_new]
        branches = self.count + strings
        siblings = self.links[links]
        side = self._bit(strings, bits)
        self.links[2 * strings + side], self.links[2 * strings + 1 - side] = (
            strings,
            siblings,
        )
        self.links[links], self.branch_bits[branches] = branches, bits
        self.strings_below[branches] = self.strings_below[siblings] + 1

    def _descend(
        self, strings: np.ndarray, stop_bits: np.ndarray, joins: int
    ) -> np.ndarray:
        """Follow the branches before each string's stop bit and return the link reached.

        ``joins`` is added to the string count of every branch node traversed.
        """
        links = self.root_links[strings]
        active = np.arange(len(strings))
        while True:
            nodes = self.links[links[active]]
            should_descend = self.branch_bits[nodes] < stop_bits[active]
            if not should_descend.any():
                return links
            active = active[should_descend]
            nodes = nodes[should_descend]
            self.strings_below[nodes] += joins
            side = self._bit(strings[active], self.branch_bits[nodes])
            links[active] = 2 * (nodes - self.count) + side

    def _bit(self, strings: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self.tails[self.starts[strings], bits >> 3] >> (7 - (bits & 7)) & 1

    def _first_difference(self, strings: np.ndarray, others: np.ndarray) -> np.ndarray:
        differences = self.tails[self.starts[strings]] ^ self.tails[self.starts[others]]
        offsets = (differences != 0).argmax(axis=1)
        _, bit_lengths = np.frexp(
            differences[np.arange(len(strings)), offsets].astype(np.float32)
        )
        return np.where(bit_lengths > 0, 8 * offsets + 8 - bit_lengths, self.end_bit)
