"""Word and n-gram hashing that is deterministic across processes."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The odd number nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes] | Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that the high bits depend on every input bit."""
    mixed = values * _MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIER
    return mixed


def ngram_hashes(symbols: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Return an array of n-gram hashes, by start position, for each n from 1 to ``max_length``."""
    hashes = [symbols]
    for length in range(1, max_length):
        hashes.append(mix_bits(hashes[-1][:-1]) + symbols[length:])
    return hashes
