"""Sliding text windows, grouped by anchor to co-locate duplicates without shuffling all text.

A window is a suffix truncated to a fixed length. Its anchor is the shorter substring with the
minimum hash (winnowing: Schleimer, Wilkerson and Aiken, SIGMOD 2003). Identical windows have the
same anchor at the same byte offset (``lead``), and adjacent windows usually share an anchor.
"""

from collections.abc import Iterator, Mapping

import numpy as np
from xxhash import xxh3_64_intdigest

from trailkeep.llm.deep_shallow import WORD_BYTES, sliding_uint64_words
from trailkeep.llm.hashing import mix_bits

_POSITION_BITS = 20
_WINDOW_BATCH_SIZE = 1 << (_POSITION_BITS - 1)


class Windows:
    """Partitions ``length``-byte windows into buckets of at most ``bucket_size`` distinct windows."""

    def __init__(self, length: int, bucket_size: int) -> None:
        if not WORD_BYTES <= length <= _WINDOW_BATCH_SIZE:
            raise ValueError(
                f"the length must be from {WORD_BYTES} to {_WINDOW_BATCH_SIZE} bytes"
            )
        self.length = length
        self.bucket_size = bucket_size
        self.anchor_bytes = 1 << (max(length // 3, WORD_BYTES).bit_length() - 1)
        self.leads = length - self.anchor_bytes + 1

    def runs(self, text: bytes) -> np.ndarray:
        """Return (anchor hash, anchor position, start, stop) per run of windows sharing an anchor."""
        data = np.frombuffer(text, np.uint8)
        runs = [np.empty((0, 4), np.int64)]
        for offset in range(0, len(data) - self.length + 1, _WINDOW_BATCH_SIZE):
            hashes = self._anchor_hashes(
                data[offset : offset + _WINDOW_BATCH_SIZE + self.length - 1]
            )
            positions = self._places_of_least(hashes)
            bounds = np.flatnonzero(
                np.concatenate([[True], positions[1:] != positions[:-1], [True]])
            )
            anchor_positions = positions[bounds[:-1]]
            columns = [
                hashes[anchor_positions].view(np.int64),
                anchor_positions,
                bounds[:-1],
                bounds[1:],
            ]
            runs.append(np.stack(columns, axis=1) + [0, offset, offset, offset])
        return np.concatenate(runs)

    def excerpts(
        self, text: bytes, anchor_counts: Mapping[int, int]
    ) -> Iterator[tuple]:
        """Yield (bucket, anchor offset, start, bytes) for windows anchored in ``anchor_counts``.

        The yielded offset is relative to the excerpt's first window. Anchor offsets are split into
        bands, which are narrower for anchors that are more frequent in the corpus. The bucket is a
        hash of the bytes covered by every window in a band. This mitigates skew by splitting a hot
        anchor on its context; in the limit, only identical windows share a bucket.
        """
        for anchor, position, run_start, run_stop in self.runs(text).tolist():
            if anchor not in anchor_counts:
                continue
            band_width = min(
                max(self.bucket_size // anchor_counts[anchor], 1), self.leads
            )
            for min_offset in range(
                (position - run_stop + 1) // band_width * band_width,
                position - run_start + 1,
                band_width,
            ):
                max_offset = min(min_offset + band_width, self.leads) - 1
                bucket = (
                    xxh3_64_intdigest(
                        text[
                            position - min_offset : position - max_offset + self.length
                        ],
                        min_offset,
                    )
                    >> 1
                )
                start = max(run_start, position - max_offset)
                last_start = min(run_stop - 1, position - min_offset)
                yield bucket, position - start, start, text[
                    start : last_start + self.length
                ]

    def _anchor_hashes(self, data: np.ndarray) -> np.ndarray:
        hashes = mix_bits(sliding_uint64_words(data))
        hashed_bytes = WORD_BYTES
        while hashed_bytes < self.anchor_bytes:
            hashes = mix_bits(hashes[:-hashed_bytes]) + hashes[hashed_bytes:]
            hashed_bytes *= 2
        return hashes

    def _places_of_least(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash position. Positions in the low bits break ties."""
        position_mask = np.uint64((1 << _POSITION_BITS) - 1)
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < self.leads:
            step = min(width, self.leads - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        return (minima & position_mask).view(np.int64)
