"""Test set contamination detection using approximate matching with a pigeonhole filter.

An item that may differ by k edits is split into k + 1 pieces, so at least one piece must match
exactly. Exact piece matches are found by hash, and only the surrounding words are verified with
the bit-parallel edit distance of Myers (JACM 46(3), 1999). There are no false negatives within the
edit budget.

Matching is word-level and ignores case, punctuation and whitespace. The documents are only
scanned, never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.llm.expressions import text_or_empty, split_words
from trailkeep.llm.hashing import ngram_hashes, hash_words
from trailkeep.llm.tasks import broadcast, as_nondeterministic, text_udf
from trailkeep.sources.folders import checkpoint_to_parquet

# Kana and ideographs are written without spaces, so each character counts as a word.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")

# Number of leading words in a piece's lookup key; candidates are then compared in full.
_KEY_WORDS = 4

_PIECE_DTYPE = np.dtype(
    [("key", "u8"), ("item", "i4"), ("start", "i4"), ("stop", "i4")]
)
_MATCHES_SCHEMA = "array<struct<item_id long, edits int, item_words int, end_word int>>"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Search each text for ``items`` (``item_id``, ``text``); add ``contaminated`` and ``matches``.

    An item of n words matches if some span of the document's words is within
    ``floor(error_rate * n)`` insertions, deletions and substitutions of it. Each match contains the
    ``item_id``, the minimum edit distance (``edits``), the item's word count (``item_words``) and
    the exclusive end word offset of the first best-matching span (``end_word``). Matches are sorted.

    Items are indexed and broadcast in blocks of about ``block_bytes``; each additional block costs
    another pass over the documents.

    Texts and items that are null or contain no words produce no matches, nor does an empty items
    table. Items are deduplicated, a null ``item_id`` is reported as null, and ``doc_id`` is not
    read. Texts are never truncated.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = (
        items.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    (total_bytes,) = items.agg(F.sum(F.octet_length("text"))).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def match_block(block: int) -> Column:
        block_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        index = broadcast(docs.sparkSession, PieceIndex(block_df.collect(), error_rate))

        def find_items(text: str) -> list[tuple]:
            return index.value.matches(text)

        return as_nondeterministic(text_udf(find_items, _MATCHES_SCHEMA))(
            text_or_empty()
        )

    result_df = docs.withColumn("matches", match_block(0))
    for block in range(1, num_blocks):
        result_df = checkpoint_to_parquet(result_df).withColumn(
            "matches", F.concat("matches", match_block(block))
        )
    return result_df.withColumns(
        {"contaminated": F.size("matches") > 0, "matches": F.sort_array("matches")}
    )


def add_long_line_items(items: DataFrame, min_words: int = 13) -> DataFrame:
    """Return the items plus a separate item for each line of at least ``min_words`` words.

    This detects leaked items even if an earlier cleaning step removed some of their lines.
    """
    lines = items.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    long_lines = lines.filter(F.size(split_words(F.col("text"))) >= min_words)
    return items.select("item_id", "text").union(long_lines)


class PieceIndex:
    """An index of test item pieces, sorted by hash, with a prefilter that rejects most misses."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float
    ) -> None:
        rate = Fraction(str(error_rate))
        self.item_ids = [item_id for item_id, _ in items]
        self.words = [_tokenize_and_hash(text) for _, text in items]
        self.budgets = [int(rate * len(words)) for words in self.words]
        self.pieces = np.sort(np.fromiter(self._cut(), _PIECE_DTYPE), order="key")
        self.keys = self.pieces["key"].copy()
        lengths = self.pieces["stop"] - self.pieces["start"]
        self.key_lengths = np.unique(np.minimum(lengths, _KEY_WORDS)).tolist()
        slot_bits = min(len(self.keys).bit_length() + 10, 26)
        self.shift = np.uint64(64 - slot_bits)
        self.slot_taken = np.zeros(1 << slot_bits, bool)
        self.slot_taken[self.keys >> self.shift] = True

    def matches(self, text: str) -> list[tuple]:
        """Return the ID, edit distance, length and end offset of each item found within budget."""
        words, results = _tokenize_and_hash(text), []
        for item_idx, starts in self._implied_starts(words).items():
            pattern, max_edits = self.words[item_idx].tolist(), self.budgets[item_idx]
            edits, end = min(
                find_best_match(pattern, words[low:high].tolist(), low)
                for low, high in _candidate_ranges(starts, len(pattern), max_edits)
            )
            if edits <= max_edits:
                results.append((self.item_ids[item_idx], edits, len(pattern), end))
        return results

    def _cut(self) -> Iterator[tuple]:
        for item_idx, (words, max_edits) in enumerate(zip(self.words, self.budgets)):
            boundaries = {
                len(words) * part // (max_edits + 1) for part in range(max_edits + 2)
            }
            ngrams = ngram_hashes(words, _KEY_WORDS)
            for start, stop in pairwise(sorted(boundaries)):
                yield ngrams[min(stop - start, _KEY_WORDS) - 1][
                    start
                ], item_idx, start, stop

    def _implied_starts(self, words: np.ndarray) -> dict[int, set[int]]:
        """Map each item with an exact piece match to its start offsets, assuming no edits."""
        ngrams = ngram_hashes(words, _KEY_WORDS)
        starts = defaultdict(set)
        for length in self.key_lengths:
            keys = ngrams[length - 1]
            for pos in np.flatnonzero(self.slot_taken[keys >> self.shift]).tolist():
                low, high = (
                    self.keys.searchsorted(keys[pos], side)
                    for side in ("left", "right")
                )
                for _, item_idx, start, stop in self.pieces[low:high].tolist():
                    piece = self.words[item_idx][start:stop]
                    if np.array_equal(words[pos : pos + len(piece)], piece):
                        starts[item_idx].add(pos - start)
        return starts


def _tokenize_and_hash(text: str) -> np.ndarray:
    return hash_words(_WORD.findall(text.casefold()))


def _candidate_ranges(starts: set[int], length: int, max_edits: int) -> list[list[int]]:
    """Return the word ranges that could contain a match near ``starts``, merging overlaps."""
    ranges = []
    for start in sorted(starts):
        low = max(start - max_edits, 0)
        high = start + length + max_edits
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = high
        else:
            ranges.append([low, high])
    return ranges


def find_best_match(
    pattern: Sequence[Hashable], symbols: Sequence[Hashable], offset: int = 0
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best-matching span of ``symbols``.

    Each column of the distance matrix is stored as two bitmasks: its positive and negative
    vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, offset)
    for end, symbol in enumerate(symbols, offset + 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
        best = min(best, (distance, end))
    return best
