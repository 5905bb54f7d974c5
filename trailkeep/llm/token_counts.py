"""Exact token counts for byte-level BPE, skipping the merge step for most of the text.

A vocabulary entry does not always encode to one token, because the merges may split it
differently. Each entry is therefore tokenized once up front, and those that produce a single token
are recorded as whole tokens. A pre-token that matches one counts as one token, and only the
remaining pre-tokens go through BPE merges.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from trailkeep.llm.chunks import (
    PORTION_BYTES,
    ChunkCache,
    cut_chunks,
    load_tokenizer,
    supports_chunking,
)
from trailkeep.llm.expressions import text_or_empty, with_struct_fields
from trailkeep.llm.tasks import broadcast, as_nondeterministic, batch_by_bytes


def count_tokens(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` (total tokens) and ``n_whole`` (tokens counted without BPE merges).

    Counts match the ``tokenizers`` library for the file at ``tokenizer_path``, with no special
    token insertion, truncation or padding. A special token in the text counts as one token. Null
    and empty texts have zero tokens. Reads only ``text``, in full, and requires no shuffle.
    """
    counter = WholeTokenCounter(load_tokenizer(tokenizer_path))
    broadcast_cache = broadcast(
        docs_df.sparkSession, ChunkCache(counter.count_all, pa.list_(pa.int32(), 2))
    )

    def count_batch(texts: pa.Array) -> np.ndarray:
        chunks, offsets = cut_chunks(texts)
        counts = (
            broadcast_cache.value.values_of(chunks).flatten().to_numpy().reshape(-1, 2)
        )
        prefix_sums = np.zeros((2, len(chunks) + 1), np.int64)
        np.cumsum(counts.T, axis=1, out=prefix_sums[:, 1:])
        return np.diff(prefix_sums[:, offsets])

    @F.arrow_udf("n_tokens long, n_whole long")
    def token_counts(texts: pa.Array) -> pa.Array:
        counts = np.hstack(
            [
                count_batch(texts[batch])
                for batch in batch_by_bytes(texts, PORTION_BYTES)
            ]
        )
        return pa.StructArray.from_arrays(list(counts), ["n_tokens", "n_whole"])

    return with_struct_fields(
        docs_df, as_nondeterministic(token_counts)(text_or_empty())
    )


def find_whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary entries that BPE encodes as exactly one token."""
    tokenize = tokenizer.model.tokenize
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(entry for entry in vocabulary if len(tokenize(entry)) == 1)


class WholeTokenCounter:
    """Counts tokens in short texts, skipping BPE merges for pre-tokens known to be one token."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        is_plain_bpe = isinstance(tokenizer.model, BPE) and not tokenizer.model.dropout
        if not is_plain_bpe or tokenizer.normalizer or not supports_chunking(tokenizer):
            raise ValueError(
                "a BPE tokenizer that splits at words and has no normalizer is needed"
            )
        self.tokenizer = tokenizer
        self.whole_tokens = find_whole_tokens(tokenizer)
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count_all(self, texts: list[str]) -> list[tuple[int, int]]:
        """Return (total tokens, tokens counted without BPE merges) for each text."""
        return list(self._counts(texts))

    def _counts(self, texts: list[str]) -> Iterator[tuple[int, int]]:
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self.tokenizer.model.tokenize
        for text in texts:
            segments = self.special.split(text)
            n_whole, n_merged = len(segments) - 1, 0
            for segment in segments:
                for pre_token, _ in pre_tokenize(segment):
                    if pre_token in self.whole_tokens:
                        n_whole += 1
                    else:
                        n_merged += len(tokenize(pre_token))
            yield n_whole + n_merged, n_whole
