"""Cutting texts into word-sized chunks, so that a tokenizer sees each distinct chunk only once.

A chunk ends before a space that precedes a visible character, between an ASCII letter and a
punctuation mark, and after a single line break that follows such a mark. The usual pre-tokenizers
of BPE models break there too, and never look across.
"""

import os
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trailkeep.llm.tasks import (
    to_arrow_array,
    flatten_bytes,
    to_python_values,
    release_memory,
)

# The bytes of text that are cut and looked up at a time.
PORTION_BYTES = 4 << 20

_MARKS = '.,;:!?")#$%&*'
_REMEMBERED_CHUNKS = 500_000
_LONGEST_REMEMBERED = 48
_COMPUTED_AT_ONCE = 2048

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")

# Made-up text that has every kind of cut, next to the characters that could disturb it.
_PROBE = (
    "It's  a test, isn't it?! No.\n 12,5 e\u0301. \u0301x ΟΔΟΣ. 'd a:b;\t c \xa0  d... e,'s\n"
    'f.\nG!\n\nh:\n-i") j# k$1 l%% m&n o*  '
)


def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_LETTER = _byte_lookup_table(string.ascii_letters.encode())
_IS_MARK = _byte_lookup_table(_MARKS.encode())
# All but ASCII controls, the space, and the first bytes of other white space in UTF-8.
_IS_VISIBLE = ~_byte_lookup_table(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


def cut_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The chunks of non-null texts, and the bounds of each text among them."""
    data, bounds = flatten_bytes(texts)
    is_cut = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_cut[spaces] = _IS_VISIBLE[data[spaces + 1]]
    is_cut[bounds[bounds > 0] - 1] = False
    marks = np.flatnonzero(_IS_MARK[data[1:]]) + 1
    is_cut[marks] = _IS_LETTER[data[marks - 1]]
    breaks = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    is_cut[breaks + 1] |= _IS_MARK[data[breaks - 1]] & _IS_VISIBLE[data[breaks + 1]]
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    chunks = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(cuts, bounds)


def load_tokenizer(path: str) -> Tokenizer:
    """Read a ``tokenizers`` file, with truncation and padding off."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_chunking(tokenizer: Tokenizer) -> bool:
    """Whether a probe has the same pre-tokens whole and in chunks, and no token spans a cut."""
    added = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & {" ", *_MARKS}
        for token in added
    ):
        return False
    chunks, _ = cut_chunks(pa.array([_PROBE]))
    in_chunks = [
        token
        for chunk in chunks.to_pylist()
        for token in _pre_tokenize(tokenizer, chunk)
    ]
    return in_chunks == _pre_tokenize(tokenizer, _PROBE)


class ChunkEncoder:
    """Gives the ids of chunks, without added tokens.

    For one word, normalizing and pre-tokenizing cost several times as much as merging. If a probe
    shows that they only respell a word of Latin letters letter by letter, such words are respelled
    by table and go straight to the merges.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.spelling = (
            _infer_char_mapping(tokenizer) if supports_chunking(tokenizer) else None
        )

    def encode_all(self, chunks: list[str]) -> list[list[int]]:
        """The ids of each chunk."""
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        merge = self.tokenizer.model.tokenize
        spelling = self.spelling
        is_plain = [bool(spelling and _PLAIN_WORD.fullmatch(chunk)) for chunk in chunks]
        others = [chunk for chunk, plain in zip(chunks, is_plain) if not plain]
        encodings = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        encoded = (encoding.ids for encoding in encodings)
        return [
            (
                [token.id for token in merge(chunk.translate(spelling))]
                if plain
                else next(encoded)
            )
            for chunk, plain in zip(chunks, is_plain)
        ]


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return [token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]


def _infer_char_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """What each character of a plain word becomes in its one pre-token, if it is that simple."""
    table = {
        ord(char): "".join(_pre_tokenize(tokenizer, char))
        for char in f" {_LATIN_LETTERS}"
    }
    probes = (f" {_LATIN_LETTERS}", _LATIN_LETTERS[::-1])
    is_respelled = all(
        _pre_tokenize(tokenizer, word) == [word.translate(table)] for word in probes
    )
    added = (token.content for token in tokenizer.get_added_tokens_decoder().values())
    return (
        table if is_respelled and not any(map(_PLAIN_WORD.fullmatch, added)) else None
    )


class ChunkCache:
    """The values of a function of chunks, of which a bounded number are remembered."""

    def __init__(
        self, compute: Callable[[list[str]], list], value_type: pa.DataType
    ) -> None:
        self.compute = compute
        self.chunks = pa.array([], pa.large_string())
        self.values = pa.array([], value_type)

    def values_of(self, chunks: pa.Array) -> pa.Array:
        """The value of each chunk; ``compute`` is called for the distinct new ones only."""
        release_memory()
        coded = chunks.dictionary_encode()
        rows = self._rows_of(coded.dictionary)
        new_chunks = coded.dictionary.filter(rows < 0)
        new_values = to_arrow_array(self._computed(new_chunks), self.values.type)
        rows[rows < 0] = len(self.values) + np.arange(len(new_values))
        values = pa.concat_arrays([self.values, new_values]).take(rows)
        if len(self.chunks) < _REMEMBERED_CHUNKS:
            is_short = pc.less_equal(pc.binary_length(new_chunks), _LONGEST_REMEMBERED)
            self.chunks = pa.concat_arrays([self.chunks, new_chunks.filter(is_short)])
            self.values = pa.concat_arrays([self.values, new_values.filter(is_short)])
        return values.take(coded.indices)

    def _computed(self, chunks: pa.Array) -> Iterator:
        for start in range(0, len(chunks), _COMPUTED_AT_ONCE):
            yield from self.compute(
                to_python_values(chunks.slice(start, _COMPUTED_AT_ONCE))
            )

    def _rows_of(self, distinct: pa.Array) -> np.ndarray:
        """Where each chunk is remembered, or -1. The hash table is built on the smaller side."""
        places = pc.index_in(self.chunks, distinct)
        rows = np.full(len(distinct), -1)
        rows[places.drop_null().to_numpy()] = np.flatnonzero(places.is_valid())
        return rows
