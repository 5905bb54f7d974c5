import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    sort_rows,
    generate_text,
    collect_results,
    sample_rows,
)
from trailkeep.llm import chunks
from trailkeep.llm.queries import token_counts
from trailkeep.llm.tables import resolve_tokenizer_path
from trailkeep.llm.token_counts import WholeTokenCounter, count_tokens

# Fuzz inputs built from fragments that pre-tokenizers and normalizers treat specially.
_PARTS = [
    *(
        "a",
        "The",
        "s",
        "ll",
        "'",
        ".",
        ",",
        "!?",
        ";",
        "7",
        "42",
        "é",
        "İ",
        "Σ",
        "😀",
        "日本",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2028",
    ),
    *("\0", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|", "|>"),
    *("\u3000", "\u0301", "Ärger", "ß", "ÿ", "×", ".\n", "a!\n", "**", "#", '")'),
]
TRICKY_TEXTS = [
    "".join(random.Random(seed).choices(_PARTS, k=seed % 14)) for seed in range(3000)
]


def reference_token_counts(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return sort_rows(
        (doc_id, len(encoding)) for (doc_id, _), encoding in zip(rows, encodings)
    )


def test_token_counts_match_reference_tokenizer(spark):
    rows = [
        *enumerate(TRICKY_TEXTS),
        (-1, generate_text(100_000, 1)),
        (-2, "ab" * 50_000),
        *EDGE_CASE_ROWS,
    ]
    docs = add_conflicting_columns(documents(spark, rows), "n_tokens")
    counts_df = count_tokens(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    assert collect_results(counts_df, "doc_id", "n_tokens") == reference_token_counts(
        rows
    )


def test_common_words_skip_bpe_merges_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, [(1, "The cat sat, zxqvjk.<|endoftext|>")])
    counts_df = count_tokens(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    assert collect_results(counts_df, "n_whole") == [(6,)]
    assert collect_results(counts_df.filter("doc_id = 2"), "n_whole") == []


def test_vocabulary_entry_unreachable_by_merges_is_not_a_whole_token():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    assert WholeTokenCounter(tokenizer).count_all(["abc", "ab"]) == [(2, 0), (1, 1)]


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError):
        WholeTokenCounter(
            Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
        )


def test_chunk_cache_returns_all_values_when_full(monkeypatch):
    monkeypatch.setattr(chunks, "_REMEMBERED_CHUNKS", 2)
    cache_misses = []
    cache = chunks.ChunkCache(
        lambda keys: cache_misses.append(keys) or list(map(len, keys)), pa.int32()
    )
    for batch in (["a", "bb", "a", "x" * 99], ["ccc", "a"], ["ccc", "x" * 99]):
        values = cache.values_of(pa.array(batch, pa.large_string()))
        assert values.to_pylist() == list(map(len, batch))
    assert cache_misses == [["a", "bb", "x" * 99], ["ccc"], ["ccc", "x" * 99]]


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    rows = sample_rows(sample_dir, "doc_id", "text")
    byte_counts = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (doc_id, byte_counts[doc_id], n, n > 1024)
        for doc_id, n in reference_token_counts(rows)
    ]
    report = token_counts(spark, sample_dir)
    assert collect_results(report, *report.columns[:4]) == sort_rows(expected)
