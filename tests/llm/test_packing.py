import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    sort_rows,
    generate_text,
    collect_results,
    sample_rows,
)
from tests.llm.test_token_counts import TRICKY_TEXTS
from trailkeep.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from trailkeep.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from trailkeep.llm.queries import packing_plan
from trailkeep.llm.tables import resolve_tokenizer_path


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def min_bins(remaining: tuple, free_space: int) -> int:
        bin_counts = (
            (size > free_space)
            + min_bins(
                remaining[:i] + remaining[i + 1 :],
                (free_space if size <= free_space else capacity) - size,
            )
            for i, size in enumerate(remaining)
        )
        return min(bin_counts, default=0)

    return min_bins(tuple(sorted(sizes)), 0)


def reference_pieces(rows, tokenizer_path: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return sort_rows(pieces)


def validate_and_count_sequences(placements: list[tuple], capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@settings(max_examples=400)
@given(
    st.lists(st.integers(1, 30), max_size=10)
    | st.lists(st.integers(6, 16), max_size=11)
)
def test_pack_bins_finds_optimal_packing(sizes):
    bins = pack_bins(sizes, 30, max_steps=10**6)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert bin_count_lower_bound(sizes, 30) <= len(bins) == optimal_bin_count(sizes, 30)


def test_pack_bins_beats_best_fit_and_falls_back_with_zero_steps():
    sizes = random.Random(1).choices(range(300, 1900), k=2000)
    best_fit_count = len(best_fit_decreasing(sizes, 4096))
    assert len(pack_bins(sizes, 4096, max_steps=0)) == best_fit_count
    assert len(pack_bins(sizes, 4096, max_steps=20_000)) < best_fit_count


def test_pack_bins_is_no_worse_than_best_fit_at_step_limit():
    sizes = random.Random(1).choices(range(900, 1900), k=2000)
    assert len(pack_bins(sizes, 4096, max_steps=20_000)) <= len(
        best_fit_decreasing(sizes, 4096)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    rows = [
        *enumerate([*TRICKY_TEXTS, generate_text(50_000, 1), "a " * 63, "a " * 64]),
        *EDGE_CASE_ROWS,
    ]
    docs = add_conflicting_columns(documents(spark, rows), "ids")
    pieces = tokenize_and_split(docs, resolve_tokenizer_path(name), 64, end_id=1)
    assert collect_results(pieces, *pieces.columns) == reference_pieces(
        rows, resolve_tokenizer_path(name), 64
    )


def test_encodes_full_text_when_tokenizer_merges_across_words(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    path = str(tmp_path / "t")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(path)
    rows = [(1, generate_text(40, 1)), *EDGE_CASE_ROWS]
    pieces = tokenize_and_split(documents(spark, rows), path, 64, end_id=1)
    assert collect_results(pieces, *pieces.columns) == reference_pieces(rows, path, 64)


def test_sequences_contain_every_piece_at_its_offset(spark):
    rows = [*((seed, generate_text(seed, seed)) for seed in range(60)), *EDGE_CASE_ROWS]
    pieces = tokenize_and_split(
        documents(spark, rows),
        resolve_tokenizer_path("word_bpe_49k.json"),
        100,
        end_id=1,
    )
    packed_df = pack_pieces(pieces, 100, group_size=40)
    sequences = dict(
        collect_results(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    placements = collect_results(packed_df, "sequence_id", "offset", "length", "ids")
    assert validate_and_count_sequences([row[:3] for row in placements], 100) == len(
        sequences
    )
    assert all(
        sequences[sequence_id][4 * offset :].startswith(ids)
        for sequence_id, offset, _, ids in placements
    )
    assert collect_results(packed_df, *pieces.columns) == collect_results(
        pieces, *pieces.columns
    )


def test_duplicates_are_distributed_across_groups_and_invalid_lengths_are_unassigned(
    spark,
):
    lengths = [(5,)] * 1000 + [(None,), (0,), (11,)]
    pieces = add_conflicting_columns(
        spark.createDataFrame(lengths, "length long"), "sequence_id", "offset"
    )
    placements = collect_results(
        pack_pieces(pieces, 10, group_size=251), "sequence_id", "offset", "length"
    )
    valid_placements = [row for row in placements if row[2] == 5]
    assert 500 <= validate_and_count_sequences(valid_placements, 10) <= 502
    assert {sequence_id % 4 for sequence_id, _, _ in valid_placements} == {0, 1, 2, 3}
    assert [row[:2] for row in placements if row[2] != 5] == [(None, None)] * 3


def test_packing_is_independent_of_input_order(spark, with_settings):
    pieces = spark.range(600, numPartitions=6).selectExpr("id", "id % 3 + 2 AS length")
    packed_df = pack_pieces(pieces.filter("id % 100 < id / 6"), 10)
    results = []
    for max_partition_bytes in ("1g", "300"):
        with with_settings({"spark.sql.files.maxPartitionBytes": max_partition_bytes}):
            results.append(
                collect_results(packed_df.select("*"), "id", "sequence_id", "offset")
            )
    assert results[0] == results[1]


def test_empty_input_returns_no_rows(spark):
    pieces = tokenize_and_split(
        documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 64, end_id=1
    )
    assert collect_results(assemble_sequences(pack_pieces(pieces, 64)), "ids") == []


def test_packing_plan_is_complete_and_optimal_on_sample_data(spark, sample_dir):
    rows = sample_rows(sample_dir, "doc_id", "text")
    pieces = reference_pieces(rows, resolve_tokenizer_path("word_bpe_49k.json"), 4096)
    plan = packing_plan(spark, sample_dir)
    expected = sort_rows((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert collect_results(plan, *plan.columns[:5]) == expected
    sequence_count = validate_and_count_sequences(
        collect_results(plan, "sequence_id", "offset", "length"), 4096
    )
    assert sequence_count == bin_count_lower_bound([piece[3] for piece in pieces], 4096)
