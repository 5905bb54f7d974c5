import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    collect_results,
    sample_rows,
)
from trailkeep.llm.decontamination import (
    PieceIndex,
    find_best_match,
    find_contamination,
    add_long_line_items,
)
from trailkeep.llm.queries import benchmark_leaks

word_lists = st.lists(st.sampled_from("abc"), max_size=90)


def reference_best_match(pattern, tokens) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, token in enumerate(tokens, 1):
        prev_column, column = column, [0]
        for row, pattern_token in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_token != token)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


def reference_matches(text, items, max_edit_percent: int) -> list[tuple]:
    matches = []
    for item_id, item in set(items):
        pattern, tokens = (
            re.findall(r"\w+", (value or "").casefold()) for value in (item, text)
        )
        edits, end = reference_best_match(pattern, tokens)
        if pattern and edits <= max_edit_percent * len(pattern) // 100:
            matches.append((item_id, edits, len(pattern), end))
    return sort_rows(matches)


def create_items_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300)
@given(word_lists.filter(len), word_lists)
def test_bit_parallel_edit_distance_matches_reference(pattern, tokens):
    assert find_best_match(pattern, tokens) == reference_best_match(pattern, tokens)


@settings(max_examples=300)
@given(
    st.lists(word_lists, max_size=4), word_lists, st.sampled_from([0, 10, 20, 35, 60])
)
def test_piece_index_finds_all_matches_within_edit_threshold(
    patterns, tokens, max_edit_percent
):
    items = list(enumerate(map(" ".join, patterns)))
    text = " ".join(tokens)
    actual = PieceIndex(items, max_edit_percent / 100).matches(text)
    assert sort_rows(actual) == reference_matches(text, items, max_edit_percent)


def test_cjk_ideographs_are_matched_per_character():
    index = PieceIndex([(1, "今天天气很好我们去公园")], 0.2)
    assert index.matches("他说今天天气真好我们去公园吧") == [(1, 1, 11, 13)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_detects_contamination_regardless_of_block_size(spark, block_bytes):
    items = [(item_id, generate_text(30, item_id)) for item_id in range(3)]
    items += [items[0], (None, generate_text(20, 7)), (8, None), (9, "?!")]
    rows = [
        (
            edits,
            f"{generate_text(20, 50)} {apply_random_edits(items[edits % 3][1], edits, edits)} {generate_text(9, 51)}",
        )
        for edits in range(14)
    ]
    rows += [
        (20, items[1][1].upper().replace(" ", ",\n")),
        (21, f"{generate_text(20, 7)} {items[2][1]}"),
    ]
    rows += EDGE_CASE_ROWS
    docs = add_conflicting_columns(documents(spark, rows), "matches", "contaminated")
    result_df = find_contamination(
        docs, create_items_df(spark, items), block_bytes=block_bytes
    )
    actual = collect_results(result_df, "doc_id", "text", "contaminated", "matches")
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    for _, text, contaminated, matches in actual:
        expected = reference_matches(text, items, 20)
        assert sort_rows(tuple(match.values()) for match in matches) == expected
        assert contaminated == bool(expected)
    assert 9 <= sum(row[2] for row in actual) < 16


def test_detects_contamination_at_end_of_long_text(spark):
    docs = documents(
        spark, [(1, f"{generate_text(300_000, 1)} {generate_text(30, 2)}")]
    )
    items_df = create_items_df(spark, [(5, generate_text(30, 2))])
    ((matches,),) = collect_results(find_contamination(docs, items_df), "matches")
    assert matches == [
        {"item_id": 5, "edits": 0, "item_words": 30, "end_word": 300_030}
    ]


def test_long_line_items_detect_partial_contamination(spark):
    items_df = create_items_df(
        spark,
        [(1, f"{generate_text(16, 1)}\n{generate_text(24, 2)}\n{generate_text(4, 3)}")],
    )
    docs = documents(spark, [(1, generate_text(16, 1)), (2, generate_text(4, 3))])
    assert collect_results(find_contamination(docs, items_df), "contaminated") == [
        (False,),
        (False,),
    ]
    line_matches_df = find_contamination(docs, add_long_line_items(items_df))
    assert collect_results(line_matches_df, "doc_id", "contaminated") == [
        (1, True),
        (2, False),
    ]


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, "a b")])
    items_df = create_items_df(spark, [(1, "a b")])
    assert collect_results(find_contamination(docs.limit(0), items_df), "doc_id") == []
    assert collect_results(
        find_contamination(docs, items_df.limit(0)), "contaminated"
    ) == [(False,)]


def test_report_flags_exact_matches_in_sample_with_few_extras(spark, sample_dir):
    items = [text for (text,) in sample_rows(sample_dir, "text", table="benchmark")]
    rows = sample_rows(sample_dir, "doc_id", "text")
    exact_matches = {
        (doc_id,) for doc_id, text in rows if any(item in text for item in items)
    }
    flagged = set(
        collect_results(
            benchmark_leaks(spark, sample_dir).filter("contaminated"), "doc_id"
        )
    )
    assert (
        exact_matches
        and exact_matches <= flagged
        and len(flagged) <= 1.1 * len(exact_matches)
    )
