import random
import re
from itertools import combinations, islice

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    sort_rows,
    generate_text,
    collect_results,
    sample_rows,
)
from trailkeep.llm.queries import span_dedup_plan
from trailkeep.llm.span_dedup import remove_repeated_spans, split_sentences

SENTENCE = re.compile(r"(?as)(?=.).*?(?:[.!?][!-/:-@\[-`{-~]*\s+|[\n。！？]\s*|\Z)")


def every_span(parts: list[str], size: int, min_chars: int) -> list[tuple]:
    candidates = combinations(range(len(parts) + 1), 2)
    return [
        (a, b)
        for a, b in candidates
        if b - a >= size and len("".join(parts[a:b])) >= min_chars
    ]


def shortest_spans(parts: list[str], size: int, min_chars: int) -> list[tuple]:
    spans = set()
    for i in range(len(parts) + 1):
        forward = ((i, stop) for stop in range(i + size, len(parts) + 1))
        backward = ((start, i) for start in range(i - size, -1, -1))
        for candidates in forward, backward:
            eligible = (
                (a, b) for a, b in candidates if len("".join(parts[a:b])) >= min_chars
            )
            spans.update(islice(eligible, 1))
    return sorted(spans)


def reference_span_dedup(
    rows, sizes, min_chars: int, span_fn=shortest_spans
) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        sentences, removed = SENTENCE.findall(text or ""), set()
        parts = [sentence.strip(" \t\n\v\f\r") for sentence in sentences]
        for start, stop in sorted(
            {bounds for size in sizes for bounds in span_fn(parts, size, min_chars)}
        ):
            span = tuple(parts[start:stop])
            if span in seen:
                removed.update(range(start, stop))
            seen.add(span)
        deduped_text = text and "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            sorted(removed),
            len(text or "") - len(deduped_text or ""),
        )
    return sort_rows(results[row] for row in rows)


def test_sentence_splitting_is_lossless(spark):
    sentences = [
        "Pi is 3.14, see a.b.  ",
        '"Really?!" ',
        "no stop\n\n ",
        "好。",
        "Wait... ",
        "End.",
    ]
    assert (
        spark.range(1).select(split_sentences(F.lit("".join(sentences)))).first()[0]
        == sentences
    )


def test_splits_only_on_sentence_terminators(spark):
    code_points = [*range(0xD800), *range(0xE000, 0x10100), 0x10FFFF]
    text = " ".join(map(chr, code_points))
    actual = (
        documents(spark, [(1, text)]).select(split_sentences(F.col("text"))).first()[0]
    )
    assert actual == SENTENCE.findall(text) and len(actual) == 8


def test_removes_only_later_occurrences(spark):
    passage = generate_text(24, 1)
    rows = [
        (2, f"Second one. {passage}\nBye."),
        (1, f"Mine. {passage}"),
        (3, "No. " * 5),
    ]
    actual = collect_results(
        remove_repeated_spans(documents(spark, rows)), "doc_id", "text", "removed"
    )
    assert actual == [
        (1, rows[1][1], []),
        (2, "Second one. Bye.", [1, 2, 3]),
        (3, rows[2][1], []),
    ]


@pytest.mark.parametrize(("sizes", "min_chars"), [((2, 3), 100), ((2,), 0)])
def test_span_dedup_matches_sequential_reference(spark, sizes, min_chars):
    rng = random.Random(1)
    sentence_pool = [
        "No.",
        "Ok!",
        *(generate_text(n, n).replace(".", "") + "?" for n in (2, 5, 9, 14, 20)),
    ]
    texts = [
        "".join(
            sentence + rng.choice([" ", "\n", "  "])
            for sentence in rng.choices(sentence_pool, k=n % 12)
        )
        for n in range(150)
    ]
    texts += [generate_text(40, 1)] * 3 + [
        f"{generate_text(100_000, 2)} {generate_text(50_000, 2)}"
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(40, 1)),
        *[(-1, generate_text(40, 3))] * 2,
        *EDGE_CASE_ROWS,
    ]
    result_df = remove_repeated_spans(
        add_conflicting_columns(documents(spark, rows), "removed"), sizes, min_chars
    )
    expected = reference_span_dedup(rows, sizes, min_chars)
    assert (
        collect_results(result_df, "doc_id", "text", "removed", "n_removed_chars")
        == expected
    )


@pytest.mark.parametrize("words_per_line", [1, 3])
def test_removes_entire_duplicate_passage_of_short_lines(spark, words_per_line):
    passage = "".join(
        f"{generate_text(words_per_line, n)}\n" for n in range(60 // words_per_line)
    )
    rows = [
        (1, f"Mine.\n{passage}"),
        (2, f"Second one.\n{passage}Bye."),
        (3, f"Mine.\n{passage}"),
    ]
    actual = collect_results(
        remove_repeated_spans(documents(spark, rows)), "doc_id", "text"
    )
    assert actual == [rows[0], (2, "Second one.\nBye."), (3, "")]


def test_removes_repeated_spans_of_every_size_including_short_boundary_sentences(spark):
    rng = random.Random(2)
    sentence_pool = [generate_text(rng.choice([1, 1, 1, 2, 8]), n) for n in range(400)]
    texts = [
        "\n".join(sentence_pool[(start := rng.randrange(400)) : start + n % 25])
        for n in range(100)
    ]
    texts += [
        f"{n}.\nHi\nAll\n{generate_text(24, 1)}\nSo\nOh\nNo\nOk\n{n}" for n in range(2)
    ]
    texts += [
        "".join(f"\n{chr(0x4E00 + n * k)}" for n in range(k))
        for k in (99, 99, 100, 100)
    ]
    rows = [*enumerate(texts), (-1, "a\n" * 130)]
    result_df = remove_repeated_spans(documents(spark, rows))
    expected = reference_span_dedup(rows, (2, 3), 100, every_span)
    assert (
        collect_results(result_df, "doc_id", "text", "removed", "n_removed_chars")
        == expected
    )


def test_keeps_one_occurrence_when_documents_share_an_id(spark):
    docs = documents(
        spark, [(1, f"A. {generate_text(24, 1)}"), (1, f"B. {generate_text(24, 1)}")]
    )
    assert sorted(collect_results(remove_repeated_spans(docs), "removed")) == [
        ([],),
        ([1, 2, 3],),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_results(remove_repeated_spans(documents(spark, [])), "text") == []


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    reference_rows = reference_span_dedup(
        sample_rows(sample_dir, "doc_id", "text"), (2, 3), 100
    )
    report = span_dedup_plan(spark, sample_dir)
    expected = [
        (doc_id, text, len(removed), n_removed_chars)
        for doc_id, text, removed, n_removed_chars in reference_rows
    ]
    assert collect_results(report, *report.columns) == sort_rows(expected)
