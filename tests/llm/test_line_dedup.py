import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    collect_results,
    sample_rows,
    words,
)
from trailkeep.llm.line_dedup import drop_template_lines
from trailkeep.llm.queries import line_dedup_plan


def parse_fields(line: str) -> list[tuple]:
    raw_tokens = re.findall(r"(?a)\S+", line)
    masked_tokens = [
        "<*>" if re.search("[0-9@]|://", token) else token for token in raw_tokens
    ]
    tokens = (
        masked_tokens if any(map(str.isalpha, "".join(masked_tokens))) else raw_tokens
    )
    group_key = (len(tokens), *tokens[:2])
    return [(group_key, pos, token) for pos, token in enumerate(tokens)]


def reference_line_dedup(rows, min_texts: int, keep_first: bool = False) -> list[tuple]:
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    texts = list(dict.fromkeys(text for _, text in sorted_rows if text))
    all_lines = (line for text in texts for line in text.split("\n"))
    support = Counter(field for line in all_lines for field in parse_fields(line))

    def extract_template(line: str) -> frozenset | None:
        fields = parse_fields(line)
        counts = sorted((support[field] for field in fields), reverse=True)
        quantile_support = counts[math.ceil(7 * len(fields) / 10) - 1] if fields else 0
        min_support = max(min_texts, quantile_support // 2 + 1)
        return (
            frozenset(f for f in fields if support[f] >= min_support)
            if quantile_support >= min_texts
            else None
        )

    texts_by_template = defaultdict(list)
    for text in texts:
        for template in set(map(extract_template, text.split("\n"))) - {None}:
            texts_by_template[template].append(text)

    def clean_document(doc_id, text) -> tuple:
        lines = (text or "").split("\n")
        matches_per_line = [texts_by_template[extract_template(line)] for line in lines]
        keep_mask = [
            len(matches) < min_texts or keep_first and matches[0] == text
            for matches in matches_per_line
        ]
        cleaned_text = "\n".join(line for line, keep in zip(lines, keep_mask) if keep)
        return doc_id, text and cleaned_text, keep_mask.count(False)

    return sort_rows(clean_document(*row) for row in rows)


def test_masks_variable_fields_and_preserves_prose(spark):
    names = words(6, 1)
    rows = [
        (
            n,
            f"Posted by {name} on 2020-01-0{n} in the news\nIt was {generate_text(6, n)}\n\nPage {n} of 9",
        )
        for n, name in enumerate(names)
    ]
    dropped = [
        {"line": 0, "template": "Posted by <*> on <*> in the news"},
        {"line": 3, "template": "Page <*> of <*>"},
    ]
    actual = collect_results(
        drop_template_lines(documents(spark, rows)), "doc_id", "text", "dropped"
    )
    assert actual == [(n, f"It was {generate_text(6, n)}\n", dropped) for n in range(6)]


def test_similarity_threshold_is_relative_to_line_length(spark):
    def make_line(length: int, variable_positions, value: str) -> str:
        fixed_words = words(length, length)
        return " ".join(
            value if pos in variable_positions else word
            for pos, word in enumerate(fixed_words)
        )

    template_specs = [
        (16, range(3, 16, 4)),
        (18, range(3, 18, 6)),
        (40, range(3, 40, 8)),
    ]
    template_specs += [
        (80, range(3, 80, 16)),
        (100, range(70, 100)),
        (3000, range(3, 3000, 10)),
    ]
    rows, expected = [], []
    for n, value in enumerate(words(6, 1)):
        dissimilar_line = make_line(200, range(100, 161), value)
        rows.append(
            (
                n,
                "\n".join(
                    [
                        *(make_line(*spec, value) for spec in template_specs),
                        dissimilar_line,
                    ]
                ),
            )
        )
        dropped = [
            {"line": i, "template": make_line(*spec, "<*>")}
            for i, spec in enumerate(template_specs)
        ]
        expected.append((n, dissimilar_line, dropped))
    cleaned_df = drop_template_lines(documents(spark, rows))
    assert collect_results(cleaned_df, "doc_id", "text", "dropped") == expected


def test_preserves_duplicate_docs_numeric_lines_and_repeats_within_doc(spark):
    rows = [(n, "A much copied text.\nIts second line.") for n in range(9)]
    rows += [(10 + n, f"{n} {n * n} {n + 1}") for n in range(9)] + [
        (20, "Sing it again\n" * 9)
    ]
    assert collect_results(
        drop_template_lines(documents(spark, rows)), "doc_id", "text"
    ) == sort_rows(rows)


@pytest.mark.parametrize("keep_first", [False, True])
def test_line_dedup_matches_reference(spark, keep_first):
    rng = random.Random(1)
    base_lines = [
        "",
        " ",
        "Home",
        "mail a@b.example now",
        *(generate_text(n, n) for n in (4, 9, 16, 50)),
    ]

    def generate_line() -> str:
        return apply_random_edits(
            rng.choice(base_lines), rng.choice([0, 0, 1]), rng.randrange(9)
        )

    texts = ["\n".join(generate_line() for _ in range(n % 7)) for n in range(120)]
    texts += [
        "\n".join(
            [
                *(generate_text(5, n) for n in range(20_000)),
                generate_text(60_000, 1),
                "Home\r",
            ]
        )
    ]
    rows = [
        *enumerate(texts),
        (None, "Home\nAway"),
        *[(-1, "Here\nHome")] * 2,
        *EDGE_CASE_ROWS,
    ]
    docs = add_conflicting_columns(documents(spark, rows), "dropped")
    cleaned_df = drop_template_lines(docs, min_texts=4, keep_first=keep_first)
    actual = [
        (*row[:2], len(row[2]))
        for row in collect_results(cleaned_df, "doc_id", "text", "dropped")
    ]
    assert sort_rows(actual) == reference_line_dedup(rows, 4, keep_first)


def test_handles_empty_input(spark):
    assert collect_results(drop_template_lines(documents(spark, [])), "text") == []


def test_report_matches_reference_on_sample(spark, sample_dir):
    report_df = line_dedup_plan(spark, sample_dir)
    expected = reference_line_dedup(sample_rows(sample_dir, "doc_id", "text"), 5)
    assert collect_results(report_df, *report_df.columns) == expected
