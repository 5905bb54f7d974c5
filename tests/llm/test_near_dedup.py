import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    collect_results,
    words,
)
from trailkeep.llm import near_dedup
from trailkeep.llm.components import smallest_reachable
from trailkeep.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from trailkeep.llm.shingles import JaccardMatcher, MinMaxHasher


def shingle_set(text) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def reference_near_dedup(rows, threshold_pct: int) -> list[tuple]:
    shingles = [shingle_set(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    expected = []
    for idx, members in connected_components(range(len(rows)), edges).items():
        min_doc_id = min({rows[member][0] for member in members} - {None}, default=None)
        expected.append(
            (rows[idx][0], len(shingles[idx]), min_doc_id, min_doc_id == rows[idx][0])
        )
    return sort_rows(expected)


def build_edge_case_corpus() -> list[tuple]:
    """Build rows with borderline duplicates, a transitive chain, a shared passage and exact ties."""
    base = generate_text(160, 1)
    passage = generate_text(90, 2)
    chain = words(400, 3)
    tie = words(24, 4)
    texts = [apply_random_edits(base, seed % 6, seed) for seed in range(150)]
    texts += [
        " ".join(base.split()[seed % 29 : 160 - seed % 31]) for seed in range(0, 600, 7)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_text(4 + seed % 40, 100 + seed)} {passage}" for seed in range(120)
    ]
    texts += [" ".join(tie), " ".join(tie[:21]), " ".join(tie[4:])]
    texts += ["Short One", "short\tone ", "É one", "é one", "a b", "a b"]
    texts += [
        generate_text(60_000, 5),
        apply_random_edits(generate_text(60_000, 5), 300, 1),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), (None, base), *EDGE_CASE_ROWS]


def test_components_match_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_TEXTS", 20)
    rows = build_edge_case_corpus()
    result_df = find_near_duplicates(
        add_conflicting_columns(documents(spark, rows), "kept", "component_id"), 0.85
    )
    expected = reference_near_dedup(rows, 85)
    assert (
        collect_results(result_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_keeps_exactly_one_row_per_component(spark):
    base = generate_text(200, 1)
    rows = [
        (5, base),
        (3, apply_random_edits(base, 1, 1)),
        (3, apply_random_edits(base, 1, 1)),
        (None, base),
        *EDGE_CASE_ROWS,
    ]
    deduped_df = drop_near_duplicates(add_conflicting_columns(documents(spark, rows)))
    assert collect_results(deduped_df, "doc_id", "text") == sort_rows(
        {rows[1], *EDGE_CASE_ROWS}
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_results(find_near_duplicates(documents(spark, [])), "component_id")
        == []
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        find_near_duplicates(documents(spark, []), threshold=0)


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    hasher, estimates = MinMaxHasher(0.8, 1e-7), []
    for seed in range(1500):
        union = np.random.default_rng(seed).integers(0, 2**64, 4, np.uint64)
        estimates.append(
            (hasher.signature(union[:3]) == hasher.signature(union[1:])).mean()
        )
    independent_variance = 0.25 / hasher.signature(union).size
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.003)
    assert np.var(estimates) < 0.8 * independent_variance


def test_band_collision_rate_at_threshold_matches_expected_probability():
    matcher = JaccardMatcher(Fraction(4, 5), 5)
    hasher = MinMaxHasher(0.8, 1e-7)
    collision_rates = []
    for seed in range(300):
        pair = (" ".join(words(104, seed)[:count]) for count in (104, 84))
        left_keys, right_keys = (
            hasher.band_keys(matcher.shingles(text)) for text in pair
        )
        collision_rates.append((left_keys == right_keys).mean())
    assert min(collision_rates) > 0 and np.mean(collision_rates) == pytest.approx(
        0.8**6, abs=0.02
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 400)), (7, 7)]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    components = connected_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    result_df = smallest_reachable(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(collect_rows(result_df)) == sorted(expected)
