from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    apply_random_edits,
    generate_text,
    collect_results,
    words,
)
from trailkeep.llm.fingerprints import (
    add_fingerprints,
    to_hex,
    fingerprint_similarity,
    order_minhash,
)


def to_int32(digest):
    return F.shiftright(F.shiftleft(digest, 32), 32)


def salt_hash(value, salt):
    return F.when(salt == 0, value).otherwise(
        value.bitwiseXOR(to_int32(F.xxhash64(value, salt)))
    )


def reference_minhash_slots(docs, kmer_words, tuple_size, permutations, bins) -> dict:
    """Compute reference Order MinHash slots using one row per k-mer and permutation."""
    tokens = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    doc_window = Window.partitionBy("doc_id").orderBy("at")
    kmer = to_int32(
        F.xxhash64(
            *(F.lead("word", offset).over(doc_window) for offset in range(kmer_words))
        )
    )
    occurrence = (
        F.row_number().over(Window.partitionBy("doc_id", "kmer").orderBy("at")) - 1
    )
    value = salt_hash(salt_hash(F.col("kmer"), -F.col("occurrence")), F.col("seed") - 1)
    slot = (F.col("seed") - 1) * bins + F.floor((F.col("value") + 2**31) * bins / 2**32)
    slot_hashes_df = (
        docs.select("doc_id", F.posexplode(tokens).alias("at", "word"))
        .withColumn("kmer", kmer)
        .withColumn("occurrence", occurrence)
        .withColumn("seed", F.explode(F.sequence(F.lit(1), F.lit(permutations))))
        .withColumn("value", value)
        .withColumn("slot", slot)
        .withColumn(
            "rank", F.rank().over(Window.partitionBy("doc_id", "slot").orderBy("value"))
        )
        .filter(F.col("rank") <= tuple_size)
        .groupBy("doc_id", "slot")
        .agg(F.hash(F.sort_array(F.collect_list(F.struct("at", "value")))["value"]))
    )
    slots = defaultdict(lambda: [None] * (permutations * bins))
    for doc_id, slot_index, digest in collect_rows(slot_hashes_df):
        slots[doc_id][slot_index] = digest
    return slots


def mean_similarity(spark, pairs, **minhash_params) -> float:
    docs = documents(spark, [(0, *pair) for pair in pairs], "other")
    fingerprints = (
        order_minhash(F.col(name), **minhash_params) for name in ("text", "other")
    )
    return np.mean(collect_rows(docs.select(fingerprint_similarity(*fingerprints))))


@pytest.mark.parametrize("shape", [(2, 2, 3, 16), (1, 3, 8, 1), (3, 1, 1, 4)])
def test_fingerprints_match_reference(spark, shape):
    texts = [generate_text(size, size) for size in (1, 2, 3, 15, 16, 17, 64, 900)]
    texts += ["a b " * 200, " x\n\tx  x ", "", None, generate_text(40_000, 1)]
    docs = documents(spark, list(enumerate(texts)))
    expected = reference_minhash_slots(docs, *shape)
    actual = collect_rows(docs.select("doc_id", order_minhash(F.col("text"), *shape)))
    assert dict(actual) == {doc_id: expected[doc_id] for doc_id in range(len(texts))}


def test_similarity_decreases_with_edit_count(spark):
    texts = [generate_text(400, seed) for seed in range(20)]
    means = [
        mean_similarity(spark, [(t, apply_random_edits(t, n, 1)) for t in texts])
        for n in (0, 5, 40, 150)
    ]
    assert means[0] == 1 and means[1] > 0.85 and all(np.diff(means) < -0.04)
    assert mean_similarity(spark, zip(texts, texts[1:])) < 0.01


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    token_lists = [words(600, seed) for seed in range(20)]
    swapped = [(" ".join(w), " ".join(w[300:] + w[:300])) for w in token_lists]
    doubled = [(" ".join(w), " ".join(w + w)) for w in token_lists]
    assert mean_similarity(spark, swapped, kmer_words=1, tuple_size=1) == 1
    assert mean_similarity(spark, swapped) == pytest.approx(0.5, abs=0.06)
    assert mean_similarity(spark, doubled) == pytest.approx(0.25, abs=0.06)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = add_fingerprints(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "fingerprint")
    )
    fingerprint = F.col("fingerprint")
    result_df = docs.withColumns(
        {
            "hex": to_hex(fingerprint),
            "same": fingerprint_similarity(fingerprint, fingerprint),
        }
    )
    actual = collect_results(result_df, "text", "hex", "same")
    assert (
        len(actual) == len(EDGE_CASE_ROWS)
        and len({len(hex_digest) for _, hex_digest, _ in actual}) == 1
    )
    for text, hex_digest, self_similarity in actual:
        assert self_similarity == 1 and (int(hex_digest, 16) == 0) == (
            not (text or "").strip()
        )
    assert collect_results(add_fingerprints(documents(spark, [])), "fingerprint") == []
