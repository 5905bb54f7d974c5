import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    add_conflicting_columns,
    documents,
    generate_text,
    collect_results,
    sample_rows,
)
from trailkeep.llm import language as language_id
from trailkeep.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
    make_codewords,
)
from trailkeep.llm.queries import document_languages

LABELLED_ROWS = [
    (seed, generate_text(40, seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(60)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "xx"),
        (2, "123", "yy"),
        (None, generate_text(40, 1), None),
    ]
    return fit_language_model(
        add_conflicting_columns(documents(spark, LABELLED_ROWS + invalid_rows, "lang")),
        200,
    )


@pytest.mark.parametrize(("languages", "corrected"), [(2, 0), (4, 1), (6, 7), (40, 8)])
def test_decode_corrects_bit_errors(languages, corrected):
    codewords = make_codewords(languages)
    num_bits = codewords.shape[1]
    model = LanguageModel(
        range(languages), codewords, np.full(codewords.shape, 1 / num_bits), None
    )
    for language, codeword in enumerate(codewords):
        margins = 3.0 * codeword
        margins[np.random.default_rng(language).permutation(num_bits)[:corrected]] *= -1
        assert model.decode(margins).argmax() == language


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([2.0, -2.0])
    for bit_weights, language in (([0.9, 0.1], 0), ([0.1, 0.9], 1)):
        model = LanguageModel(
            "ab", codewords, np.array([bit_weights, bit_weights]), None
        )
        assert model.decode(margins).argmax() == language


def test_identifies_unseen_texts_despite_conflicting_columns(spark, model):
    rows = [
        (size, generate_text(size, 999, lang), lang)
        for lang in SYLLABLES
        for size in (3, 30, 300)
    ]
    docs = add_conflicting_columns(
        documents(spark, rows, "truth"), "lang", "score", "lang_pred"
    )
    for label, *actual in collect_results(
        identify_language(docs, model), "truth", "lang_pred", "ambiguous"
    ):
        assert actual == [label, False]
    assert list(model.languages) == sorted(SYLLABLES)


def test_long_text_is_not_truncated(spark, model):
    docs = documents(
        spark,
        [(1, f"{generate_text(20_000, 1, 'en')} {generate_text(200_000, 2, 'de')}")],
    )
    assert collect_results(identify_language(docs, model), "lang_pred") == [("de",)]


def test_unknown_script_is_ambiguous(spark, model):
    docs = documents(spark, [(1, "今天天气很好我们去公园")])
    assert collect_results(identify_language(docs, model), "ambiguous") == [(True,)]


def test_handles_edge_case_rows(spark, model):
    predictions_df = identify_language(documents(spark, EDGE_CASE_ROWS), model)
    actual = collect_results(predictions_df, "text", "lang_pred", "score", "ambiguous")
    assert len(actual) == len(EDGE_CASE_ROWS)
    for text, language, score, ambiguous in actual:
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 0 < score <= 1
        else:
            assert (language, score, ambiguous) == ("und", 0, True)


def test_fit_ignores_row_order_and_duplicates(spark, model):
    rows = LABELLED_ROWS[::-1] + LABELLED_ROWS[:1] * 500
    refitted_model = fit_language_model(documents(spark, rows, "lang"), 200)
    assert np.array_equal(refitted_model.classifiers, model.classifiers)


def test_handles_zero_or_one_language_and_empty_input(spark, model):
    docs = documents(spark, LABELLED_ROWS[:1], "lang")
    for training_df, expected in ((docs.limit(0), ("und", 0.0)), (docs, ("en", 1.0))):
        predictions_df = identify_language(docs, fit_language_model(training_df))
        assert collect_results(predictions_df, "lang_pred", "score") == [expected]
    assert collect_results(identify_language(docs.limit(0), model), "lang_pred") == []


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = dict(sample_rows(sample_dir, "doc_id", "lang"))
    actual = collect_results(
        document_languages(spark, sample_dir), "doc_id", "held_out", "lang_pred"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _ in actual
    )
    is_correct = [
        language == labels[doc_id] for doc_id, held_out, language in actual if held_out
    ]
    assert len(actual) == len(labels) and np.mean(is_correct) >= 0.99


def test_fit_avoids_copying_sample_and_releases_memory(spark, monkeypatch):
    docs = documents(spark, LABELLED_ROWS, "lang")
    original_to_arrow = type(docs).toArrow
    original_fit_bits = language_id._fit_bits
    captured, samples_at_release = {}, []

    def spy_to_arrow(df):
        sample = original_to_arrow(df)
        captured.update(
            sample=weakref.ref(sample),
            size=sample.nbytes,
            held=pa.total_allocated_bytes(),
        )
        return sample

    def spy_fit_bits(examples, bits):
        assert pa.total_allocated_bytes() - captured["held"] < captured["size"] / 2
        return original_fit_bits(examples, bits)

    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    monkeypatch.setattr(language_id, "_fit_bits", spy_fit_bits)
    monkeypatch.setattr(
        language_id,
        "release_memory",
        lambda: samples_at_release.append(captured["sample"]()),
        raising=False,
    )
    assert list(fit_language_model(docs, 200).languages) == sorted(SYLLABLES)
    assert samples_at_release == [None]


@pytest.mark.parametrize("repeats", [1, 300, 70_000])
def test_serialized_examples_preserve_ngram_weights(repeats):
    text = repeats * "ab "
    ngrams, counts = language_id._deserialize_counts(
        *map(pa.py_buffer, language_id._examples(text)[0])
    )
    expected_ngrams, expected_weights = language_id.ngram_features(text)
    assert np.array_equal(ngrams, expected_ngrams)
    assert np.array_equal(language_id._weights(counts), expected_weights)
