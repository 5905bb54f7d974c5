"""Sentence-level span deduplication that keeps the first occurrence of each span.

The shortest span starting at each sentence and the shortest span ending there are hashed.
Together these cover every longer span. Only the hashes are joined across the corpus, and the texts
are shuffled once, to join them with the indices of the sentences to remove.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.llm.distinct import NULL_ID_SENTINEL, DistinctTexts
from trailkeep.llm.expressions import (
    negated_char_class,
    let,
    text_or_empty,
    remove_at_positions,
)
from trailkeep.llm.lanes import with_salted_aggregates
from trailkeep.sources.folders import checkpoint_to_parquet

_SENTENCE_TERMINATORS = ".!?\n。！？"
_SENTENCE_BODY = f"(?>{negated_char_class(_SENTENCE_TERMINATORS)}*)"
_END_PUNCTUATION = r"[.!?]\p{Punct}*+"
_SENTENCE = rf"(?!\z){_SENTENCE_BODY}(?:{_END_PUNCTUATION}(?!\s){_SENTENCE_BODY})*+(?:{_END_PUNCTUATION}|[。！？])?\s*+"


def remove_repeated_spans(
    docs_df: DataFrame, span_sizes: Sequence[int] = (2, 3), min_chars: int = 100
) -> DataFrame:
    """Remove sentences from ``text`` that are covered by a duplicate of an earlier span.

    A span is ``min(span_sizes)`` or more consecutive sentences, as many as needed to reach
    ``min_chars`` characters; shorter sequences also recur in unrelated texts. Spans are ordered by
    ``doc_id`` and position and are evaluated on the original input, so duplicates within a single
    text also count.

    A sentence ends at a newline, at ``.``, ``!`` or ``?`` (plus any further punctuation) followed
    by whitespace, or at a CJK terminator. Trailing whitespace belongs to the sentence but is not
    compared. Adds ``removed`` (sorted, zero-based sentence indices) and ``n_removed_chars``.

    Null and empty texts are unchanged, and a text with every sentence removed becomes empty. A
    null ``doc_id`` sorts last, and different texts with the same ID are ordered by hash. Duplicate
    rows of a document get the same result. Texts are never truncated, and empty input produces an
    empty result.
    """
    distinct_texts = DistinctTexts.of(
        docs_df, _extract_spans(text_or_empty(), min(span_sizes), min_chars)
    )
    spans_df = distinct_texts.table.select("text_id", F.inline("features"))
    counted_df = with_salted_aggregates(
        spans_df, "hash", "text_id", F.col("uses") > 1, uses=F.count("*")
    )
    duplicate_spans_df = checkpoint_to_parquet(counted_df.drop("uses"))
    position = F.struct("text_id", "start")
    removals_df = (
        with_salted_aggregates(
            duplicate_spans_df, "hash", "text_id", first=F.min(position)
        )
        .filter(position != F.col("first"))
        .groupBy("text_id")
        .agg(
            _covered_sentences(F.collect_list(F.struct("start", "size"))).alias("lost")
        )
    )
    duplicate_texts_df = distinct_texts.table.filter(F.col("copies") > 1)
    duplicate_texts_df = duplicate_texts_df.select(
        "text_id", _covered_sentences(F.col("features")).alias("lost_by_copies")
    )
    return distinct_texts.annotate(
        removals_df.join(duplicate_texts_df, "text_id", "full"),
        _build_deduplicated_result,
    )


def split_sentences(text: Column) -> Column:
    """Split text into sentences, keeping trailing whitespace so that the split is lossless."""
    return F.regexp_extract_all(text, F.lit(_SENTENCE), 0)


def _extract_spans(text: Column, min_sentences: int, min_chars: int) -> Column:
    """Return (start, size, hash) for the shortest spans starting and ending at each sentence."""

    def build_spans(hashes: Column, stops: Column) -> Column:
        def build_spans_at(stop: Column, start: Column) -> Column:
            def build_span(size: Column) -> Column:
                digest = F.xxhash64(F.slice(hashes, start + 1, size))
                return F.struct(
                    start.alias("start"), size.alias("size"), digest.alias("hash")
                )

            # This is the latest valid start for every stop before that of the next sentence's span.
            last_stop = F.greatest(
                stop, F.coalesce(F.get(stops, start + 1) - 1, F.size(hashes))
            )
            return F.transform(F.sequence(stop - start, last_stop - start), build_span)

        return F.flatten(F.transform(stops, build_spans_at))

    def sentences_to_spans(sentences: Column) -> Column:
        stops = let(
            F.transform(sentences, F.length),
            lambda lengths: _span_ends(lengths, min_sentences, min_chars),
        )
        hashes = F.transform(sentences, lambda sentence: F.xxhash64(sentence))
        return let(
            hashes,
            lambda bound_hashes: let(
                stops, lambda bound_stops: build_spans(bound_hashes, bound_stops)
            ),
        )

    trimmed = F.transform(
        split_sentences(text), lambda sentence: F.btrim(sentence, F.lit(" \t\n\v\f\r"))
    )
    return let(trimmed, sentences_to_spans)


def _span_ends(lengths: Column, min_sentences: int, min_chars: int) -> Column:
    """Return the exclusive end of the shortest span starting at each sentence, where one exists."""

    def is_complete(acc: Column) -> Column:
        return (acc["size"] >= min_sentences) & (acc["chars"] >= min_chars)

    def extend_span(acc: Column, length: Column) -> Column:
        extended = F.struct(
            (acc["size"] + 1).alias("size"), (acc["chars"] + length).alias("chars")
        )
        return F.when(is_complete(acc), acc).otherwise(extended)

    def find_end(_: Column, start: Column) -> Column:
        def search_within(lookahead: int) -> Column:
            return F.aggregate(
                F.slice(lengths, start + 1, lookahead),
                F.struct(F.lit(0).alias("size"), F.lit(0).alias("chars")),
                extend_span,
                lambda acc: F.when(is_complete(acc), start + acc["size"]),
            )

        # A short lookahead covers typical prose. The long one is always sufficient because only
        # the first sentence of a text can be blank.
        return F.coalesce(
            search_within(min_sentences + 3), search_within(min_sentences + min_chars)
        )

    return F.array_compact(F.transform(lengths, find_end))


def _covered_sentences(spans: Column) -> Column:
    """Return the sorted sentence indices the spans cover. Assumes later spans never end earlier."""

    def get_last_index(span: Column) -> Column:
        return span["start"] + span["size"] - 1

    def expand_spans(sorted_spans: Column) -> Column:
        def expand_span(span: Column, index: Column) -> Column:
            return F.sequence(
                F.greatest(
                    span["start"], get_last_index(F.get(sorted_spans, index - 1))
                ),
                get_last_index(span),
            )

        return F.transform(sorted_spans, expand_span)

    return F.array_distinct(F.flatten(let(F.sort_array(spans), expand_spans)))


def _build_deduplicated_result(finding: Column) -> Column:
    is_first = (
        F.coalesce(F.col("doc_id"), F.lit(NULL_ID_SENTINEL))
        == finding["text_id"]["first_id"]
    )
    removed_indices = F.when(is_first, finding["lost"]).otherwise(
        finding["lost_by_copies"]
    )
    remaining_text = F.array_join(
        remove_at_positions(split_sentences(F.col("text")), removed_indices), ""
    )

    def build_result(output_text: Column) -> Column:
        return F.struct(
            output_text.alias("text"),
            F.coalesce(removed_indices, F.array()).alias("removed"),
            F.coalesce(F.length("text") - F.length(output_text), F.lit(0)).alias(
                "n_removed_chars"
            ),
        )

    return let(
        F.when(F.size(removed_indices) > 0, remaining_text).otherwise(F.col("text")),
        build_result,
    )
