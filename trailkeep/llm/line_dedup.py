"""Boilerplate line removal, including lines that contain a varying date, name or number.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain", ICWS 2017).
Obviously variable tokens are masked, and each line is assigned to a leaf by its token count and
leading tokens. Each token is a field; fields that differ among a leaf's similar lines become
wildcards.

The original parser matches each line against the templates built so far, so its output depends on
line order. This implementation counts field frequencies per leaf instead, which needs only
aggregations: a field is constant if it is about as frequent as most fields in its line. Everything
runs in the JVM.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.llm.distinct import DistinctTexts
from trailkeep.llm.expressions import (
    let,
    text_or_empty,
    remove_at_positions,
    split_words,
)
from trailkeep.llm.lanes import with_salted_aggregates
from trailkeep.sources.folders import checkpoint_to_parquet

WILDCARD = "<*>"

# Tokens containing a digit, an at sign or a URL's "://" are treated as variables.
_VARIABLE_MARKER = "[0-9@]|://"
_VARIABLE_TOKEN = rf"(?<!\S)\S*?(?:{_VARIABLE_MARKER})\S*+"


def drop_template_lines(
    docs: DataFrame,
    min_texts: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.7,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_texts`` distinct texts.

    A template retains at least a ``similarity`` fraction of a line's tokens: the most frequent ones
    in its leaf, plus any others that are more than half as frequent as those. With ``keep_first``,
    each template's lines are preserved in the text with the smallest ``doc_id``. Adds a ``dropped``
    column with the zero-based ``line`` number and the ``template`` of each removed line.

    Exact duplicates and repeated rows count as one text and get the same result, so duplication
    alone never removes lines. Blank lines, null texts and empty texts are left unchanged. A null
    ``doc_id`` sorts last, and different texts with the same id are ordered by hash. Lines and texts
    are never truncated, and empty input produces empty output.
    """
    if not 0 < similarity <= 1 or min_texts < 2:
        raise ValueError(
            "similarity must be above 0 and at most 1, and min_texts at least 2"
        )
    texts = DistinctTexts.of(docs, _parse_lines(text_or_empty(), leading_tokens))
    is_frequent = F.col("support") >= min_texts

    lines = texts.table.select("text_id", F.inline("features"))
    candidates = with_salted_aggregates(
        lines, "leaf", "text_id", is_frequent, support=F.count("*")
    )
    fields = _explode_fields(checkpoint_to_parquet(candidates))
    frequent_fields = with_salted_aggregates(
        fields, "field", "text_id", is_frequent, support=F.count("*")
    )
    templates = checkpoint_to_parquet(
        _extract_templates(frequent_fields, Fraction(similarity).limit_denominator())
    )
    boilerplate = with_salted_aggregates(
        templates,
        "template",
        "text_id",
        is_frequent,
        support=F.count("*"),
        first=F.min("text_id"),
    )
    if keep_first:
        boilerplate = boilerplate.filter(F.col("text_id") != F.col("first"))
    to_drop = F.sort_array(F.flatten(F.collect_list("lines")))
    return texts.annotate(
        boilerplate.groupBy("text_id").agg(to_drop.alias("lost")), _build_cleaned_result
    )


def _tokenize_and_mask(line: Column) -> Column:
    """Tokenize a line, masking variables unless that leaves no letters to distinguish lines."""
    masked = let(
        F.regexp_replace(line, _VARIABLE_TOKEN, WILDCARD),
        lambda replaced: F.when(replaced.rlike(r"\p{L}"), replaced).otherwise(line),
    )
    has_variable = line.rlike("[0-9@]") | line.contains("://")
    return split_words(F.when(has_variable, masked).otherwise(line))


def _parse_lines(text: Column, leading_tokens: int) -> Column:
    """Parse each non-blank line into its ``line`` number, ``leaf`` key and field ``hashes``."""

    def parse_line(tokens: Column, line_number: Column) -> Column:
        line = F.struct(
            line_number.alias("line"),
            F.xxhash64(F.size(tokens), F.slice(tokens, 1, leading_tokens)).alias(
                "leaf"
            ),
            F.transform(tokens, lambda token: F.hash(token)).alias("hashes"),
        )
        return F.when(F.size(tokens) > 0, line)

    return F.array_compact(
        F.transform(F.transform(F.split(text, "\n"), _tokenize_and_mask), parse_line)
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per field, keyed by a hash of its leaf, position and content."""
    with_field_count = lines.withColumn("fields", F.size("hashes"))
    fields = with_field_count.select(
        "*", F.posexplode("hashes").alias("position", "hash")
    )
    field_key = F.xxhash64("leaf", "position", "hash")
    return fields.select(
        "text_id", "line", "fields", "position", field_key.alias("field")
    )


def _extract_templates(frequent_fields: DataFrame, similarity: Fraction) -> DataFrame:
    """Return one row per text and ``template``, with its ``lines`` and their constant positions."""
    min_fields = F.ceil(
        F.col("fields") * similarity.numerator / similarity.denominator
    ).cast("int")
    by_support = F.sort_array(
        F.collect_list(F.struct("support", "position", "field")), asc=False
    )
    baseline_support = F.get("frequent", min_fields - 1)["support"]
    constants = F.filter(
        "frequent", lambda field: 2 * field["support"] > baseline_support
    )
    positions = F.sort_array("constants.position")
    return (
        frequent_fields.repartition("text_id")
        .groupBy("text_id", "line", "fields")
        .agg(by_support.alias("frequent"))
        .filter(F.size("frequent") >= min_fields)
        .withColumn("constants", constants)
        .groupBy(
            "text_id", F.xxhash64(F.sort_array("constants.field")).alias("template")
        )
        .agg(
            F.collect_list(F.struct("line", positions.alias("constants"))).alias(
                "lines"
            )
        )
    )


def _template_text(tokens: Column, constants: Column) -> Column:
    """Render a template: tokens at the sorted ``constants`` positions, wildcards elsewhere."""

    def render_token(position: Column, index: Column) -> Column:
        num_wildcards = position - F.coalesce(F.get(constants, index - 1) + 1, F.lit(0))
        return F.concat(
            F.repeat(F.lit(f"{WILDCARD} "), num_wildcards), tokens[position]
        )

    suffix = F.repeat(
        F.lit(f" {WILDCARD}"), F.size(tokens) - 1 - F.array_max(constants)
    )
    return F.concat(F.array_join(F.transform(constants, render_token), " "), suffix)


def _build_cleaned_result(finding: Column) -> Column:
    lines = F.split("text", "\n")
    to_drop = finding["lost"]

    def describe_line(all_lines: Column, entry: Column) -> Column:
        tokens = _tokenize_and_mask(all_lines[entry["line"]])
        constants = entry["constants"]
        template = let(tokens, lambda arr: _template_text(arr, constants))
        return F.struct(entry["line"].alias("line"), template.alias("template"))

    cleaned_text = F.array_join(remove_at_positions(lines, to_drop["line"]), "\n")
    dropped = let(
        lines, lambda arr: F.transform(to_drop, lambda entry: describe_line(arr, entry))
    )
    return F.struct(
        F.when(finding.isNull(), F.col("text")).otherwise(cleaned_text).alias("text"),
        F.when(finding.isNull(), F.array()).otherwise(dropped).alias("dropped"),
    )
