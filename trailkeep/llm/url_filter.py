"""URL filtering with allowlists and blocklists of any size.

Each rule is compiled to a regular expression and indexed by one token that any matching URL must
contain, choosing the token that is least frequent across the URLs. A URL is then tested only
against rules indexed by its own tokens. Everything, including rule compilation, runs in the JVM.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.llm.expressions import unique_column_name, with_struct_fields
from trailkeep.llm.lanes import salted_left_join

_TOKEN = "[a-z0-9]+"
# Skip rule tokens next to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN = "(?<![a-z0-9*])[a-z0-9]++(?![*])"
_TOKEN_BOUNDARY = "(?:(?<![a-z0-9])|(?![a-z0-9]))"
# Added to every URL's tokens and used as the index key for rules with no whole token.
_MATCH_ALL_TOKEN = ""


def compile_site_rules(sites_df: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``host``, ``path`` and ``verdict``.

    A rule matches its host and all subdomains when its path is a case-sensitive prefix of the URL
    path. A null path is treated as empty, and rules with a null host or verdict are ignored.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.format_string(
        r"\A(?:[^/?]*\.)?%s(?![^/?])%s", _escape_regex(host), _escape_regex(path)
    )
    return _compile_rules(
        sites_df, True, F.concat(host, path), regex, F.concat(host, path, F.lit("*"))
    )


def compile_pattern_rules(patterns_df: DataFrame) -> DataFrame:
    """Compile pattern rules from rows of ``pattern`` and ``verdict``.

    A pattern matches anywhere in the host, path and query, ignoring ASCII case. ``*`` matches any
    text and ``^`` matches an alphanumeric token boundary, so ``^bet^`` does not match ``alphabet``.
    Rules with a null field are ignored.
    """
    pattern = F.col("pattern")
    regex = F.replace(_escape_regex(pattern), F.lit(r"\*"), F.lit(".*"))
    regex = F.concat(
        F.lit("(?is)"), F.replace(regex, F.lit(r"\^"), F.lit(_TOKEN_BOUNDARY))
    )
    return _compile_rules(
        patterns_df, False, pattern, regex, F.concat(F.lit("*"), pattern, F.lit("*"))
    )


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, ``verdict`` and matching rule or pattern for each ``url``.

    ``rules_df`` is a union of compiled rules. The longest matching site ``rule`` takes precedence,
    then the longest matching ``pattern``, then ``default``. For rules of equal length, ``block``
    overrides ``allow``. Only the applied rule or pattern is reported; the other column is null.

    The host extends from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII
    lowercased. The path follows, up to ``?``, ``#`` or the end. Both are empty if the URL is null
    or has no ``://``. All rows and other columns are preserved. ``page_id`` is used only for
    salting and may be null or non-unique. With no rules, every page gets the default verdict.
    """
    address_col = unique_column_name(pages_df, "_address")
    decision_col = unique_column_name(pages_df, "_decision")
    normalized_df = pages_df.withColumn(address_col, _address(F.col("url")))
    tokens = F.array_union(
        _extract_tokens(F.col("address"), _TOKEN), F.array(F.lit(_MATCH_ALL_TOKEN))
    )
    postings_df = normalized_df.select(F.col(address_col).alias("address")).distinct()
    postings_df = postings_df.withColumn("token", F.explode(tokens))
    is_block = F.col("verdict") == "block"
    precedence = F.struct("is_site", F.length("name"), is_block, "name", "verdict")
    decisions_df = (
        salted_left_join(
            postings_df, index_rules(rules_df, postings_df), "token", "address"
        )
        .filter(F.regexp_instr("address", "regex") > 0)
        .groupBy(F.col("address").alias(address_col))
        .agg(F.max(precedence).alias(decision_col))
    )
    best_match = F.col(decision_col)
    result = F.struct(
        F.regexp_extract(address_col, r"\A[^/?]*", 0).alias("host"),
        F.regexp_extract(address_col, r"\A[^/?]*([^?]*)", 1).alias("path"),
        F.when(best_match["is_site"], best_match["name"]).alias("rule"),
        F.coalesce(best_match["verdict"], F.lit(default)).alias("verdict"),
        F.when(~best_match["is_site"], best_match["name"]).alias("pattern"),
    )
    joined_df = salted_left_join(normalized_df, decisions_df, address_col, "page_id")
    return with_struct_fields(joined_df, result).drop(address_col, decision_col)


def index_rules(rules_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Index each distinct rule by its ``token`` with the lowest frequency in the postings."""
    frequencies_df = postings_df.groupBy("token").count()
    sort_key = F.struct(F.coalesce("count", F.lit(0)), "token")
    rule_tokens_df = rules_df.withColumn("token", F.explode("tokens"))
    return (
        salted_left_join(rule_tokens_df, frequencies_df, "token", "name")
        .groupBy("is_site", "name", "verdict", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )


def _compile_rules(
    rules_df: DataFrame, is_site: bool, name: Column, regex: Column, glob: Column
) -> DataFrame:
    tokens = _extract_tokens(glob, _WHOLE_TOKEN)
    return rules_df.select(
        F.lit(is_site).alias("is_site"),
        name.alias("name"),
        "verdict",
        regex.alias("regex"),
        F.when(F.size(tokens) > 0, tokens)
        .otherwise(F.array(F.lit(_MATCH_ALL_TOKEN)))
        .alias("tokens"),
    ).dropna()


def _address(url: Column) -> Column:
    """Normalize a URL to its host (lowercased), path and query for rule matching."""
    host, path_and_query = (
        F.regexp_extract(url, "://([^/?#]*)([^#]*)", group) for group in (1, 2)
    )
    return F.coalesce(F.concat(_ascii_lower(host), path_and_query), F.lit(""))


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(_ascii_lower(text), F.lit(pattern), 0)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
