import random
import re

from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.corpora import (
    add_conflicting_columns,
    documents,
    sort_rows,
    collect_results,
)
from trailkeep.llm.queries import SITE_RULES
from trailkeep.llm.url_filter import (
    index_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)


def compile_rules(spark, sites=(), patterns=()):
    sites = spark.createDataFrame(
        list(sites), "host string, path string, verdict string"
    )
    patterns = spark.createDataFrame(list(patterns), "pattern string, verdict string")
    return compile_site_rules(sites).union(compile_pattern_rules(patterns))


def create_pages_df(spark, rows):
    return documents(spark, list(rows)).toDF("page_id", "url")


def reference_verdict(url, sites, patterns) -> tuple:
    stripped_url = (url or "").partition("://")[2].partition("#")[0]
    host, path = re.match("([^/?]*)([^?]*)", stripped_url).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (True, len(site + path_prefix), verdict == "block", site + path_prefix, verdict)
        for site, path_prefix, verdict in sites
        if f".{host}".endswith(f".{site}") and path.startswith(path_prefix)
    ]
    for pattern, verdict in patterns:
        regex = re.escape(pattern).replace(r"\*", ".*")
        if re.search(
            "(?ais)" + regex.replace(r"\^", "(?!(?<=[a-z0-9])[a-z0-9])"), stripped_url
        ):
            matching_rules.append(
                (False, len(pattern), verdict == "block", pattern, verdict)
            )
    is_site_rule, _, _, rule_name, verdict = max(
        matching_rules, default=(False, 0, False, None, "allow")
    )
    return (
        host,
        path,
        rule_name if is_site_rule else None,
        verdict,
        None if is_site_rule else rule_name,
    )


def test_indexed_rule_lookup_matches_brute_force(spark):
    # All URLs are synthetic.
    url_parts = (
        ["http://", "HTTPS://", "", "://", "x://y://"],
        ["", "www.", "WWW.", "awww.", "bet.", "alphabet.", "É.", "me@", "."],
        [
            "example.com",
            "Example.COM",
            "notexample.com",
            "example.net",
            "com",
            "a.org",
            "a.com:80",
        ],
        [
            "",
            "/Ads/x\ntracker",
            *"/ /en /en/ /EN/ /english /es/1 /fr/a+b /.net/es/".split(),
        ],
        ["", "?q=/en/", "#.com/", "?to=http://example.com/en/", "?BET", "#bet"],
    )
    rng = random.Random(1)
    rows = [(n, "".join(map(rng.choice, url_parts))) for n in range(3000)]
    rows += [(None, None), (1, ""), rows[0], (None, rows[1][1])]
    rows += [(2, f"http://a.org/{'x/' * 60_000}bet")]
    sites = [*SITE_RULES, ("org", "/fr/a+", "block")]
    sites += [("a.org", "/en", "allow"), ("a.org", "/en", "block")]
    patterns = [(pattern, "block") for pattern in ("^bet^", "^ads^*track", "ngli")]
    patterns += [("alphabet.", "allow")]
    rules = compile_rules(
        spark, [*sites, sites[0], (None, "/", "block")], [*patterns, ("^com^", None)]
    )
    result_df = apply_url_rules(
        add_conflicting_columns(create_pages_df(spark, rows), "host", "verdict"), rules
    )
    expected = sort_rows(
        (page_id, *reference_verdict(url, sites, patterns)) for page_id, url in rows
    )
    assert (
        collect_results(
            result_df, "page_id", "host", "path", "rule", "verdict", "pattern"
        )
        == expected
    )


def test_rule_is_indexed_by_its_rarest_whole_token(spark):
    patterns = [("ad*/x/y", "block"), ("ad", "block")]
    rules = compile_rules(spark, [("shop.example.com", "/cart", "block")], patterns)
    tokens = ["com"] * 3 + ["shop"] * 2 + ["example", "x"]
    postings = spark.range(1).select(F.explode(F.lit(tokens)).alias("token"))
    token_by_rule = dict(
        collect_rows(index_rules(rules, postings).select("name", "token"))
    )
    assert token_by_rule == {
        "shop.example.com/cart": "example",
        "ad*/x/y": "x",
        "ad": "",
    }


def test_handles_empty_rules_null_rule_path_and_empty_input(spark):
    pages = create_pages_df(spark, [(1, "http://example.com")])
    assert collect_results(
        apply_url_rules(pages, compile_rules(spark), "block"), "verdict"
    ) == [("block",)]
    site_wide_rules = compile_rules(spark, [("example.com", None, "block")])
    assert collect_results(apply_url_rules(pages, site_wide_rules), "rule") == [
        ("example.com",)
    ]
    assert (
        collect_results(apply_url_rules(pages.limit(0), site_wide_rules), "verdict")
        == []
    )
