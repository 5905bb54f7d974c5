from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import collect_rows
from trailkeep.functions import text, times
from trailkeep.operators.audit.reports import with_parsed_details


def evaluate_function(spark, function, inputs, input_type="string") -> dict:
    input_df = create_df(spark, f"value {input_type}", [(value,) for value in inputs])
    return dict(collect_rows(input_df.select("value", function(F.col("value")))))


def test_only_ascii_case_is_ignored(spark):
    expected = {
        "sys": True,
        "SyS": True,
        "ſys": False,
        "sys\n": False,
        "system": False,
        None: None,
    }
    assert (
        evaluate_function(
            spark, lambda value: text.equals_ignore_case(value, "sys"), expected
        )
        == expected
    )


def test_only_star_and_question_mark_are_wildcards(spark):
    expected = {
        "a_1%": True,
        "a_1%\n.log": True,
        "ab1%": False,
        "a_1x": False,
        "A_1%": False,
    }
    assert (
        evaluate_function(
            spark, lambda value: text.matches_wildcard(value, "a_?%*"), expected
        )
        == expected
    )


def test_statement_shape_normalizes_literals_case_and_whitespace(spark):
    expected = {
        "SELECT t1.c_2, 34 FROM X": "select t1.c_2, ? from x",
        " a\t=\r\n'it''s 5' ": "a = ?",
        "'ends in \\' 12ab34": "? ?ab34",
        "É 'never closed, 7": "É ?",
        "'" + "x''" * 50_000 + "'": "?",
        "  ": "",
    }
    assert evaluate_function(spark, text.statement_shape, expected) == expected


def test_looked_up_address_returns_first_terminated_email_literal(spark):
    expected = {
        "email = 'a' OR email = 'b'": "a",
        "email = ''": "",
        "email = 'a": None,
        "": None,
    }
    assert evaluate_function(spark, text.looked_up_address, expected) == expected


def test_time_text_formats_microseconds_even_in_dst_gap(spark):
    timestamp_strings = [
        "2017-03-12 02:30:00.000000",
        "2017-01-01 00:00:00.500000",
        times.OPEN_END,
    ]
    expected = {datetime.fromisoformat(value): value for value in timestamp_strings}
    assert (
        evaluate_function(spark, times.time_text, expected, "timestamp_ntz") == expected
    )


def test_time_buckets_have_fixed_width_before_epoch(spark):
    timestamps = [
        datetime(1970, 1, 1) + timedelta(seconds=s) for s in (-60.5, -60, -0.5, 0, 59.9)
    ]
    minute = timedelta(minutes=1)
    buckets = evaluate_function(
        spark,
        lambda value: times.time_bucket(value, minute),
        timestamps,
        "timestamp_ntz",
    )
    assert [buckets[ts] - buckets[timestamps[0]] for ts in timestamps] == [
        0,
        1,
        1,
        2,
        2,
    ]


@pytest.mark.parametrize("written", ["2010-01-02", "2010-01-02 00:00", "2 jan 2010"])
def test_parse_instant_defaults_to_midnight(written):
    assert times.parse_instant(written) == datetime(2010, 1, 2)


def test_timestamp_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError):
        times.timestamp_literal(datetime(2020, 1, 1, tzinfo=UTC))


def test_details_parsing_handles_edge_cases_and_malformed_xml(spark):
    # The malformed documents are synthetic test data.
    no_fields = (True, None, None, None)
    malformed = (False, None, None, None)
    bodies = {
        "<client> é </client><address>b</address><rows>007</rows>": (
            True,
            " é ",
            "b",
            7,
        ),
        "<rows>1</rows><client>a</client><client>b</client>": (True, "a", None, 1),
        "<client x='1'>&lt;&#65;<![CDATA[&]]></client><address/>": (
            True,
            "<A&",
            None,
            None,
        ),
        "<client>a>b</client>": (True, "a>b", None, None),
        f"<rows>{'9' * 19}</rows>": no_fields,
        "<rows>1\n</rows>": no_fields,
        "<rows>٣</rows>": no_fields,
        "<Client>a</Client><x><client>b</client></x>": no_fields,
        "<client>a & b</client>": malformed,
        "<client>]]></client>": malformed,
        "<client>\x01</client>": malformed,
        "<client>": malformed,
    }
    expected = {
        f"<details>{body}</details>": result for body, result in bodies.items()
    } | {
        "<other><client>a</client></other>": no_fields,
        "<?xml version='1.0' encoding='utf-16'?><details/>\n": no_fields,
        "<details/><details/>": malformed,
        "plain words": malformed,
        None: (None, None, None, None),
    }
    documents_df = create_df(
        spark, "additional_information string", [(d,) for d in expected]
    )
    assert {
        row[0]: row[1:] for row in collect_rows(with_parsed_details(documents_df))
    } == expected
