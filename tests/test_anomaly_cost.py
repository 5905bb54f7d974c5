"""Shuffle cost tests for session ranking. All event payloads are synthetic."""

import random
from datetime import timedelta

import pytest

from tests.builders import day, record, table
from tests.compare import collect_row_counts, collect_rows
from tests.shuffles import shuffled
from trailkeep import Store
from trailkeep.models.anomalies import SessionBaseline
from trailkeep.operators.audit.load import find_pending_records

EVENT_COUNT = 1000
NOISE_BYTES = 1000


def make_large_records(day_number: int) -> list[dict]:
    """Build one session's records for the given day, with incompressible payloads."""
    rng = random.Random(day_number)
    return [
        record(
            day(day_number) + timedelta(seconds=n),
            additional_information=f"<rows>2</rows>{rng.randbytes(NOISE_BYTES).hex()}",
        )
        for n in range(EVENT_COUNT)
    ]


def test_session_ranking_does_not_shuffle_payloads(spark, tmp_path):
    archive, new_df = (
        table(spark, "audit_archive", make_large_records(day_number))
        for day_number in (1, 2)
    )
    with shuffled(spark) as shuffle_metrics:
        ranked_df = SessionBaseline.learn(archive, Store(spark, str(tmp_path))).rank(
            new_df
        )
        actual = collect_rows(
            ranked_df.select("event_count", "rows_read", "unfamiliar")
        )
    assert actual == [(EVENT_COUNT, 2 * EVENT_COUNT, 0)]
    assert 0 < shuffle_metrics["bytes"] < EVENT_COUNT * NOISE_BYTES / 4


def test_records_after_high_watermark_are_pending_without_shuffle(spark):
    archive = table(spark, "audit_archive", [record(day(2))])
    new_records = [
        record(day(1)),
        record(None),
        record(day(2), sequence_number=2),
        *make_large_records(3),
    ]
    with shuffled(spark) as shuffle_metrics:
        actual = collect_row_counts(
            find_pending_records(
                table(spark, "audit_log", [record(day(2)), *new_records]), archive
            )
        )
    assert actual == collect_row_counts(table(spark, "audit_log", new_records))
    assert 0 < shuffle_metrics["bytes"] < EVENT_COUNT * NOISE_BYTES / 4


@pytest.mark.parametrize("archived", [[], [record(None)]])
def test_all_records_are_pending_when_archive_has_no_timestamps(spark, archived):
    log_df = table(spark, "audit_log", 2 * [record(day(1)), record(None)])
    assert collect_row_counts(
        find_pending_records(log_df, table(spark, "audit_archive", archived))
    ) == collect_row_counts(log_df)
