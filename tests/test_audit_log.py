from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.builders import day, record, table
from tests.compare import collect_row_counts, collect_rows
from trailkeep.errors import InvalidRecordsError
from trailkeep.operators.audit import capture, validation
from trailkeep.plans.audit.log import audit_log_rejects
from trailkeep.schemas import AUDIT_LOG
from trailkeep.sources.log_files import (
    FILE_FORMATS,
    scan_log,
    write_bounded_log,
    write_log,
)

TRICKY_TEXT = st.text(st.sampled_from('",\\\r\n\t \x00#N﻿😀'), max_size=6)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
@given(texts=st.lists(TRICKY_TEXT, min_size=60, max_size=60))
@example(
    texts=[None, "", " ", '""', '"', "\\N", "null", "\r\n", "\r", "a\\", "x" * 100_000]
)
def test_log_file_round_trip_is_lossless(spark, tmp_path_factory, file_format, texts):
    log_dir = tmp_path_factory.mktemp("log")
    sids = [None, b"", b"\x00\xff"]
    event_time = day(1).replace(microsecond=1)
    rows = [
        record(event_time, t, n, server_principal_sid=sids[n % 3])
        for n, t in enumerate(texts)
    ]
    events_df = table(spark, "audit_log", [*rows, record(None)]).coalesce(1)
    write_log(events_df, f"{log_dir}/ObjectAccessLog_1", file_format)
    scanned_df = scan_log(spark, str(log_dir), file_format=file_format)
    assert collect_row_counts(scanned_df.drop("source_file")) == collect_row_counts(
        events_df
    )


def test_scan_returns_no_rows_when_no_files_match(spark, tmp_path):
    write_log(
        table(spark, "audit_log", [record(day(1))]), f"{tmp_path}/Old_ObjectAccessLog"
    )
    scanned_df = scan_log(spark, str(tmp_path))
    assert scanned_df.isEmpty()
    assert scanned_df.dtypes == scan_log(spark, str(tmp_path), "Old*").dtypes
    assert scanned_df.drop("source_file").schema == AUDIT_LOG


def test_no_log_file_exceeds_size_limit(spark, tmp_path):
    rows = [record(day(1), "x" * (5000 if n % 10 == 0 else 500), n) for n in range(100)]
    write_bounded_log(
        table(spark, "audit_log", rows).coalesce(1), str(tmp_path), max_bytes=16_000
    )
    statements_per_file = [
        pq.read_table(path)["statement"].to_pylist()
        for path in tmp_path.glob("*.parquet")
    ]
    assert (
        max(sum(map(len, statements)) for statements in statements_per_file) <= 16_000
    )
    assert sum(map(len, statements_per_file)) == 100
    assert max(map(len, statements_per_file)) > 10


def test_capture_excludes_system_schema_and_does_not_duplicate_events(spark):
    schemas = ["sys", "SYS", None, "system", "system", "sys ", ""]
    events = [record(day(1), schema_name=name) for name in schemas]
    events += [record(day(1), action_group="LOGIN"), record(day(1), database_name=None)]
    specs = [
        {"database_name": "shop", "action_group": "OBJECT_ACCESS", "enabled": enabled}
        for enabled in (True, True, False, None)
    ]
    captured_df = capture.capture_events(
        table(spark, "audit_log", events), table(spark, "audit_specs", specs)
    )
    assert collect_row_counts(captured_df.select("schema_name")) == Counter(
        (name,) for name in schemas[3:]
    )


def test_log_retention_is_idempotent(spark):
    rows = [record(day(1), segment=n, server_instance_name=None) for n in (1, 5, 5, 9)]
    log_df = table(
        spark, "audit_log", [*rows, record(day(1), segment=0, file_name="SignIns")]
    )
    retained_df = capture.apply_log_retention(log_df, files=2)
    assert sorted(collect_rows(retained_df.select("segment"))) == [
        (0,),
        (5,),
        (5,),
        (9,),
    ]
    assert collect_row_counts(
        capture.apply_log_retention(retained_df, files=2)
    ) == collect_row_counts(retained_df)


def test_rejected_record_includes_all_fields_and_reasons(spark):
    boundary_record = record(day(1), "😀" * 4000, action_id="EXEC", session_id=-32768)
    invalid_record = record(None, action_id="EXEC ", session_id=40000)
    validated_df = validation.validate_records(
        table(spark, "audit_log", [boundary_record, invalid_record])
    )
    assert collect_rows(
        validation.get_valid_records(validated_df).select("session_id")
    ) == [(-32768,)]
    (rejected,) = collect_rows(validation.get_rejected_records(validated_df))
    assert [rejected[:-1]] == collect_rows(table(spark, "audit_log", [invalid_record]))
    assert rejected[-1] == [
        "missing:event_time",
        "out_of_range:session_id",
        "too_long:action_id",
    ]


def test_strict_validation_fails_on_any_violation(spark, awkward_dir):
    with pytest.raises(InvalidRecordsError):
        audit_log_rejects(spark, awkward_dir, strict=True)
