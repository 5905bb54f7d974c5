"""Small test cases with hand-computed expected rows, independent of any SQL."""

from datetime import date, datetime

import pytest

from tests.builders import OPEN_END, day, people, record, table, version
from tests.compare import assert_same_rows, collect_rows
from tests.test_security import grant
from trailkeep import Archive
from trailkeep.operators.audit import reports, signals
from trailkeep.operators.audit.capture import count_capture_outcomes
from trailkeep.operators.audit.rolling import load_rolling
from trailkeep.operators.security import usage
from trailkeep.operators.security.keys import find_unrecoverable_data_keys
from trailkeep.operators.versioning import backups, changes, counts, edits, history

START_DATE = date(2020, 1, 1)


def assert_rows(df, *expected_rows: tuple) -> None:
    assert_same_rows(collect_rows(df), list(expected_rows))


def make_access_record(
    user: str, object_name: str, event_time: datetime = day(1), **overrides
) -> dict:
    return record(
        event_time, database_principal_name=user, object_name=object_name, **overrides
    )


@pytest.fixture
def archive(spark):
    return lambda *records: table(spark, "audit_archive", list(records))


@pytest.fixture
def databases(spark):
    names = enumerate(["shop", "hr", "old"], start=1)
    rows = [{"database_id": n, "database_name": name} for n, name in names]
    return table(spark, "db_inventory", rows)


@pytest.fixture
def members(spark):
    rows = [
        ("ann", "USER", "clerks"),
        ("bo", "USER", None),
        ("clerks", "ROLE", "staff"),
    ]
    columns = ("principal", "principal_type", "role_name")
    return table(
        spark,
        "db_members",
        [{"database_id": 1, **dict(zip(columns, row))} for row in rows],
    )


@pytest.fixture
def specs(spark):
    base_spec = {"action_group": "OBJECT_ACCESS", "enabled": True}
    rows = [{"database_name": name, **base_spec} for name in ("shop", "hr")]
    return table(spark, "audit_specs", rows)


@pytest.fixture
def backup_sets(spark):
    def make_backup_sets(*rows: tuple):
        columns = ("backup_set", "person_id", "first_name")
        records = [
            {**dict(zip(columns, row)), "taken_at": day(2 * row[0])} for row in rows
        ]
        return table(spark, "person_backups", records)

    return make_backup_sets


def test_reconcile_log_with_archive(spark, archive):
    hours_and_segments = [(5, 1), (3, 1), (8, 2), (8, 2)]
    log_records = [
        record(day(1, hour), offset=hour, segment=segment)
        for hour, segment in hours_and_segments
    ]
    result_df = reports.reconcile_log_with_archive(
        table(spark, "audit_log", log_records), archive(record(day(1, 5))), files=1
    )
    assert_rows(result_df, ("s1", START_DATE, 3, 1, 2, 1, 1))


def test_daily_summary(archive):
    events_df = archive(
        record(day(1, 1), succeeded=False, is_column_permission=True),
        record(
            day(1, 2), server_principal_name="bo", session_server_principal_name="ann"
        ),
        record(day(1, 3), sequence_number=2),
    )
    summary_df = reports.summarize_daily_activity(events_df)
    assert_rows(
        summary_df, (START_DATE, "shop", "SEL", 2, 1, 1, 2, 1, day(1, 1), day(1, 2))
    )


def test_top_objects(archive):
    accesses = [
        make_access_record("ann", name, day(n))
        for n, name in enumerate("zzba", start=1)
    ]
    events_df = archive(
        *accesses, *3 * [make_access_record("ann", "tables", schema_name="SYS")]
    )
    assert_rows(
        reports.rank_top_objects(events_df, places=2),
        ("shop", 1, "app", "z", 2, 1, day(2)),
        ("shop", 2, "app", "a", 1, 1, day(4)),
    )


def test_daily_spikes(archive):
    objects_per_day = enumerate([8, 7, 1, 2, 2], start=1)
    accesses = (
        make_access_record("ann", str(n), day(day_number))
        for day_number, count in objects_per_day
        for n in range(count)
    )
    events_df = archive(*accesses)
    assert_rows(
        signals.detect_daily_spikes(events_df), ("ann", START_DATE, 8, 2.0, 1.0)
    )


def test_capture_outcomes(spark, specs):
    events = [
        record(day(1), schema_name=schema) for schema in ("app", "system", "Sys", None)
    ]
    events.append(record(day(1), action_group="LOGIN"))
    assert_rows(
        count_capture_outcomes(table(spark, "audit_log", events), specs).drop(
            "database_name"
        ),
        ("OBJECT_ACCESS", "captured", 2),
        ("OBJECT_ACCESS", "system_schema", 1),
        ("OBJECT_ACCESS", "no_schema", 1),
        ("LOGIN", "no_specification", 1),
    )


def test_load_rolling(spark, tmp_path):
    segments = {10: (1, "a"), 20: (1, "same key, later file"), 30: (2, "b")}
    log_records = [
        record(day(n), statement, segment=segment)
        for segment, (n, statement) in segments.items()
    ]
    target_archive = Archive.open_or_create(spark, str(tmp_path))
    runs = load_rolling(
        target_archive, table(spark, "audit_log", log_records), files=2, advance=1
    )
    assert [(run.staged, run.load_no) for run in runs] == [(1, 2), (2, 2), (2, 3)]
    assert_rows(
        target_archive.rows_since(0).select("statement", "load_no"), ("a", 2), ("b", 3)
    )


def test_monthly_value_counts(spark):
    march = datetime(2020, 3, 1)
    versioned = people(
        spark, [version(1, "Bo", march)], [version(1, "Ann", day(2), march)]
    )
    result_df = counts.monthly_value_counts(
        versioned, "first_name", START_DATE, march.date()
    )
    assert_rows(result_df, (date(2020, 2, 1), "Ann", 1), (march.date(), "Bo", 1))


def test_column_diff_and_change_log(spark):
    name_changes = {1: ("Ann", "Anna"), 2: (None, "Bo"), 3: ("Cy", "Cy")}
    versioned = people(
        spark,
        [
            version(person_id, new, day(3))
            for person_id, (_, new) in name_changes.items()
        ],
        [
            version(person_id, old, day(1), day(3))
            for person_id, (old, _) in name_changes.items()
        ],
    )
    diff_df = edits.diff_column_as_of(versioned, "first_name", day(2))
    assert_rows(
        diff_df.select("person_id", "past_value", "first_name"), (1, "Ann", "Anna")
    )
    assert_rows(
        changes.build_change_log(versioned),
        (1, day(3), "first_name", "Ann", "Anna"),
        (2, day(3), "first_name", None, "Bo"),
    )


def test_merge_periods(spark):
    periods = [
        ("a", 1, 5),
        ("a", 2, 3),
        ("a", 5, 6),
        ("a", 7, 8),
        ("b", 6, 7),
        ("a", 9, 9),
    ]
    versions = [version(1, name, day(start), day(end)) for name, start, end in periods]
    merged_df = history.merge_periods(table(spark, "person_history", versions))
    assert_rows(
        merged_df.select("first_name", "sys_start", "sys_end", "merged_rows"),
        ("a", day(1), day(6), 3),
        ("b", day(6), day(7), 1),
        ("a", day(7), day(8), 1),
    )


def test_verify_backups(spark, backup_sets):
    versioned = people(
        spark, [version(person_id, "Ann", day(1)) for person_id in (1, 2, 3)]
    )
    mismatches_df = backups.verify_backups(
        backup_sets((1, 1, "Ann"), (1, 2, "Bo"), (1, 4, "Ann")), versioned
    )
    assert_rows(
        mismatches_df,
        (1, 2, "differs"),
        (1, 3, "not_in_backup"),
        (1, 4, "not_in_history"),
    )


def test_derive_versions(backup_sets):
    backups_df = backup_sets(
        (1, 1, "Ann"), (2, 1, "Ann"), (3, 1, "Anna"), (1, 2, "Bo"), (3, 2, "Bo")
    )
    versions_df = backups.derive_versions(backups_df, ["person_id"])
    assert_rows(
        versions_df.select(
            "first_name", "sys_start", "sys_end", "is_current", "first_set"
        ),
        ("Ann", day(2), day(6), False, 1),
        ("Anna", day(6), OPEN_END, True, 3),
        ("Bo", day(2), day(4), False, 1),
        ("Bo", day(6), OPEN_END, True, 3),
    )


def test_unrecoverable_data_keys(spark, databases):
    keys = [
        {
            "key_id": 1,
            "kind": "certificate",
            "key_name": "saved",
            "backed_up_at": day(1),
        },
        {"key_id": 2, "kind": "certificate", "key_name": "unsaved"},
        *(
            dict(key_id=10 + n, kind="data", database_id=n, protected_by=n)
            for n in (1, 2, 3)
        ),
        {
            "key_id": 20,
            "kind": "data",
            "database_id": 1,
            "encryption_state": "unencrypted",
        },
    ]
    assert_rows(
        find_unrecoverable_data_keys(table(spark, "db_keys", keys), databases),
        (12, 2, "hr", "not_backed_up", 2, "unsaved"),
        (13, 3, "old", "no_certificate", None, None),
    )


def test_audit_coverage(archive, databases, specs):
    events_df = archive(record(day(9)), record(day(1), database_name="hr"))
    assert_rows(
        usage.compute_audit_coverage(databases, specs, events_df),
        (1, "shop", "ok", 1, day(9)),
        (2, "hr", "silent", 1, day(1)),
        (3, "old", "unaudited", 0, None),
    )


def test_owner_usage(archive, databases, members):
    events_df = archive(
        make_access_record("dbo", "a"),
        make_access_record("dbo", "a", action_id="UPD"),
        *2 * [make_access_record("bo", "a")]
    )
    assert_rows(
        usage.summarize_owner_usage(databases, members, events_df),
        (1, "shop", "ann", 2, 1, 0.5, False),
    )


def test_public_grant_usage(spark, archive, databases):
    grants_df = table(
        spark, "db_grants", [grant("Public", "app", name) for name in ("a", "b")]
    )
    events_df = archive(
        make_access_record("ann", "a"),
        make_access_record("ann", "a", day(2)),
        make_access_record("dbo", "b"),
    )
    assert_rows(
        usage.summarize_public_grant_usage(databases, grants_df, events_df),
        (1, "app", "a", "SELECT", 2, 1, day(2)),
        (1, "app", "b", "SELECT", 0, 0, None),
    )


def test_dormant_users(spark, archive, databases, members):
    grants_df = table(spark, "db_grants", 2 * [grant("ann", "app")])
    events_df = archive(
        make_access_record("ann", "a"), make_access_record("bo", "a", day(31, 1))
    )
    assert_rows(
        usage.find_dormant_users(databases, members, grants_df, events_df),
        (1, "ann", day(1), 1, 1),
    )


def test_access_basis_and_unused_permissions(spark, archive, databases, members):
    grants = [
        grant("staff", "app"),
        grant("ann", "app", "payroll", is_deny=True),
        grant("ann", "app", "orders", "price", is_deny=True),
        grant("bo", "app", "notes", "body"),
        grant("PUBLIC", "app", "notes", "body", is_deny=True),
        grant("public", "app", "orders"),
        *(grant(grantee, "app", "idle") for grantee in ("PUBLIC", "Public")),
        grant("clerks", "vault"),
    ]
    expected_access = [
        ("ann", "payroll", "denied"),
        ("ann", "orders", "granted"),
        ("bo", "orders", "public"),
        ("bo", "notes", "none"),
        ("stranger", "orders", "none"),
    ]
    events_df = archive(
        *(make_access_record(user, name) for user, name, _ in expected_access)
    )
    input_dfs = (databases, members, table(spark, "db_grants", grants), events_df)
    assert_rows(
        usage.access_basis(*input_dfs).select("principal", "object_name", "basis"),
        *expected_access
    )
    assert_rows(
        usage.unused_permissions(*input_dfs),
        (1, "PUBLIC", "app", "idle", None, "SELECT"),
        (1, "clerks", "vault", None, None, "SELECT"),
    )
