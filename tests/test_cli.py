import shutil

import pytest

from tests.builders import (
    change,
    day,
    deliver,
    people,
    record,
    table,
    read_parquet_values,
    version,
)
from trailkeep import Archive, StoredTable
from trailkeep.cli import EXIT_CLEANUP_REQUIRED, EXIT_REFUSED, main
from trailkeep.plans.catalog import discover_plans


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_list_shows_every_plan_with_description(run, capsys):
    assert run("list") == 0
    listed_plans = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_plans] == list(discover_plans())


def test_plan_runs_with_parameters(run, sample_dir, tmp_path):
    output_dir = tmp_path / "out"
    assert (
        run(
            "run",
            "person_preview",
            sample_dir,
            "--set",
            "rows=3",
            "--output",
            output_dir,
        )
        == 0
    )
    assert len(read_parquet_values(output_dir, "person_id")) == 3


def test_table_lifecycle_from_restore_to_purge(run, tmp_path):
    row = {"person_id": 1, "first_name": "Richard", "backup_set": 2, "taken_at": day(1)}
    backup_dir = deliver(tmp_path / "backups", "person_backups", [row])
    feed_dir = deliver(
        tmp_path / "feed", "person_changes", [change(1, 1, "U", day(5), "Ricky")]
    )
    table_dir = tmp_path / "stored"
    assert run("restore", backup_dir, table_dir, "--set-number", 1) == EXIT_REFUSED
    assert run("restore", backup_dir, table_dir, "--set-number", 2) == 0
    assert run("start-versioning", table_dir, "--key", "person_id") == 0
    assert run("merge", table_dir, feed_dir) == 0
    assert (
        run("repair", table_dir, "--column", "first_name", "--as-of", "2020-01-04") == 0
    )
    assert (
        run("read", table_dir, "--as-of", "2020-01-06", "--output", tmp_path / "then")
        == 0
    )
    assert read_parquet_values(tmp_path / "then", "first_name") == ["Ricky"]

    shutil.copytree(table_dir, tmp_path / "inherited")
    assert run("purge-history", tmp_path / "inherited") == EXIT_CLEANUP_REQUIRED
    assert run("purge-history", table_dir) == 0
    assert read_parquet_values(table_dir, "first_name") == ["Richard"]


def test_archive_lifecycle_from_load_to_cold_storage(run, spark, tmp_path):
    log_dir, hot_dir, cold_dir = (tmp_path / name for name in ("log", "hot", "cold"))
    deliver(log_dir, "audit_log", [record(day(1)), record(None)])
    assert run("load-audit", log_dir, hot_dir, "--strict") == EXIT_REFUSED
    assert run("load-audit", log_dir, hot_dir) == 0
    deliver(log_dir, "audit_log", [record(day(3))])
    assert (
        run(
            "follow-audit", log_dir, hot_dir, tmp_path / "progress", "--until-caught-up"
        )
        == 0
    )
    assert run("compact", hot_dir, "--date", "2020-01-03") == 0
    assert run("move-to-cold", hot_dir, cold_dir, "--before", "2020-01-02") == 0
    assert run("load-audit", log_dir, hot_dir) == 0
    dates = [
        Archive.open(spark, str(tier_dir)).dates() for tier_dir in (cold_dir, hot_dir)
    ]
    assert dates == [["2020-01-01"], ["2020-01-03"]]


def test_encrypt_decrypt_and_rotate_key_commands(run, spark, tmp_path):
    # Dummy keys for testing only.
    old_key_file = tmp_path / "old.bin"
    new_key_file = tmp_path / "new.bin"
    old_key_file.write_bytes(b"1" * 16)
    new_key_file.write_bytes(b"2" * 16)
    plaintext_dir, encrypted_dir, decrypted_dir, source_dir, archive_dir = (
        tmp_path / name for name in "abcde"
    )
    StoredTable.create(people(spark, [version(1, "Ann", day(1))]), str(plaintext_dir))
    assert run("encrypt-table", plaintext_dir, encrypted_dir, old_key_file) == 0
    assert run("decrypt-table", encrypted_dir, decrypted_dir, old_key_file) == 0
    assert (
        read_parquet_values(encrypted_dir, "first_name")
        != read_parquet_values(decrypted_dir, "first_name")
        == ["Ann"]
    )
    update_args = (
        "update",
        encrypted_dir,
        "--where",
        "true",
        "--set",
        "first_name=upper(first_name)",
    )
    assert (
        run(*update_args)
        == run(*update_args, "--key-file", new_key_file)
        == EXIT_REFUSED
    )
    assert run(*update_args, "--key-file", old_key_file) == 0
    assert (
        run(
            "read",
            encrypted_dir,
            "--key-file",
            old_key_file,
            "--output",
            tmp_path / "now",
        )
        == 0
    )
    assert read_parquet_values(tmp_path / "now", "first_name") == ["ANN"]

    df = table(spark, "audit_archive", [record(day(1))])
    Archive.create(df, str(source_dir))
    assert run("encrypt-archive", source_dir, archive_dir, old_key_file) == 0
    assert (
        run("rotate-key", archive_dir, old_key_file, new_key_file, "--new-version", 2)
        == 0
    )
    log_dir = deliver(tmp_path / "log", "audit_log", [record(day(2))])
    assert run("load-audit", log_dir, archive_dir) == EXIT_REFUSED
    assert (
        run(
            "load-audit",
            log_dir,
            archive_dir,
            "--key-file",
            new_key_file,
            "--key-version",
            2,
        )
        == 0
    )
    assert read_parquet_values(archive_dir, "key_version") == [2, 2]


def test_update_history_detach_and_attach_commands(run, spark, tmp_path):
    table_dir = tmp_path / "stored"
    StoredTable.create(people(spark, [version(1, "Richard", day(1))]), str(table_dir))

    def update_first_name(old_name: str, new_name: str, day_no: int) -> None:
        predicate = f"first_name = '{old_name}'"
        assignment = f"first_name='{new_name}'"
        assert (
            run(
                "update",
                table_dir,
                "--where",
                predicate,
                "--set",
                assignment,
                "--at",
                day(day_no),
            )
            == 0
        )

    def read_history_end_times(output_name: str) -> list:
        assert run("history", table_dir, "--output", tmp_path / output_name) == 0
        return sorted(read_parquet_values(tmp_path / output_name, "sys_end"))

    update_first_name("Richard", "Ricky", 2)
    assert run("detach", table_dir) == 0
    update_first_name("Ricky", "Richard", 3)
    assert read_history_end_times("detached") == [day(2)]
    assert run("read", table_dir, "--as-of", day(1)) == EXIT_REFUSED
    assert run("attach", table_dir) == 0
    update_first_name("Richard", "Ricky", 4)
    assert read_history_end_times("attached") == [day(2), day(4)]

    subjects_dir = deliver(tmp_path / "subjects", "persons", [{"person_id": 1}])
    assert run("erase", subjects_dir, table_dir) == run("leftovers", table_dir) == 0
    assert read_parquet_values(table_dir, "first_name") == []


def test_attach_fails_and_reports_violations(run, spark, tmp_path):
    versioned_table = people(
        spark, [version(1, "new", day(5))], [version(1, "old", day(1), day(9))]
    )
    StoredTable.create(versioned_table, str(tmp_path / "stored"))
    assert run("detach", tmp_path / "stored") == 0
    assert (
        run("attach", tmp_path / "stored", "--output", tmp_path / "faults")
        == EXIT_REFUSED
    )
    assert read_parquet_values(tmp_path / "faults", "violation") == ["overlap"]
