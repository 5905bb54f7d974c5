from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    change,
    day,
    create_df,
    people,
    record,
    table,
    read_parquet_values,
    version,
)
from tests.compare import collect_row_counts, collect_rows
from trailkeep import Archive, DataKey, Store, StoredTable
from trailkeep.errors import KeyMismatchError
from trailkeep.functions import ciphers
from trailkeep.operators import encryption
from trailkeep.operators.audit.archive import QUARANTINE
from trailkeep.operators.audit.load import LoadOptions, load_records
from trailkeep.operators.versioning import edits
from trailkeep.sources import folders

# Dummy keys for testing only.
OLD_KEY = DataKey(b"test-key-number1", version=1)
NEW_KEY = DataKey(b"test-key-number2", version=2)


@pytest.fixture
def sealed_table(spark, tmp_path):
    plaintext_table = people(
        spark, [version(1, "Annabel", day(2))], [version(1, "Annie", day(1), day(2))]
    )
    return StoredTable.create(
        encryption.encrypt_table(plaintext_table, OLD_KEY), str(tmp_path / "sealed")
    )


@pytest.fixture
def nothing_removed(shared_dir, monkeypatch):
    """Disable cleanup so tests can inspect staging data and intermediate tables."""
    monkeypatch.setattr(folders, "remove_own", lambda *_: False)


@pytest.mark.parametrize("secret", [b"", b"x" * 15, b"x" * 32, "x" * 16])
def test_key_must_be_16_bytes(secret):
    with pytest.raises(ValueError):
        DataKey(secret)


def test_encryption_round_trip_preserves_values_and_schema(spark):
    ddl = "s string, b binary, d date, t timestamp_ntz, n decimal(6,2), x double, f boolean"
    rows = [
        (
            " é😀\x00 ",
            b"\xff\x00",
            date(1, 1, 1),
            day(1, 2, 3),
            Decimal("-1.50"),
            0.1,
            True,
        ),
        ("", b"", None, None, None, 1e-300, False),
        (None,) * 7,
    ]
    plaintext_df = create_df(spark, ddl, rows)
    encrypted_df = ciphers.encrypt_columns(plaintext_df, plaintext_df.columns, OLD_KEY)
    assert {dtype for _, dtype in encrypted_df.dtypes} == {"binary"}
    decrypted_df = ciphers.decrypt_columns(encrypted_df, OLD_KEY)
    assert decrypted_df.schema == plaintext_df.schema and collect_row_counts(
        decrypted_df
    ) == collect_row_counts(plaintext_df)


def test_encrypt_rejects_nested_missing_or_already_encrypted_columns(spark):
    df = create_df(spark, "s string, nested array<string>", [])
    for columns in (["nested"], ["unknown"], ["s"]):
        with pytest.raises(ValueError):
            ciphers.encrypt_columns(
                ciphers.encrypt_columns(df, ["s"], OLD_KEY), columns, OLD_KEY
            )


def test_key_and_plaintext_do_not_leak_into_files_or_query_plans(
    tmp_path, sealed_table, capsys
):
    decrypted_df = ciphers.decrypt_columns(sealed_table.table.current, OLD_KEY)
    decrypted_df.count()
    for mode in ("extended", "formatted", "codegen"):
        decrypted_df.explain(mode=mode)
    output_bytes = f"{capsys.readouterr().out} {OLD_KEY}".encode()
    output_bytes += b"".join(
        path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    )
    for secret in (OLD_KEY.secret, OLD_KEY.secret.hex().encode(), b"annabel", b"annie"):
        assert secret not in output_bytes.lower()


def test_decrypt_store_includes_history(spark, tmp_path, sealed_table):
    target = Store(spark, str(tmp_path / "plain"))
    encryption.decrypt_store(sealed_table.store, target, OLD_KEY)
    assert collect_rows(
        StoredTable(target).table.as_of(day(1)).select("first_name")
    ) == [("Annie",)]


def test_decrypt_store_with_wrong_key_does_not_commit(spark, tmp_path, sealed_table):
    target = Store(spark, str(tmp_path / "plain"))
    with pytest.raises(PySparkException) as exc_info:
        encryption.decrypt_store(sealed_table.store, target, NEW_KEY)
    assert NEW_KEY.secret.decode() not in str(exc_info.value)
    assert Store(spark, target.location).commit_no == 0


def test_decrypt_fails_on_tampered_ciphertext(sealed_table):
    df = sealed_table.table.current
    tampered_col = F.concat("first_name", F.lit(b"\x00"))
    tampered_df = df.select(
        tampered_col.alias("first_name", metadata=df.schema["first_name"].metadata)
    )
    with pytest.raises(PySparkException):
        ciphers.decrypt_columns(tampered_df, OLD_KEY).collect()


def test_interrupted_key_rotation_leaves_archive_readable_and_resumes(spark, tmp_path):
    statements_by_day = {1: "first", 2: "", 3: None}
    df = table(
        spark,
        "audit_archive",
        2 * [record(day(n), text) for n, text in statements_by_day.items()],
    )
    encrypted_df = ciphers.encrypt_with_version(df, ["statement"], OLD_KEY)
    next(
        encryption.rotate_key_in_batches(
            Archive.create(encrypted_df, str(tmp_path)), OLD_KEY, NEW_KEY, 1
        )
    )

    archive = Archive.open(spark, str(tmp_path))
    assert collect_row_counts(archive.rows().select("key_version")) == {
        (1,): 4,
        (2,): 2,
    }
    partially_rotated_df = ciphers.decrypt_by_version(
        archive.rows(), [OLD_KEY, NEW_KEY]
    )
    assert collect_row_counts(
        partially_rotated_df.select(*df.columns)
    ) == collect_row_counts(df)

    assert encryption.rotate_key(archive, OLD_KEY, NEW_KEY) == []
    rotated_df = ciphers.decrypt_columns(archive.rows(), NEW_KEY)
    assert collect_row_counts(rotated_df.select(*df.columns)) == collect_row_counts(df)
    on_disk_df = create_df(
        spark, "v binary", [(v,) for v in read_parquet_values(tmp_path, "statement")]
    )
    assert collect_row_counts(
        on_disk_df.select(F.try_aes_decrypt("v", F.lit(OLD_KEY.secret)))
    ) == {(None,): 6}


def test_edits_with_correct_key_do_not_persist_plaintext(
    spark, tmp_path, sealed_table, nothing_removed
):
    is_annabel = F.col("first_name") == "Annabel"
    sealed_table.update(is_annabel, {"first_name": F.lit("Bad")}, day(4), OLD_KEY)
    sealed_table.repair(["first_name"], day(3), day(5), OLD_KEY)
    sealed_table.repair(["first_name"], day(3), day(6), OLD_KEY)
    feed_rows = 2 * [
        change(1, 2, "I", day(7), "Bo"),
        change(2, 1, "U", day(1), "Stale"),
    ]
    sealed_table.merge(table(spark, "person_changes", feed_rows), OLD_KEY)
    decrypted_table = sealed_table.decrypted(OLD_KEY)
    versions_df = decrypted_table.all_versions().select(
        F.day("sys_start"), "first_name"
    )
    expected = [(1, "Annie"), (2, "Annabel"), (4, "Bad"), (5, "Annabel"), (7, "Bo")]
    assert sorted(collect_rows(versions_df)) == expected
    assert any((tmp_path / "shared").rglob("*.parquet"))
    assert not any(
        isinstance(name, str) for name in read_parquet_values(tmp_path, "first_name")
    )


def test_repair_decrypts_only_after_shuffles(sealed_table, with_settings, capsys):
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        decrypted_table = sealed_table.decrypted(OLD_KEY)
        edits.repair_columns(decrypted_table, ["first_name"], day(1), day(3)).explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert len(shuffles) == 2 and all("REPARTITION_BY_COL" in line for line in shuffles)


@pytest.mark.parametrize("key", [None, DataKey(NEW_KEY.secret)])
def test_edits_with_missing_or_wrong_key_do_not_commit(spark, sealed_table, key):
    feed_df = table(spark, "person_changes", [change(1, 2, "I", day(7), "Bo")])
    for edit in (
        lambda: sealed_table.update(
            F.lit(True), {"first_name": F.lit("Bad")}, day(4), key
        ),
        lambda: sealed_table.repair(["first_name"], day(1), day(4), key),
        lambda: sealed_table.merge(feed_df, key),
        lambda: edits.repair_columns(
            sealed_table.table, ["first_name"], day(1), day(4)
        ),
    ):
        with pytest.raises(KeyMismatchError):
            edit()
    assert Store(spark, sealed_table.store.location).commit_no == 1


def test_loads_require_current_key_and_do_not_persist_plaintext(
    spark, tmp_path, nothing_removed
):
    df = table(spark, "audit_archive", [record(day(1), "old")])
    archive = encryption.encrypt_archive(df, str(tmp_path / "archive"), OLD_KEY)
    records = [record(day(1)), record(day(2), "new"), record(None, "invalid")]
    log_df = table(spark, "audit_log", records)
    load_records(archive, log_df, LoadOptions(key=OLD_KEY))
    encryption.rotate_key(archive, OLD_KEY, NEW_KEY)
    for key in (None, OLD_KEY):
        with pytest.raises(KeyMismatchError):
            load_records(archive, log_df, LoadOptions(key=key))
    load_records(archive, log_df, LoadOptions(key=NEW_KEY))

    def decrypt_statements(encrypted_df) -> list[tuple]:
        decrypted_df = ciphers.decrypt_columns(encrypted_df, NEW_KEY)
        return sorted(collect_rows(decrypted_df.select("statement", "key_version")))

    assert decrypt_statements(archive.rows()) == [("new", 2), ("old", 2)]
    assert decrypt_statements(archive.store.read(QUARANTINE)) == [("invalid", 2)]
    staged_statements = [
        rejected["statement"]
        for rejected in read_parquet_values(tmp_path, "reject")
        if rejected
    ]
    assert staged_statements and set(
        map(type, staged_statements + read_parquet_values(tmp_path, "statement"))
    ) == {bytes}
