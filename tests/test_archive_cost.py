"""Check that archiving avoids unnecessary shuffles, since encrypted records do not compress.

All keys and statements are synthetic.
"""

from datetime import timedelta

import pyarrow.parquet as pq

from tests.builders import day, record, table
from tests.compare import collect_row_counts
from tests.shuffles import shuffled
from trailkeep import DataKey
from trailkeep.functions.ciphers import decrypt_columns
from trailkeep.operators import encryption
from trailkeep.operators.audit.load import LoadOptions, load_records

KEY = DataKey(b"test-key-number1", version=1)
NEXT_KEY = DataKey(b"test-key-number2", version=2)
STATEMENT = 200 * "x"


def make_records(day_number: int, count: int) -> list[dict]:
    """Build records for the given day in descending event time order."""
    return [
        record(day(day_number) + timedelta(seconds=n), STATEMENT)
        for n in reversed(range(count))
    ]


def assert_sorted_files(archive_dir) -> None:
    event_times_by_file = [
        pq.read_table(path)["event_time"].to_pylist()
        for path in archive_dir.rglob("*.parquet")
    ]
    assert event_times_by_file and all(
        times == sorted(times) for times in event_times_by_file
    )


def test_date_clustered_input_is_archived_without_shuffle(spark, tmp_path):
    records = make_records(1, 30_000) + make_records(2, 30_000)
    df = table(spark, "audit_archive", records).coalesce(2)
    with shuffled(spark) as shuffle_metrics:
        archive = encryption.encrypt_archive(df, str(tmp_path), KEY)
    assert shuffle_metrics["rows"] < 100
    assert collect_row_counts(
        decrypt_columns(archive.rows(), KEY).select(*df.columns)
    ) == collect_row_counts(df)
    assert_sorted_files(tmp_path)


def test_unclustered_input_is_repartitioned_into_one_file_per_date(spark, tmp_path):
    records = [
        row for day_number in range(1, 6) for row in make_records(day_number, 100)
    ]
    df = table(spark, "audit_archive", records).repartition(8)
    encryption.encrypt_archive(df, str(tmp_path), KEY)
    assert len(list(tmp_path.rglob("*.parquet"))) == 5


def test_load_shuffles_records_for_new_dates_once(spark, tmp_path):
    existing_df = table(spark, "audit_archive", make_records(1, 10))
    archive = encryption.encrypt_archive(existing_df, str(tmp_path), KEY)
    log_df = table(spark, "audit_log", make_records(1, 20) + 2 * make_records(2, 1500))
    with shuffled(spark) as shuffle_metrics:
        load_records(archive, log_df, LoadOptions(key=KEY))
    assert 3000 * len(STATEMENT) < shuffle_metrics["bytes"] < 2 * 3000 * len(STATEMENT)
    columns = ["event_time", "statement"]
    assert collect_row_counts(
        decrypt_columns(archive.rows(), KEY).select(*columns)
    ) == collect_row_counts(log_df.select(*columns))


def test_key_rotation_keeps_files_sorted_without_shuffling_records(spark, tmp_path):
    df = table(
        spark, "audit_archive", make_records(1, 1000) + 2 * make_records(2, 1000)
    )
    archive = encryption.encrypt_archive(df, str(tmp_path), KEY)
    with shuffled(spark) as shuffle_metrics:
        encryption.rotate_key(archive, KEY, NEXT_KEY)
    assert shuffle_metrics["rows"] < 100
    assert collect_row_counts(
        decrypt_columns(archive.rows(), NEXT_KEY).select(*df.columns)
    ) == collect_row_counts(df)
    assert len(list(tmp_path.rglob("*.parquet"))) == 2
    assert_sorted_files(tmp_path)
