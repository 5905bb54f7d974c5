"""Encryption at rest for tables and archives: encryption, decryption and key rotation."""

from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.errors import VersioningError
from trailkeep.functions.ciphers import (
    KEY_VERSION,
    DataKey,
    decrypt_by_version,
    decrypt_columns,
    encrypt_columns,
    encrypt_with_version,
    get_encrypted_columns,
)
from trailkeep.operators.audit.archive import QUARANTINE, Archive
from trailkeep.operators.versioning.stored import CURRENT, FEED_IS_OPEN, HISTORY
from trailkeep.operators.versioning.table import END_YEAR, VersionedTable
from trailkeep.sources.datasets import Replace
from trailkeep.sources.store import Store

# Archive columns that may contain personal data (PII).
SENSITIVE_COLUMNS = ("statement", "additional_information")


def encrypt_table(table: VersionedTable, key: DataKey) -> VersionedTable:
    """Encrypt the data columns of both the current rows and the history."""
    current_df, history_df = (
        encrypt_columns(df, table.data_columns, key)
        for df in (table.current, table.history)
    )
    return VersionedTable(current_df, history_df, table.keys, table.versioning)


def encrypt_archive(
    archive_df: DataFrame,
    location: str,
    key: DataKey,
    columns: Sequence[str] = SENSITIVE_COLUMNS,
) -> Archive:
    """Create an encrypted archive from plaintext archive rows. Later loads require the key."""
    return Archive.create(encrypt_with_version(archive_df, columns, key), location)


def decrypt_store(source: Store, target: Store, key: DataKey) -> None:
    """Decrypt a stored table, and its history if present, into ``target``.

    If any value fails to decrypt, nothing is committed and no plaintext is left in storage.
    """
    if source.properties.get(FEED_IS_OPEN):
        raise VersioningError("a stream feeds this table; close the feed first")
    key_columns = source.properties.get("keys", ())
    changes = [
        Replace(
            CURRENT, decrypt_columns(source.read(CURRENT), key), bucket_by=key_columns
        )
    ]
    if HISTORY in source:
        changes.append(
            Replace(HISTORY, decrypt_columns(source.read(HISTORY), key), END_YEAR)
        )
    try:
        target.commit(*changes, properties=source.properties)
    finally:
        target.sweep()


def rotate_key_in_batches(
    archive: Archive, old_key: DataKey, new_key: DataKey, dates_per_batch: int = 31
) -> Iterator[Sequence]:
    """Re-encrypt an archive in batches of dates, yielding the dates of each completed batch.

    Each batch is one commit, after which its old files are removed. Progress is tracked by each
    row's key version, so rerunning an interrupted rotation resumes it. Loads require the new key
    from the first batch onward. Rows stay in their date partition, so no shuffle is needed.
    """
    if old_key.version == new_key.version:
        raise ValueError("the new key needs a version of its own")
    pending_df = archive.rows().filter(F.col(KEY_VERSION) != new_key.version)
    pending_dates = pending_df.agg(F.sort_array(F.collect_set("event_date"))).first()[0]
    for dates in batched(pending_dates, dates_per_batch):
        archive.rewrite(
            dates, _reencrypt_rows(archive.rows(dates), old_key, new_key), in_place=True
        )
        yield dates


def rotate_key(
    archive: Archive, old_key: DataKey, new_key: DataKey, dates_per_batch: int = 31
) -> list[str]:
    """Run or resume a key rotation to completion, including the quarantine.

    Returns the paths that ``Store.sweep`` could not remove.
    """
    for _ in rotate_key_in_batches(archive, old_key, new_key, dates_per_batch):
        pass
    store = archive.store
    quarantine_names = [name for name in store.names if name == QUARANTINE]
    changes = (
        Replace(name, _reencrypt_rows(store.read(name), old_key, new_key))
        for name in quarantine_names
    )
    # An empty append registers the new key even if the archive had no rows to re-encrypt.
    archive.append(_reencrypt_rows(archive.rows(dates=()), old_key, new_key), *changes)
    return store.sweep()


def _reencrypt_rows(df: DataFrame, old_key: DataKey, new_key: DataKey) -> DataFrame:
    decrypted_df = decrypt_by_version(df, [old_key, new_key])
    return encrypt_with_version(
        decrypted_df, list(get_encrypted_columns(df.schema)), new_key
    )
