"""Jobs that encrypt the person table and audit archive, then operate on the encrypted data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.ciphers import KEY_VERSION, DataKey, decrypt_columns
from trailkeep.operators.audit.load import LoadOptions, load_records
from trailkeep.operators.encryption import encrypt_archive, encrypt_table
from trailkeep.operators.versioning.stored import StoredTable
from trailkeep.plans.common import (
    format_archive_rows,
    read_audit_records,
    period_as_text,
    read_person_table,
)
from trailkeep.plans.versioning.incident import (
    CHANGE_TIME,
    LAST_GOOD_INSTANT,
    NEW_NAME,
    OLD_NAME,
    has_first_name,
)
from trailkeep.sources.folders import create_scratch_folder
from trailkeep.sources.tables import read_table

# For demos only: this key is public and provides no security.
EXAMPLE_KEY = DataKey(b"example-key-0001")


def _create_encrypted_person_table(
    spark: SparkSession, data_dir: str, key: DataKey
) -> StoredTable:
    encrypted_table = encrypt_table(read_person_table(spark, data_dir), key)
    return StoredTable.create(
        encrypted_table, create_scratch_folder(spark, "encrypted-people")
    )


def person_encrypt(
    spark: SparkSession, data_dir: str, key: DataKey = EXAMPLE_KEY
) -> DataFrame:
    """Write the person table and its history with all personal data columns encrypted.

    Return each row version's hex-encoded ciphertexts and their total stored size in bytes.
    """
    table = _create_encrypted_person_table(spark, data_dir, key).table
    byte_lengths = (
        F.coalesce(F.length(name), F.lit(0)).cast("bigint")
        for name in table.data_columns
    )
    return table.all_versions().select(
        *table.keys,
        "sys_start",
        "is_current",
        *(F.hex(name).alias(f"{name}_enc") for name in table.data_columns),
        sum(byte_lengths).alias("stored_bytes"),
    )


def encrypted_update_repair(
    spark: SparkSession, data_dir: str, key: DataKey = EXAMPLE_KEY
) -> DataFrame:
    """Update first names in the encrypted table, then restore them from history an hour later.

    Return all row versions, decrypted.
    """
    stored_table = _create_encrypted_person_table(spark, data_dir, key)
    stored_table.update(
        has_first_name(OLD_NAME), {"first_name": F.lit(NEW_NAME)}, CHANGE_TIME, key
    )
    stored_table.repair(["first_name"], LAST_GOOD_INSTANT, "2017-12-01 01:00", key)
    return period_as_text(decrypt_columns(stored_table.table.all_versions(), key))


def encrypted_archive_load(
    spark: SparkSession, data_dir: str, key: DataKey = EXAMPLE_KEY
) -> DataFrame:
    """Encrypt the archive's statements and additional information, then load the log into it.

    Return all archive rows, decrypted, with their key version.
    """
    archive_df = read_table(spark, data_dir, "audit_archive")
    archive = encrypt_archive(
        archive_df, create_scratch_folder(spark, "encrypted-archive"), key
    )
    load_records(archive, read_audit_records(spark, data_dir), LoadOptions(key=key))
    return format_archive_rows(decrypt_columns(archive.rows(), key), KEY_VERSION)
