"""Remediations for the security checks. Each returns a corrected inventory table; no live server is modified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.operators.joins import lookup_join, salted_lookup_join
from trailkeep.operators.security.checks import (
    check_encryption,
    check_owner_only_access,
    has_wrong_owner,
)
from trailkeep.operators.security.inventory import (
    EXPECTED_OWNER,
    PERMISSION_COLUMNS,
    is_public_object_grant,
)

READER_USER = "report_reader"
READER_ROLE = "db_datareader"

_REVOCATION_KEY = ("database_id", *PERMISSION_COLUMNS, "grantee", "is_deny")


def fix_owner(
    databases: DataFrame,
    owner: bytes = EXPECTED_OWNER,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Assign ``owner`` to databases with an incorrect owner, restricted to ``names`` if given.

    Adds the ``former_owner_sid``, ``former_dbo_sid`` and ``changed`` columns.
    """
    needs_update = has_wrong_owner(owner)
    if names is not None:
        needs_update &= F.col("database_name").isin(list(names))
    sid_columns = ("owner_sid", "dbo_sid")
    return databases.withColumns(
        {
            **{
                column: F.when(needs_update, F.lit(owner)).otherwise(F.col(column))
                for column in sid_columns
            },
            **{f"former_{column}": F.col(column) for column in sid_columns},
            "changed": needs_update,
        }
    )


def add_reader(
    databases: DataFrame,
    members: DataFrame,
    user: str = READER_USER,
    role: str = READER_ROLE,
) -> DataFrame:
    """Add a user with a read-only role to each owner-only database, flagging new rows as ``added``."""
    readers = check_owner_only_access(databases, members).select(
        "database_id",
        F.lit(user).alias("principal"),
        F.lit("USER").alias("principal_type"),
        F.lit(role).alias("role_name"),
        F.lit(True).alias("added"),
    )
    return members.withColumn("added", F.lit(False)).unionByName(readers)


def build_public_revocations(databases: DataFrame, grants: DataFrame) -> DataFrame:
    """Build the ``revoke_grants`` input that revokes all object and column permissions from PUBLIC."""
    public_grants = (
        grants.filter(is_public_object_grant()).select(*_REVOCATION_KEY).distinct()
    )
    return public_grants.join(databases.select("database_id"), "database_id")


def revoke_grants(grants: DataFrame, revocations: DataFrame) -> DataFrame:
    """Remove grants matching ``revocations``, including duplicates, using a null-safe anti join."""
    return salted_lookup_join(
        grants, revocations.select(*_REVOCATION_KEY), _REVOCATION_KEY, "left_anti"
    )


def add_data_keys(databases: DataFrame, keys: DataFrame) -> DataFrame:
    """Append a 128-bit AES data key record for each unencrypted database.

    Each key is protected by a backed-up certificate on the database's server, if one exists.
    """
    certificates = (
        keys.filter((F.col("kind") == "certificate") & F.col("database_id").isNull())
        .dropna(subset="backed_up_at")
        .groupBy("server_instance_name")
        .agg(F.min("key_id").alias("protected_by"))
    )
    # Include protected_by to avoid reusing the IDs of dropped protectors that other keys still reference.
    max_key_id = keys.agg(F.max(F.greatest("key_id", "protected_by"))).scalar()
    unencrypted = check_encryption(databases, keys).withColumn("highest_id", max_key_id)
    new_keys = lookup_join(unencrypted, certificates, ["server_instance_name"]).select(
        (
            F.coalesce("highest_id", F.lit(0)) + 1 + F.monotonically_increasing_id()
        ).alias("key_id"),
        "server_instance_name",
        "database_id",
        F.lit("data").alias("kind"),
        F.concat(F.lit("data_key_"), "database_name").alias("key_name"),
        "protected_by",
        F.lit("AES").alias("key_algorithm"),
        F.lit(128).alias("key_length"),
        F.lit("encrypted").alias("encryption_state"),
        F.lit(100).alias("percent_complete"),
    )
    return keys.unionByName(new_keys, allowMissingColumns=True)
