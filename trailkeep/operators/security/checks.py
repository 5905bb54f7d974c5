"""The four vulnerability checks. Each returns the non-compliant databases or permissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.operators.security.inventory import (
    EXPECTED_OWNER,
    PERMISSION_COLUMNS,
    is_ordinary_user,
    is_public_object_grant,
    with_database_name,
)


def has_wrong_owner(expected_sid: bytes = EXPECTED_OWNER) -> Column:
    """Return whether ``owner_sid`` or ``dbo_sid`` is null or differs from the expected SID."""
    return ~(
        F.col("owner_sid").eqNullSafe(expected_sid)
        & F.col("dbo_sid").eqNullSafe(expected_sid)
    )


def check_owner(
    databases: DataFrame, expected_sid: bytes = EXPECTED_OWNER
) -> DataFrame:
    """Return databases with an unexpected or inconsistent owner."""
    return databases.filter(has_wrong_owner(expected_sid))


def check_owner_only_access(databases: DataFrame, members: DataFrame) -> DataFrame:
    """Return databases with no user other than the owner, where all work runs with full privileges."""
    with_users = members.filter(is_ordinary_user()).select("database_id").distinct()
    return databases.join(with_users, "database_id", "left_anti")


def check_public_grants(databases: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the distinct object and column permissions granted to PUBLIC in ``databases``."""
    public_grants = (
        grants.filter(is_public_object_grant())
        .select("database_id", *PERMISSION_COLUMNS)
        .distinct()
    )
    return with_database_name(public_grants, databases)


def check_encryption(databases: DataFrame, keys: DataFrame) -> DataFrame:
    """Return databases that are not fully encrypted by any data key."""
    active_keys = keys.filter(
        (F.col("kind") == "data") & (F.col("encryption_state") == "encrypted")
    )
    return databases.join(
        active_keys.select("database_id").distinct(), "database_id", "left_anti"
    )
