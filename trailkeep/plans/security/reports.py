"""Reports on encryption keys, permissions and permission usage."""

from pyspark.sql import DataFrame, SparkSession

from trailkeep.operators.security import access, keys, usage
from trailkeep.sources.tables import read_table, read_tables

_RIGHTS_AND_USE = ("db_inventory", "db_members", "db_grants", "audit_archive")


def encryption_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each database's encryption state and progress, key algorithm and key length."""
    return keys.get_encryption_status(
        *read_tables(spark, data_dir, "db_keys", "db_inventory")
    )


def key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List symmetric keys, certificates and asymmetric keys across all databases."""
    return keys.list_user_keys(*read_tables(spark, data_dir, "db_keys", "db_inventory"))


def certificate_backup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encrypted databases whose certificate would be unavailable for recovery."""
    return keys.find_unrecoverable_data_keys(
        *read_tables(spark, data_dir, "db_keys", "db_inventory")
    )


def key_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each key to its root key and identify broken dependency chains."""
    return keys.resolve_key_chains(read_table(spark, data_dir, "db_keys"))


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve nested roles into all direct and inherited memberships."""
    return access.role_closure(read_table(spark, data_dir, "db_members"))


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's effective permissions from grants, roles and PUBLIC, applying denials."""
    return access.compute_effective_permissions(
        *read_tables(spark, data_dir, "db_members", "db_grants")
    )


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each database is audited and whether its audit records are still arriving."""
    tables = read_tables(
        spark, data_dir, "db_inventory", "audit_specs", "audit_archive"
    )
    return usage.compute_audit_coverage(*tables)


def dbo_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which logins have accessed a database as its owner (dbo)."""
    tables = read_tables(spark, data_dir, "db_inventory", "db_members", "audit_archive")
    return usage.summarize_owner_usage(*tables)


def public_grant_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage of each public grant to assess the impact of revoking it."""
    tables = read_tables(spark, data_dir, "db_inventory", "db_grants", "audit_archive")
    return usage.summarize_public_grant_usage(*tables)


def dormant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users who have been inactive for 30 days and the access they still have."""
    return usage.find_dormant_users(*read_tables(spark, data_dir, *_RIGHTS_AND_USE))


def access_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report access that relies on a public grant, violates a denial or has no matching grant."""
    return usage.access_basis(*read_tables(spark, data_dir, *_RIGHTS_AND_USE))


def unused_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List grants that no grantee has used, as candidates for revocation."""
    return usage.unused_permissions(*read_tables(spark, data_dir, *_RIGHTS_AND_USE))
