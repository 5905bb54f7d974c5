"""Vulnerability assessment and remediation. Fixes write a corrected inventory to a new location."""

from pyspark.sql import DataFrame, SparkSession

from trailkeep.operators.security import assessment, checks, fixes
from trailkeep.operators.security.inventory import EXPECTED_OWNER
from trailkeep.plans.common import binary_as_hex, read_inventory, saved
from trailkeep.sources.folders import create_scratch_folder
from trailkeep.sources.store import Store
from trailkeep.sources.tables import read_table, read_tables


def security_assess(
    spark: SparkSession,
    data_dir: str,
    rule_ids: tuple[str, ...] = tuple(assessment.RULES),
) -> DataFrame:
    """Scan databases for unexpected owners, owner-only access, public grants and no encryption."""
    return assessment.assess_inventory(read_inventory(spark, data_dir), rule_ids)


def security_remediate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remediate one rule at a time and count the failing databases before and after each fix."""
    output_store = Store(spark, create_scratch_folder(spark, "inventory"))
    return assessment.summarize_scans(
        assessment.remediate_inventory(read_inventory(spark, data_dir), output_store)
    )


def check_owner(
    spark: SparkSession, data_dir: str, owner: bytes = EXPECTED_OWNER
) -> DataFrame:
    """List databases with an unexpected owner, showing the server- and database-level owners."""
    return binary_as_hex(
        checks.check_owner(read_table(spark, data_dir, "db_inventory"), owner)
    )


def fix_owner(
    spark: SparkSession,
    data_dir: str,
    owner: bytes = EXPECTED_OWNER,
    names: tuple[str, ...] | None = None,
) -> DataFrame:
    """Set the expected owner on every database, or only on those in ``names`` if given."""
    updated_databases = fixes.fix_owner(
        read_table(spark, data_dir, "db_inventory"), owner, names
    )
    return binary_as_hex(
        saved(updated_databases, "databases").drop("server_instance_name")
    )


def add_reader(
    spark: SparkSession,
    data_dir: str,
    user: str = fixes.READER_USER,
    role: str = fixes.READER_ROLE,
) -> DataFrame:
    """Add a read-only user to every database with owner-only access."""
    databases, members = read_tables(spark, data_dir, "db_inventory", "db_members")
    return saved(fixes.add_reader(databases, members, user, role), "members")


def revoke_public_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revoke object and column permissions from PUBLIC and return the remaining grants."""
    databases, grants = read_tables(spark, data_dir, "db_inventory", "db_grants")
    revocations = saved(
        fixes.build_public_revocations(databases, grants), "revocations"
    )
    return saved(fixes.revoke_grants(grants, revocations), "grants")
