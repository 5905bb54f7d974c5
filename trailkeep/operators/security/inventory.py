"""The database security inventory, plus constants and helpers shared by the security jobs."""

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.functions.text import equals_ignore_case
from trailkeep.sources.store import Store

# Security identifier (SID) of the admin who should own every database, and the owner's user name.
EXPECTED_OWNER = b"\x01"
OWNER_USER = "dbo"

# Permission scope, from broadest to narrowest; null is a wildcard at that level.
SECURABLE_COLUMNS = ("schema_name", "object_name", "column_name")
PERMISSION_COLUMNS = (*SECURABLE_COLUMNS, "permission")

# The permission required by each audited action.
PERMISSION_BY_ACTION = {
    "SEL": "SELECT",
    "INS": "INSERT",
    "UPD": "UPDATE",
    "DEL": "DELETE",
    "EXEC": "EXECUTE",
}


@dataclass(frozen=True, eq=False)
class Inventory:
    """Databases, role memberships, permissions and keys, linked by ``database_id``."""

    databases: DataFrame
    members: DataFrame
    grants: DataFrame
    keys: DataFrame

    @classmethod
    def load(cls, store: Store) -> "Inventory":
        """Load the inventory written by a remediation run."""
        return cls(*(store.read(table.name) for table in fields(cls)))


def is_user() -> Column:
    """Return whether a membership row belongs to a user rather than a nested role."""
    return F.col("principal_type") == "USER"


def is_ordinary_user() -> Column:
    """Return whether a membership row belongs to a user other than the owner."""
    return is_user() & (F.col("principal") != OWNER_USER)


def is_public() -> Column:
    """Return whether the grantee of a grant or denial is PUBLIC, ignoring case."""
    return equals_ignore_case(F.col("grantee"), "PUBLIC")


def is_public_object_grant() -> Column:
    """Return whether a row grants PUBLIC a permission on an object or one of its columns."""
    return is_public() & F.col("object_name").isNotNull() & ~F.col("is_deny")


def required_permission() -> Column:
    """Return the object permission required by an audit record's action, or null if there is none."""
    map_literals = (
        F.lit(text) for pair in PERMISSION_BY_ACTION.items() for text in pair
    )
    return F.try_element_at(F.create_map(*map_literals), F.col("action_id")).alias(
        "permission"
    )


def with_database_name(
    df: DataFrame, databases: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``database_name`` by joining on ``database_id``; a left join keeps unmatched rows."""
    return df.join(databases.select("database_id", "database_name"), "database_id", how)


def with_database_id(df: DataFrame, databases: DataFrame) -> DataFrame:
    """Add ``database_id`` by joining on ``database_name``, producing one row per matching database."""
    return df.join(databases.select("database_id", "database_name"), "database_name")
