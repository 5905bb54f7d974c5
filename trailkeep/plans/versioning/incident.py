"""Default incident scenario for the versioning jobs: a malicious mass rename."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.functions.times import Instant
from trailkeep.operators.versioning import edits
from trailkeep.operators.versioning.table import VersionedTable

OLD_NAME = "Richard"
NEW_NAME = "Ricky"

LAST_GOOD_BACKUP = 2
LAST_GOOD_INSTANT = "2017-10-31 00:00"
RENAMED_AT = "2017-11-01 10:00"
NOTICED_AT = "2017-11-01 11:00"

# Default timestamp for corrections to the table.
CHANGE_TIME = "2017-12-01 00:00"


def has_first_name(first_name: str) -> Column:
    """Return a predicate that matches the given first name exactly."""
    return F.col("first_name") == first_name


def rename(
    table: VersionedTable, old_name: str, new_name: str, at: Instant
) -> DataFrame:
    """Build an edit that updates every first name equal to ``old_name`` to ``new_name``."""
    return edits.update(
        table, has_first_name(old_name), {"first_name": F.lit(new_name)}, at
    )
