"""Row history, audit archives, security checks and encryption for large tables, on PySpark."""

from trailkeep.functions.ciphers import DataKey
from trailkeep.operators.audit.archive import Archive
from trailkeep.operators.security.inventory import Inventory
from trailkeep.operators.versioning.stored import StoredTable
from trailkeep.operators.versioning.table import VersionedTable
from trailkeep.sources.store import Store
from trailkeep.streaming.runtime import StreamRun

__all__ = [
    "Archive",
    "DataKey",
    "Inventory",
    "Store",
    "StoredTable",
    "StreamRun",
    "VersionedTable",
]
