"""Exceptions raised when a job rejects its input or fails to complete."""


class TrailkeepError(Exception):
    """Base class for all trailkeep exceptions."""


class StoreError(TrailkeepError):
    """A stored table is missing, already exists, or was modified by another writer."""


class VersioningError(TrailkeepError):
    """An operation is not allowed on a versioned table in its current state."""


class InconsistentTable(VersioningError):
    """The current rows and history of a versioned table are inconsistent."""


class KeyMismatchError(TrailkeepError):
    """A write to encrypted data was attempted with a missing or incorrect key."""


class UnknownBackupSetError(TrailkeepError):
    """No backup set exists with the requested number."""


class InvalidRecordsError(TrailkeepError):
    """A job in strict mode encountered records that cannot be archived."""


class LoadFailed(TrailkeepError):
    """An archive load failed; ``step`` is the name of the failed step."""

    def __init__(self, step: str) -> None:
        super().__init__(f"the archive load failed in its {step!r} step")
        self.step = step
