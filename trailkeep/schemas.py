"""Explicit schemas for all input tables, and column constraints for the audit archive."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


AUDIT_ARCHIVE = StructType(
    _fields(
        event_time=TimestampNTZType(),
        sequence_number=IntegerType(),
        action_id=StringType(),
        succeeded=BooleanType(),
        is_column_permission=BooleanType(),
        session_id=ShortType(),
        server_principal_id=LongType(),
        session_server_principal_name=StringType(),
        server_principal_name=StringType(),
        server_principal_sid=BinaryType(),
        database_principal_name=StringType(),
        target_server_principal_name=StringType(),
        target_database_principal_name=StringType(),
        server_instance_name=StringType(),
        database_name=StringType(),
        schema_name=StringType(),
        object_name=StringType(),
        statement=StringType(),
        additional_information=StringType(),
    )
)
ARCHIVE_COLUMNS = tuple(AUDIT_ARCHIVE.names)

# Non-nullable archive columns.
REQUIRED_COLUMNS = (
    "event_time",
    "sequence_number",
    "succeeded",
    "is_column_permission",
    "session_id",
    "server_principal_id",
)

# Maximum length of each archive column: code points for strings, bytes for binary.
MAX_LENGTHS = {
    "action_id": 4,
    "session_server_principal_name": 128,
    "server_principal_name": 128,
    "server_principal_sid": 85,
    "database_principal_name": 128,
    "target_server_principal_name": 128,
    "target_database_principal_name": 128,
    "server_instance_name": 128,
    "database_name": 128,
    "schema_name": 128,
    "object_name": 128,
    "statement": 4000,
    "additional_information": 4000,
}

# Key that loads use to detect already archived records. It is not unique.
LOAD_KEY = ("event_time", "sequence_number")

# Raw records are not validated yet, so session_id has a wider type than in the archive.
AUDIT_LOG = StructType(
    [
        StructField(field.name, IntegerType()) if field.name == "session_id" else field
        for field in AUDIT_ARCHIVE
    ]
    + _fields(
        permission_bitmask=BinaryType(),
        database_principal_id=LongType(),
        target_server_principal_id=LongType(),
        target_database_principal_id=LongType(),
        object_id=LongType(),
        class_type=StringType(),
        target_server_principal_sid=BinaryType(),
        file_name=StringType(),
        audit_file_offset=LongType(),
        user_defined_event_id=IntegerType(),
        user_defined_information=StringType(),
        audit_schema_version=IntegerType(),
        sequence_group_id=BinaryType(),
        action_group=StringType(),
        segment=IntegerType(),
    )
)

# Deduplication key: log rows that match on these columns are deliveries of the same record.
RECORD_ID = ("file_name", "audit_file_offset")

AUDIT_EXPORT = StructType(
    _fields(
        file_name=StringType(),
        line_no=LongType(),
        export_no=IntegerType(),
        line=StringType(),
    )
)

AUDIT_SPECS = StructType(
    _fields(
        database_name=StringType(), action_group=StringType(), enabled=BooleanType()
    )
)

_PERSON_VALUES = _fields(
    first_name=StringType(),
    last_name=StringType(),
    email=StringType(),
    city=StringType(),
    birth_date=DateType(),
)

PERSON_VERSIONS = StructType(
    _fields(person_id=LongType())
    + _PERSON_VALUES
    + _fields(sys_start=TimestampNTZType(), sys_end=TimestampNTZType())
)

PERSON_CHANGES = StructType(
    _fields(
        change_id=LongType(),
        person_id=LongType(),
        op=StringType(),
        changed_at=TimestampNTZType(),
    )
    + _PERSON_VALUES
    + _fields(changed_by=StringType(), channel=StringType(), tampered=BooleanType())
)

PERSON_BACKUPS = StructType(
    _fields(person_id=LongType())
    + _PERSON_VALUES
    + _fields(backup_set=IntegerType(), taken_at=TimestampNTZType())
)

DB_INVENTORY = StructType(
    _fields(
        database_id=LongType(),
        database_name=StringType(),
        server_instance_name=StringType(),
        owner_sid=BinaryType(),
        dbo_sid=BinaryType(),
    )
)

DB_MEMBERS = StructType(
    _fields(
        database_id=LongType(),
        principal=StringType(),
        principal_type=StringType(),
        role_name=StringType(),
    )
)

DB_GRANTS = StructType(
    _fields(
        database_id=LongType(),
        schema_name=StringType(),
        object_name=StringType(),
        column_name=StringType(),
        permission=StringType(),
        grantee=StringType(),
        is_deny=BooleanType(),
    )
)

DB_KEYS = StructType(
    _fields(
        key_id=LongType(),
        server_instance_name=StringType(),
        database_id=LongType(),
        kind=StringType(),
        key_name=StringType(),
        protected_by=LongType(),
        key_algorithm=StringType(),
        key_length=IntegerType(),
        encryption_state=StringType(),
        percent_complete=IntegerType(),
        backed_up_at=TimestampNTZType(),
    )
)

TABLES = {
    "audit_archive": AUDIT_ARCHIVE,
    "audit_log": AUDIT_LOG,
    "audit_export": AUDIT_EXPORT,
    "audit_specs": AUDIT_SPECS,
    "persons": PERSON_VERSIONS,
    "person_history": PERSON_VERSIONS,
    "person_changes": PERSON_CHANGES,
    "person_backups": PERSON_BACKUPS,
    "db_inventory": DB_INVENTORY,
    "db_members": DB_MEMBERS,
    "db_grants": DB_GRANTS,
    "db_keys": DB_KEYS,
}
