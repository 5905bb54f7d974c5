"""DuckDB SQL fragments shared by the plans' ``sql`` modules."""

ARCHIVE_SELECT_LIST = """
    event_time, sequence_number, action_id, succeeded, is_column_permission,
    session_id::SMALLINT AS session_id, server_principal_id, session_server_principal_name,
    server_principal_name, hex(server_principal_sid) AS server_principal_sid,
    database_principal_name, target_server_principal_name, target_database_principal_name,
    server_instance_name, database_name, schema_name, object_name, statement, additional_information
"""

WITHIN_LENGTH_LIMITS = """
    coalesce(length(action_id), 0) <= 4
    AND greatest(0, length(session_server_principal_name), length(server_principal_name),
                 length(database_principal_name), length(target_server_principal_name),
                 length(target_database_principal_name), length(server_instance_name),
                 length(database_name), length(schema_name), length(object_name)) <= 128
    AND greatest(0, length(statement), length(additional_information)) <= 4000
    AND coalesce(octet_length(server_principal_sid), 0) <= 85
"""

IS_VALID = f"""
    event_time IS NOT NULL AND sequence_number IS NOT NULL AND succeeded IS NOT NULL
    AND is_column_permission IS NOT NULL AND server_principal_id IS NOT NULL
    AND session_id BETWEEN -32768 AND 32767 AND {WITHIN_LENGTH_LIMITS}
"""

IN_AUDIT_FILES = "starts_with(file_name, 'ObjectAccessLog')"
OUTSIDE_SYSTEM_SCHEMA = "NOT regexp_full_match(schema_name, '[sS][yY][sS]')"
IS_PUBLIC = "regexp_full_match(grantee, '[pP][uU][bB][lL][iI][cC]')"

# The next two predicates require the outer query to alias the audit log as `l`.
KEY_IS_ARCHIVED = """
    EXISTS (SELECT 1 FROM audit_archive a
            WHERE a.event_time = l.event_time AND a.sequence_number = l.sequence_number)
"""
IS_CAPTURED = f"""
    {OUTSIDE_SYSTEM_SCHEMA} AND EXISTS (
        SELECT 1 FROM audit_specs s
        WHERE s.enabled AND s.database_name = l.database_name AND s.action_group = l.action_group)
"""

HAS_FULL_ACCESS_NAME = """
    server_principal_name IS NOT NULL AND database_name IS NOT NULL
    AND schema_name IS NOT NULL AND object_name IS NOT NULL
"""
ON_PERSON_TABLE = """
    database_name = 'people_hub' AND schema_name = 'people' AND object_name = 'person'
"""

PERSON_DATA_COLUMNS = "first_name, last_name, email, city, birth_date"
OPEN_END = "TIMESTAMP '9999-12-31 23:59:59.999999'"
PERIOD_AS_TEXT = """
    strftime(sys_start, '%Y-%m-%d %H:%M:%S.%f') AS sys_start,
    strftime(sys_end, '%Y-%m-%d %H:%M:%S.%f') AS sys_end
"""
VERSIONS = """
    (SELECT *, true AS is_current FROM persons UNION ALL SELECT *, false FROM person_history)
"""
