"""DuckDB SQL reference queries for the encryption plans.

The queries run on plaintext because an encrypt/decrypt round trip leaves rows unchanged.
"""

from trailkeep.plans.audit.sql import AUDIT_PERSIST
from trailkeep.plans.common_sql import OPEN_END, PERIOD_AS_TEXT, PERSON_DATA_COLUMNS
from trailkeep.plans.versioning.sql import VERSIONED_UPDATE

_REPAIRED_AT = "TIMESTAMP '2017-12-01 01:00:00'"

ENCRYPTED_UPDATE_REPAIR = f"""
WITH updated AS MATERIALIZED (
    SELECT * REPLACE (sys_start::TIMESTAMP AS sys_start, sys_end::TIMESTAMP AS sys_end)
    FROM ({VERSIONED_UPDATE})),
old_names AS (
    SELECT person_id, min(first_name) AS old_name FROM updated
    WHERE sys_start <= '2017-10-31' AND '2017-10-31' < sys_end GROUP BY ALL),
judged AS (
    SELECT *, (is_current AND first_name <> old_name AND sys_start <= {_REPAIRED_AT}) IS TRUE AS hit
    FROM updated LEFT JOIN old_names USING (person_id))
SELECT person_id, {PERSON_DATA_COLUMNS}, {PERIOD_AS_TEXT}, is_current FROM (
    SELECT * FROM judged WHERE NOT hit
    UNION ALL
    SELECT * REPLACE ({_REPAIRED_AT} AS sys_end, false AS is_current) FROM judged WHERE hit
    UNION ALL
    SELECT * REPLACE (old_name AS first_name, {_REPAIRED_AT} AS sys_start, {OPEN_END} AS sys_end)
    FROM judged WHERE hit)
"""

ENCRYPTED_ARCHIVE_LOAD = f"SELECT *, 1 AS key_version FROM ({AUDIT_PERSIST})"
