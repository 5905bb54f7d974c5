"""Reference DuckDB SQL batch queries for the final results of the streaming plans."""

from trailkeep.plans.audit.sql import AUDIT_CAPTURE
from trailkeep.plans.common_sql import (
    HAS_FULL_ACCESS_NAME,
    ON_PERSON_TABLE,
    OUTSIDE_SYSTEM_SCHEMA,
)
from trailkeep.plans.versioning.sql import VERSIONED_MERGE

AUDIT_CAPTURE_STREAM = AUDIT_CAPTURE

VERSIONED_MERGE_STREAM = VERSIONED_MERGE

DENIAL_ALERTS_STREAM = """
WITH denied AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot FROM audit_log
    WHERE NOT succeeded AND sequence_number = 1 AND event_time IS NOT NULL
      AND server_principal_name IS NOT NULL)
SELECT server_principal_name, window_start, count(*) AS denials, min(event_time) AS first_denied,
       max(event_time) AS last_denied
FROM (SELECT *, unnest([slot, slot - INTERVAL 5 MINUTE]) AS window_start FROM denied)
GROUP BY ALL HAVING denials >= 5
"""

FIRST_ACCESS_STREAM = f"""
SELECT server_principal_name, database_name, schema_name, object_name, min(event_time) AS first_seen
FROM audit_log ANTI JOIN (SELECT * FROM audit_archive WHERE succeeded)
     USING (server_principal_name, database_name, schema_name, object_name)
WHERE succeeded AND event_time IS NOT NULL AND {HAS_FULL_ACCESS_NAME} AND {OUTSIDE_SYSTEM_SCHEMA}
GROUP BY ALL
"""

UNAUDITED_CHANGES_STREAM = f"""
SELECT DISTINCT change_id, person_id, op, changed_at, changed_by FROM person_changes
WHERE changed_at IS NOT NULL AND op IN ('I', 'U', 'D') AND NOT EXISTS (
    SELECT 1 FROM audit_log
    WHERE succeeded AND {ON_PERSON_TABLE} AND server_principal_name = changed_by
      AND action_id = CASE op WHEN 'I' THEN 'INS' WHEN 'U' THEN 'UPD' ELSE 'DEL' END
      AND event_time BETWEEN changed_at - INTERVAL 5 SECOND AND changed_at)
"""

NAME_COUNTS_STREAM = """
WITH deciding AS (
    SELECT c.* FROM person_changes c LEFT JOIN persons p ON c.person_id = p.person_id
    WHERE c.person_id IS NOT NULL AND op IN ('I', 'U', 'D')
      AND changed_at >= coalesce(sys_start, changed_at)
    QUALIFY row_number() OVER (
        PARTITION BY c.person_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT first_name, count(*) FILTER (at_start) AS start_count,
       count(*) FILTER (NOT at_start) AS row_count
FROM (SELECT first_name, true AS at_start FROM persons
      UNION ALL SELECT first_name, false FROM persons ANTI JOIN deciding USING (person_id)
      UNION ALL SELECT first_name, false FROM deciding WHERE op <> 'D')
GROUP BY ALL
"""
