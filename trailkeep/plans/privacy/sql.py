"""DuckDB SQL reference queries for the privacy plans."""

from trailkeep.plans.common_sql import PERSON_DATA_COLUMNS

_TABLES = ("persons", "person_history", "person_backups", "person_changes")

_ALL_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS source_table, person_id, email FROM {name}" for name in _TABLES
)
_DISTINCT_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS source, person_id, {PERSON_DATA_COLUMNS} FROM (SELECT DISTINCT * FROM {name})"
    for name in _TABLES
)

PERSON_DATA_EXPORT = f"""
SELECT person_id, column_name, value, bool_or(source = 'persons') AS is_current,
       count(*) FILTER (source = 'person_history') AS history_versions,
       count(*) FILTER (source = 'person_backups') AS backup_sets,
       count(*) FILTER (source = 'person_changes') AS pending_changes
FROM (SELECT source, person_id,
             unnest(['first_name', 'last_name', 'email', 'city', 'birth_date']) AS column_name,
             unnest([first_name, last_name, email, city, birth_date::VARCHAR]) AS value
      FROM ({_DISTINCT_ROWS}))
WHERE person_id IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

PERSON_ERASURE = f"""
WITH personal AS ({_ALL_ROWS}),
subjects AS (SELECT person_id FROM person_changes WHERE op = 'D'),
addresses AS (SELECT DISTINCT email FROM personal SEMI JOIN subjects USING (person_id)
              WHERE email <> ''),
records AS MATERIALIZED (
    SELECT row_number() OVER () AS n, event_time, sequence_number,
           string_split(statement, '''') AS parts
    FROM audit_archive),
scrubbed AS (
    SELECT n, string_agg(if(email IS NOT NULL AND place NOT IN (1, last), '[erased]', part), ''''
                         ORDER BY place) AS statement
    FROM (SELECT n, unnest(parts) AS part, generate_subscripts(parts, 1) AS place,
                 len(parts) AS last FROM records)
    LEFT JOIN addresses ON email = part GROUP BY n)
SELECT * FROM personal ANTI JOIN subjects USING (person_id)
UNION ALL BY NAME
SELECT 'audit_archive' AS source_table, event_time, sequence_number, statement
FROM records LEFT JOIN scrubbed USING (n)
"""
