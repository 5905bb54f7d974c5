"""DuckDB SQL reference queries for the audit plans."""

from trailkeep.plans.common_sql import (
    ARCHIVE_SELECT_LIST,
    HAS_FULL_ACCESS_NAME,
    IN_AUDIT_FILES,
    IS_CAPTURED,
    IS_VALID,
    KEY_IS_ARCHIVED,
    OUTSIDE_SYSTEM_SCHEMA,
    WITHIN_LENGTH_LIMITS,
)

AUDIT_CAPTURE = f"""
SELECT file_name, audit_file_offset, event_time, sequence_number, action_id, action_group,
       server_principal_name, database_name, schema_name, object_name, statement
FROM audit_log l WHERE {IS_CAPTURED}
"""

AUDIT_CAPTURE_OUTCOMES = f"""
SELECT *, count(*) AS event_count FROM (
    SELECT database_name, action_group,
           CASE WHEN {IS_CAPTURED} THEN 'captured' WHEN schema_name IS NULL THEN 'no_schema'
                WHEN {OUTSIDE_SYSTEM_SCHEMA} THEN 'no_specification' ELSE 'system_schema'
           END AS outcome
    FROM audit_log l)
GROUP BY ALL
"""

AUDIT_LOG_REJECTS = """
WITH records AS (SELECT *, count(*) AS deliveries FROM audit_log GROUP BY ALL),
faults AS (
    SELECT file_name, audit_file_offset, deliveries,
        CASE WHEN COLUMNS(['event_time', 'sequence_number', 'succeeded', 'is_column_permission',
                           'server_principal_id']) IS NULL THEN 'missing' END,
        CASE WHEN session_id IS NULL THEN 'missing'
             WHEN session_id NOT BETWEEN -32768 AND 32767 THEN 'out_of_range' END AS session_id,
        CASE WHEN length(action_id) > 4 THEN 'too_long' END AS action_id,
        CASE WHEN length(COLUMNS('(principal|instance|database|schema|object)_name$')) > 128
             THEN 'too_long' END,
        CASE WHEN length(COLUMNS(['statement', 'additional_information'])) > 4000
             THEN 'too_long' END,
        CASE WHEN octet_length(server_principal_sid) > 85
             THEN 'too_long' END AS server_principal_sid
    FROM records)
SELECT file_name, audit_file_offset, column_name, reason, deliveries
FROM (UNPIVOT faults ON COLUMNS(* EXCLUDE (file_name, audit_file_offset, deliveries))
      INTO NAME column_name VALUE reason)
"""

_VALIDATED_LINES_CTE = rf"""
objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{{') THEN line END AS o
    FROM audit_export),
decoded AS (
    SELECT *,
        o ->> 'event_time' AS event_time,
        try_cast(o ->> 'sequence_number' AS INTEGER) AS sequence_number,
        o ->> 'action_id' AS action_id,
        (o ->> 'succeeded') = '1' AS succeeded,
        (o ->> 'is_column_permission') = '1' AS is_column_permission,
        try_cast(o ->> 'session_id' AS SMALLINT) AS session_id,
        try_cast(o ->> 'server_principal_id' AS BIGINT) AS server_principal_id,
        o ->> 'session_server_principal_name' AS session_server_principal_name,
        o ->> 'server_principal_name' AS server_principal_name,
        try(unhex(o ->> 'server_principal_sid')) AS server_principal_sid,
        o ->> 'database_principal_name' AS database_principal_name,
        o ->> 'target_server_principal_name' AS target_server_principal_name,
        o ->> 'target_database_principal_name' AS target_database_principal_name,
        o ->> 'server_instance_name' AS server_instance_name,
        o ->> 'database_name' AS database_name,
        o ->> 'schema_name' AS schema_name,
        o ->> 'object_name' AS object_name,
        o ->> 'statement' AS statement,
        o ->> 'additional_information' AS additional_information,
        (o -> 'succeeded') || ' ' || (o -> 'is_column_permission') || ' '
            || (o -> 'sequence_number') || ' ' || (o -> 'session_id') || ' '
            || (o -> 'server_principal_id') AS numbers
    FROM objects),
judged AS (
    SELECT *, CASE
        WHEN o IS NULL THEN 'not_json'
        WHEN event_time || (o ->> 'succeeded') || (o ->> 'is_column_permission')
             || (o ->> 'sequence_number') || (o ->> 'session_id')
             || (o ->> 'server_principal_id') IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(
                 event_time, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{7}}')
             OR try_cast(event_time AS TIMESTAMP) IS NULL
             OR NOT regexp_full_match(numbers, '[01] [01]( -?\d+){{3}}')
             OR sequence_number IS NULL OR session_id IS NULL OR server_principal_id IS NULL
             OR NOT regexp_full_match(o -> 'server_principal_sid', 'null|"([0-9a-fA-F]{{2}})*"')
             THEN 'bad_value'
        WHEN NOT ({WITHIN_LENGTH_LIMITS}) THEN 'too_long' END AS reason
    FROM decoded)
"""

AUDIT_EXPORT_REJECTS = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT file_name, line_no, reason, line FROM judged WHERE reason IS NOT NULL
"""

AUDIT_EXPORT_INGEST = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT {ARCHIVE_SELECT_LIST}, export_no FROM judged WHERE reason IS NULL
QUALIFY export_no = min(export_no) OVER (PARTITION BY event_time, sequence_number)
"""

AUDIT_LOG_RETAIN = f"""
SELECT server_instance_name, segment, file_name, audit_file_offset, event_time, sequence_number
FROM audit_log
QUALIFY NOT {IN_AUDIT_FILES} OR dense_rank() OVER (
    PARTITION BY server_instance_name, {IN_AUDIT_FILES} ORDER BY segment DESC) <= 4
"""

AUDIT_STAGE_LOAD = f"SELECT {ARCHIVE_SELECT_LIST} FROM audit_log l WHERE {IN_AUDIT_FILES} AND {IS_VALID}"

AUDIT_NEW_RECORDS = f"{AUDIT_STAGE_LOAD} AND NOT {KEY_IS_ARCHIVED}"

AUDIT_PERSIST = (
    f"SELECT {ARCHIVE_SELECT_LIST} FROM audit_archive UNION ALL {AUDIT_NEW_RECORDS}"
)

AUDIT_LOAD_ACROSS_TIERS = f"""
SELECT {ARCHIVE_SELECT_LIST}, if(event_time < '2017-11-01', 'cold', 'hot') AS tier FROM audit_archive
UNION ALL SELECT *, 'hot' FROM ({AUDIT_NEW_RECORDS})
"""

AUDIT_CAPTURE_TO_ARCHIVE = f"""
SELECT {ARCHIVE_SELECT_LIST} FROM audit_log l WHERE {IS_CAPTURED} AND {IS_VALID} AND NOT {KEY_IS_ARCHIVED}
"""

AUDIT_LOAD_DEDUPLICATED = f"""
SELECT {ARCHIVE_SELECT_LIST}, count(*) OVER same_key - 1 AS dropped_rows
FROM audit_log l WHERE {IN_AUDIT_FILES} AND {IS_VALID} AND NOT {KEY_IS_ARCHIVED}
WINDOW same_key AS (PARTITION BY event_time, sequence_number)
QUALIFY row_number() OVER (same_key ORDER BY file_name, audit_file_offset) = 1
"""

AUDIT_RECOVER_LOST_EVENTS = f"""
SELECT {ARCHIVE_SELECT_LIST} FROM audit_log l WHERE {IN_AUDIT_FILES} AND {IS_VALID} AND {KEY_IS_ARCHIVED}
EXCEPT SELECT {ARCHIVE_SELECT_LIST} FROM audit_archive
"""

AUDIT_PERSIST_ROLLING = f"""
WITH first_read AS (
    SELECT *, (dense_rank() OVER (PARTITION BY server_instance_name ORDER BY segment) + 2) // 3 AS n
    FROM audit_log WHERE {IN_AUDIT_FILES})
SELECT {ARCHIVE_SELECT_LIST}, n::INTEGER AS run_no FROM first_read WHERE {IS_VALID}
QUALIFY n = min(n) OVER (PARTITION BY event_time, sequence_number)
"""

AUDIT_ARCHIVE_COMPACT = (
    f"SELECT {ARCHIVE_SELECT_LIST}, event_time::DATE AS event_date FROM audit_archive"
)

AUDIT_ARCHIVE_TIERING = """
SELECT CASE WHEN event_time < '2017-10-01' THEN 'cold' ELSE 'hot' END AS tier,
       event_time::DATE AS event_date, count(*) AS row_count, min(event_time) AS first_event,
       max(event_time) AS last_event, coalesce(sum(length(statement)), 0)::BIGINT AS statement_chars
FROM audit_archive GROUP BY ALL
"""

AUDIT_BROWSE = f"""
SELECT {ARCHIVE_SELECT_LIST} FROM audit_archive
WHERE database_name = 'people_hub' AND action_id IN ('INS', 'UPD', 'DEL')
  AND event_time >= '2017-10-31' AND event_time < '2017-11-02'
  AND server_principal_name IS DISTINCT FROM 'svc_portal'
"""

AUDIT_RECONCILE = f"""
WITH records AS (
    SELECT *, {KEY_IS_ARCHIVED} AS found,
           event_time <= (SELECT max(event_time) FROM audit_archive) AS is_old,
           dense_rank() OVER (PARTITION BY server_instance_name ORDER BY segment DESC) AS age
    FROM (SELECT DISTINCT * FROM audit_log WHERE {IN_AUDIT_FILES}) l)
SELECT server_instance_name, event_time::DATE AS event_date, count(*) AS log_records,
       count(*) FILTER (found) AS archived, count(*) FILTER (NOT found) AS pending,
       count(*) FILTER (NOT found AND is_old) AS late,
       count(*) FILTER (NOT found AND age > 4) AS at_risk
FROM records GROUP BY ALL
"""

AUDIT_DAILY_SUMMARY = """
SELECT event_time::DATE AS event_date, database_name, action_id, count(*) AS event_count,
       count(*) FILTER (NOT succeeded) AS denied,
       count(*) FILTER (is_column_permission) AS column_checks,
       count(DISTINCT server_principal_name) AS logins,
       count(*) FILTER (session_server_principal_name <> server_principal_name) AS impersonated,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM audit_archive WHERE sequence_number = 1 GROUP BY ALL
"""

AUDIT_TOP_OBJECTS = f"""
SELECT database_name,
       (row_number() OVER (PARTITION BY database_name
                           ORDER BY count(*) DESC, schema_name, object_name))::INTEGER AS place,
       schema_name, object_name, count(*) AS event_count,
       count(DISTINCT server_principal_name) AS logins, max(event_time) AS last_access
FROM audit_archive
WHERE sequence_number = 1 AND succeeded AND database_name IS NOT NULL AND object_name IS NOT NULL
  AND {OUTSIDE_SYSTEM_SCHEMA}
GROUP BY database_name, schema_name, object_name QUALIFY place <= 5
"""

AUDIT_SESSIONS = """
WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (
        PARTITION BY server_instance_name, session_id, server_principal_id ORDER BY event_time
    ) + INTERVAL 30 MINUTE AS resumes
    FROM audit_archive WHERE sequence_number = 1),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (
        PARTITION BY server_instance_name, session_id, server_principal_id ORDER BY event_time) AS n
    FROM gaps)
SELECT server_instance_name, session_id, server_principal_id, min(event_time) AS session_start,
       max(event_time) AS session_end, count(*) AS event_count,
       count(*) FILTER (NOT succeeded) AS denied,
       count(*) FILTER (succeeded AND action_id IN ('INS', 'UPD', 'DEL')) AS writes
FROM numbered GROUP BY server_instance_name, session_id, server_principal_id, n
"""

AUDIT_STATEMENT_REASSEMBLY = """
WITH pieces AS (
    SELECT event_time, server_instance_name, session_id, server_principal_id, database_name,
           schema_name, object_name, sequence_number AS n,
           first(body ORDER BY length(body) DESC, body) AS piece
    FROM (SELECT *, coalesce(statement, '') AS body FROM audit_archive) GROUP BY ALL)
SELECT * EXCLUDE (n, piece), string_agg(piece, '' ORDER BY n) AS full_statement,
       count(*)::INTEGER AS pieces, list(n ORDER BY n) = range(1, count(*) + 1) AS is_complete
FROM pieces GROUP BY ALL HAVING max(n) > 1
"""

AUDIT_STATEMENT_SHAPES = r"""
WITH masked AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(statement,
        $$'([^']|'')*('|\z)$$, '?', 'g'),
        '(^|[^A-Za-z0-9_])[0-9]+', '\1?', 'g'),
        '[ \t\r\n]+', ' ', 'g') AS body
    FROM audit_archive WHERE sequence_number = 1 AND statement IS NOT NULL)
SELECT translate(trim(body, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS shape,
       count(*) AS event_count, count(*) FILTER (NOT succeeded) AS denied,
       count(DISTINCT server_principal_name) AS logins, min(event_time) AS first_seen
FROM masked GROUP BY ALL
"""

AUDIT_DENIED_THEN_ALLOWED = f"""
WITH attempts AS (
    SELECT server_principal_name, database_name, schema_name, object_name, event_time, succeeded
    FROM audit_archive WHERE sequence_number = 1 AND {HAS_FULL_ACCESS_NAME}),
successes AS (
    SELECT * EXCLUDE (event_time, succeeded), event_time AS allowed_at, lag(event_time) OVER (
        PARTITION BY server_principal_name, database_name, schema_name, object_name
        ORDER BY event_time) AS previous
    FROM (SELECT DISTINCT * FROM attempts WHERE succeeded))
SELECT server_principal_name, database_name, schema_name, object_name, allowed_at,
       count(*) AS denials, min(event_time) AS first_denied
FROM successes JOIN attempts USING (server_principal_name, database_name, schema_name, object_name)
WHERE NOT succeeded AND event_time < allowed_at AND event_time >= allowed_at - INTERVAL 10 MINUTE
  AND (previous IS NULL OR event_time > previous)
GROUP BY ALL HAVING count(*) >= 3
"""

AUDIT_SILENT_PERIODS = """
SELECT server_instance_name,
       lag(event_time) OVER (PARTITION BY server_instance_name ORDER BY event_time) AS silent_from,
       event_time AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM audit_archive WHERE server_instance_name IS NOT NULL
QUALIFY silent_until > silent_from + INTERVAL 24 HOUR
"""

LOGIN_DAY_SPIKES = f"""
WITH daily AS (
    SELECT server_principal_name, event_time::DATE AS event_date,
           count(DISTINCT (database_name, schema_name, object_name)) AS object_count
    FROM audit_archive WHERE {HAS_FULL_ACCESS_NAME} GROUP BY ALL),
habits AS (
    SELECT server_principal_name, median(object_count::DOUBLE) AS usual,
           mad(object_count::DOUBLE) AS spread
    FROM daily GROUP BY ALL HAVING count(*) >= 5)
SELECT * FROM daily JOIN habits USING (server_principal_name)
WHERE object_count > usual + 5 * greatest(spread, 1)
"""

IMPERSONATION_REACH = """
WITH RECURSIVE links AS (
    SELECT DISTINCT session_server_principal_name AS a, server_principal_name AS b
    FROM audit_archive WHERE succeeded AND a <> b),
reach(from_login, to_login, hops) USING KEY (from_login, to_login) AS (
    SELECT a, b, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.from_login, b, r.hops + 1 FROM reach r JOIN links ON r.to_login = a
    WHERE b <> r.from_login AND NOT EXISTS (
        SELECT 1 FROM recurring.reach k WHERE k.from_login = r.from_login AND k.to_login = b))
SELECT * FROM reach
"""

SIMILAR_LOGINS = f"""
WITH used AS (
    SELECT DISTINCT server_principal_name AS who, database_name, schema_name, object_name
    FROM audit_archive WHERE succeeded AND {HAS_FULL_ACCESS_NAME} AND {OUTSIDE_SYSTEM_SCHEMA}),
sized AS (SELECT *, count(*) OVER (PARTITION BY who) AS n FROM used QUALIFY n >= 5)
SELECT a.who AS login_a, b.who AS login_b, count(*) AS shared_objects,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b USING (database_name, schema_name, object_name)
WHERE a.who < b.who GROUP BY a.who, b.who, a.n, b.n HAVING similarity >= 0.5
"""

HEAVY_HITTERS_APPROX = """
SELECT column_name, item, count(*) AS estimated_rows,
       (SELECT count(*) FROM audit_archive) AS total_rows
FROM (UNPIVOT audit_archive ON server_principal_name, database_name, statement
      INTO NAME column_name VALUE item)
GROUP BY column_name, item HAVING 1000 * count(*) >= (SELECT count(*) FROM audit_archive)
"""

AUDIT_VOLUME_FORECAST = """
WITH dated AS (
    SELECT server_instance_name, event_time::DATE - max(event_time::DATE) OVER () AS x
    FROM audit_archive),
calendar AS (
    SELECT server_instance_name, unnest(range((SELECT min(x) FROM dated), 1)) AS x
    FROM (SELECT DISTINCT server_instance_name FROM dated WHERE server_instance_name IS NOT NULL)),
daily AS (
    SELECT calendar.*, count(dated.x) AS y
    FROM calendar LEFT JOIN dated USING (server_instance_name, x) GROUP BY ALL),
trends AS (
    SELECT server_instance_name,
           CASE WHEN count(*) > 1 THEN regr_slope(y, x) ELSE 0 END AS daily_growth,
           avg(y) - daily_growth * avg(x) AS on_last_day
    FROM daily GROUP BY server_instance_name)
SELECT server_instance_name, days_ahead,
       greatest(on_last_day + daily_growth * days_ahead, 0) AS expected_rows, daily_growth
FROM (SELECT *, unnest(range(1, 8))::INTEGER AS days_ahead FROM trends)
"""
