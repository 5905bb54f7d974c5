"""Reference DuckDB SQL queries for the versioning plans."""

from trailkeep.plans.common_sql import (
    ON_PERSON_TABLE,
    OPEN_END,
    PERIOD_AS_TEXT,
    PERSON_DATA_COLUMNS,
    VERSIONS,
)

_NOW = "TIMESTAMP '2017-12-01'"
_VALID_AT_LAST_GOOD_INSTANT = "(sys_start <= '2017-10-31' AND '2017-10-31' < sys_end)"
_AS_OF_SNAPSHOT = f"(SELECT person_id, {PERSON_DATA_COLUMNS} FROM {VERSIONS} WHERE {_VALID_AT_LAST_GOOD_INSTANT})"
_VERSION_COLUMNS = f"person_id, {PERSON_DATA_COLUMNS}, {PERIOD_AS_TEXT}"
_STATEMENT_EMAIL = "regexp_extract_all(statement, $$email = '([^']*)'$$, 1)[1]"
_BACKUP_SET_TIMES = (
    "(SELECT backup_set, max(taken_at) AS set_time FROM person_backups GROUP BY ALL)"
)

# The number of data columns that differ between the rows aliased as p and o.
_CHANGED_COLUMN_COUNT = " + ".join(
    f"(p.{column} IS DISTINCT FROM o.{column})::INTEGER"
    for column in PERSON_DATA_COLUMNS.split(", ")
)

PERSON_CURRENT = f"SELECT person_id, {PERSON_DATA_COLUMNS} FROM persons"

PERSON_PREVIEW = f"{PERSON_CURRENT} ORDER BY person_id LIMIT 10"

PERSON_HISTORY_SCAN = f"SELECT {_VERSION_COLUMNS} FROM person_history"

PERSON_ALL_VERSIONS = f"SELECT {_VERSION_COLUMNS}, is_current FROM {VERSIONS}"

PERSON_AS_OF = f"SELECT * FROM {_AS_OF_SNAPSHOT}"

NAME_COUNTS = (
    "SELECT first_name, count(*) AS row_count FROM persons GROUP BY ALL ORDER BY 2 DESC"
)

NAME_COUNTS_AS_OF = f"""
SELECT first_name, count(*) AS row_count FROM {_AS_OF_SNAPSHOT} GROUP BY ALL ORDER BY 2 DESC
"""

NAME_COUNTS_MONTHLY = f"""
SELECT t::DATE AS as_of_date, first_name, count(*) AS row_count
FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2017-12-01', INTERVAL 1 MONTH) instants(t)
JOIN {VERSIONS} ON sys_start <= t AND t < sys_end GROUP BY ALL
"""

AS_OF_DIFF = f"""
SELECT person_id, p.first_name AS current_name, o.first_name AS past_name,
       sys_start AS current_since
FROM persons p JOIN {_AS_OF_SNAPSHOT} o USING (person_id) WHERE p.first_name <> o.first_name
"""

PERSON_CHANGE_LOG = f"""
WITH lasting AS (
    SELECT DISTINCT person_id, sys_start, sys_end,
           [first_name, last_name, email, city, birth_date::VARCHAR] AS texts
    FROM {VERSIONS} WHERE sys_start < sys_end),
compared AS (
    SELECT a.person_id, a.sys_end AS changed_at,
           unnest(['first_name', 'last_name', 'email', 'city', 'birth_date']) AS column_name,
           unnest(a.texts) AS old_value, unnest(b.texts) AS new_value
    FROM lasting a JOIN lasting b ON a.person_id = b.person_id AND a.sys_end = b.sys_start)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
"""

MASS_UPDATE_DETECTION = f"""
SELECT changed_at, column_name, new_value, count(DISTINCT person_id) AS persons_hit,
       count(DISTINCT [c.old_value]) AS old_values,
       CASE WHEN count(DISTINCT [c.old_value]) = 1 THEN max(c.old_value) END AS old_value
FROM ({PERSON_CHANGE_LOG}) c GROUP BY changed_at, column_name, new_value HAVING persons_hit >= 5
"""

CHANGE_ATTRIBUTION = f"""
WITH writes AS (
    SELECT event_time, server_principal_name, {_STATEMENT_EMAIL} AS address FROM audit_archive
    WHERE succeeded AND action_id IN ('UPD', 'DEL') AND {ON_PERSON_TABLE}),
candidates AS (
    SELECT person_id, sys_end, writes.* FROM person_history JOIN writes
      ON event_time BETWEEN sys_end - INTERVAL 5 SECOND AND sys_end
    WHERE address IS NULL OR address = email
    QUALIFY row_number() OVER (PARTITION BY person_id, sys_end
        ORDER BY address IS NULL, event_time DESC, server_principal_name NULLS LAST) = 1)
SELECT person_id, sys_end AS changed_at,
       CASE WHEN address IS NOT NULL THEN 'email' WHEN event_time IS NOT NULL THEN 'time'
            ELSE 'none' END AS evidence,
       event_time, server_principal_name
FROM (SELECT DISTINCT person_id, sys_end FROM person_history)
LEFT JOIN candidates USING (person_id, sys_end)
"""

PERSON_ACCESS_REPORT = f"""
WITH lookups AS MATERIALIZED (
    SELECT row_number() OVER () AS n, event_time, server_principal_name, {_STATEMENT_EMAIL} AS email
    FROM audit_archive
    WHERE succeeded AND sequence_number = 1 AND action_id = 'SEL' AND {ON_PERSON_TABLE})
SELECT person_id, server_principal_name, count(DISTINCT n) AS read_count,
       min(event_time) AS first_read, max(event_time) AS last_read
FROM lookups JOIN {VERSIONS} USING (email)
WHERE sys_start <= event_time AND event_time < sys_end GROUP BY ALL
"""

_IS_RENAMED = f"(first_name = 'Richard' AND sys_start <= {_NOW})"

VERSIONED_UPDATE = f"""
SELECT {_VERSION_COLUMNS}, is_current FROM (
    SELECT *, false AS is_current FROM person_history
    UNION ALL SELECT *, true FROM persons WHERE {_IS_RENAMED} IS NOT TRUE
    UNION ALL SELECT * REPLACE ({_NOW} AS sys_end), false FROM persons WHERE {_IS_RENAMED}
    UNION ALL
    SELECT * REPLACE ('Ricky' AS first_name, {_NOW} AS sys_start, {OPEN_END} AS sys_end), true
    FROM persons WHERE {_IS_RENAMED})
"""

UPDATE_WITHOUT_VERSIONING = f"""
SELECT {_VERSION_COLUMNS}, is_current FROM (
    SELECT *, false AS is_current FROM person_history
    UNION ALL SELECT *, true FROM persons WHERE {_IS_RENAMED} IS NOT TRUE
    UNION ALL SELECT * REPLACE ('Ricky' AS first_name, {_NOW} AS sys_start), true
    FROM persons WHERE {_IS_RENAMED})
"""

VERSIONED_MERGE = f"""
WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM person_changes) c
    WHERE person_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('I', 'U', 'D')
      AND NOT EXISTS (SELECT 1 FROM persons p
                      WHERE p.person_id = c.person_id AND changed_at < p.sys_start)
      AND NOT EXISTS (SELECT 1 FROM person_history h
                      WHERE h.person_id = c.person_id AND changed_at < h.sys_end)),
followed AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY person_id ORDER BY changed_at, change_id) AS ended
    FROM accepted),
firsts AS (SELECT person_id, min(changed_at) AS ended FROM accepted GROUP BY ALL)
SELECT {_VERSION_COLUMNS}, is_current FROM (
    SELECT *, false AS is_current FROM person_history
    UNION ALL
    SELECT person_id, {PERSON_DATA_COLUMNS}, sys_start, coalesce(ended, sys_end), ended IS NULL
    FROM persons LEFT JOIN firsts USING (person_id)
    UNION ALL
    SELECT person_id, {PERSON_DATA_COLUMNS}, changed_at, coalesce(ended, {OPEN_END}), ended IS NULL
    FROM followed WHERE op <> 'D')
"""

REPAIR_FROM_HISTORY = f"""
WITH repairs AS (
    SELECT * FROM persons
    JOIN (SELECT person_id, min(first_name) AS old_name FROM {_AS_OF_SNAPSHOT} GROUP BY ALL) USING (person_id)
    WHERE first_name <> old_name AND sys_start <= {_NOW})
SELECT {_VERSION_COLUMNS}, is_current FROM (
    SELECT *, false AS is_current FROM person_history
    UNION ALL SELECT *, true FROM persons ANTI JOIN repairs USING (person_id)
    UNION ALL SELECT person_id, {PERSON_DATA_COLUMNS}, sys_start, {_NOW}, false FROM repairs
    UNION ALL
    SELECT person_id, old_name, last_name, email, city, birth_date, {_NOW}, {OPEN_END}, true
    FROM repairs)
"""

_AS_OF_STATES = f"""
    (SELECT *, count(*) OVER (PARTITION BY person_id) AS states
     FROM (SELECT DISTINCT * FROM {_AS_OF_SNAPSHOT}))
"""

REPAIR_ALL_COLUMNS = f"""
WITH repairs AS (
    SELECT o.* EXCLUDE (states), {_CHANGED_COLUMN_COUNT} AS columns_restored, {_NOW} AS sys_start
    FROM persons p JOIN {_AS_OF_STATES} o ON p.person_id = o.person_id
    WHERE states = 1 AND p.sys_start <= {_NOW} AND columns_restored > 0)
SELECT * FROM repairs
UNION ALL
SELECT person_id, {PERSON_DATA_COLUMNS}, 0, sys_start FROM persons ANTI JOIN repairs USING (person_id)
"""

TABLE_ROLLBACK = f"""
WITH past AS {_AS_OF_STATES}
SELECT o.person_id, CASE WHEN p.person_id IS NULL THEN 'insert' ELSE 'update' END AS action,
       o.* EXCLUDE (person_id, states)
FROM past o LEFT JOIN persons p ON p.person_id = o.person_id
WHERE states = 1 AND (p.person_id IS NULL OR {_CHANGED_COLUMN_COUNT} > 0)
UNION ALL BY NAME SELECT DISTINCT person_id, 'conflict' AS action FROM past WHERE states > 1
UNION ALL BY NAME SELECT person_id, 'delete' AS action FROM persons ANTI JOIN past USING (person_id)
"""

UNDO_MASS_UPDATE = f"""
WITH around AS (
    SELECT person_id,
           min(first_name) FILTER (sys_start < t AND sys_end = t) AS name_before,
           min(first_name) FILTER (sys_start = t AND sys_end > t) AS name_after
    FROM (SELECT *, TIMESTAMP '2017-11-01 10:00:00' AS t FROM {VERSIONS}) GROUP BY ALL)
SELECT a.*,
       CASE WHEN p.person_id IS NULL THEN 'gone' WHEN first_name = name_after THEN 'restored'
            ELSE 'kept' END AS outcome,
       CASE outcome WHEN 'restored' THEN name_before ELSE first_name END AS final_name
FROM around a LEFT JOIN persons p ON a.person_id = p.person_id WHERE name_before <> name_after
"""

HISTORY_CONSISTENCY_CHECK = f"""
SELECT person_id, {PERIOD_AS_TEXT}, violation FROM (
    SELECT *, 'inverted' AS violation FROM {VERSIONS} WHERE sys_end < sys_start
    UNION ALL
    SELECT *, 'overlap' FROM {VERSIONS} WHERE sys_start < sys_end
    QUALIFY sys_start < max(sys_end) OVER (PARTITION BY person_id ORDER BY sys_start, sys_end
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

HISTORY_REPAIR = f"""
WITH unrivalled AS (
    SELECT * FROM (SELECT DISTINCT * FROM person_history WHERE sys_start < sys_end)
    QUALIFY count(*) OVER (PARTITION BY person_id, sys_start) = 1),
remaining AS (
    SELECT h.*, coalesce(lead(h.sys_start) OVER (PARTITION BY h.person_id ORDER BY h.sys_start),
                         p.sys_start) AS next_start
    FROM unrivalled h LEFT JOIN persons p ON h.person_id = p.person_id
    WHERE p.person_id IS NULL OR h.sys_start < p.sys_start)
SELECT {_VERSION_COLUMNS}, trimmed FROM (
    SELECT * REPLACE (least(sys_end, next_start) AS sys_end),
           (next_start < remaining.sys_end) IS TRUE AS trimmed
    FROM remaining)
"""

HISTORY_COALESCE = f"""
WITH flagged AS (
    SELECT *, sys_start > max(sys_end) OVER (
        PARTITION BY person_id, {PERSON_DATA_COLUMNS} ORDER BY sys_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS follows_gap
    FROM person_history WHERE sys_start < sys_end),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (
        PARTITION BY person_id, {PERSON_DATA_COLUMNS} ORDER BY sys_start) AS n
    FROM flagged)
SELECT {_VERSION_COLUMNS}, merged_rows FROM (
    SELECT person_id, {PERSON_DATA_COLUMNS}, n, min(sys_start) AS sys_start, max(sys_end) AS sys_end,
           count(*) AS merged_rows
    FROM numbered GROUP BY ALL)
"""

HISTORY_PURGE = f"""
SELECT {_VERSION_COLUMNS}, true AS is_current, in_look_back
FROM (SELECT *, {_VALID_AT_LAST_GOOD_INSTANT} AS in_look_back FROM persons)
"""

HISTORY_RETENTION = f"""
SELECT {_VERSION_COLUMNS}, is_current FROM {VERSIONS} v
WHERE is_current OR (v.sys_end > '2017-01-01' AND person_id IN (SELECT person_id FROM persons))
"""

BACKUP_RESTORE = (
    f"SELECT person_id, {PERSON_DATA_COLUMNS} FROM person_backups WHERE backup_set = 2"
)

BACKUP_VERIFY = f"""
WITH expected AS (
    SELECT * FROM {_BACKUP_SET_TIMES} JOIN {VERSIONS} ON sys_start <= set_time AND set_time < sys_end)
SELECT backup_set, person_id,
       CASE WHEN count(taken_at) = 0 THEN 'not_in_backup'
            WHEN count(sys_start) = 0 THEN 'not_in_history'
            WHEN min({_CHANGED_COLUMN_COUNT}) > 0 THEN 'differs' END AS problem
FROM person_backups p FULL JOIN expected o USING (backup_set, person_id)
GROUP BY ALL HAVING problem IS NOT NULL
"""

HISTORY_FROM_BACKUPS = f"""
WITH placed AS (
    SELECT * FROM person_backups JOIN (
        SELECT *, row_number() OVER (ORDER BY backup_set) AS n,
               lead(set_time) OVER (ORDER BY backup_set) AS next_time
        FROM {_BACKUP_SET_TIMES}) USING (backup_set)),
firsts AS (
    SELECT * FROM placed p ANTI JOIN placed o
      ON p.person_id = o.person_id AND o.n = p.n - 1 AND {_CHANGED_COLUMN_COUNT} = 0),
lasts AS (
    SELECT * FROM placed p ANTI JOIN placed o
      ON p.person_id = o.person_id AND o.n = p.n + 1 AND {_CHANGED_COLUMN_COUNT} = 0)
SELECT {_VERSION_COLUMNS}, is_current, backup_set AS first_set FROM (
    SELECT f.*, f.set_time AS sys_start, coalesce(l.next_time, {OPEN_END}) AS sys_end,
           l.next_time IS NULL AS is_current
    FROM firsts f ASOF JOIN lasts l ON f.person_id = l.person_id AND f.n <= l.n)
"""

VERSIONING_ENABLE = f"""
SELECT *, '2010-01-01 00:00:00.000000' AS sys_start, '9999-12-31 23:59:59.999999' AS sys_end,
       true AS is_current
FROM ({BACKUP_RESTORE})
"""

VERSIONING_LIFECYCLE = f"""
WITH people AS ({BACKUP_RESTORE})
SELECT stage, first_name, count(*) AS row_count FROM (
    SELECT unnest(['baseline', 'look_back', 'repaired']) AS stage, first_name FROM people
    UNION ALL SELECT 'updated', if(first_name = 'Richard', 'Ricky', first_name) FROM people
    UNION ALL
    SELECT 'history', unnest(['Richard', 'Ricky']) FROM people WHERE first_name = 'Richard'
    UNION ALL
    SELECT 'look_back_purged', first_name FROM people WHERE first_name IS DISTINCT FROM 'Richard')
GROUP BY ALL
"""

STORED_TABLE_COMMANDS = f"""
WITH steps(original, name, sys_start, sys_end) AS (
    VALUES ('Richard', 'Richard', TIMESTAMP '2010-01-01', TIMESTAMP '2017-11-01 10:00:00')
    UNION ALL SELECT unnest(['Richard', 'Ricky']), 'Richard',
                     TIMESTAMP '2017-11-01 11:00:00', TIMESTAMP '2017-11-01 12:00:00'
    UNION ALL SELECT unnest(['Richard', 'Ricky']), 'Ricky',
                     TIMESTAMP '2017-11-01 12:00:00', {OPEN_END})
SELECT {_VERSION_COLUMNS}, sys_end = {OPEN_END} AS is_current FROM (
    SELECT * REPLACE (coalesce(name, first_name) AS first_name,
                      coalesce(sys_start, TIMESTAMP '2010-01-01') AS sys_start,
                      coalesce(sys_end, {OPEN_END}) AS sys_end)
    FROM ({BACKUP_RESTORE}) LEFT JOIN steps ON original = first_name)
"""
