"""Reference DuckDB SQL queries for the security plans."""

from trailkeep.plans.common_sql import IS_PUBLIC

_IS_PUBLIC_OBJECT_GRANT = f"({IS_PUBLIC} AND object_name IS NOT NULL AND NOT is_deny)"
_NEEDED_PERMISSION = """
    CASE action_id WHEN 'SEL' THEN 'SELECT' WHEN 'INS' THEN 'INSERT' WHEN 'UPD' THEN 'UPDATE'
                   WHEN 'DEL' THEN 'DELETE' WHEN 'EXEC' THEN 'EXECUTE' END
"""

# These predicates expect db_inventory to be aliased as d.
_HAS_WRONG_OWNER = "(hex(owner_sid) = '01' AND hex(dbo_sid) = '01') IS NOT TRUE"
_IS_OWNER_ONLY = """
    NOT EXISTS (SELECT 1 FROM db_members m WHERE m.database_id = d.database_id
                AND m.principal_type = 'USER' AND m.principal <> 'dbo')
"""
_IS_UNENCRYPTED = """
    NOT EXISTS (SELECT 1 FROM db_keys k WHERE k.database_id = d.database_id
                AND kind = 'data' AND encryption_state = 'encrypted')
"""

# All assessment output columns except the free-text ``detail``.
SECURITY_FINDINGS = f"""
SELECT DISTINCT 'VA1054' AS rule_id, database_id, database_name, schema_name, object_name,
       column_name, permission
FROM db_inventory JOIN db_grants USING (database_id) WHERE {_IS_PUBLIC_OBJECT_GRANT}
UNION ALL BY NAME
SELECT 'VA1245' AS rule_id, database_id, database_name FROM db_inventory d WHERE {_HAS_WRONG_OWNER}
UNION ALL BY NAME
SELECT 'VA1143' AS rule_id, database_id, database_name FROM db_inventory d WHERE {_IS_OWNER_ONLY}
UNION ALL BY NAME
SELECT 'VA1219' AS rule_id, database_id, database_name FROM db_inventory d WHERE {_IS_UNENCRYPTED}
"""

SECURITY_REMEDIATE = f"""
WITH scans AS (
    SELECT *, unnest(range(5))::INTEGER AS scan_no
    FROM (VALUES ('VA1245', 1), ('VA1143', 2), ('VA1054', 3), ('VA1219', 4)) r(rule_id, fixed_in)),
unfixed AS (SELECT * FROM scans JOIN ({SECURITY_FINDINGS}) USING (rule_id) WHERE scan_no < fixed_in)
SELECT scan_no, rule_id,
       (SELECT count(DISTINCT database_id) FROM unfixed u
        WHERE u.scan_no = s.scan_no AND u.rule_id = s.rule_id) AS failing_databases,
       (SELECT count(*) FROM db_inventory) - (
           SELECT count(DISTINCT database_id) FROM unfixed u WHERE u.scan_no = s.scan_no
       ) AS clean_databases
FROM scans s
"""

CHECK_OWNER = f"""
SELECT * REPLACE (hex(owner_sid) AS owner_sid, hex(dbo_sid) AS dbo_sid)
FROM db_inventory WHERE {_HAS_WRONG_OWNER}
"""

FIX_OWNER = f"""
SELECT database_id, database_name, '01' AS owner_sid, '01' AS dbo_sid,
       hex(d.owner_sid) AS former_owner_sid, hex(d.dbo_sid) AS former_dbo_sid, changed
FROM (SELECT *, {_HAS_WRONG_OWNER} AS changed FROM db_inventory) d
"""

ADD_READER = f"""
SELECT *, false AS added FROM db_members
UNION ALL
SELECT database_id, 'report_reader', 'USER', 'db_datareader', true
FROM db_inventory d WHERE {_IS_OWNER_ONLY}
"""

REVOKE_PUBLIC_GRANTS = f"""
SELECT * FROM db_grants
WHERE NOT ({_IS_PUBLIC_OBJECT_GRANT} AND database_id IN (SELECT database_id FROM db_inventory))
"""

ENCRYPTION_STATUS = """
SELECT key_id, database_id, database_name, encryption_state, percent_complete, key_algorithm,
       key_length
FROM db_keys LEFT JOIN db_inventory USING (database_id) WHERE kind = 'data'
"""

KEY_INVENTORY = """
SELECT key_id, kind, key_name, k.server_instance_name, database_id, database_name, key_algorithm,
       key_length
FROM db_keys k LEFT JOIN db_inventory USING (database_id)
WHERE kind IN ('symmetric', 'certificate', 'asymmetric')
"""

CERTIFICATE_BACKUP_CHECK = """
SELECT k.key_id, k.database_id, database_name,
       if(c.key_id IS NULL, 'no_certificate', 'not_backed_up') AS problem,
       c.key_id AS certificate_id, c.key_name AS certificate_name
FROM db_keys k JOIN db_inventory d ON k.database_id = d.database_id
LEFT JOIN db_keys c ON c.key_id = k.protected_by AND c.kind = 'certificate'
WHERE k.kind = 'data' AND k.encryption_state IS DISTINCT FROM 'unencrypted'
  AND c.backed_up_at IS NULL
"""

KEY_CHAIN = """
WITH RECURSIVE downwards AS (
    SELECT key_id, if(protected_by IS NULL, 'rooted', 'broken') AS status, key_id AS top_key_id,
           kind AS top_kind, 0 AS depth
    FROM db_keys k ANTI JOIN db_keys above ON above.key_id = k.protected_by
    UNION ALL
    SELECT k.key_id, status, top_key_id, top_kind, depth + 1
    FROM downwards JOIN db_keys k ON k.protected_by = downwards.key_id)
SELECT key_id, kind, coalesce(status, 'cycle') AS status, top_key_id, top_kind, depth
FROM db_keys LEFT JOIN downwards USING (key_id)
"""

ROLE_CLOSURE = """
WITH RECURSIVE links AS (
    SELECT DISTINCT database_id, principal AS a, role_name AS b FROM db_members WHERE a <> b),
reach(database_id, principal, role_name, depth) USING KEY (database_id, principal, role_name) AS (
    SELECT *, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.database_id, r.principal, b, r.depth + 1
    FROM reach r JOIN links l ON l.database_id = r.database_id AND a = r.role_name
    WHERE b <> r.principal AND NOT EXISTS (
        SELECT 1 FROM recurring.reach k
        WHERE k.database_id = r.database_id AND k.principal = r.principal AND k.role_name = b))
SELECT * FROM reach
"""

_HELD = f"""
WITH closure AS MATERIALIZED ({ROLE_CLOSURE})
SELECT * FROM (
    SELECT DISTINCT database_id, principal FROM db_members WHERE principal_type = 'USER') u
JOIN db_grants USING (database_id)
WHERE grantee = principal OR {IS_PUBLIC} OR EXISTS (
    SELECT 1 FROM closure c
    WHERE c.database_id = u.database_id AND c.principal = u.principal AND role_name = grantee)
"""

EFFECTIVE_PERMISSIONS = f"""
WITH held AS MATERIALIZED ({_HELD})
SELECT database_id, principal, schema_name, object_name, column_name, permission,
       bool_and({IS_PUBLIC}) AS only_public
FROM held g WHERE NOT is_deny AND NOT EXISTS (
    SELECT 1 FROM held d
    WHERE d.is_deny AND d.database_id = g.database_id AND d.principal = g.principal
      AND d.permission = g.permission
      AND (d.schema_name IS NULL OR d.schema_name = g.schema_name)
      AND (d.object_name IS NULL OR d.object_name = g.object_name)
      AND (d.column_name IS NULL OR d.column_name = g.column_name))
GROUP BY ALL
"""

AUDIT_COVERAGE = """
SELECT database_id, database_name,
       CASE WHEN database_name NOT IN (
                SELECT database_name FROM audit_specs
                WHERE enabled AND action_group = 'OBJECT_ACCESS') THEN 'unaudited'
            WHEN max(event_time) + INTERVAL 168 HOUR >= (SELECT max(event_time) FROM audit_archive)
            THEN 'ok' ELSE 'silent' END AS status,
       count(event_time) AS archive_rows, max(event_time) AS last_event
FROM db_inventory LEFT JOIN audit_archive USING (database_name) GROUP BY database_id, database_name
"""

DBO_USAGE = f"""
WITH placed AS (
    SELECT *, {_IS_OWNER_ONLY} AS owner_only, count(*) OVER (PARTITION BY database_id) AS total
    FROM db_inventory d JOIN audit_archive USING (database_name) WHERE sequence_number = 1)
SELECT database_id, database_name, server_principal_name, count(*) AS dbo_events,
       count(*) FILTER (succeeded AND action_id IN ('INS', 'UPD', 'DEL')) AS dbo_writes,
       count(*) / max(total) AS event_share, owner_only
FROM placed WHERE database_principal_name = 'dbo' GROUP BY ALL
"""

PUBLIC_GRANT_USAGE = f"""
SELECT database_id, g.schema_name, g.object_name, permission, count(event_time) AS use_count,
       count(DISTINCT database_principal_name) AS user_count, max(event_time) AS last_used
FROM (SELECT DISTINCT database_id, database_name, schema_name, object_name, permission
      FROM db_grants JOIN db_inventory USING (database_id) WHERE {_IS_PUBLIC_OBJECT_GRANT}) g
LEFT JOIN audit_archive a
  ON succeeded AND sequence_number = 1 AND database_principal_name <> 'dbo'
 AND a.database_name = g.database_name AND a.schema_name IS NOT DISTINCT FROM g.schema_name
 AND a.object_name = g.object_name AND permission = {_NEEDED_PERMISSION}
GROUP BY ALL
"""

DORMANT_USERS = """
SELECT * FROM (
    SELECT database_id, principal,
           (SELECT max(event_time) FROM audit_archive a
            WHERE succeeded AND a.database_name = d.database_name
              AND database_principal_name = principal) AS last_seen,
           role_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM db_grants WHERE NOT is_deny) g
            WHERE g.database_id = d.database_id AND grantee = principal) AS grant_count
    FROM db_inventory d JOIN (
        SELECT database_id, principal, count(DISTINCT role_name) AS role_count FROM db_members
        WHERE principal_type = 'USER' AND principal <> 'dbo' GROUP BY ALL) USING (database_id))
WHERE last_seen IS NULL
   OR last_seen + INTERVAL 720 HOUR < (SELECT max(event_time) FROM audit_archive)
"""

_USES_AND_RIGHTS = f"""
rights AS MATERIALIZED ({EFFECTIVE_PERMISSIONS}),
entries AS MATERIALIZED ({_HELD}),
uses AS (
    SELECT database_id, database_principal_name AS principal, schema_name, object_name,
           {_NEEDED_PERMISSION} AS permission, count(*) AS use_count, max(event_time) AS last_used
    FROM audit_archive JOIN db_inventory USING (database_name)
    WHERE succeeded AND sequence_number = 1 AND principal <> 'dbo' AND object_name IS NOT NULL
      AND permission IS NOT NULL
    GROUP BY ALL)
"""
_RIGHT_INCLUDES_USE = """
    r.database_id = u.database_id AND r.principal = u.principal AND r.permission = u.permission
    AND (r.schema_name IS NULL OR r.schema_name = u.schema_name)
    AND (r.object_name IS NULL OR r.object_name = u.object_name)
"""

ACCESS_BASIS = f"""
WITH {_USES_AND_RIGHTS},
denials AS (SELECT * FROM entries WHERE is_deny AND column_name IS NULL),
allowed AS (SELECT * FROM uses u ANTI JOIN denials r ON {_RIGHT_INCLUDES_USE})
SELECT u.*, CASE WHEN count(r.principal) = 0 THEN 'none'
                 WHEN bool_and(only_public AND r.object_name IS NOT NULL) THEN 'public'
                 ELSE 'granted' END AS basis
FROM allowed u LEFT JOIN rights r ON {_RIGHT_INCLUDES_USE} GROUP BY ALL
UNION ALL SELECT *, 'denied' FROM uses u SEMI JOIN denials r ON {_RIGHT_INCLUDES_USE}
"""

_GRANT = f"""
    database_id, if({IS_PUBLIC}, 'PUBLIC', grantee) AS grantee, schema_name, object_name,
    column_name, permission
"""

UNUSED_PERMISSIONS = f"""
WITH {_USES_AND_RIGHTS}
SELECT {_GRANT} FROM db_grants
WHERE NOT is_deny AND grantee <> 'dbo' AND database_id IN (SELECT database_id FROM db_inventory)
  AND permission IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE', 'EXECUTE')
EXCEPT SELECT {_GRANT} FROM entries r SEMI JOIN uses u ON {_RIGHT_INCLUDES_USE}
"""
