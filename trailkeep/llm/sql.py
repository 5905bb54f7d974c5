"""Brute-force DuckDB reference queries that define the expected output of some reports."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
        AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
       min(reached) = doc_id AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

URL_VERDICTS = r"""
WITH policy(rule_host, rule_path, ruling) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'),
           ('net', '/fr/', 'block')),
addresses AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
           regexp_matches(
               replace(lower(regexp_extract(url, '://([^#]*)', 1)), '_', '-'),
               '\b(adult|porn|xxx|casino|poker|bets|betting|viagra|spam)\b|\bcheap\b.*\bpills\b'
               || '|\bads\b.*\btrack|/adserver/|/wp-login\.php|/login\?') AS is_suspect
    FROM pages)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       coalesce(arg_max(ruling, length(rule_host || rule_path)), if(is_suspect, 'block', 'allow'))
           AS verdict
FROM addresses LEFT JOIN policy
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY page_id, host, path, is_suspect
"""
