"""Reference SQL (DuckDB dialect) for catalog and validation queries, used by the tests."""

GATE_RUNS_SQL = """
SELECT r.run_id, count(i.issue_id) FILTER (WHERE i.severity IS DISTINCT FROM 'WA') AS blocking,
       count(i.issue_id) FILTER (WHERE i.severity IS DISTINCT FROM 'WA') = 0 AS passes
FROM audit_runs r LEFT JOIN issue_log i ON i.run_id = r.run_id
GROUP BY r.run_id
"""

NEWEST_UPLOAD_SQL = """
SELECT run_id, upload_id, file_name, uploaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY uploaded_at DESC, upload_id DESC) AS k
  FROM upload_files) WHERE k = 1
"""

RESOLVE_SCOPE_SQL = """
SELECT p.user_id,
       CASE WHEN p.pharmacy_id IS NOT NULL THEN 'pharmacy' WHEN p.volume_group_num IS NOT NULL THEN 'volume_group'
            WHEN p.is_admin THEN 'admin' ELSE 'none' END AS scope,
       p.pharmacy_id,
       CASE WHEN p.pharmacy_id IS NOT NULL THEN r.volume_group_num ELSE p.volume_group_num END AS group_num,
       p.is_admin AS admin
FROM principals p LEFT JOIN pharmacy_roster r ON r.pharmacy_id = p.pharmacy_id
"""

SELECT_FIELDS_SQL = "SELECT pharmacy_id, dba, city FROM pharmacy_roster"

READ_TABLE_SQL = """
SELECT run_id, ndc, fill_date, quantity, bin FROM fills
WHERE run_id IN (SELECT DISTINCT run_id FROM fills ORDER BY run_id LIMIT 5)
"""

DIGITS_ONLY_SQL = """
WITH v AS (SELECT DISTINCT 'phone' AS "column", phone AS value FROM pharmacy_roster
           UNION SELECT DISTINCT 'zip', zip FROM pharmacy_roster)
SELECT "column", value,
       coalesce(TRY_CAST(nullif(regexp_replace(regexp_replace(value, '\\.0+$', ''), '[^0-9]', '', 'g'), '')
                         AS BIGINT), 0) AS digits
FROM v
"""

PHARMACY_PROFILES_SQL = """
SELECT pharmacy_id, corp_name, dba, CAST(created_at AS DATE) AS created_date,
       concat_ws('-', coalesce(city, ''), coalesce(state, ''), coalesce(CAST(zip AS VARCHAR), '')) AS city_state_zip,
       concat_ws(' ', contact_first_name, contact_last_name) AS contact_name, volume_group_name
FROM pharmacy_roster
"""

FAILED_FILES_SQL = """
WITH t AS (
  SELECT run_id, regexp_extract(split_part(message, ' in ', -1), '^(\\S*)', 1) AS f, message FROM issue_log
  WHERE strpos(message, ' in ') > 0)
SELECT run_id, list_sort(list_distinct(list(f))) AS files FROM t
WHERE f <> '' AND (suffix(f, '.csv') OR suffix(f, '.xls') OR suffix(f, '.xlsx'))
GROUP BY run_id
"""

ISSUE_DIGEST_SQL = """
SELECT run_id, type, count(*) AS issues, count(*) FILTER (WHERE severity IS DISTINCT FROM 'WA') AS blocking,
       coalesce(list_sort(list_distinct(list(severity) FILTER (WHERE severity IS NOT NULL))), []) AS severities,
       arg_min(message, (logged_at, issue_id)) AS first_message
FROM issue_log GROUP BY run_id, type
"""

CHECK_BATCH_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, file_name ORDER BY uploaded_at DESC, upload_id DESC) AS k
    FROM upload_files) WHERE k = 1
),
named AS (
  SELECT run_id, regexp_extract(file_name, '[^/]*$') AS name, file_name FROM latest
),
kinds AS (
  SELECT run_id, name,
         CASE WHEN starts_with(file_name, '__MACOSX') OR starts_with(name, '__MACOSX') OR starts_with(name, '._')
              THEN NULL
              WHEN lower(split_part(name, '-', 1)) = 'pharmacy' THEN 'pmc'
              WHEN lower(split_part(name, '-', 1)) = 'distributor' THEN 'dtb' END AS kind,
         lower(split_part(name, '-', 2)) AS v
  FROM named
),
known AS (
  SELECT k.run_id, k.kind,
         (k.kind = 'dtb' AND k.v IN (SELECT lower(description) FROM distributor_codes))
         OR (k.kind = 'pmc' AND k.v IN (SELECT lower(software) FROM column_aliases WHERE software IS NOT NULL)) AS ok
  FROM kinds k
)
SELECT run_id, count(*) AS files,
       coalesce(bool_or(kind = 'pmc' AND ok), false) AS has_pharmacy,
       coalesce(bool_or(kind = 'dtb' AND ok), false) AS has_distributor,
       count(*) >= 2 AND coalesce(bool_or(kind = 'pmc' AND ok), false)
         AND coalesce(bool_or(kind = 'dtb' AND ok), false) AS ok,
       CASE WHEN count(*) >= 2 AND coalesce(bool_or(kind = 'pmc' AND ok), false)
            AND coalesce(bool_or(kind = 'dtb' AND ok), false) THEN NULL ELSE 'ER' END AS severity
FROM known GROUP BY run_id
"""
