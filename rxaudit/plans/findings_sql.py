"""Reference SQL (DuckDB dialect) for audit findings and related rows, used by the tests."""

from rxaudit.plans.reports_sql import BIN_DETAIL_SQL, KEPT_ROWS_CTE, RECONCILE_SQL

REPEAT_SHORTAGES_SQL = f"""
WITH report AS ({RECONCILE_SQL})
SELECT a.pharmacy_id, r.ndc, count(*) AS audits, count(*) FILTER (WHERE r.is_short) AS short_audits,
       max(r.units - r.total) FILTER (WHERE r.is_short) AS worst_shortfall,
       min(a.created_at) FILTER (WHERE r.is_short) AS first_short_at,
       max(a.created_at) FILTER (WHERE r.is_short) AS last_short_at
FROM report r JOIN audit_runs a ON r.run_id = a.run_id
GROUP BY ALL HAVING count(*) FILTER (WHERE r.is_short) >= 2
"""

RECOUPMENT_EXPOSURE_SQL = f"""
WITH report AS ({RECONCILE_SQL}), detail AS ({BIN_DETAIL_SQL}),
paid AS (
  SELECT d.run_id, d.bin_group, d.ndc, CASE WHEN isnan(d.ins_paid) THEN 0 ELSE coalesce(d.ins_paid, 0) END AS ins_paid,
         least(-r.difference / r.units, 1) AS uncovered
  FROM detail d JOIN report r ON d.run_id = r.run_id AND d.ndc = r.ndc WHERE r.is_short AND r.units > 0
)
SELECT run_id, bin_group, count(DISTINCT ndc) AS drugs, sum(ins_paid) AS ins_paid, sum(ins_paid * uncovered) AS at_risk
FROM paid GROUP BY ALL
"""

_CODE = "substr(lpad(ndc, 11, '0'), 1, 5) || '-' || substr(lpad(ndc, 11, '0'), 6, 4) || '-' || substr(lpad(ndc, 11, '0'), 10, 2)"

DISPENSED_BEFORE_BOUGHT_SQL = "WITH " + KEPT_ROWS_CTE + f""",
moved AS (
  SELECT run_id, {_CODE} AS ndc, fill_date AS day, -CAST(quantity AS DECIMAL(18, 6)) AS quantity FROM kept_fills
  UNION ALL
  SELECT run_id, {_CODE}, purchase_date, CAST(quantity AS DECIMAL(18, 6)) FROM counted
),
balances AS (
  SELECT DISTINCT run_id, ndc, day, sum(quantity) OVER (PARTITION BY run_id, ndc ORDER BY day) AS balance
  FROM moved WHERE day <> DATE '1900-01-01'
)
SELECT run_id, ndc, min(day) FILTER (WHERE balance < 0) AS first_short_on, CAST(min(balance) AS DOUBLE) AS lowest,
       arg_min(day, (balance, day)) AS lowest_on, CAST(arg_max(balance, day) AS DOUBLE) AS closing
FROM balances GROUP BY ALL HAVING min(balance) < 0
"""

DOUBLE_ENTRIES_SQL = f"""
WITH report AS ({RECONCILE_SQL}), facts AS (WITH {KEPT_ROWS_CTE}
  SELECT 'f' AS side, run_id, {_CODE} AS ndc, quantity,
         row_number() OVER (PARTITION BY run_id, pharmacy_id, ndc, fill_date, brand, strength, drug_name, pack_size, quantity,
                            ins_paid, copay, bin, claim_status, payment_option, plan_group, pcn) AS copy
  FROM kept_fills
), bought AS (WITH {KEPT_ROWS_CTE}
  SELECT 'l' AS side, run_id, {_CODE} AS ndc, quantity,
         row_number() OVER (PARTITION BY run_id, distributor_id, ndc, drug_name, quantity, purchase_date, invoice_no) AS copy
  FROM counted
),
extra AS (
  SELECT run_id, ndc, count(*) FILTER (WHERE side = 'f') AS extra_fills, count(*) FILTER (WHERE side = 'l') AS extra_lines,
         coalesce(sum(quantity) FILTER (WHERE side = 'f'), 0) AS extra_units,
         coalesce(sum(quantity) FILTER (WHERE side = 'l'), 0) AS extra_purchased
  FROM (SELECT * FROM facts UNION ALL SELECT * FROM bought) WHERE copy > 1 GROUP BY ALL
),
both_ AS (
  SELECT e.*, r.difference, r.difference + e.extra_units - e.extra_purchased AS corrected
  FROM extra e JOIN report r ON e.run_id = r.run_id AND e.ndc = r.ndc
)
SELECT *, CASE WHEN corrected < 0 AND difference >= 0 THEN 'hides' WHEN difference < 0 AND corrected >= 0 THEN 'feigns'
               ELSE 'none' END AS effect
FROM both_
"""

DISTRIBUTOR_COVERAGE_SQL = """
WITH supplied AS (
  SELECT DISTINCT u.run_id, d.id FROM upload_files u JOIN distributor_codes d
  ON lower(split_part(regexp_extract(u.file_name, '[^/]*$'), '-', 2)) = lower(d.description)
  WHERE lower(regexp_extract(u.file_name, '[^/]*$')) LIKE 'distributor-%' AND NOT starts_with(u.file_name, '__MACOSX')
)
SELECT DISTINCT a.run_id, d.id AS distributor_id, d.description, s.id IS NOT NULL AS supplied
FROM audit_runs a JOIN pharmacy_roster p ON a.pharmacy_id = p.pharmacy_id
JOIN group_distributors g ON g.volume_group_num = p.volume_group_num JOIN distributor_codes d ON d.id = g.distributor_id
LEFT JOIN supplied s ON s.run_id = a.run_id AND s.id = d.id
"""

MATCH_ANY_SQL = """
SELECT l.run_id, l.distributor_id, d.description AS distributor, l.ndc, l.drug_name, l.quantity, l.invoice_no
FROM invoice_lines l LEFT JOIN distributor_codes d ON l.distributor_id = d.id
WHERE contains(l.drug_name, 'ER TAB') OR contains(l.ndc, '0071') OR contains(l.invoice_no, '-0007')
   OR contains(d.description, 'Harbor')
"""

RELATED_ROWS_SQL = """
WITH nested AS (
  SELECT a.*, coalesce((SELECT list({'upload_id': u.upload_id, 'file_name': u.file_name} ORDER BY u.upload_id)
                        FROM upload_files u WHERE u.run_id = a.run_id), []) AS uploads FROM audit_runs a
)
SELECT p.pharmacy_id, max(r.run_id) AS last_run_id,
       coalesce(list({'run_id': r.run_id, 'name': r.name, 'status': r.status} ORDER BY r.run_id) FILTER (WHERE r.run_id IS NOT NULL), []) AS runs_flat,
       coalesce(list({'run_id': r.run_id, 'name': r.name, 'status': r.status, 'uploads': r.uploads} ORDER BY r.run_id)
                FILTER (WHERE r.run_id IS NOT NULL), []) AS runs_nested
FROM pharmacy_roster p LEFT JOIN nested r ON r.pharmacy_id = p.pharmacy_id GROUP BY p.pharmacy_id
"""

STORED_ROSTER_SQL = r"""
WITH named AS (
  SELECT volume_group_num, arg_min(volume_group_name, pharmacy_id) AS group_name FROM pharmacy_roster
  WHERE volume_group_name IS NOT NULL AND volume_group_num IS NOT NULL GROUP BY ALL
)
SELECT pharmacy_id, corp_name, dba, ship_to_no, coalesce(campus_master, 0) AS campus_master,
       coalesce(p.volume_group_num, 0) AS volume_group_num, n.group_name, coalesce(software, '') AS software, address_line1,
       city, upper(trim(state)) AS state,
       coalesce(TRY_CAST(regexp_replace(regexp_replace(zip, '\.0+$', ''), '[^0-9]', '', 'g') AS BIGINT), 0) AS zip,
       coalesce(TRY_CAST(regexp_replace(regexp_replace(phone, '\.0+$', ''), '[^0-9]', '', 'g') AS BIGINT), 0) AS phone,
       contact_first_name, contact_last_name, coalesce(contact_email, '') AS contact_email
FROM pharmacy_roster p LEFT JOIN named n ON n.volume_group_num = p.volume_group_num
"""
