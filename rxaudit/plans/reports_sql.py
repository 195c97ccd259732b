"""Reference SQL (DuckDB dialect) stating what the core report queries return.

Each constant is an independent statement of one query over the tables as
views of the same names. The test suite runs them in DuckDB and compares the
Spark results row for row.
"""

KEPT_ROWS_CTE = """
fmt_src AS (SELECT 1),
kept_fills AS (
  SELECT f.* FROM fills f JOIN audit_runs r ON f.run_id = r.run_id
  WHERE (r.dispense_from IS NULL OR r.dispense_to IS NULL
         OR f.fill_date BETWEEN r.dispense_from AND r.dispense_to OR f.fill_date = DATE '1900-01-01')
    AND (CASE WHEN list_contains(r.payment_methods, 'IN') THEN f.payment_option <> 'C'
              WHEN list_contains(r.payment_methods, 'CA') THEN f.payment_option = 'C'
              ELSE TRUE END)
    AND (len(r.claim_statuses) = 0 OR list_contains(r.claim_statuses, f.claim_status))
    AND (r.plan_group IS NULL OR f.plan_group = lower(r.plan_group))
    AND (r.pcn IS NULL OR f.pcn = lower(r.pcn))
    AND (trim(coalesce(r.bin, '')) = '' OR f.bin = TRY_CAST(trim(r.bin) AS DOUBLE))
),
kept_lines AS (
  SELECT l.* FROM invoice_lines l JOIN audit_runs r ON l.run_id = r.run_id
  WHERE r.purchase_from IS NULL OR r.purchase_to IS NULL
     OR l.purchase_date BETWEEN r.purchase_from AND r.purchase_to OR l.purchase_date = DATE '1900-01-01'
),
counted AS (
  SELECT l.*, d.description AS distributor FROM kept_lines l JOIN distributor_codes d ON l.distributor_id = d.id
)
"""

# The 5-4-2 printed drug code of a column named x.
_FMT = ("CASE WHEN {x} IS NULL THEN NULL ELSE substr(lpad({x}, 11, '0'), 1, 5) || '-' || "
        "substr(lpad({x}, 11, '0'), 6, 4) || '-' || substr(lpad({x}, 11, '0'), 10, 2) END")
_SIZE = "coalesce(nullif(TRY_CAST(trim(pack_size) AS DOUBLE), 0), 1)"
_MONEY = "CASE WHEN isnan(sum({c})) THEN 0 ELSE coalesce(sum({c}), 0) END"

APPLY_RUN_FILTERS_SQL = "WITH " + KEPT_ROWS_CTE + """
SELECT 'dispensed' AS side, run_id, ndc, drug_name, quantity, fill_date AS event_date,
       CAST(bin AS BIGINT) AS bin, CAST(NULL AS VARCHAR) AS distributor_id FROM kept_fills
UNION ALL
SELECT 'purchased', run_id, ndc, drug_name, quantity, purchase_date, CAST(NULL AS BIGINT), distributor_id
FROM kept_lines
"""

DISPENSED_CTE = """,
disp AS (
  SELECT run_id, {fmt} AS ndc, max(brand) AS brand, max(strength) AS strength,
         max(drug_name) AS drug_name, max(pack_size) AS pack_size,
         sum(quantity / {size}) AS packs, sum(quantity) AS units,
         {ins} AS ins_paid, {cop} AS copay, count(*) AS fills
  FROM kept_fills GROUP BY ALL
),
purch_d AS (
  SELECT run_id, {fmt} AS ndc, distributor, sum(quantity) AS q, max(drug_name) AS p_name
  FROM counted GROUP BY ALL
),
purch AS (
  SELECT run_id, ndc, map_from_entries(list({{'k': distributor, 'v': q}})) AS by_distributor,
         sum(q) AS total, max(p_name) AS p_name
  FROM purch_d GROUP BY ALL
)
""".format(fmt=_FMT.format(x="ndc"), size=_SIZE, ins=_MONEY.format(c="ins_paid"), cop=_MONEY.format(c="copay"))

RECONCILE_SQL = "WITH " + KEPT_ROWS_CTE + DISPENSED_CTE + """
SELECT coalesce(d.run_id, p.run_id) AS run_id, coalesce(d.ndc, p.ndc) AS ndc, d.brand, d.strength,
       coalesce(d.drug_name, p.p_name) AS drug_name, d.pack_size,
       coalesce(d.packs, 0) AS packs, coalesce(d.units, 0) AS units, coalesce(d.ins_paid, 0) AS ins_paid,
       coalesce(d.copay, 0) AS copay, coalesce(d.fills, 0) AS fills,
       coalesce(p.by_distributor, MAP {}::MAP(VARCHAR, DOUBLE)) AS by_distributor,
       coalesce(p.total, 0) AS total, coalesce(p.total, 0) - coalesce(d.units, 0) AS difference,
       coalesce(p.total, 0) - coalesce(d.units, 0) < 0 AS is_short
FROM disp d FULL OUTER JOIN purch p ON d.run_id = p.run_id AND d.ndc = p.ndc
"""

DISPENSE_TOTALS_SQL = "WITH " + KEPT_ROWS_CTE + """
SELECT run_id, ndc, brand, strength, drug_name, pack_size, sum(quantity) AS units,
       sum(quantity) / coalesce(nullif(TRY_CAST(trim(pack_size) AS DOUBLE), 0), 1) AS packs,
       sum(ins_paid) AS ins_paid, sum(copay) AS copay, count(*) AS fills
FROM kept_fills GROUP BY run_id, ndc, brand, strength, drug_name, pack_size
"""

PURCHASE_TOTALS_SQL = "WITH " + KEPT_ROWS_CTE + """
SELECT run_id, ndc, distributor, sum(quantity) AS quantity, count(*) AS lines
FROM counted GROUP BY ALL
"""

_GROUPED_CTE = """,
pairs AS (SELECT DISTINCT bin_group, bin FROM bin_members),
by_group AS (
  SELECT f.*, p.bin_group FROM kept_fills f JOIN pairs p ON f.bin = p.bin
  UNION ALL
  SELECT f.*, 'Miscellaneous Bins' FROM kept_fills f
  WHERE f.bin IS NULL OR f.bin NOT IN (SELECT bin FROM bin_members)
)
"""

BIN_DETAIL_SQL = "WITH " + KEPT_ROWS_CTE + _GROUPED_CTE + """
SELECT run_id, bin_group, {fmt} AS ndc, brand, strength, drug_name, pack_size, quantity, ins_paid, copay,
       CAST(bin AS BIGINT) AS bin
FROM by_group
""".format(fmt=_FMT.format(x="ndc"))

BIN_REPORT_SQL = "WITH " + KEPT_ROWS_CTE + DISPENSED_CTE + _GROUPED_CTE + """,
g AS (
  SELECT run_id, bin_group, {fmt} AS ndc, max(brand) AS brand, max(strength) AS strength,
         max(drug_name) AS drug_name, max(pack_size) AS pack_size,
         sum(quantity / {size}) AS packs, sum(quantity) AS units,
         {ins} AS ins_paid, {cop} AS copay, count(*) AS fills
  FROM by_group GROUP BY ALL
)
SELECT g.run_id, g.ndc, g.brand, g.strength, coalesce(g.drug_name, p.p_name) AS drug_name, g.pack_size, g.packs, g.units, g.ins_paid,
       g.copay, g.fills, coalesce(p.by_distributor, MAP {{}}::MAP(VARCHAR, DOUBLE)) AS by_distributor,
       coalesce(p.total, 0) AS total, coalesce(p.total, 0) - g.packs AS difference,
       coalesce(p.total, 0) - g.packs < 0 AS is_short, g.bin_group
FROM g LEFT JOIN purch p ON g.run_id = p.run_id AND g.ndc = p.ndc
""".format(fmt=_FMT.format(x="ndc"), size=_SIZE, ins=_MONEY.format(c="ins_paid"), cop=_MONEY.format(c="copay"))

ASSIGN_BIN_GROUPS_SQL = "WITH " + KEPT_ROWS_CTE + """
SELECT f.run_id, p.bin_group, count(*) AS fills, sum(f.quantity) AS units
FROM kept_fills f JOIN (SELECT DISTINCT bin_group, bin FROM bin_members) p ON f.bin = p.bin
GROUP BY ALL
"""

UNASSIGNED_BINS_SQL = "WITH " + KEPT_ROWS_CTE + """
SELECT run_id, count(*) AS fills, sum(quantity) AS units, count(DISTINCT bin) AS bins,
       count(*) FILTER (WHERE bin IS NULL) AS null_bins
FROM kept_fills WHERE bin IS NULL OR bin NOT IN (SELECT bin FROM bin_members)
GROUP BY run_id
"""

SHORT_DRUGS_SQL = "SELECT run_id, ndc, drug_name, units, total, -difference AS shortfall FROM (" + RECONCILE_SQL + \
    ") WHERE difference < 0"

# The legacy reconciliation, written the literal way: every dispensing variant
# group is paired with every purchase spelling group of the same run and code.
RECONCILE_COMPAT_SQL = "WITH " + KEPT_ROWS_CTE + """,
dg AS (
  SELECT run_id, ndc, brand, strength, drug_name, pack_size, sum(quantity) AS units, sum(ins_paid) AS ins_paid,
         sum(copay) AS copay, count(*) AS fills,
         sum(quantity) / coalesce(nullif(TRY_CAST(trim(pack_size) AS DOUBLE), 0), 1) AS packs
  FROM kept_fills GROUP BY run_id, ndc, brand, strength, drug_name, pack_size
),
pg AS (SELECT run_id, ndc, distributor, drug_name AS p_name, sum(quantity) AS q FROM counted GROUP BY ALL),
pairs AS (
  SELECT coalesce(d.run_id, p.run_id) AS run_id, coalesce(d.ndc, p.ndc) AS ndc, p.distributor, d.brand, d.strength,
         d.drug_name, d.pack_size, d.packs, d.units, d.ins_paid, d.copay, d.fills, p.p_name, p.q
  FROM dg d FULL OUTER JOIN pg p ON d.run_id = p.run_id AND d.ndc = p.ndc
),
per AS (
  SELECT run_id, ndc, distributor, max(brand) AS brand, max(strength) AS strength,
         coalesce(max(drug_name), max(p_name)) AS drug_name, max(pack_size) AS pack_size, sum(packs) AS packs,
         sum(units) AS units, sum(ins_paid) AS ins_paid, sum(copay) AS copay, sum(fills) AS fills, sum(q) AS purchased
  FROM pairs GROUP BY run_id, ndc, distributor
),
fmt AS (
  SELECT run_id, {fmt} AS ndc, brand, strength, drug_name, pack_size, coalesce(packs, 0) AS packs,
         coalesce(units, 0) AS units, CASE WHEN isnan(ins_paid) THEN 0 ELSE coalesce(ins_paid, 0) END AS ins_paid,
         CASE WHEN isnan(copay) THEN 0 ELSE coalesce(copay, 0) END AS copay, coalesce(fills, 0) AS fills,
         distributor, purchased
  FROM per
),
merged AS (
  SELECT run_id, ndc, brand, strength, drug_name, pack_size, packs, units, ins_paid, copay, fills, distributor,
         sum(purchased) AS purchased
  FROM fmt GROUP BY ALL
)
SELECT run_id, ndc, brand, strength, drug_name, pack_size, packs, units, ins_paid, copay, fills,
       coalesce(map_from_entries(list({{'k': distributor, 'v': purchased}}) FILTER (WHERE distributor IS NOT NULL)),
                MAP {{}}::MAP(VARCHAR, DOUBLE)) AS by_distributor,
       coalesce(sum(purchased) FILTER (WHERE distributor IS NOT NULL), 0) AS total,
       coalesce(sum(purchased) FILTER (WHERE distributor IS NOT NULL), 0) - units AS difference,
       coalesce(sum(purchased) FILTER (WHERE distributor IS NOT NULL), 0) - units < 0 AS is_short
FROM merged GROUP BY run_id, ndc, brand, strength, drug_name, pack_size, packs, units, ins_paid, copay, fills
""".format(fmt=_FMT.format(x="ndc"))

# The legacy BIN report: every listing of a BIN joins, the miscellaneous group is
# a correlated NOT IN over the run's grouped BINs, and differences use the packs
# of each code's first variant.
BIN_REPORT_COMPAT_SQL = "WITH " + KEPT_ROWS_CTE + """,
grouped AS (SELECT f.*, b.bin_group FROM kept_fills f JOIN bin_members b ON f.bin = b.bin),
misc AS (
  SELECT f.*, 'Miscellaneous Bins' AS bin_group FROM kept_fills f
  WHERE f.bin NOT IN (SELECT g.bin FROM grouped g WHERE g.run_id = f.run_id)
),
groups AS (
  SELECT run_id, bin_group, ndc, brand, strength, drug_name, pack_size, sum(quantity) AS units,
         sum(ins_paid) AS ins_paid, sum(copay) AS copay, count(*) AS fills,
         sum(quantity) / coalesce(nullif(TRY_CAST(trim(pack_size) AS DOUBLE), 0), 1) AS packs
  FROM (SELECT * FROM grouped UNION ALL SELECT * FROM misc)
  GROUP BY run_id, bin_group, ndc, brand, strength, drug_name, pack_size
),
purch AS (SELECT run_id, ndc, distributor, sum(quantity) AS purchased FROM counted GROUP BY ALL),
long AS (
  SELECT DISTINCT g.run_id, g.bin_group, g.ndc, g.brand, g.strength, g.drug_name, g.pack_size, g.packs, g.units,
         g.ins_paid, g.copay, g.fills, p.distributor, p.purchased
  FROM groups g LEFT JOIN purch p ON g.run_id = p.run_id AND g.ndc = p.ndc
),
fmt AS (
  SELECT run_id, bin_group, {fmt} AS ndc, brand, strength, drug_name, pack_size, packs, units,
         CASE WHEN isnan(ins_paid) THEN 0 ELSE coalesce(ins_paid, 0) END AS ins_paid,
         CASE WHEN isnan(copay) THEN 0 ELSE coalesce(copay, 0) END AS copay, fills, distributor, purchased
  FROM long
),
merged AS (
  SELECT run_id, bin_group, ndc, brand, strength, drug_name, pack_size, packs, units, ins_paid, copay, fills,
         coalesce(map_from_entries(list({{'k': distributor, 'v': purchased}}) FILTER (WHERE distributor IS NOT NULL)),
                  MAP {{}}::MAP(VARCHAR, DOUBLE)) AS by_distributor,
         coalesce(sum(purchased) FILTER (WHERE distributor IS NOT NULL), 0) AS total
  FROM (SELECT run_id, bin_group, ndc, brand, strength, drug_name, pack_size, packs, units, ins_paid, copay, fills,
               distributor, sum(purchased) AS purchased FROM fmt GROUP BY ALL)
  GROUP BY run_id, bin_group, ndc, brand, strength, drug_name, pack_size, packs, units, ins_paid, copay, fills
),
based AS (
  SELECT *, first_value(packs) OVER (PARTITION BY run_id, bin_group, ndc ORDER BY brand ASC NULLS LAST,
         strength ASC NULLS LAST, pack_size ASC NULLS LAST, drug_name ASC NULLS LAST, packs ASC) AS baseline
  FROM merged
)
SELECT run_id, ndc, brand, strength, drug_name, pack_size, packs, units, ins_paid, copay, fills, by_distributor, total,
       total - baseline AS difference, total - baseline < 0 AS is_short, bin_group
FROM based
""".format(fmt=_FMT.format(x="ndc"))

MATCH_PURCHASES_SQL = "WITH " + KEPT_ROWS_CTE + """,
d AS (SELECT run_id, ndc, sum(quantity) AS units FROM kept_fills GROUP BY ALL),
q AS (SELECT run_id, ndc, distributor, sum(quantity) AS purchased FROM counted GROUP BY ALL)
SELECT coalesce(d.run_id, q.run_id) AS run_id, coalesce(d.ndc, q.ndc) AS ndc, d.units, q.distributor, q.purchased
FROM d FULL OUTER JOIN q ON d.run_id = q.run_id AND d.ndc = q.ndc
"""
