"""Catalog and validation queries compared with independent SQL."""

from __future__ import annotations

import pytest

from comparing import duck_rows, rows_of
from rxaudit.plans import catalog, intake, workbooks
from rxaudit.plans import catalog_sql as S

TABLES = ["audit_runs", "issue_log", "upload_files", "principals", "pharmacy_roster", "fills", "distributor_codes",
          "column_aliases"]

CASES = [
    (intake.gate_runs_query, S.GATE_RUNS_SQL),
    (intake.newest_upload_query, S.NEWEST_UPLOAD_SQL),
    (catalog.resolve_scope_query, S.RESOLVE_SCOPE_SQL),
    (catalog.select_fields_query, S.SELECT_FIELDS_SQL),
    (catalog.read_table_query, S.READ_TABLE_SQL),
    (workbooks.digits_only_query, S.DIGITS_ONLY_SQL),
    (catalog.pharmacy_profiles_query, S.PHARMACY_PROFILES_SQL),
    (intake.failed_files_query, S.FAILED_FILES_SQL),
    (intake.issue_digest_query, S.ISSUE_DIGEST_SQL),
    (intake.check_batch_query, S.CHECK_BATCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, query, sql):
    got = rows_of(query(spark, sf01))
    want = duck_rows(sf01, sql, TABLES)
    assert got == want


def test_campus_period_sales_adds_up_to_campus_sales(spark, sf01):
    from pyspark.sql import functions as F

    per = workbooks.campus_period_sales_query(spark, sf01).groupBy("campus_number").agg(
        F.sum("accounts").alias("a"), F.sum("total_sales").alias("t"))
    whole = workbooks.campus_sales_query(spark, sf01).select("campus_number", "accounts", "total_sales")
    got = sorted((r[0], r[1], round(r[2], 4)) for r in per.collect())
    want = sorted((r[0], r[1], round(r[2], 4)) for r in whole.collect())
    assert got == want
