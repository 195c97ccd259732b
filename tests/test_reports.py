"""Reports compared with independent SQL over the same tables."""

from __future__ import annotations

import pytest

from comparing import duck_rows, rows_of
from rxaudit.plans import reports
from rxaudit.plans import reports_sql as S

FACTS = ["fills", "invoice_lines", "audit_runs", "distributor_codes", "bin_members"]

CASES = [
    (reports.run_filters_query, S.APPLY_RUN_FILTERS_SQL),
    (reports.reconcile_query, S.RECONCILE_SQL),
    (reports.dispense_totals_query, S.DISPENSE_TOTALS_SQL),
    (reports.purchase_totals_query, S.PURCHASE_TOTALS_SQL),
    (reports.bin_detail_query, S.BIN_DETAIL_SQL),
    (reports.bin_report_query, S.BIN_REPORT_SQL),
    (reports.assign_bin_groups_query, S.ASSIGN_BIN_GROUPS_SQL),
    (reports.unassigned_bins_query, S.UNASSIGNED_BINS_SQL),
    (reports.short_drugs_query, S.SHORT_DRUGS_SQL),
    (reports.reconcile_compat_query, S.RECONCILE_COMPAT_SQL),
    (reports.bin_report_compat_query, S.BIN_REPORT_COMPAT_SQL),
    (reports.match_purchases_query, S.MATCH_PURCHASES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, query, sql):
    got = rows_of(query(spark, sf01))
    want = duck_rows(sf01, sql, FACTS)
    assert len(got) == len(want)
    assert got == want


def test_reconcile_conserves_units_and_purchases(spark, sf01):
    from pyspark.sql import functions as F
    from rxaudit.operators.filters import filter_fills, filter_purchases
    from rxaudit.operators.reconcile import counted_lines
    from rxaudit.tables import Tables

    t = Tables(spark, sf01)
    rep = reports.reconcile_query(spark, sf01).agg(F.sum("units"), F.sum("total")).first()
    units = filter_fills(t.fills, t.audit_runs).agg(F.sum("quantity")).first()[0]
    bought = counted_lines(filter_purchases(t.invoice_lines, t.audit_runs), t.distributor_codes) \
        .agg(F.sum("quantity")).first()[0]
    assert rep[0] == pytest.approx(units)
    assert rep[1] == pytest.approx(bought)


def test_reconcile_independent_of_partitioning(spark, sf001):
    base = rows_of(reports.reconcile_query(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = rows_of(reports.reconcile_query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again
