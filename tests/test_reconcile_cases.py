"""The hand-worked reconciliation: five fills, five counted purchase lines, two BIN groups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixtures as X
from rxaudit.operators import bins as B
from rxaudit.operators import reconcile as R
from rxaudit.operators.filters import Overrides, filter_fills, filter_purchases


def _report(df, basis_cols=("packs", "units", "fills", "total", "difference")):
    out = {}
    for r in df.collect():
        out.setdefault(r["ndc"], []).append((tuple(r[c] for c in basis_cols), dict(r["by_distributor"])))
    return out


@pytest.fixture()
def kept(spark):
    runs = X.runs(spark)
    return filter_fills(X.fills(spark), runs), filter_purchases(X.lines(spark), runs)


def test_default_reconcile(spark, kept):
    rep = _report(R.reconcile(*kept, X.distributors(spark)))
    assert rep["00000-0000-01"] == [((3.0, 90.0, 2, 80.0, -10.0), {"North": 70.0, "South": 10.0})]
    assert rep["00000-0000-02"] == [((3.0, 30.0, 2, 40.0, 10.0), {"North": 40.0})]
    assert rep["00000-0000-03"] == [((7.0, 7.0, 1, 0.0, -7.0), {})]
    assert rep["00000-0000-04"] == [((0.0, 0.0, 0, 5.0, 5.0), {"South": 5.0})]


def test_default_reconcile_descriptors(spark, kept):
    rows = {r["ndc"]: r for r in R.reconcile(*kept, X.distributors(spark)).collect()}
    assert rows["00000-0000-02"]["drug_name"] == "Beta"  # largest in code-point order
    assert rows["00000-0000-04"]["drug_name"] == "Delta"  # purchase-only: purchase name
    assert rows["00000-0000-04"]["brand"] is None
    assert rows["00000-0000-02"]["ins_paid"] == 3.0 and rows["00000-0000-02"]["copay"] == 2.0
    assert rows["00000-0000-01"]["is_short"] and not rows["00000-0000-02"]["is_short"]


def test_compat_reconcile_fans_out(spark, kept):
    rep = _report(R.reconcile_compat(*kept, X.distributors(spark)))
    assert sorted(rep["00000-0000-01"]) == sorted([
        ((3.0, 90.0, 2, 10.0, -80.0), {"South": 10.0}),
        ((6.0, 180.0, 4, 70.0, -110.0), {"North": 70.0})])
    assert rep["00000-0000-02"] == [((3.0, 30.0, 2, 80.0, 50.0), {"North": 80.0})]
    assert rep["00000-0000-03"] == [((7.0, 7.0, 1, 0.0, -7.0), {})]
    assert rep["00000-0000-04"] == [((0.0, 0.0, 0, 5.0, 5.0), {"South": 5.0})]


def test_bin_report(spark, kept):
    rep = B.bin_report(*kept, X.distributors(spark), X.bins(spark))
    got = sorted((r["bin_group"], r["ndc"], r["packs"], r["total"], r["difference"]) for r in rep.collect())
    assert got == [
        ("G1", "00000-0000-01", 3.0, 80.0, 77.0),
        ("G1", "00000-0000-02", 1.0, 40.0, 39.0),
        ("G2", "00000-0000-01", 1.0, 80.0, 79.0),
        ("Miscellaneous Bins", "00000-0000-02", 2.0, 40.0, 38.0),
        ("Miscellaneous Bins", "00000-0000-03", 7.0, 0.0, -7.0),
    ]


def test_bin_detail_counts(spark, kept):
    f, _ = kept
    assert B.bin_detail(f, X.bins(spark)).count() == 6
    assert B.bin_detail(f, X.bins(spark), compat=True).count() == 7


def test_compat_misc_drops_null_bins_when_any_grouped(spark):
    runs = X.runs(spark)
    f = X.fills(spark).withColumn("bin", F.when(F.col("bin") == 999999, None).otherwise(F.col("bin")))
    kept = filter_fills(f, runs)
    default = B.bin_detail(kept, X.bins(spark)).where(F.col("bin").isNull()).count()
    compat = B.bin_detail(kept, X.bins(spark), compat=True).where(F.col("bin").isNull()).count()
    assert (default, compat) == (1, 0)


@pytest.mark.parametrize("filters,kept_rows", [
    (dict(dispense_from=dt.date(2024, 1, 1), dispense_to=dt.date(2024, 1, 31)), {1, 3, 4}),
    (dict(dispense_from=dt.date(2024, 1, 1)), {1, 2, 3, 4, 5}),
    (dict(payment_methods=["CA"]), {2}),
    (dict(payment_methods=["IN"]), {1, 3, 5}),
    (dict(payment_methods=["CA", "IN"]), {1, 3, 5}),
    (dict(claim_statuses=["B"]), {1, 2, 4}),
    (dict(bin=" 004336 "), {1}),
])
def test_run_filters(spark, filters, kept_rows):
    f = X.fills(spark).withColumn("row", F.monotonically_increasing_id())
    base = {r["row"]: i + 1 for i, r in enumerate(f.orderBy("row").collect())}
    kept = filter_fills(f, X.runs(spark, **filters))
    assert {base[r["row"]] for r in kept.collect()} == kept_rows


def test_plan_group_compares_lower_cased(spark):
    f = X.fills(spark).withColumn("plan_group", F.lit("rx1234"))
    assert filter_fills(f, X.runs(spark, plan_group="RX1234")).count() == 5
    assert filter_fills(f, X.runs(spark, plan_group="OTHER")).count() == 0


def test_overrides_replace_stored_dates(spark):
    runs = X.runs(spark, dispense_from=dt.date(2030, 1, 1), dispense_to=dt.date(2030, 1, 2))
    o = Overrides(dispense_from=dt.date(2024, 1, 1), dispense_to=dt.date(2024, 1, 31))
    assert filter_fills(X.fills(spark), runs).count() == 1  # only the sentinel date
    assert filter_fills(X.fills(spark), runs, o).count() == 3


def test_unknown_distributor_lines_are_not_counted(spark, kept):
    _, p = kept
    long = R.purchase_totals(p, X.distributors(spark))
    assert long.agg(F.sum("quantity")).first()[0] == 125.0
