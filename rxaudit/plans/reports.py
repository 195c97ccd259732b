"""Report queries over stored facts: each takes (spark, tables_folder).

They read ``fills``, ``invoice_lines``, ``audit_runs``, ``distributor_codes`` and
``bin_members`` from the folder and return lazy DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.functions.ndc import format_ndc
from rxaudit.operators import bins as B
from rxaudit.operators import reconcile as R
from rxaudit.operators.filters import Overrides, apply_run_filters, filter_fills, filter_purchases
from rxaudit.tables import Tables


def _kept(t: Tables, overrides: Overrides | None = None) -> tuple[DataFrame, DataFrame]:
    return filter_fills(t.fills, t.audit_runs, overrides), filter_purchases(t.invoice_lines, t.audit_runs, overrides)


def distributor_columns(distributors: DataFrame) -> list[tuple[str, str]]:
    """(code, description) of every distributor (a fixed 35-row lookup), in column order.

    Codes end in their sequence number (``ALDE00`` … ``GOLD34``); columns follow
    that number, then the code, so the order does not depend on file row order.
    """
    seq = F.regexp_extract("code", r"(\d+)$", 1)
    rows = (distributors.select("code", "description", F.when(seq != "", seq.cast("long")).alias("_seq"))
            .orderBy(F.col("_seq").asc_nulls_last(), "code").collect())
    return [(r["code"], r["description"]) for r in rows]


def run_filters_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return apply_run_filters(t.fills, t.invoice_lines, t.audit_runs)


def reconcile_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    f, p = _kept(t)
    return R.reconcile(f, p, t.distributor_codes)


def reconcile_compat_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    f, p = _kept(t)
    return R.reconcile_compat(f, p, t.distributor_codes).select(*R.REPORT_COLUMNS)


# Parameters of the ad-hoc reconciliation example: spring 2024 windows, one plan group.
ADHOC_EXAMPLE = Overrides(dispense_from=dt.date(2024, 3, 1), dispense_to=dt.date(2024, 6, 30),
                          purchase_from=dt.date(2024, 2, 1), purchase_to=dt.date(2024, 6, 30),
                          plan_group="RX1234")


def reconcile_adhoc_query(spark: SparkSession, folder: str, overrides: Overrides = ADHOC_EXAMPLE) -> DataFrame:
    t = Tables(spark, folder)
    f, p = _kept(t, overrides)
    return R.reconcile(f, p, t.distributor_codes)


def reconcile_long_query(spark: SparkSession, folder: str) -> DataFrame:
    return R.reconcile_long(reconcile_query(spark, folder))


def pivot_distributors_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.pivot_distributors(reconcile_long_query(spark, folder), distributor_columns(t.distributor_codes))


def add_variance_query(spark: SparkSession, folder: str, basis: str = "units") -> DataFrame:
    t = Tables(spark, folder)
    codes = distributor_columns(t.distributor_codes)
    wide = R.pivot_distributors(reconcile_long_query(spark, folder), codes)
    rep = reconcile_query(spark, folder).select("run_id", "ndc", basis)
    cols = [F.col(f"dist_{c.lower()}") for c, _ in codes]
    total = sum(cols[1:], cols[0]) if cols else F.lit(0.0)
    j = wide.join(rep, ["run_id", "ndc"])
    return j.select("run_id", "ndc", total.alias("total"),
                    (total - F.col(basis)).alias("difference"),
                    ((total - F.col(basis)) < 0).alias("is_short"))


def dispense_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.dispense_totals(filter_fills(t.fills, t.audit_runs))


def purchase_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.purchase_totals(filter_purchases(t.invoice_lines, t.audit_runs), t.distributor_codes)


def match_purchases_query(spark: SparkSession, folder: str) -> DataFrame:
    """Dispensed codes matched with purchased codes per distributor (full outer)."""
    t = Tables(spark, folder)
    f, p = _kept(t)
    d = f.groupBy("run_id", "ndc").agg(F.sum("quantity").alias("units"))
    q = (R.counted_lines(p, t.distributor_codes).groupBy("run_id", "ndc", "distributor")
         .agg(F.sum("quantity").alias("purchased")))
    return d.join(q, ["run_id", "ndc"], "full").select("run_id", "ndc", "units", "distributor", "purchased")


def short_drugs_query(spark: SparkSession, folder: str) -> DataFrame:
    r = reconcile_query(spark, folder).where(F.col("difference") < 0)
    return (r.select("run_id", "ndc", "drug_name", "units", "total", (-F.col("difference")).alias("shortfall"))
            .orderBy(F.col("run_id").asc(), F.col("shortfall").desc(), F.col("ndc").asc()))


def bin_report_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    f, p = _kept(t)
    return B.bin_report(f, p, t.distributor_codes, t.bin_members)


def bin_report_compat_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    f, p = _kept(t)
    return B.bin_report_compat(f, p, t.distributor_codes, t.bin_members)


def bin_detail_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.bin_detail(filter_fills(t.fills, t.audit_runs), t.bin_members)


def union_bin_details_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.bin_detail(filter_fills(t.fills, t.audit_runs), t.bin_members, compat=True)


def union_bin_summaries_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    f, p = _kept(t)
    return B.bin_summary_long(f, p, t.distributor_codes, t.bin_members).select(
        "run_id", "bin_group", "ndc", "packs", "units", "fills", "distributor", "purchased")


def first_variant_baseline_query(spark: SparkSession, folder: str) -> DataFrame:
    return B.first_variant_baseline(bin_report_compat_query(spark, folder))


def assign_bin_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.group_totals(filter_fills(t.fills, t.audit_runs), t.bin_members)


def unassigned_bins_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.unassigned_totals(filter_fills(t.fills, t.audit_runs), t.bin_members)


def format_ndc_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    v = t.fills.select(F.col("ndc").alias("value")).unionByName(t.invoice_lines.select(F.col("ndc").alias("value")))
    return v.distinct().select("value", format_ndc(F.col("value")).alias("formatted"))


def units_to_packs_query(spark: SparkSession, folder: str) -> DataFrame:
    from rxaudit.functions.numbers import units_to_packs
    t = Tables(spark, folder)
    v = t.fills.select("quantity", "pack_size").distinct()
    return v.select("quantity", "pack_size", units_to_packs(F.col("quantity"), F.col("pack_size")).alias("packs"))
