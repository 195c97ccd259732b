"""Report publishing: per-run report sections as datasets, and JSON records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxaudit.operators import bins as B
from rxaudit.operators import mapping as M
from rxaudit.operators import reconcile as R
from rxaudit.operators.filters import filter_fills, filter_purchases
from rxaudit.session import new_work_dir
from rxaudit.sources import store
from rxaudit.sources.export import MANY_FILES
from rxaudit.tables import Tables

SECTION_COLUMNS = ("run_id", "section", "bin_group", "file_name", "rows")


def export_report(t: Tables, root: str, passing: DataFrame) -> DataFrame:
    """Write each passing run's sections under ``root``; returns rows written per section.

    Sections: ``comparison`` (reconcile rows), ``bin_summary`` and ``bin_detail``
    (per BIN group), ``distributor_copy`` (cells of each current distributor
    upload). Each is a run-keyed store partitioned by run (and group),
    so rewriting a run replaces its sections and leaves other runs alone.
    """
    spark = t.spark
    fk = filter_fills(t.fills, t.audit_runs).join(passing, "run_id", "left_semi")
    pk = filter_purchases(t.invoice_lines, t.audit_runs).join(passing, "run_id", "left_semi")
    rep = R.reconcile(fk, pk, t.distributor_codes)
    summ = B.bin_report(fk, pk, t.distributor_codes, t.bin_members)
    det = B.bin_detail(fk, t.bin_members)
    ups = M.latest_uploads(t.upload_files.join(passing, "run_id", "left_semi"))
    cls = M.classify_files(ups, t.distributor_codes, t.column_aliases).where(F.col("kind") == M.DISTRIBUTOR)
    copies = t.upload_cells.join(cls.select("upload_id"), "upload_id", "left_semi") \
        .join(ups.select("upload_id", "run_id", "file_name"), "upload_id")
    sections = {
        "comparison": (rep, ()),
        "bin_summary": (summ, ("bin_group",)),
        "bin_detail": (det, ("bin_group",)),
        "distributor_copy": (copies.select("run_id", "file_name", "sheet", "row_no", "cells"), ()),
    }
    for name, (df, parts) in sections.items():
        store.write_runs(df, os.path.join(root, name), runs=passing, partitions=parts)

    def counted(name: str, group_col: str | None, file_col: str | None) -> DataFrame:
        df = store.read_runs(spark, os.path.join(root, name))
        keys = ["run_id"] + [c for c in (group_col, file_col) if c]
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        return g.select("run_id", F.lit(name).alias("section"),
                        (F.col(group_col) if group_col else F.lit(None).cast("string")).alias("bin_group"),
                        (F.col(file_col) if file_col else F.lit(None).cast("string")).alias("file_name"),
                        F.col("rows").cast("long"))

    return (counted("comparison", None, None).unionByName(counted("bin_summary", "bin_group", None))
            .unionByName(counted("bin_detail", "bin_group", None))
            .unionByName(counted("distributor_copy", None, "file_name"))
            .orderBy("run_id", "section", F.col("bin_group").asc_nulls_first(), "file_name"))


def export_report_query(spark, folder):
    t = Tables(spark, folder)
    passing = t.audit_runs.where(F.col("status") == "scs").select("run_id")
    return export_report(t, new_work_dir(spark, "report"), passing)


# JSON keys of a report record, in output order, with their report columns.
RECORD_FIELDS = (("ndc", "ndc"), ("brand", "brand"), ("drugName", "drug_name"), ("strength", "strength"),
                 ("pack", "pack_size"), ("dispenseQtyInPacks", "packs"), ("dispenseQtyInUnits", "units"),
                 ("totalInsurancePaid", "ins_paid"), ("patientCoPay", "copay"), ("noOfRx", "fills"),
                 ("total", "total"), ("difference", "difference"))


def report_records(report: DataFrame) -> DataFrame:
    """(run_id, ndc, record): each report row as flat JSON with one key per run distributor."""
    dists = report.select("run_id", F.explode(F.map_keys("by_distributor")).alias("d")).distinct() \
        .groupBy("run_id").agg(F.array_sort(F.collect_list("d")).alias("_dists"))
    j = report.join(dists, "run_id", "left").withColumn("_dists", F.coalesce("_dists", F.array().cast("array<string>")))
    fixed = F.to_json(F.struct(*[F.col(c).cast("long").alias(k) if k == "noOfRx" else F.col(c).alias(k)
                                 for k, c in RECORD_FIELDS]), {"ignoreNullFields": "false"})
    dist_map = F.map_from_arrays(
        F.transform("_dists", lambda d: F.concat(F.lit("distributor_"), d)),
        F.transform("_dists", lambda d: F.coalesce(F.element_at(F.col("by_distributor"), d), F.lit(0.0))))
    dj = F.to_json(dist_map)
    record = F.when(F.size("_dists") == 0, fixed).otherwise(
        F.concat(F.regexp_replace(fixed, r"\}$", ""), F.lit(","), F.regexp_replace(dj, r"^\{", "")))
    return j.select("run_id", "ndc", record.alias("record"))


def report_records_query(spark, folder):
    from rxaudit.plans.reports import reconcile_query

    # The report is stored once: its records are written and returned, and need each run's distributors first.
    stored = new_work_dir(spark, "report")
    reconcile_query(spark, folder).write.parquet(stored)
    recs = report_records(spark.read.parquet(stored))
    write_records(recs, new_work_dir(spark, "records"))
    return recs


def write_records(records: DataFrame, path: str) -> None:
    """Write each run's records as JSON lines in a folder of its own, few files a run."""
    (records.select("run_id", "record").hint("rebalance", "run_id")
     .write.options(**MANY_FILES).partitionBy("run_id").text(path))
