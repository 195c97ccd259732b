"""List-style and scoping queries, and table maintenance: (spark, tables_folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.functions.numbers import digits_only
from rxaudit.functions.text import utc_date
from rxaudit.operators import maintenance as MT
from rxaudit.operators import related as RT
from rxaudit.operators import relations as RL
from rxaudit.operators import sales as S
from rxaudit.plans import reports
from rxaudit.session import cut_lineage, new_work_dir
from rxaudit.sources import store
from rxaudit.tables import Tables


def resolve_scope_query(spark, folder):
    t = Tables(spark, folder)
    return RL.resolve_scope(t.principals, t.pharmacy_roster)


def visible_runs_query(spark, folder):
    t = Tables(spark, folder)
    return RL.visible_runs(t.principals, t.pharmacy_roster, t.audit_runs, t.upload_files)


def visible_mappings_query(spark, folder):
    t = Tables(spark, folder)
    return RL.visible_mappings(t.principals, t.pharmacy_roster, t.column_aliases)


def scoped_reconcile_query(spark, folder):
    """Per user and visible run: reconcile headline numbers (0 when the run has no rows)."""
    vis = visible_runs_query(spark, folder)
    rep = reports.reconcile_query(spark, folder).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("report_rows"), F.count_if("is_short").alias("short_rows"),
        F.sum("units").alias("units"), F.sum("total").alias("total"))
    j = vis.join(rep, "run_id", "left")
    return j.select("user_id", "run_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("report_rows", "short_rows")],
                    *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("units", "total")])


def expand_relation_query(spark, folder):
    return RL.expand_members(Tables(spark, folder).pharmacy_roster)


def pharmacy_profiles_query(spark, folder):
    return RL.pharmacy_profiles(Tables(spark, folder).pharmacy_roster)


def related_rows_query(spark, folder):
    """Roster pharmacies with their runs: the last one's id, all as records, and all with their uploads."""
    t = Tables(spark, folder)
    uploads = RT.Relation("uploads", t.upload_files, "run_id", "run_id", "upload_id", ("upload_id", "file_name"))

    def runs(name: str) -> RT.Relation:
        return RT.Relation(name, t.audit_runs, "pharmacy_id", "pharmacy_id", "run_id", ("run_id", "name", "status"),
                           relations=(uploads,))

    out = t.pharmacy_roster.select("pharmacy_id")
    for name, mode in (("last_run_id", "id"), ("runs_flat", "flat"), ("runs_nested", "nested")):
        out = RT.attach(out, runs(name), mode)
    return out


# Terms of the text-search example over invoice lines.
SEARCH_EXAMPLE = [("drug_name", "ER TAB"), ("ndc", "0071"), ("invoice_no", "-0007"), ("distributor.description", "Harbor")]


def match_any_query(spark, folder, terms=SEARCH_EXAMPLE):
    """Invoice lines that meet any of the terms, with their distributor's name."""
    t = Tables(spark, folder)
    names = t.distributor_codes.select(F.col("id").alias("distributor_id"), F.col("description").alias("distributor"))
    found = RT.match_any(t.invoice_lines, terms, {"distributor": (t.distributor_codes, "id", "distributor_id")})
    return found.join(names, "distributor_id", "left").select(
        "run_id", "distributor_id", "distributor", "ndc", "drug_name", "quantity", "invoice_no")


def resolve_by_name_query(spark, folder):
    """Resolve the workbooks' customer names to pharmacies; append those that don't exist to the pharmacy table."""
    t = Tables(spark, folder)
    names = S.account_rows(t.wholesaler_cells, t.pharmacy_roster).select(F.col("ship_to_name").alias("customer_name")).union(
        S.rebate_rows(t.wholesaler_cells, t.pharmacy_roster).select("customer_name"))
    path = new_work_dir(spark, "pharmacies")
    t.pharmacy_roster.select("pharmacy_id", "corp_name").write.parquet(path)
    found = RT.resolve_names(names, spark.read.parquet(path)).withColumn("created", F.col("matches") == 0)
    found = cut_lineage(found)
    new = found.where("created").select(F.concat(F.lit("new-"), F.md5(F.col("customer_name").cast("binary"))).alias("pharmacy_id"),
                                        F.col("customer_name").alias("corp_name"))
    new.write.mode("append").parquet(path)
    return found


def form_profiles(roster: DataFrame) -> DataFrame:
    """All that is known of each pharmacy, one flat record each: the roster's columns and those of pharmacy_profiles."""
    derived = RL.pharmacy_profiles(roster).select("pharmacy_id", "created_date", "city_state_zip", "contact_name")
    return roster.withColumns({"phone": digits_only(F.col("phone"))}).join(derived, "pharmacy_id")


# The form template of the example: form field and profile column. The roster has no fax numbers.
FORM_EXAMPLE = {"Buying_Group": "volume_group_name", "Date": "created_date", "Pharmacy_Name": "corp_name", "DBA": "dba",
                "City-State-Zip": "city_state_zip", "Contact_Name": "contact_name", "Address": "address_line1",
                "Phone": "phone", "Fax": "fax"}


def form_fields_query(spark, folder, fields=FORM_EXAMPLE):
    """Each pharmacy's form, a row for each field."""
    return RT.form_rows(RT.fill_form(form_profiles(Tables(spark, folder).pharmacy_roster), fields))


# Conditions of the structured-filter example over fills.
FILTER_EXAMPLE = [
    RL.Condition("drug_name", "icontains", "tab"),
    RL.Condition("quantity", "between", (30, 90)),
    RL.Condition("fill_date", "year", 2024),
    RL.Condition("bin", "notnull"),
    RL.Condition("payment_option", "eq", "C", negate=True),
    RL.Condition("run.status", "eq", "scs"),
]


def filter_rows_query(spark, folder, conditions=FILTER_EXAMPLE):
    t = Tables(spark, folder)
    out = RL.filter_rows(t.fills, conditions, related={"run": (t.audit_runs, "run_id")})
    return out.select("run_id", "ndc", "drug_name", "quantity", "fill_date", "bin", "payment_option")


def select_fields_query(spark, folder):
    return RL.select_fields(Tables(spark, folder).pharmacy_roster, ["pharmacy_id", "dba", "city", "zip"], ["zip"])


FILLS_ORDER = [("run_id", "asc"), ("fill_date", "desc"), ("quantity", "asc"), ("ndc", "asc"), ("drug_name", "asc"),
               ("bin", "asc"), ("loaded_at", "asc")]


def order_rows_query(spark, folder):
    return RL.order_rows(Tables(spark, folder).fills, FILLS_ORDER).select(
        "position", "run_id", "fill_date", "quantity", "ndc")


LINES_ORDER = [("loaded_at", "desc"), ("run_id", "asc"), ("ndc", "asc"), ("invoice_no", "asc"), ("quantity", "asc")]


def page_rows_query(spark, folder, limit=25, offset=50):
    return RL.page_rows(Tables(spark, folder).invoice_lines, LINES_ORDER, limit, offset).select(
        "position", "run_id", "ndc", "quantity", "total")


def list_records(runs: DataFrame, roster: DataFrame, files: DataFrame, year: int = 2025, size: int = 20) -> DataFrame:
    """A list page of successful runs created in ``year``: newest first, pharmacy and files nested."""
    r = runs.where((F.col("status") == "scs") & (F.year(utc_date(F.col("created_at"))) == year))
    top = r.orderBy(F.col("created_at").desc_nulls_first(), F.col("run_id").asc()).limit(size)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("created_at").desc_nulls_first(), F.col("run_id").asc())
    top = top.withColumn("position", F.row_number().over(w).cast("long"))
    ph = roster.select("pharmacy_id", F.struct("pharmacy_id", "dba").alias("pharmacy"))
    fl = files.join(top.select("run_id"), "run_id", "left_semi").groupBy("run_id") \
        .agg(F.array_sort(F.collect_set("file_name")).alias("files"))
    out = top.join(ph, "pharmacy_id", "left").join(fl, "run_id", "left")
    return out.select("position", "run_id", "name", "created_at", "pharmacy",
                      F.coalesce(F.col("files"), F.array().cast("array<string>")).alias("files"))


def list_records_query(spark, folder):
    t = Tables(spark, folder)
    return list_records(t.audit_runs, t.pharmacy_roster, t.upload_files)


def cascade_delete_query(spark, folder):
    """Delete failed runs with their files, facts and issues; write each table's next version."""
    t = Tables(spark, folder)
    names = ("audit_runs", "fills", "invoice_lines", "upload_files", "issue_log", "upload_cells")
    tables = {n: getattr(t, n) for n in names}
    failed = tables["audit_runs"].where(F.col("status") == "fail").select("run_id")
    nxt = MT.cascade_delete(tables, failed, children={"upload_cells": ("upload_files", "upload_id")})
    root = new_work_dir(spark, "next")
    rows = []
    for n in names:
        nxt[n].write.parquet(f"{root}/{n}")
        rows.append((n, tables[n].count(), spark.read.parquet(f"{root}/{n}").count()))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")


def resubmit_files_query(spark, folder):
    """Register the current file versions; write next versions of runs, files and issues."""
    t = Tables(spark, folder)
    out, remaining = MT.resubmit_files(t.upload_files, t.issue_log)
    created = MT.new_runs(t.audit_runs, t.upload_files)
    runs = t.audit_runs.unionByName(created, allowMissingColumns=True)
    current = t.upload_files.join(out.select("upload_id"), "upload_id", "left_semi")
    root = new_work_dir(spark, "resubmit")
    runs.write.parquet(f"{root}/audit_runs")
    current.write.parquet(f"{root}/upload_files")
    remaining.write.parquet(f"{root}/issue_log")
    return out


def read_table_query(spark, folder, n_runs: int = 5):
    """Stored dispensing rows of the first ``n_runs`` runs (by id) only."""
    t = Tables(spark, folder)
    ids = [r[0] for r in t.fills.select("run_id").distinct().orderBy("run_id").limit(n_runs).collect()]
    return store.read_table(t.fills, ids).select("run_id", "ndc", "fill_date", "quantity", "bin")


def stamp_rows(facts: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Stamp rows with a stable unique ``row_id``, load time and seven-day expiry.

    Identical rows are counted and regenerated with an occurrence number, which makes
    the id unique and the same on every stamping of the same input. Rows are shuffled
    before they are counted: nearly all differ, so counting them where they are read
    would hold whole input files in memory.
    """
    from rxaudit.functions.text import lineage_columns

    cols = [c for c in facts.columns]
    counted = facts.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rows = counted.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop("_copies")
    keyed = rows.withColumnRenamed("loaded_at", "_source_loaded_at") if "loaded_at" in cols else rows
    key_cols = [c if c != "loaded_at" else "_source_loaded_at" for c in cols if c != run_col] + ["_n"]
    return lineage_columns(keyed, key_cols=key_cols, run_col=run_col)


def lineage_columns_query(spark, folder):
    out = stamp_rows(Tables(spark, folder).fills)
    return out.select("run_id", "row_id", "loaded_at", "expires_at", "expiry_days")
