"""Queries over uploaded files: cleaning steps, classification, mapping, checks.

Each takes (spark, tables_folder). Grids come from ``upload_cells`` with copied
rows dropped; file metadata from ``upload_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.operators.lookups import small

from rxaudit.functions.dates import DEFAULT_FORMAT, parse_date
from rxaudit.functions.ndc import normalize_ndc
from rxaudit.functions.numbers import normalize_bin, parse_quantity
from rxaudit.functions.text import strip_ws
from rxaudit.operators import cleaning as C
from rxaudit.operators import mapping as M
from rxaudit.operators import validation as V
from rxaudit.plans import loads as L
from rxaudit.session import new_work_dir
from rxaudit.sources import store
from rxaudit.tables import Tables

GRID_OUT = ("upload_id", "row_no", "cells")


def _grid(spark, folder) -> DataFrame:
    return Tables(spark, folder).upload_cells


def clean_files_query(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """Clean every upload; writes one cleaned CSV per file, and issues of files without a header; returns the rows."""
    rows, issues = C.clean_files(_grid(spark, folder))
    rows = rows.select("upload_id", "row_no", "header", "cells")
    if write:
        from rxaudit.sources.export import export_cleaned
        export_cleaned(rows, new_work_dir(spark, "cleaned"))
        issues.write.parquet(new_work_dir(spark, "clean-issues"))
    return rows


def export_cleaned_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write one cleaned CSV per upload and return the written files' lines."""
    from rxaudit.sources.export import export_cleaned, read_lines

    rows, _issues = C.clean_files(_grid(spark, folder))
    path = export_cleaned(rows.select("upload_id", "row_no", "header", "cells"), new_work_dir(spark, "cleaned"))
    return read_lines(spark, path)


def drop_short_rows_query(spark, folder):
    return C.drop_short_rows(_grid(spark, folder)).select(*GRID_OUT)


def normalize_cells_query(spark, folder, null_tokens=("#MULTIVALUE",)):
    return C.normalize_cells(_grid(spark, folder), null_tokens).select(*GRID_OUT)


def drop_empty_columns_query(spark, folder):
    return C.drop_empty_columns(C.normalize_cells(_grid(spark, folder))).select(*GRID_OUT)


def promote_header_query(spark, folder):
    return C.promote_header(C.normalize_cells(_grid(spark, folder))).select("upload_id", "row_no", "header", "cells")


def drop_keyless_rows_query(spark, folder):
    return C.drop_keyless_rows(C.promote_header(C.normalize_cells(_grid(spark, folder)))).select(*GRID_OUT)


def drop_metadata_rows_query(spark, folder):
    d = C.drop_keyless_rows(C.promote_header(C.normalize_cells(_grid(spark, folder))))
    return C.drop_metadata_rows(d).select(*GRID_OUT)


def name_blank_columns_query(spark, folder):
    rows, _ = C.clean_files(_grid(spark, folder))
    return rows.select("upload_id", "header").dropDuplicates(["upload_id"])


def detect_columns(grid: DataFrame, max_rows: int = 1000) -> DataFrame:
    """Per upload and sheet: names of the first complete row with more than two cells.

    Only the first ``max_rows`` rows (by row_no) are searched; the candidate's
    rank is counted per file, so no file is gathered into one task.
    """
    keys = ("upload_id", "sheet")
    g = C.normalize_cells(grid)
    ok = (F.size("cells") > 2) & F.forall("cells", lambda c: c.isNotNull())
    cand = g.groupBy(*keys).agg(F.min(F.when(ok, F.struct("row_no", "cells"))).alias("_c"))
    from rxaudit.operators.grid import join_on_file
    ranked = join_on_file(g.select(*keys, "row_no"), cand.select(*keys, F.col("_c.row_no").alias("_cr")), keys)
    before = ranked.groupBy(*keys).agg(F.count_if(F.col("row_no") < F.col("_cr")).alias("_before"))
    files = grid.select(*keys).distinct()
    out = join_on_file(join_on_file(files, cand, keys, "left"), before, keys, "left")
    names = F.transform(F.col("_c.cells"), lambda c: strip_ws(c))
    return out.select(*keys, F.when(F.col("_c").isNotNull() & (F.coalesce("_before", F.lit(0)) < max_rows), names)
                      .alias("columns"))


def detect_columns_query(spark, folder):
    return detect_columns(_grid(spark, folder))


def classify_files_query(spark, folder):
    t = Tables(spark, folder)
    return M.classify_files(t.upload_files, t.distributor_codes, t.column_aliases)


def _raw_binding(t: Tables):
    """Classified uploads with a known vendor, their visible aliases, header rows and bound targets."""
    files = t.upload_files
    cls = M.classify_files(files, t.distributor_codes, t.column_aliases)
    ups = files.join(cls, "upload_id").where(F.col("kind").isNotNull() & F.col("severity").isNull())
    vis = M.visible_aliases(ups.select("upload_id", "pharmacy_id", "kind", "distributor_id", "software"),
                            t.column_aliases, t.pharmacy_roster)
    grid = t.upload_cells.join(ups.select("upload_id"), "upload_id", "left_semi")
    hdr = M.locate_header(grid, M.alias_maps(vis))
    header_cells = grid.join(hdr, "upload_id").where(F.col("row_no") == F.col("header_row")) \
        .select("upload_id", F.col("cells").alias("header"))
    bound = M.bind_targets(header_cells, vis)
    return ups, vis, grid, hdr, bound


def locate_header_query(spark, folder):
    _, _, _, hdr, _ = _raw_binding(Tables(spark, folder))
    return hdr


def resolve_aliases_query(spark, folder):
    return _raw_binding(Tables(spark, folder))[4]


def _truncated(t: Tables):
    ups, vis, grid, hdr, bound = _raw_binding(t)
    rows = grid.join(hdr, "upload_id").where(F.col("row_no") > F.col("header_row")) \
        .join(ups.select("upload_id", "kind"), "upload_id").select("upload_id", "kind", "row_no", "cells")
    ndc_pos = bound.where(F.col("target") == "ndc").select("upload_id", F.col("position").alias("ndc_pos"))
    kept = M.truncate_at_end(rows, M.end_rows(rows, ndc_pos))
    return ups, vis, kept, bound


def truncate_at_end_row_query(spark, folder):
    return _truncated(Tables(spark, folder))[2].select(*GRID_OUT)


def apply_mapping_query(spark, folder):
    _, _, kept, bound = _truncated(Tables(spark, folder))
    return M.apply_mapping(kept, bound)


def check_columns_query(spark, folder):
    t = Tables(spark, folder)
    ups, vis, _, _, bound = _raw_binding(t)
    cls = M.classify_files(t.upload_files, t.distributor_codes, t.column_aliases)
    return M.column_issues(vis, bound, cls)


def _mapped_values(t: Tables, targets):
    ups, vis, kept, bound = _truncated(t)
    m = M.apply_mapping(kept, bound).where(F.col("target").isin(*targets))
    return m.join(ups.select("upload_id", "kind"), "upload_id")


def normalize_ndc_query(spark, folder):
    m = _mapped_values(Tables(spark, folder), ("ndc",))
    v = m.select(strip_ws(F.col("value")).alias("value")).distinct()
    v = v.unionByName(spark.range(1).select(F.lit(None).cast("string").alias("value"))).distinct()
    return v.select("value", normalize_ndc(F.col("value")).alias("ndc"))


def parse_date_query(spark, folder):
    t = Tables(spark, folder)
    ups, vis, kept, bound = _truncated(t)
    m = M.apply_mapping(kept, bound).where(F.col("target") == "date")
    fmts = vis.where((F.col("target") == "date") & F.col("date_format").isNotNull()) \
        .groupBy("upload_id").agg(F.max("date_format").alias("_fmt"))
    kinds = ups.select("upload_id", "kind")
    v = m.join(kinds, "upload_id").join(fmts, "upload_id", "left").select(
        strip_ws(F.col("value")).alias("value"),
        F.when(F.col("kind") == M.DISTRIBUTOR, F.coalesce("_fmt", F.lit(DEFAULT_FORMAT)))
        .otherwise(F.lit(DEFAULT_FORMAT)).alias("vendor_format")).distinct()
    formats = L.vendor_formats(t.column_aliases)
    return v.select("value", "vendor_format",
                    parse_date(F.col("value"), F.col("vendor_format"), formats).alias("parsed"))


def parse_quantity_query(spark, folder):
    m = _mapped_values(Tables(spark, folder), ("quantity",))
    v = m.select(strip_ws(F.col("value")).alias("value"), "kind").distinct()
    q = parse_quantity(F.col("value"), F.col("kind") == M.DISTRIBUTOR)
    return v.select("value", "kind", q.alias("quantity"), q.isNotNull().alias("ok"))


def normalize_plan_query(spark, folder):
    m = _mapped_values(Tables(spark, folder), ("group", "pcn", "ins_bin_number"))
    v = m.select("target", "value").distinct()
    is_bin = F.col("target") == "ins_bin_number"
    return v.select("target", "value", F.when(~is_bin, F.lower("value")).alias("text_out"),
                    F.when(is_bin, normalize_bin(F.col("value"))).alias("bin"))


def store_load(loaded: tuple, files: DataFrame, out: str) -> DataFrame:
    """Store loaded rows and the load's issues by run, replacing those of all runs of ``files``; returns the stored rows.

    Issues are unreadable numbers, one for each file and column, and files without a header.
    """
    rows, _, _, clean_issues = loaded
    spark, runs = rows.sparkSession, files.select("run_id")
    store.write_runs(rows, f"{out}/rows", runs=runs)
    stored = store.read_runs(spark, f"{out}/rows")
    kinds = ["run_id", "upload_id", "severity", "type", "message"]
    no_header = clean_issues.join(files.select("run_id", "upload_id"), "upload_id").select(*kinds)
    store.write_runs(L.value_issues(stored).select(*kinds).unionByName(no_header), f"{out}/issues", runs=runs)
    return stored


def load_dispensing_query(spark, folder):
    """Load every current pharmacy upload, store by run (replacing), return the stored rows."""
    t = Tables(spark, folder)
    return store_load(L.dispensing_rows(t), t.upload_files, new_work_dir(spark, "dispensing")).select(*L.DISPENSING_COLUMNS)


def load_purchases_query(spark, folder):
    """Load every current distributor upload, store by run (replacing), return the stored rows."""
    t = Tables(spark, folder)
    return store_load(L.purchase_rows(t), t.upload_files, new_work_dir(spark, "purchases")).select(*L.PURCHASE_COLUMNS)


def check_pack_size_query(spark, folder):
    rows, *_ = L.dispensing_rows(Tables(spark, folder))
    return V.zero_pack_sizes(rows)


def check_batch_query(spark, folder):
    t = Tables(spark, folder)
    return V.batch_checks(L.classified_uploads(t)).select(
        "run_id", F.col("files").cast("long").alias("files"), "has_pharmacy", "has_distributor", "ok", "severity")


def check_filter_coverage_query(spark, folder):
    t = Tables(spark, folder)
    ups, vis, grid, hdr, bound = _raw_binding(t)
    latest = M.latest_uploads(t.upload_files).select("upload_id")
    pharm = ups.where(F.col("kind") == M.PHARMACY).join(latest, "upload_id", "left_semi")
    return V.filter_coverage(t.audit_runs, pharm, bound)


def check_mapped_query(spark, folder):
    t = Tables(spark, folder)
    a = t.column_aliases
    cls = M.classify_files(t.upload_files, t.distributor_codes, a).where(F.col("kind") == M.PHARMACY)
    names = cls.select(F.coalesce("software", "vendor").alias("software"), "upload_id")
    known = a.where(F.col("software").isNotNull()).select("software").distinct()
    allsw = known.unionByName(names.select("software")).where(F.col("software").isNotNull()).distinct()
    mapped = a.where((F.col("kind") == M.PHARMACY) & F.col("software").isNotNull()) \
        .select("software").distinct().withColumn("mapped", F.lit(True))
    det = detect_columns(t.upload_cells).where(F.col("columns").isNotNull()).select("upload_id").distinct()
    detectable = names.join(det, "upload_id", "left_semi").select("software").distinct() \
        .withColumn("detectable", F.lit(True))
    out = allsw.join(mapped, "software", "left").join(detectable, "software", "left")
    return out.select("software", F.coalesce("mapped", F.lit(False)).alias("mapped"),
                      F.coalesce("detectable", F.lit(False)).alias("detectable"))


def gate_runs_query(spark, folder):
    t = Tables(spark, folder)
    return V.gate_runs(t.audit_runs, t.issue_log)


def run_summary_query(spark, folder):
    t = Tables(spark, folder)
    return V.run_summary(t.audit_runs, L.classified_uploads(t), t.issue_log)


def failed_files_query(spark, folder):
    return V.failed_files(Tables(spark, folder).issue_log)


def attribute_issues_query(spark, folder):
    return V.attribute_issues(Tables(spark, folder).issue_log)


def newest_upload_query(spark, folder):
    f = Tables(spark, folder).upload_files
    b = f.groupBy("run_id").agg(F.max(F.struct("uploaded_at", "upload_id", "file_name")).alias("_b"))
    return b.select("run_id", F.col("_b.upload_id").alias("upload_id"), F.col("_b.file_name").alias("file_name"),
                    F.col("_b.uploaded_at").alias("uploaded_at"))


def preview_upload_query(spark, folder):
    t = Tables(spark, folder)
    cls = M.classify_files(t.upload_files, t.distributor_codes, t.column_aliases) \
        .where((F.col("kind") == M.DISTRIBUTOR) & F.col("distributor_id").isNotNull())
    det = detect_columns(t.upload_cells).groupBy("upload_id").agg(F.first("columns", ignorenulls=True).alias("columns"))
    ups = cls.join(det, "upload_id")
    req = t.column_aliases.where((F.col("kind") == M.DISTRIBUTOR) & F.col("target").isin("ndc", "quantity", "drug_name")) \
        .select("distributor_id", "target", M.match_key(M.decode_escapes(F.col("source_name"))).alias("key"))
    pairs = ups.select("upload_id", "distributor_id", "columns").join(small(req), "distributor_id")
    hit = F.exists(F.coalesce(F.col("columns"), F.array().cast("array<string>")),
                   lambda c: M.match_key(c) == F.col("key"))
    per = pairs.groupBy("upload_id", "target").agg(F.bool_or(hit).alias("present"))
    miss = per.groupBy("upload_id").agg(F.array_sort(F.collect_list(F.when(~F.col("present"), F.col("target"))))
                                        .alias("missing"))
    out = ups.select("upload_id", "columns").join(miss, "upload_id", "left")
    missing = F.coalesce(F.col("missing"), F.array().cast("array<string>"))
    return out.select("upload_id", "columns", missing.alias("missing"), (F.size(missing) == 0).alias("ok"))


def issue_digest_query(spark, folder):
    return V.issue_digest(Tables(spark, folder).issue_log)
