"""Column mapping: classify uploaded files, bind vendor aliases to header positions.

File names follow ``pharmacy-<software>-…`` and ``distributor-<name>-…``. Each
vendor has aliases (source header → target column); aliases may be global or
scoped to a volume group or a pharmacy, and a file only uses aliases visible to
the pharmacy that uploaded it. Headers are matched trimmed and case-insensitive.

Lookups (distributors, aliases, roster) are fixed-size tables and broadcast.
Per-upload alias maps are joined to grid rows by ``upload_id`` and evaluated
with map lookups, so header search never explodes every cell of every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxaudit.operators.lookups import small

from rxaudit.functions.text import strip_ws
from rxaudit.operators.grid import positions

PHARMACY, DISTRIBUTOR = "pmc", "dtb"

# Targets a pharmacy file must supply; other mapped pharmacy targets only warn.
PHARMACY_REQUIRED = ("ndc", "drug_name", "quantity", "unit_size", "ins_bin_number")
# Distributor targets that only warn when missing; all others are required.
DISTRIBUTOR_OPTIONAL = ("date",)


def decode_escapes(c: Column) -> Column:
    """Decode backslash escapes in an alias: ``\\t`` tab, ``\\n`` newline, ``\\\\`` backslash."""
    x = F.regexp_replace(c, r"\\\\", "\u0000")
    x = F.regexp_replace(x, r"\\t", "\t")
    x = F.regexp_replace(x, r"\\n", "\n")
    return F.regexp_replace(x, "\u0000", "\\\\")


def match_key(c: Column) -> Column:
    """The form header names and aliases are compared in: trimmed, lower-cased."""
    return F.lower(strip_ws(c))


def file_base_name(c: Column) -> Column:
    """Last path part of a file name."""
    return F.element_at(F.split(c, "/"), -1)


def classify_files(files: DataFrame, distributors: DataFrame, aliases: DataFrame) -> DataFrame:
    """Kind (``pmc``/``dtb``), vendor and vendor id of each upload; ``ER`` for unknown vendors."""
    name = file_base_name(F.col("file_name"))
    system = name.startswith("__MACOSX") | name.startswith("._") | F.col("file_name").startswith("__MACOSX")
    parts = F.split(name, "-")
    first = F.lower(F.element_at(parts, 1))
    kind = F.when(system, F.lit(None)).when(first == "pharmacy", PHARMACY).when(first == "distributor", DISTRIBUTOR)
    vendor = F.when(F.size(parts) >= 2, F.element_at(parts, 2))
    f = files.select("upload_id", kind.alias("kind"), F.when(kind.isNotNull(), vendor).alias("vendor"),
                     F.lower(vendor).alias("_v"))
    dist = small(distributors.select(F.lower("description").alias("_v"), F.col("id").alias("distributor_id"))
                       .groupBy("_v").agg(F.min("distributor_id").alias("distributor_id"))
                       .withColumn("kind", F.lit(DISTRIBUTOR)))
    soft = small(aliases.where(F.col("software").isNotNull())
                       .select(F.lower("software").alias("_v"), "software")
                       .groupBy("_v").agg(F.min("software").alias("software"))
                       .withColumn("kind", F.lit(PHARMACY)))
    out = f.join(dist, ["kind", "_v"], "left").join(soft, ["kind", "_v"], "left")
    known = F.coalesce(F.col("distributor_id"), F.col("software")).isNotNull()
    sev = F.when(F.col("kind").isNotNull() & ~known, F.lit("ER"))
    return out.select("upload_id", "kind", "vendor", "distributor_id", "software", sev.alias("severity"))


def latest_uploads(files: DataFrame) -> DataFrame:
    """The current version of each (run, file name): latest upload time, then largest id."""
    best = (files.groupBy("run_id", "file_name")
            .agg(F.max(F.struct("uploaded_at", "upload_id")).alias("_b"), F.count(F.lit(1)).alias("versions")))
    return files.join(best.select("run_id", "file_name", F.col("_b.upload_id").alias("upload_id"), "versions"),
                      ["run_id", "file_name", "upload_id"])


def visible_aliases(uploads: DataFrame, aliases: DataFrame, roster: DataFrame) -> DataFrame:
    """(upload_id, kind, target, alias, key) for each alias usable by the upload.

    ``uploads`` has upload_id, pharmacy_id, kind, distributor_id, software.
    Aliases match on kind and vendor and are global, shared with the uploading
    pharmacy's volume group, or owned by that pharmacy.
    """
    vg = small(roster.select("pharmacy_id", F.col("volume_group_num").alias("_vg")))
    u = uploads.join(vg, "pharmacy_id", "left")
    a = small(aliases.select(
        "kind", F.col("distributor_id").alias("_a_dist"), F.col("software").alias("_a_soft"),
        F.col("volume_group_num").alias("_a_vg"), F.col("pharmacy_id").alias("_a_ph"), "target",
        decode_escapes(F.col("source_name")).alias("alias"), "date_format"))
    vendor = F.when(u["kind"] == PHARMACY, u["software"] == a["_a_soft"]).otherwise(u["distributor_id"] == a["_a_dist"])
    visible = ((a["_a_vg"].isNull() & a["_a_ph"].isNull()) | (a["_a_vg"] == u["_vg"]) | (a["_a_ph"] == u["pharmacy_id"]))
    j = u.join(a, (u["kind"] == a["kind"]) & vendor & visible)
    return j.select("upload_id", u["kind"], "target", "alias", match_key(F.col("alias")).alias("key"), "date_format")


def alias_maps(vis: DataFrame) -> DataFrame:
    """Per upload: key → target map, the number of targets, and each target's aliases."""
    per = vis.select("upload_id", "key", "target").distinct()
    key_map = per.groupBy("upload_id", "key").agg(F.min("target").alias("target"))
    maps = key_map.groupBy("upload_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "target"))).alias("alias_map"))
    counts = per.groupBy("upload_id").agg(F.countDistinct("target").alias("n_targets"))
    return maps.join(counts, "upload_id")


def locate_header(grid: DataFrame, maps: DataFrame) -> DataFrame:
    """Per upload: the first row holding an alias of every mapped target (else its first row).

    An upload without any alias has no target to look for, so its first row is the header.
    """
    j = grid.join(maps, "upload_id", "left")
    found_targets = F.size(F.array_distinct(F.filter(
        F.transform("cells", lambda c: F.element_at(F.col("alias_map"), match_key(c))), lambda x: x.isNotNull())))
    ok = F.col("n_targets").isNull() | (found_targets >= F.col("n_targets"))
    h = j.groupBy("upload_id").agg(F.min(F.when(ok, F.col("row_no"))).alias("_ok"), F.min("row_no").alias("_first"))
    return h.select("upload_id", F.coalesce("_ok", "_first").alias("header_row"), F.col("_ok").isNotNull().alias("found"))


def bind_targets(headers: DataFrame, vis: DataFrame) -> DataFrame:
    """(upload_id, target, position, header_name): leftmost header position per target.

    ``headers`` has upload_id and ``header`` (array of names).
    """
    h = headers.select("upload_id", F.posexplode("header").alias("position", "header_name")) \
        .withColumn("key", match_key(F.col("header_name")))
    keys = vis.select("upload_id", "key", "target").distinct()
    b = h.join(keys, ["upload_id", "key"])
    best = b.groupBy("upload_id", "target").agg(F.min(F.struct("position", "header_name")).alias("_b"))
    return best.select("upload_id", "target", F.col("_b.position").cast("long").alias("position"),
                       F.col("_b.header_name").alias("header_name"))


def end_rows(rows: DataFrame, ndc_positions: DataFrame | None = None) -> DataFrame:
    """Per upload: the first end row (all cells blank or zero, or a blank drug code).

    ``rows`` has upload_id, kind, row_no, cells; ``ndc_positions`` has
    upload_id and ``ndc_pos`` for pharmacy files.
    """
    r = rows if ndc_positions is None else rows.join(ndc_positions, "upload_id", "left")
    blankish = F.forall("cells", lambda c: c.isNull() | strip_ws(c).isin("", "0", "0.0"))
    if ndc_positions is not None:
        ndc_cell = F.try_element_at(F.col("cells"), (F.col("ndc_pos") + 1).cast("int"))
        no_code = (F.col("kind") == PHARMACY) & F.col("ndc_pos").isNotNull() & \
            (ndc_cell.isNull() | (strip_ws(ndc_cell) == ""))
        blankish = blankish | F.coalesce(no_code, F.lit(False))
    return r.groupBy("upload_id").agg(F.min(F.when(blankish, F.col("row_no"))).alias("end_row"))


def truncate_at_end(rows: DataFrame, ends: DataFrame) -> DataFrame:
    """Keep every row before the upload's first end row."""
    j = rows.join(ends, "upload_id", "left")
    return j.where(F.col("end_row").isNull() | (F.col("row_no") < F.col("end_row"))).drop("end_row")


def apply_mapping(rows: DataFrame, bound: DataFrame) -> DataFrame:
    """(upload_id, row_no, target, value) for each bound target of each data row."""
    targets = bound.groupBy("upload_id").agg(
        F.map_from_entries(F.collect_list(F.struct("target", "position"))).alias("_pos"))
    j = rows.join(targets, "upload_id")
    e = j.select("upload_id", "row_no", "cells", F.explode("_pos").alias("target", "position"))
    return e.select("upload_id", "row_no", "target",
                    F.try_element_at(F.col("cells"), (F.col("position") + 1).cast("int")).alias("value"))


def missing_targets(expected: DataFrame, bound: DataFrame) -> DataFrame:
    """Expected (upload_id, kind, target) rows that no header position binds."""
    return expected.join(bound.select("upload_id", "target"), ["upload_id", "target"], "left_anti")


def column_issues(vis: DataFrame, bound: DataFrame, classified: DataFrame) -> DataFrame:
    """Missing required (``ER``) and optional (``WA``) columns, listing their aliases.

    A vendor with no visible aliases at all gives one ``ER`` row with a null target.
    """
    expected = vis.groupBy("upload_id", "kind", "target").agg(
        F.array_sort(F.collect_set(strip_ws(F.col("alias")))).alias("aliases"))
    miss = missing_targets(expected, bound)
    sev = F.when(F.col("kind") == PHARMACY,
                 F.when(F.col("target").isin(*PHARMACY_REQUIRED), "ER").otherwise("WA")) \
        .otherwise(F.when(F.col("target").isin(*DISTRIBUTOR_OPTIONAL), "WA").otherwise("ER"))
    rows = miss.select("upload_id", "target", sev.alias("severity"), "aliases")
    vendors = classified.where(F.col("kind").isNotNull() & F.col("severity").isNull()).select("upload_id")
    none = vendors.join(vis.select("upload_id").distinct(), "upload_id", "left_anti").select(
        "upload_id", F.lit(None).cast("string").alias("target"), F.lit("ER").alias("severity"),
        F.array().cast("array<string>").alias("aliases"))
    return rows.unionByName(none)