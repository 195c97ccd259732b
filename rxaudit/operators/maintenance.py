"""Table maintenance as set operations that return a table's next version.

Nothing is updated in place: each operation takes the current table and the
change, and returns the rows of the next version (plus, where changes can be
refused, the refused rows with a reason). Writing the result is a separate step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxaudit.operators.lookups import small


def replace_bin_list(bins: DataFrame, group: str, upload: DataFrame, column: str = "bin") -> DataFrame:
    """``bins`` with ``group``'s members replaced by the distinct non-null uploaded values."""
    keep = bins.where(~F.col("bin_group").eqNullSafe(F.lit(group)))
    new = upload.select(F.col(column).cast("long").alias("bin")).where(F.col("bin").isNotNull()).distinct() \
        .select(F.lit(group).alias("bin_group"), "bin")
    return keep.unionByName(new)


def replace_mappings(mappings: DataFrame, new: DataFrame, volume_group_num: int | None = None,
                     pharmacy_id: str | None = None) -> DataFrame:
    """Replace an owner's mappings for the same vendor and file kind with ``new``.

    The owner is a volume group or a pharmacy. An owner's mapping is deleted
    when its kind, software and distributor equal those of some new row; a part
    the new row leaves unset matches anything. New rows are stamped with the owner.
    """
    owner = (F.col("volume_group_num").eqNullSafe(F.lit(volume_group_num).cast("long"))
             & F.col("pharmacy_id").eqNullSafe(F.lit(pharmacy_id).cast("string")))
    keys = new.select(F.col("kind").alias("_k"), F.col("software").alias("_s"), F.col("distributor_id").alias("_d")) \
        .distinct()
    match = ((F.col("kind") == F.col("_k"))
             & (F.col("_s").isNull() | F.col("software").eqNullSafe(F.col("_s")))
             & (F.col("_d").isNull() | F.col("distributor_id").eqNullSafe(F.col("_d"))))
    owned = mappings.where(owner)
    doomed = owned.join(small(keys), match, "left_semi")
    cols = mappings.columns
    kept = mappings.join(doomed.select("mapping_id"), "mapping_id", "left_anti").select(*cols)
    stamped = new.withColumn("volume_group_num", F.lit(volume_group_num).cast("long")) \
        .withColumn("pharmacy_id", F.lit(pharmacy_id).cast("string"))
    for c in cols:
        if c not in stamped.columns:
            stamped = stamped.withColumn(c, F.lit(None).cast(mappings.schema[c].dataType))
    return kept.unionByName(stamped.select(*cols))


def cascade_delete(tables: dict[str, DataFrame], run_ids: DataFrame,
                   children: dict[str, tuple[str, str]] | None = None) -> dict[str, DataFrame]:
    """Next versions of ``tables`` without the given runs and everything hanging off them.

    Tables with a ``run_id`` column lose those runs' rows. ``children`` maps a
    table to (parent table, key): its rows go when their key's parent row went.
    """
    gone = run_ids.select("run_id").distinct()
    out = {}
    for name, df in tables.items():
        if "run_id" in df.columns:
            out[name] = df.join(gone, "run_id", "left_anti")
    for name, (parent, key) in (children or {}).items():
        removed = tables[parent].join(out[parent].select(key), key, "left_anti").select(key)
        out[name] = tables[name].join(removed, key, "left_anti")
    for name, df in tables.items():
        out.setdefault(name, df)
    return out


def apply_changes(table: DataFrame, key: str, inserts: DataFrame | None = None, updates: DataFrame | None = None,
                  deletes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of changes by key: (next version, rejected changes with a reason).

    Updates carry the key and the changed columns; deletes carry the key; a row
    both updated and deleted is deleted. Inserts whose key exists are rejected.
    """
    cols = table.columns
    result = table
    if updates is not None:
        changed = [c for c in updates.columns if c != key]
        u = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in changed]).withColumn("_upd", F.lit(True))
        j = result.join(u, key, "left")
        result = j.select(*[F.when(F.col("_upd"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c)
                            if c in changed else F.col(c) for c in cols])
    if deletes is not None:
        result = result.join(deletes.select(key).distinct(), key, "left_anti").select(*cols)
    rejected = table.limit(0).select(F.lit(None).cast("string").alias(key), F.lit(None).cast("string").alias("reason"))
    if inserts is not None:
        clash = inserts.join(table.select(key), key, "left_semi")
        rejected = clash.select(F.col(key).cast("string").alias(key), F.lit("key already exists").alias("reason"))
        ok = inserts.join(table.select(key), key, "left_anti")
        for c in cols:
            if c not in ok.columns:
                ok = ok.withColumn(c, F.lit(None).cast(table.schema[c].dataType))
        result = result.unionByName(ok.select(*cols))
    return result, rejected


def resubmit_files(files: DataFrame, issues: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current version per run and file name, and the issues left after resubmissions.

    Returns (files: run_id, file_name, upload_id, versions, cleared_issues;
    remaining issues). A run's issues logged before its latest resubmission
    (an upload of a name with more than one version) are cleared.
    """
    per = files.groupBy("run_id", "file_name").agg(
        F.max(F.struct("uploaded_at", "upload_id")).alias("_b"), F.count(F.lit(1)).alias("versions"))
    resub = files.join(per.where(F.col("versions") > 1).select("run_id", "file_name"), ["run_id", "file_name"]) \
        .groupBy("run_id").agg(F.max("uploaded_at").alias("_resub"))
    tagged = issues.join(resub, "run_id", "left")
    cleared = F.col("_resub").isNotNull() & (F.col("logged_at") < F.col("_resub"))
    counts = tagged.groupBy("run_id").agg(F.count_if(cleared).alias("cleared_issues"))
    remaining = tagged.where(~cleared).drop("_resub")
    cur = per.select("run_id", "file_name", F.col("_b.upload_id").alias("upload_id"),
                     F.col("versions").cast("long").alias("versions"))
    out = cur.join(counts, "run_id", "left").withColumn(
        "cleared_issues", F.coalesce(F.col("cleared_issues"), F.lit(0)).cast("long"))
    return out, remaining


def new_runs(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Runs named by uploaded files but missing from ``runs`` (to be created)."""
    return files.select("run_id").distinct().join(runs.select("run_id"), "run_id", "left_anti")
