"""Insurer BIN-group reports: fills under every group that lists their BIN.

A BIN may belong to several named groups; a fill counts in each. Fills whose BIN
is null or listed nowhere form the ``Miscellaneous Bins`` group. The group
lookup is a small fixed table and is broadcast, so assigning groups is a
map-side join with no shuffle of the fills.

By default each (group, BIN) pair counts once however often it is listed, and
null BINs are miscellaneous. The ``*_compat`` forms reproduce the legacy reports:
every listing joins (a BIN listed twice doubles its fills), and ungrouped means
``bin NOT IN (grouped bins of the run)``, which loses null BINs as soon as any
fill of the run is grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxaudit.operators.lookups import small

from rxaudit.functions.ndc import format_ndc
from rxaudit.operators.reconcile import (
    DESCRIPTORS,
    MEASURES,
    REPORT_COLUMNS,
    add_variance,
    compat_dispense_groups,
    counted_lines,
    dispensed_by_key,
    empty_map,
    merge_pivot,
    purchased_by_key,
    zero_nan,
)

MISC_GROUP = "Miscellaneous Bins"

DETAIL_COLUMNS = ("run_id", "bin_group", "ndc", "brand", "strength", "drug_name", "pack_size",
                  "quantity", "ins_paid", "copay", "bin")


def group_pairs(bins: DataFrame) -> DataFrame:
    """Distinct (bin_group, bin) pairs."""
    return bins.select("bin_group", "bin").dropDuplicates()


def assign_groups(fills: DataFrame, bins: DataFrame) -> DataFrame:
    """Each fill once per group listing its BIN (pairs counted once); null BIN never matches."""
    return fills.join(small(group_pairs(bins)), "bin")


def unassigned(fills: DataFrame, bins: DataFrame) -> DataFrame:
    """Fills whose BIN is null or in no group."""
    listed = small(bins.select("bin").dropDuplicates())
    return fills.join(listed, "bin", "left_anti")


def fills_by_group(fills: DataFrame, bins: DataFrame) -> DataFrame:
    """Grouped fills plus the miscellaneous group (default rules)."""
    misc = unassigned(fills, bins).withColumn("bin_group", F.lit(MISC_GROUP))
    return assign_groups(fills, bins).unionByName(misc)


def fills_by_group_compat(fills: DataFrame, bins: DataFrame) -> DataFrame:
    """Grouped and miscellaneous fills under the legacy report rules, repeats kept."""
    grouped = fills.join(small(bins.select("bin_group", "bin")), "bin")
    listed = small(bins.select("bin").dropDuplicates())
    runs_grouped = grouped.select("run_id").dropDuplicates().withColumn("_any_grouped", F.lit(True))
    misc = (fills.join(listed, "bin", "left_anti")
            .join(runs_grouped, "run_id", "left")
            .where(F.col("bin").isNotNull() | F.col("_any_grouped").isNull())
            .drop("_any_grouped")
            .withColumn("bin_group", F.lit(MISC_GROUP)))
    return grouped.unionByName(misc)


def group_totals(fills_kept: DataFrame, bins: DataFrame) -> DataFrame:
    """Per run and group: matched fill rows and their units (groups only)."""
    return (assign_groups(fills_kept, bins).groupBy("run_id", "bin_group")
            .agg(F.count(F.lit(1)).alias("fills"), F.sum("quantity").alias("units")))


def unassigned_totals(fills_kept: DataFrame, bins: DataFrame) -> DataFrame:
    """Per run: miscellaneous fills, units, distinct BINs and null-BIN fills."""
    return (unassigned(fills_kept, bins).groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("fills"), F.sum("quantity").alias("units"),
                 F.countDistinct("bin").alias("bins"),
                 F.count_if(F.col("bin").isNull()).alias("null_bins")))


def bin_detail(fills_kept: DataFrame, bins: DataFrame, compat: bool = False) -> DataFrame:
    """Kept fills under each of their groups, drug code printed 5-4-2."""
    f = fills_by_group_compat(fills_kept, bins) if compat else fills_by_group(fills_kept, bins)
    return f.select("run_id", "bin_group", format_ndc(F.col("ndc")).alias("ndc"), "brand", "strength",
                    "drug_name", "pack_size", "quantity", "ins_paid", "copay",
                    F.col("bin").cast("long").alias("bin"))


def bin_report(fills_kept: DataFrame, lines_kept: DataFrame, distributors: DataFrame,
               bins: DataFrame) -> DataFrame:
    """Per run, group and code: packs dispensed there against all purchases of the code.

    Purchases are not apportioned to groups: each row shows the code's whole
    purchased quantity in the run; ``difference`` is total − packs.
    """
    d = dispensed_by_key(fills_by_group(fills_kept, bins), keys=("bin_group",))
    p = purchased_by_key(lines_kept, distributors)
    j = d.join(p, ["run_id", "ndc"], "left").withColumns({
        "drug_name": F.coalesce("drug_name", "p_name"),
        "by_distributor": F.coalesce(F.col("by_distributor"), empty_map())})
    return add_variance(j, basis="packs").select(*REPORT_COLUMNS, "bin_group")


def bin_summary_long(fills_kept: DataFrame, lines_kept: DataFrame, distributors: DataFrame,
                     bins: DataFrame) -> DataFrame:
    """The legacy BIN summary before pivoting: one row per variant and distributor.

    Grouped and miscellaneous branches are combined with whole-row duplicates
    removed (a SQL ``UNION``).
    """
    g = compat_dispense_groups(fills_by_group_compat(fills_kept, bins), keys=("bin_group",))
    p = (counted_lines(lines_kept, distributors).groupBy("run_id", "ndc", "distributor")
         .agg(F.sum("quantity").alias("purchased")))
    return g.join(p, ["run_id", "ndc"], "left").select(
        "run_id", "bin_group", "ndc", *DESCRIPTORS, *MEASURES, "distributor", "purchased").distinct()


def first_variant(df: DataFrame) -> DataFrame:
    """Adds ``baseline_packs`` (packs of the first variant per run, group and code) and ``variants``.

    "First" orders by brand, strength, pack size and drug name ascending with
    nulls last, then by packs. It is the minimum of an ordering struct, an
    aggregate combined map-side, so a code with very many variants is never
    buffered whole in one task.
    """
    keys = ["run_id", "bin_group", "ndc"]
    order = []
    for c in ("brand", "strength", "pack_size", "drug_name"):
        order += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(f"_{c}")]
    first = df.groupBy(*keys).agg(F.min(F.struct(*order, F.col("packs").alias("_packs"))).alias("_first"),
                                  F.count(F.lit(1)).alias("variants"))
    return df.join(first.select(*keys, F.col("_first._packs").alias("baseline_packs"), "variants"), keys)


def first_variant_baseline(report_compat: DataFrame) -> DataFrame:
    """Per run, group and code: number of variants and the first variant's packs."""
    keys = ["run_id", "bin_group", "ndc"]
    return (first_variant(report_compat).groupBy(*keys)
            .agg(F.first("variants").alias("variants"), F.first("baseline_packs").alias("baseline_packs"))
            .select(*keys, F.col("variants").cast("long").alias("variants"), "baseline_packs"))


def bin_report_compat(fills_kept: DataFrame, lines_kept: DataFrame, distributors: DataFrame,
                      bins: DataFrame) -> DataFrame:
    """The legacy BIN report: a row per variant, differences from the first variant."""
    long = bin_summary_long(fills_kept, lines_kept, distributors, bins).withColumn(
        "ndc", format_ndc(F.col("ndc")))
    long = long.select(
        "run_id", "bin_group", "ndc", *DESCRIPTORS,
        *[zero_nan(F.col(m)).alias(m) if m in ("ins_paid", "copay") else F.col(m) for m in MEASURES],
        "distributor", "purchased")
    merged = merge_pivot(long, ("run_id", "bin_group", "ndc", *DESCRIPTORS, *MEASURES))
    out = first_variant(merged)
    out = (out.withColumn("difference", F.col("total") - F.col("baseline_packs"))
           .withColumn("is_short", F.col("difference") < 0))
    return out.select(*REPORT_COLUMNS, "bin_group")
