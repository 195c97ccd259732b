"""Dispensed-against-purchased reconciliation, per run and drug code.

The default report reduces each side to one row per key before joining, so
measures are counted once however many spellings or descriptor variants a drug
has:

    fills ──filter──► group (run, ndc) ─────────────┐
                                                     ├─ full outer join ─► totals
    lines ──filter──► ⋈ distributors ─► group (run, ndc, distributor) ─► map ─┘

Both aggregations are partial (map-side) then final, so a hot drug code such as
the all-zero "missing" code never lands whole in one task before it is reduced.
Distributors are a fixed 35-row lookup and are broadcast.

``reconcile_compat`` reproduces the legacy report numbers, where the join pairs every
dispensing variant with every purchase spelling of a code. The pairs are never
materialised: each side is reduced first and the pair sums are products of
per-side sums and counts, which is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxaudit.operators.lookups import small

from rxaudit.functions.ndc import format_ndc
from rxaudit.functions.numbers import pack_divisor, units_to_packs

DESCRIPTORS = ("brand", "strength", "drug_name", "pack_size")
MEASURES = ("packs", "units", "ins_paid", "copay", "fills")

REPORT_COLUMNS = ("run_id", "ndc", "brand", "strength", "drug_name", "pack_size", "packs", "units",
                  "ins_paid", "copay", "fills", "by_distributor", "total", "difference", "is_short")

def empty_map() -> Column:
    """An empty distributor → quantity map."""
    return F.create_map().cast("map<string,double>")


def zero_nan(c: Column) -> Column:
    """Money sums: none → 0 and any NaN → 0."""
    return F.coalesce(F.when(~F.isnan(c), c), F.lit(0.0))


def map_total(m: Column) -> Column:
    """Sum of a map's values; 0 for an empty map."""
    return F.aggregate(F.map_values(m), F.lit(0.0), lambda acc, x: acc + x)


def counted_lines(lines: DataFrame, distributors: DataFrame) -> DataFrame:
    """Purchase lines of a known distributor, with its description as ``distributor``."""
    d = small(distributors.select(F.col("id").alias("distributor_id"),
                                        F.col("description").alias("distributor")))
    return lines.join(d, "distributor_id")


def dispense_totals(fills: DataFrame) -> DataFrame:
    """Per run, raw code and descriptor variant: units, packs, money sums and fill count."""
    g = fills.groupBy("run_id", "ndc", *DESCRIPTORS).agg(
        F.sum("quantity").alias("units"),
        F.sum("ins_paid").alias("ins_paid"),
        F.sum("copay").alias("copay"),
        F.count(F.lit(1)).alias("fills"))
    return g.select("run_id", "ndc", "brand", "strength", "drug_name", "pack_size", "units",
                    (F.col("units") / pack_divisor(F.col("pack_size"))).alias("packs"),
                    "ins_paid", "copay", "fills")


def purchase_totals(lines: DataFrame, distributors: DataFrame) -> DataFrame:
    """Per run, raw code and distributor name: quantity and line count."""
    return (counted_lines(lines, distributors)
            .groupBy("run_id", "ndc", "distributor")
            .agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines")))


def dispensed_by_key(fills: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Fills reduced to one row per run, formatted code (and ``keys``)."""
    return (fills.withColumn("ndc", format_ndc(F.col("ndc")))
            .groupBy("run_id", *keys, "ndc")
            .agg(F.max("brand").alias("brand"), F.max("strength").alias("strength"),
                 F.max("drug_name").alias("drug_name"), F.max("pack_size").alias("pack_size"),
                 F.sum(units_to_packs(F.col("quantity"), F.col("pack_size"))).alias("packs"),
                 F.sum("quantity").alias("units"),
                 zero_nan(F.sum("ins_paid")).alias("ins_paid"),
                 zero_nan(F.sum("copay")).alias("copay"),
                 F.count(F.lit(1)).alias("fills")))


def purchased_by_key(lines: DataFrame, distributors: DataFrame) -> DataFrame:
    """Counted purchase lines per run and formatted code: a distributor → quantity map."""
    per = (counted_lines(lines, distributors)
           .withColumn("ndc", format_ndc(F.col("ndc")))
           .groupBy("run_id", "ndc", "distributor")
           .agg(F.sum("quantity").alias("q"), F.max("drug_name").alias("p_name")))
    return per.groupBy("run_id", "ndc").agg(
        F.map_from_entries(F.collect_list(F.struct("distributor", "q"))).alias("by_distributor"),
        F.max("p_name").alias("p_name"))


def add_variance(df: DataFrame, basis: str = "units") -> DataFrame:
    """``total`` of the distributor map, ``difference`` = total − basis, ``is_short``."""
    return (df.withColumn("total", map_total(F.col("by_distributor")))
            .withColumn("difference", F.col("total") - F.col(basis))
            .withColumn("is_short", F.col("difference") < 0))


def reconcile(fills_kept: DataFrame, lines_kept: DataFrame, distributors: DataFrame) -> DataFrame:
    """One row per run and formatted drug code present on either side."""
    d = dispensed_by_key(fills_kept)
    p = purchased_by_key(lines_kept, distributors)
    j = d.join(p, ["run_id", "ndc"], "full")
    out = j.select(
        "run_id", "ndc", "brand", "strength",
        F.coalesce("drug_name", "p_name").alias("drug_name"), "pack_size",
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES if m != "fills"],
        F.coalesce(F.col("fills"), F.lit(0)).cast("long").alias("fills"),
        F.coalesce(F.col("by_distributor"), empty_map()).alias("by_distributor"))
    return add_variance(out).select(*REPORT_COLUMNS)


def reconcile_long(report: DataFrame) -> DataFrame:
    """One row per report row and distributor entry; an empty map gives one null row."""
    e = report.select("run_id", "ndc", "drug_name", "units", "packs", "fills",
                      F.explode_outer("by_distributor").alias("distributor", "purchased"))
    return e.withColumn("purchased", F.coalesce(F.col("purchased"), F.lit(0.0)))


def pivot_distributors(long: DataFrame, codes: list[tuple[str, str]]) -> DataFrame:
    """One column per distributor (``dist_<code>``), 0 where nothing was bought.

    ``codes`` lists (code, description) in column order. Rows that only have a
    null distributor stay, with every column 0.
    """
    aggs = [F.coalesce(F.sum(F.when(F.col("distributor") == desc, F.col("purchased"))),
                       F.lit(0.0)).alias(f"dist_{code.lower()}") for code, desc in codes]
    return long.groupBy("run_id", "ndc").agg(*aggs)


def compat_dispense_groups(fills: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Dispensing variant groups as the legacy report forms them (raw code, nulls together)."""
    g = fills.groupBy("run_id", *keys, "ndc", *DESCRIPTORS).agg(
        F.sum("quantity").alias("units"), F.sum("ins_paid").alias("ins_paid"),
        F.sum("copay").alias("copay"), F.count(F.lit(1)).alias("fills"))
    return g.withColumn("packs", F.col("units") / pack_divisor(F.col("pack_size")))


def reconcile_compat(fills_kept: DataFrame, lines_kept: DataFrame, distributors: DataFrame) -> DataFrame:
    """The legacy reconciliation numbers, with their join fan-out.

    Every dispensing group (run, raw code, four descriptors) pairs with every
    purchase group (run, raw code, distributor, spelling). Per (run, code,
    distributor) the pair sums are: dispensing measures × number of spellings at
    that distributor, and purchased quantity × number of dispensing groups.
    """
    dg = compat_dispense_groups(fills_kept)
    d = dg.groupBy("run_id", "ndc").agg(
        F.count(F.lit(1)).alias("n_d"),
        *[F.max(c).alias(c) for c in DESCRIPTORS],
        *[F.sum(m).alias(m) for m in MEASURES])
    pg = (counted_lines(lines_kept, distributors)
          .groupBy("run_id", "ndc", "distributor", "drug_name").agg(F.sum("quantity").alias("q")))
    p = pg.groupBy("run_id", "ndc", "distributor").agg(
        F.count(F.lit(1)).alias("n_p"), F.sum("q").alias("q"), F.max("drug_name").alias("p_name"))
    j = d.join(p, ["run_id", "ndc"], "full")
    n_p = F.coalesce(F.col("n_p"), F.lit(1))
    n_d = F.coalesce(F.col("n_d"), F.lit(1))
    pairs = j.select(
        "run_id", format_ndc(F.col("ndc")).alias("ndc"), "brand", "strength",
        F.coalesce("drug_name", "p_name").alias("drug_name"), "pack_size",
        zero_nan(F.col("packs") * n_p).alias("packs"), zero_nan(F.col("units") * n_p).alias("units"),
        zero_nan(F.col("ins_paid") * n_p).alias("ins_paid"), zero_nan(F.col("copay") * n_p).alias("copay"),
        F.coalesce(F.col("fills") * n_p, F.lit(0)).cast("long").alias("fills"),
        "distributor", (F.col("q") * n_d).alias("purchased"))
    return merge_pivot(pairs, ("run_id", "ndc", *DESCRIPTORS, *MEASURES))


def merge_pivot(long: DataFrame, index: tuple[str, ...]) -> DataFrame:
    """Merge long rows equal in ``index`` into one, distributors into a map.

    Entries of a null distributor are left out; a distributor seen twice in one
    merged row has its quantities summed.
    """
    per = (long.groupBy(*index, "distributor").agg(F.sum("purchased").alias("purchased")))
    entry = F.when(F.col("distributor").isNotNull(), F.struct("distributor", "purchased"))
    merged = per.groupBy(*index).agg(F.map_from_entries(F.collect_list(entry)).alias("by_distributor"))
    return add_variance(merged)
