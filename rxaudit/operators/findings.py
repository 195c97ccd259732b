"""What audits find beyond the reconciliation itself: repeated, early, doubled and costly shortages.

The functions take reconciliation rows (``reconcile``) and the fills and purchase lines
that it counts. Facts are added up by run and drug code before anything is joined, so a
code or run that holds much of the data is small by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxaudit.functions.dates import SENTINEL_DATE
from rxaudit.functions.ndc import format_ndc
from rxaudit.operators.bins import fills_by_group

KEYS = ["run_id", "ndc"]


def repeat_shortages(report: DataFrame, runs: DataFrame, audits: int = 2) -> DataFrame:
    """Per pharmacy and drug: its audits, if at least so many of them found more dispensed than bought."""
    of_run = runs.select("run_id", "pharmacy_id", "created_at")
    short = F.col("is_short")
    found = report.select(*KEYS, "units", "total", "is_short").join(of_run, "run_id").groupBy("pharmacy_id", "ndc").agg(
        F.count("*").alias("audits"), F.count_if(short).alias("short_audits"),
        F.max(F.when(short, F.col("units") - F.col("total"))).alias("worst_shortfall"),
        F.min(F.when(short, F.col("created_at"))).alias("first_short_at"),
        F.max(F.when(short, F.col("created_at"))).alias("last_short_at"))
    return found.where(F.col("short_audits") >= audits)


def amount(column: str) -> Column:
    """An amount of money; null and NaN count as 0."""
    return F.coalesce(F.nanvl(F.col(column), F.lit(0.0)), F.lit(0.0))


def recoupment_exposure(report: DataFrame, fills: DataFrame, bins: DataFrame) -> DataFrame:
    """Per run and insurer group: what was paid for drugs in short supply, and the part that no purchase covers.

    Of a drug's units, the same share is uncovered in all of its fills.
    """
    uncovered = F.least(-F.col("difference") / F.col("units"), F.lit(1.0))
    short = report.where(F.col("is_short") & (F.col("units") > 0)).select(*KEYS, uncovered.alias("uncovered"))
    paid = (fills_by_group(fills, bins).withColumn("ndc", format_ndc(F.col("ndc"))).groupBy("run_id", "bin_group", "ndc")
            .agg(F.sum(amount("ins_paid")).alias("ins_paid")))
    return paid.join(short, KEYS).groupBy("run_id", "bin_group").agg(
        F.count("*").alias("drugs"), F.sum("ins_paid").alias("ins_paid"),
        F.sum(F.col("ins_paid") * F.col("uncovered")).alias("at_risk"))


def dispensed_before_bought(fills: DataFrame, lines: DataFrame) -> DataFrame:
    """Drugs whose balance of bought and dispensed units was below zero on some day of a run.

    ``lines`` are the counted purchase lines. Rows without a known date are left out, and
    stock before the first date is taken as none. Quantities are added up as decimals, so
    a balance of zero is exactly that. The running sum is over days, not over rows.
    """
    def moved(rows: DataFrame, date: str, sign: int) -> DataFrame:
        return rows.where(F.col(date) != SENTINEL_DATE).select(
            "run_id", format_ndc(F.col("ndc")).alias("ndc"), F.col(date).alias("day"),
            (sign * F.col("quantity").try_cast("decimal(18,6)")).alias("quantity"))

    days = moved(fills, "fill_date", -1).union(moved(lines, "purchase_date", 1)).groupBy(*KEYS, "day").agg(
        F.sum("quantity").alias("quantity"))
    balance = F.sum("quantity").over(Window.partitionBy(*KEYS).orderBy("day"))
    found = days.withColumn("balance", balance).groupBy(*KEYS).agg(
        F.min(F.when(F.col("balance") < 0, F.col("day"))).alias("first_short_on"),
        F.min(F.struct("balance", "day")).alias("lowest"), F.max_by("balance", "day").alias("closing"))
    return found.where("first_short_on is not null").select(
        *KEYS, "first_short_on", F.col("lowest.balance").cast("double").alias("lowest"),
        F.col("lowest.day").alias("lowest_on"), F.col("closing").cast("double").alias("closing"))


def extra_rows(rows: DataFrame, ignored: tuple[str, ...] = ("loaded_at",)) -> DataFrame:
    """Per run and drug: rows that repeat another one in all columns but the ignored ones, and their quantity."""
    entries = rows.groupBy(*[c for c in rows.columns if c not in ignored]).agg((F.count("*") - 1).alias("_extra"))
    return entries.where("_extra > 0").groupBy("run_id", format_ndc(F.col("ndc")).alias("ndc")).agg(
        F.sum("_extra").alias("extra"), F.sum(F.col("_extra") * F.col("quantity")).alias("quantity"))


def double_entries(report: DataFrame, fills: DataFrame, lines: DataFrame) -> DataFrame:
    """Drugs with repeated fills or purchase lines, and whether the repeats hide or feign a shortage."""
    dispensed = extra_rows(fills).withColumnsRenamed({"extra": "extra_fills", "quantity": "extra_units"})
    bought = extra_rows(lines).withColumnsRenamed({"extra": "extra_lines", "quantity": "extra_purchased"})
    found = dispensed.join(bought, KEYS, "full").join(report.select(*KEYS, "difference"), KEYS)
    found = found.withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("extra_fills", "extra_lines")} | {
        c: F.coalesce(c, F.lit(0.0)) for c in ("extra_units", "extra_purchased")})
    corrected = F.col("difference") + F.col("extra_units") - F.col("extra_purchased")
    was, is_ = F.col("difference") < 0, F.col("corrected") < 0
    effect = F.when(is_ & ~was, "hides").when(was & ~is_, "feigns").otherwise("none")
    return found.withColumn("corrected", corrected).select(
        *KEYS, "extra_fills", "extra_lines", "extra_units", "extra_purchased", "difference", "corrected", effect.alias("effect"))
