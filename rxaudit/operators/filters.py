"""Each run's stored filters applied to its fills and purchase lines.

A run carries two date windows (dispensing, purchases), payment methods, claim
statuses, plan group, PCN and BIN. Facts are joined to their run by ``run_id``
(one row per run, so the join never multiplies facts) and kept by the run's
rules:

- A date window applies only when both bounds are set; it keeps dates inside
  the window (inclusive) and the unknown-date sentinel. Null dates fail.
- Payment methods containing ``IN`` keep ``payment_option <> 'C'``; ``CA`` alone
  keeps ``'C'``; an empty list is no filter. A null option fails.
- A non-empty claim-status list keeps listed statuses; null fails.
- Plan group and PCN keep equality with the lower-cased run value.
- A non-blank BIN keeps fills whose BIN equals it as a number.

Purchases only have the purchase window.
"""

from __future__ import annotations

from dataclasses import dataclass
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxaudit.functions.dates import SENTINEL_DATE
from rxaudit.functions.numbers import read_number
from rxaudit.functions.text import blank_to_null, strip_ws

RUN_FILTER_COLUMNS = ("dispense_from", "dispense_to", "purchase_from", "purchase_to",
                      "payment_methods", "claim_statuses", "plan_group", "pcn", "bin")


@dataclass(frozen=True)
class Overrides:
    """Caller-given filters that replace every run's stored dates, group, PCN and BIN.

    Payment methods and claim statuses always come from the run.
    """

    dispense_from: dt.date | None = None
    dispense_to: dt.date | None = None
    purchase_from: dt.date | None = None
    purchase_to: dt.date | None = None
    plan_group: str | None = None
    pcn: str | None = None
    bin: str | None = None


def in_date_window(c: Column, lo: Column, hi: Column) -> Column:
    """Inclusive window or the sentinel; no filter unless both bounds are set."""
    return F.when(lo.isNotNull() & hi.isNotNull(),
                  c.between(lo, hi) | (c == F.lit(SENTINEL_DATE))).otherwise(F.lit(True))


def payment_filter(c: Column, methods: Column) -> Column:
    """``IN`` in the list keeps non-cash; ``CA`` alone keeps cash; empty is off."""
    return (F.when(F.array_contains(methods, "IN"), c != "C")
            .when(F.array_contains(methods, "CA"), c == "C")
            .otherwise(F.lit(True)))


def claim_status_filter(c: Column, codes: Column) -> Column:
    """Listed statuses only; an empty list is off."""
    return F.when(F.size(codes) > 0, F.array_contains(codes, c)).otherwise(F.lit(True))


def plan_filter(group: Column, pcn: Column, bin_: Column,
                run_group: Column, run_pcn: Column, run_bin: Column) -> Column:
    """Optional equality on plan group, PCN (lower-cased run values) and BIN."""
    b = blank_to_null(run_bin)
    return (F.when(run_group.isNotNull(), group == F.lower(run_group)).otherwise(F.lit(True))
            & F.when(run_pcn.isNotNull(), pcn == F.lower(run_pcn)).otherwise(F.lit(True))
            & F.when(b.isNotNull(), bin_ == read_number(strip_ws(b))).otherwise(F.lit(True)))


def _runs_with_overrides(runs: DataFrame, overrides: Overrides | None) -> DataFrame:
    r = runs.select("run_id", *[F.col(c).alias(f"_r_{c}") for c in RUN_FILTER_COLUMNS])
    if overrides is None:
        return r
    lit = {
        "dispense_from": F.lit(overrides.dispense_from).cast("date"),
        "dispense_to": F.lit(overrides.dispense_to).cast("date"),
        "purchase_from": F.lit(overrides.purchase_from).cast("date"),
        "purchase_to": F.lit(overrides.purchase_to).cast("date"),
        "plan_group": F.lit(overrides.plan_group).cast("string"),
        "pcn": F.lit(overrides.pcn).cast("string"),
        "bin": F.lit(overrides.bin).cast("string"),
    }
    for k, v in lit.items():
        r = r.withColumn(f"_r_{k}", v)
    return r


def filter_fills(fills: DataFrame, runs: DataFrame, overrides: Overrides | None = None) -> DataFrame:
    """Fills kept by their run's filters; fills of unknown runs drop."""
    r = _runs_with_overrides(runs, overrides)
    keep = (
        in_date_window(F.col("fill_date"), F.col("_r_dispense_from"), F.col("_r_dispense_to"))
        & payment_filter(F.col("payment_option"), F.col("_r_payment_methods"))
        & claim_status_filter(F.col("claim_status"), F.col("_r_claim_statuses"))
        & plan_filter(F.col("plan_group"), F.col("pcn"), F.col("bin"),
                      F.col("_r_plan_group"), F.col("_r_pcn"), F.col("_r_bin"))
    )
    out = fills.join(r, "run_id").where(keep)
    return out.select(*fills.columns)


def filter_purchases(lines: DataFrame, runs: DataFrame, overrides: Overrides | None = None) -> DataFrame:
    """Purchase lines kept by their run's purchase window; unknown runs drop."""
    r = _runs_with_overrides(runs, overrides).select("run_id", "_r_purchase_from", "_r_purchase_to")
    keep = in_date_window(F.col("purchase_date"), F.col("_r_purchase_from"), F.col("_r_purchase_to"))
    return lines.join(r, "run_id").where(keep).select(*lines.columns)


def apply_run_filters(fills: DataFrame, lines: DataFrame, runs: DataFrame,
                      overrides: Overrides | None = None) -> DataFrame:
    """Both sides' kept rows in one long table tagged ``dispensed`` / ``purchased``."""
    f = filter_fills(fills, runs, overrides).select(
        F.lit("dispensed").alias("side"), "run_id", "ndc", "drug_name", "quantity",
        F.col("fill_date").alias("event_date"), F.col("bin").cast("long").alias("bin"),
        F.lit(None).cast("string").alias("distributor_id"))
    p = filter_purchases(lines, runs, overrides).select(
        F.lit("purchased").alias("side"), "run_id", "ndc", "drug_name", "quantity",
        F.col("purchase_date").alias("event_date"), F.lit(None).cast("long").alias("bin"),
        "distributor_id")
    return f.unionByName(p)
