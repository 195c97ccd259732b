"""Small hand-built tables shared by tests (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

FILLS_SCHEMA = ("run_id string, pharmacy_id string, ndc string, fill_date date, brand string, strength string, "
                "drug_name string, pack_size string, quantity double, ins_paid double, copay double, bin long, "
                "claim_status string, payment_option string, plan_group string, pcn string, loaded_at timestamp")
LINES_SCHEMA = ("run_id string, distributor_id string, ndc string, drug_name string, quantity double, "
                "purchase_date date, invoice_no string, loaded_at timestamp")
RUNS_SCHEMA = ("run_id string, name string, pharmacy_id string, dispense_from date, dispense_to date, "
               "purchase_from date, purchase_to date, payment_methods array<string>, claim_statuses array<string>, "
               "plan_group string, pcn string, bin string, status string, created_at timestamp")

T0 = dt.datetime(2024, 3, 1)
D = dt.date


def ndc(i: int) -> str:
    return f"{i:011d}"


def fills(spark):
    rows = [
        ("r", "p", ndc(1), D(2024, 1, 10), "B1", "S1", "Alpha", "30", 60.0, 10.0, 1.0, 4336, "B", "I", None, None, T0),
        ("r", "p", ndc(1), D(2024, 2, 10), "B1", "S1", "Alpha", "30", 30.0, 5.0, 1.0, 610084, "B", "C", None, None, T0),
        ("r", "p", ndc(2), D(1900, 1, 1), "B2", "S2", "Beta", "10", 20.0, None, 2.0, 999999, "U", "I", None, None, T0),
        ("r", "p", ndc(2), D(2024, 1, 20), "B2", "S2", "BETA", "10", 10.0, 3.0, None, 610130, "B", None, None, None, T0),
        ("r", "p", ndc(3), None, "B3", "S3", "Gamma", "0", 7.0, 1.0, 0.0, 0, "T", "I", None, None, T0),
    ]
    return spark.createDataFrame(rows, FILLS_SCHEMA)


def lines(spark):
    rows = [
        ("r", "dn", ndc(1), "Alpha", 50.0, D(2024, 1, 5), "i1", T0),
        ("r", "dn", ndc(1), "ALPHA", 20.0, D(2024, 1, 6), "i2", T0),
        ("r", "ds", ndc(1), "Alpha", 10.0, D(2024, 1, 7), "i3", T0),
        ("r", "dn", ndc(2), "Beta", 40.0, D(2024, 1, 8), "i4", T0),
        ("r", "ds", ndc(4), "Delta", 5.0, D(2024, 1, 9), "i5", T0),
        ("r", "unknown", ndc(1), "Alpha", 999.0, D(2024, 1, 9), "i6", T0),
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def distributors(spark):
    return spark.createDataFrame([("dn", "N01", "North"), ("ds", "S02", "South")],
                                 "id string, code string, description string")


def bins(spark):
    return spark.createDataFrame([("G1", 4336), ("G1", 610084), ("G1", 610130), ("G1", 610130), ("G2", 610084)],
                                 "bin_group string, bin long")


def runs(spark, **filters):
    base = dict(dispense_from=None, dispense_to=None, purchase_from=None, purchase_to=None, payment_methods=[],
                claim_statuses=[], plan_group=None, pcn=None, bin=None)
    base.update(filters)
    row = ("r", "audit", "p", base["dispense_from"], base["dispense_to"], base["purchase_from"], base["purchase_to"],
           base["payment_methods"], base["claim_statuses"], base["plan_group"], base["pcn"], base["bin"], "scs", T0)
    return spark.createDataFrame([row], RUNS_SCHEMA)
