"""Lookup size guard, column detection and admin-fee inference on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from rxaudit.operators import lookups
from rxaudit.operators import sales as S
from rxaudit.plans.intake import detect_columns


def _broadcast_join(spark, capsys, lookup) -> bool:
    spark.range(100).join(lookup, "id").explain()
    return "BroadcastHashJoin" in capsys.readouterr().out


def test_small_broadcasts_only_within_bound(spark, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _broadcast_join(spark, capsys, lookups.small(spark.range(10), max_rows=10))
        assert not _broadcast_join(spark, capsys, lookups.small(spark.range(11), max_rows=10))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_detect_columns_first_complete_row(spark):
    g = spark.createDataFrame([
        ("u", None, 0, ["Report", None, None]), ("u", None, 1, ["NDC", "Qty", None]),
        ("u", None, 2, [" NDC ", "Qty", "Drug"]), ("u", None, 3, ["1", "2", "3"]),
        ("v", None, 0, ["a", "b"])], "upload_id string, sheet string, row_no long, cells array<string>")
    got = {r["upload_id"]: r["columns"] for r in detect_columns(g).collect()}
    assert got == {"u": ["NDC", "Qty", "Drug"], "v": None}
    assert detect_columns(g, max_rows=2).where(F.col("upload_id") == "u").first()["columns"] is None


def test_fee_columns_rate_then_amount(spark):
    header = ["Customer #", " Monthly Source Admin Fee ", "Monthly Source Admin Fee", "Campus Number"]
    rows = [("rebates_x.xlsx", "Rebates", 0, ["Title", None, None, None]),
            ("rebates_x.xlsx", "Rebates", 1, header),
            ("rebates_x.xlsx", "Rebates", 2, ["c1", "0.02", "25.5", "100"]),
            ("rebates_x.xlsx", "Rebates", 3, ["c2", "#MULTIVALUE", "12", None])]
    g = spark.createDataFrame(rows, "file_name string, sheet string, row_no long, cells array<string>")
    r = S.fee_columns(g).first()
    assert (r["rate_position"], r["amount_position"]) == (1, 2)
    roster = spark.createDataFrame([("p9", 100)], "pharmacy_id string, campus_master long")
    out = sorted((x["customer_number"], x["fee_rate"], x["fee_amount"], x["campus_number"], x["pharmacy_id"])
                 for x in S.rebate_rows(g, roster).collect())
    assert out == [("c1", 0.02, 25.5, 100, "p9"), ("c2", 0.0, 12.0, 0, None)]
