"""Grid cleaning and loading on a small dirty export (made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rxaudit.operators import cleaning as C
from rxaudit.operators import mapping as M
from rxaudit.operators import sales as S

# A made-up pharmacy export with a banner, a subtotal line and a footer.
ACME = """Dispensing report
<div>banner</div>,,,,,
Store 12,,,,,
NDC,Drug,Qty,Pack,BIN,
0115-1694-49, Alpha ,60,30,004336,
,Subtotal,60,,,
115169449.0,Alpha,30,30,,
GRAND TOTAL,,90,,,"""

def plan(df):
    """The plan that Spark runs, as text."""
    return df._jdf.queryExecution().executedPlan().toString()


GRID = "upload_id string, sheet string, row_no long, cells array<string>"


def acme_grid(spark, upload_id="u1"):
    rows = [(upload_id, None, i, line.split(",")) for i, line in enumerate(ACME.split("\n"))]
    return spark.createDataFrame(rows, GRID)


def test_clean_files_acme(spark):
    rows, issues = C.clean_files(acme_grid(spark))
    got = sorted((r["row_no"], r["header"], r["cells"]) for r in rows.collect())
    assert got == [
        (4, ["NDC", "Drug", "Qty", "Pack", "BIN"], ["0115-1694-49", "Alpha", "60", "30", "004336"]),
        (6, ["NDC", "Drug", "Qty", "Pack", "BIN"], ["115169449.0", "Alpha", "30", "30", None]),
    ]
    assert issues.count() == 0


def test_file_without_header_raises_issue(spark):
    g = spark.createDataFrame([("u2", None, 0, ["a", "b", "c", ""]), ("u2", None, 1, ["1", "2", "", ""])], GRID)
    rows, issues = C.clean_files(g)
    assert rows.count() == 0
    assert [r["upload_id"] for r in issues.collect()] == ["u2"]


def test_three_column_file_loses_every_line(spark):
    g = spark.createDataFrame([("u3", None, i, ["x", "y", "z"]) for i in range(3)], GRID)
    assert C.drop_short_rows(g).count() == 0
    wb = g.withColumn("sheet", F.lit("Sheet1"))
    assert C.drop_short_rows(wb).count() == 3


def test_normalize_cells_tokens_and_unicode_space(spark):
    g = spark.createDataFrame([("u", None, 0, ["  a ", "#MULTIVALUE", ""]), ("u", None, 1, [" ", None])], GRID)
    out = C.normalize_cells(g, ("#MULTIVALUE",)).collect()
    assert [(r["row_no"], r["cells"]) for r in out] == [(0, ["a", None, None])]


def test_drop_empty_columns_pads_short_rows(spark):
    g = spark.createDataFrame([("u", None, 0, ["a", None, "c"]), ("u", None, 1, ["d"])], GRID)
    out = sorted((r["row_no"], r["cells"]) for r in C.drop_empty_columns(g).collect())
    assert out == [(0, ["a", "c"]), (1, ["d", None])]


def test_name_blank_columns(spark):
    df = spark.createDataFrame([(["NDC", None, " ", "Qty"],)], "h array<string>")
    assert df.select(C.name_blank_columns(F.col("h"))).first()[0] == [
        "NDC", "Blank Named Column 2", "Blank Named Column 3", "Qty"]


def test_leading_banner_rows_are_skipped_but_later_ones_can_head(spark):
    g = spark.createDataFrame([("u", None, 0, ["<DIV>x</DIV>", "a", "b", "c", "d"]),
                               ("u", None, 1, ["NDC", "Drug", "Qty", "Pack", "BIN"]),
                               ("u", None, 2, ["1", "A", "2", "3", "4"])], GRID)
    h = C.header_rows(g).first()
    assert h["header_row"] == 1


def test_classify_files(spark):
    files = spark.createDataFrame(
        [("a", "x/pharmacy-PILLPOINT-store.csv"), ("b", "Distributor-north-inv.xlsx"), ("c", "distributor-Nowhere-x.csv"),
         ("d", "__MACOSX/._pharmacy-PillPoint.csv"), ("e", "notes.txt")], "upload_id string, file_name string")
    dist = spark.createDataFrame([("dn", "N01", "North")], "id string, code string, description string")
    aliases = spark.createDataFrame([("PillPoint",)], "software string")
    got = {r["upload_id"]: (r["kind"], r["vendor"], r["distributor_id"], r["software"], r["severity"])
           for r in M.classify_files(files, dist, aliases).collect()}
    assert got["a"] == ("pmc", "PILLPOINT", None, "PillPoint", None)
    assert got["b"] == ("dtb", "north", "dn", None, None)
    assert got["c"] == ("dtb", "Nowhere", None, None, "ER")
    assert got["d"] == (None, None, None, None, None)
    assert got["e"] == (None, None, None, None, None)


def test_alias_escapes_and_leftmost_binding(spark):
    df = spark.createDataFrame([("QTY\\tSHIPPED",), ("a\\\\b",)], "s string")
    assert [r[0] for r in df.select(M.decode_escapes(F.col("s"))).collect()] == ["QTY\tSHIPPED", "a\\b"]
    headers = spark.createDataFrame([("u", [" qty ", "NDC", "Qty"])], "upload_id string, header array<string>")
    vis = spark.createDataFrame([("u", "quantity", "qty"), ("u", "ndc", "ndc")], "upload_id string, target string, key string")
    got = sorted((r["target"], r["position"]) for r in M.bind_targets(headers, vis).collect())
    assert got == [("ndc", 1), ("quantity", 0)]


def test_drop_disclaimer(spark):
    rows = [("f", "By Account MTD", 0, ["h"]), ("f", "By Account MTD", 1, ["a"]), ("f", "By Account MTD", 2, [None]),
            ("f", "By Account MTD", 3, ["This is a complimentary estimate from wholesaler."]),
            ("g", "By Account MTD", 0, ["h"]), ("g", "By Account MTD", 1, ["a"])]
    g = spark.createDataFrame(rows, "file_name string, sheet string, row_no long, cells array<string>")
    got = sorted((r["file_name"], r["row_no"]) for r in S.drop_disclaimer(g).collect())
    assert got == [("f", 0), ("f", 1), ("g", 0), ("g", 1)]


def test_transpose_summary_last_key_wins(spark):
    rows = [("w.xlsx", "Summary for Buying Group", 0, ["Level 1 Group", "BG"]),
            ("w.xlsx", "Summary for Buying Group", 1, ["Reporting Period", "01/01/25 - 01/31/25"]),
            ("w.xlsx", "Summary for Buying Group", 2, ["Total Sales", "10"]),
            ("w.xlsx", "Summary for Buying Group", 3, ["Total Sales", "12.5"]),
            ("w.xlsx", "Summary for Buying Group", 4, ["Unknown Key", "7"])]
    g = spark.createDataFrame(rows, "file_name string, sheet string, row_no long, cells array<string>")
    r = S.transpose_summary(g).first()
    assert (r["group_name"], r["reporting_period"], r["total_sales"], r["rx_sales"]) == \
        ("BG", "01/01/25 - 01/31/25", 12.5, 0.0)
    p = S.periods(g).first()
    assert (p["period_start"], p["period_end"]) == (dt.date(2025, 1, 1), dt.date(2025, 1, 31))


def test_source_json_suffixes_repeated_names(spark):
    df = spark.createDataFrame([(["Fee", "Fee", None], ["0.1", None, "x"])], "h array<string>, c array<string>")
    assert df.select(S.source_json(F.col("h"), F.col("c"))).first()[0] == '{"Fee":"0.1","Fee.1":null,"":"x"}'


def test_cells_are_cleaned_once(spark):
    text = plan(C.normalize_cells(acme_grid(spark)))
    assert "exists(cells" in text and "exists(transform" not in text


def test_cleaned_rows_are_computed_once(spark):
    rows, issues = C.clean_files(acme_grid(spark))
    assert "Exchange" not in plan(rows)
    assert rows.count() == 2 and issues.count() == 0
