"""Headers of uploads and sheets, and drug names of reports, on small hand-made rows."""

from __future__ import annotations

import pytest

from fixtures import bins, distributors, fills, lines
from rxaudit.operators.bins import bin_report
from rxaudit.operators.mapping import alias_maps, locate_header
from rxaudit.operators.sales import drop_disclaimer, header_facts, raw_measures, sheet_rows, source_json
from rxaudit.session import shared_dir


def test_an_upload_without_aliases_takes_its_first_row(spark):
    grid = spark.createDataFrame([("a", 0, ["Report"]), ("a", 1, ["NDC", "Qty"]), ("b", 3, ["x"]), ("b", 4, ["y"])],
                                 "upload_id string, row_no long, cells array<string>")
    aliases = spark.createDataFrame([("a", "ndc", "ndc"), ("a", "qty", "quantity")],
                                    "upload_id string, key string, target string")
    found = {r.upload_id: (r.header_row, r.found) for r in locate_header(grid, alias_maps(aliases)).collect()}
    assert found == {"a": (1, True), "b": (3, True)}


def test_each_sheet_is_read_under_its_own_header(spark):
    rows = [("f", "One", 0, ["A"]), ("f", "One", 1, ["1"]), ("f", "Two", 0, ["B"]), ("f", "Two", 1, ["2"]),
            ("f", "Rest", 0, []), ("f", "Rest", 1, [])]
    grid = spark.createDataFrame(rows, "file_name string, sheet string, row_no long, cells array<string>")
    got = sorted((r.header, r.cells) for r in sheet_rows(grid, ("One", "Two")).collect())
    assert got == [(["A"], ["1"]), (["B"], ["2"])]
    assert drop_disclaimer(grid).count() == len(rows)


def test_a_fill_without_a_name_takes_that_of_the_purchases(spark):
    from pyspark.sql import functions as F

    nameless = fills(spark).withColumn("drug_name", F.lit(None).cast("string"))
    names = {(r.ndc, r.drug_name) for r in bin_report(nameless, lines(spark), distributors(spark), bins(spark)).collect()}
    assert {name for ndc, name in names if ndc.endswith("01")} == {"Alpha"}


def test_a_cluster_needs_a_shared_folder():
    class Cluster:
        class conf:
            get = staticmethod(lambda key, default: default)

        class sparkContext:
            master = "spark://somewhere:7077"

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Cluster())


def test_what_a_header_says_is_computed_once_for_each_sheet(spark):
    from pyspark.sql import functions as F

    grid = spark.createDataFrame([("f", "One", 0, ["Total Sales", "A", "A"]), ("f", "One", 1, [" -1 ", "2", None]),
                                  ("f", "One", 2, [" 7 ", "x", " "])], "file_name string, sheet string, row_no long, cells array<string>")
    rows = sheet_rows(grid, "One", **header_facts((("Total Sales", "total_sales"), ("None", "none"))))
    got = rows.orderBy("row_no").select("names", raw_measures(), source_json(F.col("header"), F.col("cells"), F.col("names"))).collect()
    assert [tuple(r) for r in got] == [
        (["Total Sales", "A", "A.1"], [0.0, 0.0], '{"Total Sales":" -1 ","A":"2","A.1":null}'),
        (["Total Sales", "A", "A.1"], [7.0, 0.0], '{"Total Sales":" 7 ","A":"x","A.1":" "}')]


def test_a_drop_is_gathered_once(spark, tmp_path, monkeypatch):
    from rxaudit.streaming import workbooks

    drop = spark.createDataFrame([("f", "One", 0, ["A"])], "file_name string, sheet string, row_no long, cells array<string>")
    offered = []
    monkeypatch.setattr(workbooks, "load_workbooks", lambda cells, roster, out: offered.append(cells) or cells.select("file_name"))
    workbooks.workbook_batch(None, str(tmp_path))(drop, 0)
    assert offered[0].count() == 1
    assert "Exchange" not in offered[0]._jdf.queryExecution().executedPlan().toString()
