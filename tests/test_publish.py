"""Written report records and stamped rows: few files a run, and no counting before the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from rxaudit.plans.catalog import stamp_rows
from rxaudit.plans.publish import write_records


def test_records_of_a_run_lie_in_one_file(spark, tmp_path):
    out = tmp_path / "records"
    records = spark.range(0, 400, 1, 8).select(F.concat(F.lit("run-"), F.col("id") % 10).alias("run_id"),
                                               F.to_json(F.struct("id")).alias("record"))
    write_records(records, str(out))
    runs = sorted(p for p in out.iterdir() if p.is_dir())
    assert [p.name for p in runs] == [f"run_id=run-{i}" for i in range(10)]
    assert all(len(list(p.glob("part-*"))) == 1 for p in runs)
    assert spark.read.text(str(out)).count() == 400


def test_rows_are_shuffled_before_copies_are_counted(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", None)], "run_id string, quantity double")
    stamped = stamp_rows(rows)
    assert stamped.select("row_id").distinct().count() == 3
    plan = stamped._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")
