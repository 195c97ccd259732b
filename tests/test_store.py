"""The run-keyed store: replacing runs, emptied runs and repeated writes."""

from __future__ import annotations

from pyspark.sql import functions as F

from rxaudit.sources import store


def _counts(df):
    return {r["run_id"]: (r["n"], r["q"]) for r in
            df.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.sum("q").alias("q")).collect()}


def test_replace_runs_and_idempotence(spark, tmp_path):
    path = str(tmp_path / "facts")
    old = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 3.0), ("c", 4.0)], "run_id string, q double")
    store.write_runs(old, path)
    new = spark.createDataFrame([("a", 10.0)], "run_id string, q double")
    replace = spark.createDataFrame([("a",), ("c",)], "run_id string")
    store.write_runs(new, path, runs=replace)
    first = _counts(store.read_runs(spark, path))
    store.write_runs(new, path, runs=replace)
    assert first == {"a": (1, 10.0), "b": (1, 3.0)}
    assert _counts(store.read_runs(spark, path)) == first
    assert _counts(store.read_runs(spark, path, keys=["b"])) == {"b": (1, 3.0)}


def test_empty_store_keeps_schema(spark, tmp_path):
    path = str(tmp_path / "empty")
    empty = spark.createDataFrame([], "run_id string, q double")
    store.write_runs(empty, path)
    out = store.read_runs(spark, path)
    assert out.count() == 0 and out.columns == ["run_id", "q"]


def _files(folder):
    return [p for p in folder.rglob("part-*") if not p.name.endswith(".crc")]


def test_files_do_not_grow_with_runs(spark, tmp_path):
    rows = spark.range(400).selectExpr("concat('run-', id) AS run_id", "double(id) AS q")
    store.write_runs(rows, str(tmp_path))
    assert len(_files(tmp_path / "data")) <= store.KEY_PARTS
    assert store.read_runs(spark, str(tmp_path)).count() == 400
    assert _counts(store.read_runs(spark, str(tmp_path), keys=["run-7", "run-8"])) == {"run-7": (1, 7.0), "run-8": (1, 8.0)}


def test_current_rows_are_not_shuffled(spark, tmp_path):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    store.write_runs(spark.range(40).selectExpr("string(id) AS run_id", "1.0D AS q"), str(tmp_path))
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = store.read_runs(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
