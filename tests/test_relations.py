"""Tenant scoping, list queries and table maintenance on tiny made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from rxaudit.operators import maintenance as MT
from rxaudit.operators import relations as RL

PRINCIPALS = "user_id string, is_admin boolean, pharmacy_id string, volume_group_num long"
ROSTER = "pharmacy_id string, dba string, volume_group_num long"


def _scope_tables(spark):
    principals = spark.createDataFrame([
        ("admin", True, None, None), ("ph1", False, "p1", None), ("vg7", False, None, 7),
        ("vg9", False, None, 9), ("nobody", False, None, None), ("admin-ph", True, "p2", None)], PRINCIPALS)
    roster = spark.createDataFrame([("p1", "One", 7), ("p2", "Two", 7), ("p3", "Three", 8)], ROSTER)
    runs = spark.createDataFrame([("r1",), ("r2",), ("r3",)], "run_id string")
    files = spark.createDataFrame([("r1", "p1"), ("r2", "p2"), ("r3", "p3")], "run_id string, pharmacy_id string")
    return principals, roster, runs, files


def test_visible_runs(spark):
    principals, roster, runs, files = _scope_tables(spark)
    got = {}
    for r in RL.visible_runs(principals, roster, runs, files).collect():
        got.setdefault(r["user_id"], set()).add(r["run_id"])
    assert got == {"admin": {"r1", "r2", "r3"}, "admin-ph": {"r1", "r2", "r3"}, "ph1": {"r1"},
                   "vg7": {"r1", "r2"}}


def test_visible_mappings_pharmacy_precedes_admin(spark):
    principals, roster, _, _ = _scope_tables(spark)
    aliases = spark.createDataFrame([("g", None, None), ("v7", 7, None), ("v8", 8, None), ("own2", None, "p2")],
                                    "mapping_id string, volume_group_num long, pharmacy_id string")
    got = {}
    for r in RL.visible_mappings(principals, roster, aliases).collect():
        got.setdefault(r["user_id"], set()).add((r["mapping_id"], r["owner"]))
    assert got["admin"] == {("g", "admin"), ("v7", "volume_group"), ("v8", "volume_group"), ("own2", "admin")}
    assert got["admin-ph"] == {("g", "admin"), ("v7", "volume_group"), ("own2", "admin")}
    assert got["ph1"] == {("g", "admin"), ("v7", "volume_group")}
    assert got["vg9"] == {("g", "admin")}
    assert "nobody" not in got


def test_global_positions_match_a_sort(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("a"), (F.col("id") % 11).alias("b"), "id") \
        .repartition(7)
    got = [(r["position"], r["a"], r["b"], r["id"]) for r in
           RL.order_rows(df, [("a", "asc"), ("b", "desc"), ("id", "asc")]).orderBy("position").collect()]
    want = sorted(((r["a"], r["b"], r["id"]) for r in df.collect()), key=lambda x: (x[0], -x[1], x[2]))
    assert [g[0] for g in got] == list(range(1, 501))
    assert [g[1:] for g in got] == want


def test_filter_rows_null_fails_even_negated(spark):
    df = spark.createDataFrame([("a", "C"), ("b", None), ("c", "I")], "k string, p string")
    out = RL.filter_rows(df, [RL.Condition("p", "eq", "C", negate=True)])
    assert [r["k"] for r in out.collect()] == ["c"]


def test_apply_changes_rejects_existing_keys(spark):
    t = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "k string, v string")
    ins = spark.createDataFrame([("4", "d"), ("1", "clash")], "k string, v string")
    upd = spark.createDataFrame([("2", "B"), ("3", "C")], "k string, v string")
    dele = spark.createDataFrame([("3",)], "k string")
    result, rejected = MT.apply_changes(t, "k", inserts=ins, updates=upd, deletes=dele)
    assert sorted(tuple(r) for r in result.collect()) == [("1", "a"), ("2", "B"), ("4", "d")]
    assert [tuple(r) for r in rejected.collect()] == [("1", "key already exists")]


def test_replace_mappings_wildcard_distributor(spark):
    cols = "mapping_id string, source_name string, target string, kind string, software string, " \
           "distributor_id string, volume_group_num long, pharmacy_id string"
    old = spark.createDataFrame([
        ("m1", "NDC", "ndc", "pmc", "PillPoint", None, 5, None),
        ("m2", "Qty", "quantity", "pmc", "PillPoint", None, None, None),
        ("m3", "Qty", "quantity", "pmc", "RxLedger", None, 5, None),
        ("m4", "NDC", "ndc", "pmc", "PillPoint", None, 5, "p1")], cols)
    new = spark.createDataFrame([("n1", "Item Code", "ndc", "pmc", "PillPoint", None)],
                                "mapping_id string, source_name string, target string, kind string, software string, "
                                "distributor_id string")
    out = MT.replace_mappings(old, new, volume_group_num=5)
    assert sorted(r["mapping_id"] for r in out.collect()) == ["m2", "m3", "m4", "n1"]


def test_resolve_or_create_is_idempotent(spark):
    from rxaudit.plans.workbooks import resolve_or_create

    numbers = spark.createDataFrame([(12,), (112,), (12,)], "volume_group_number long")
    groups = spark.createDataFrame([(112,)], "volume_group_num long")
    resolved, created = resolve_or_create(numbers, groups)
    assert sorted(tuple(r) for r in resolved.collect()) == [(12, False), (112, True)]
    again, created2 = resolve_or_create(numbers, groups.unionByName(created))
    assert created2.count() == 0 and all(r["existed"] for r in again.collect())
