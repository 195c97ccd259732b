"""Audit findings, related rows, searches and stored tables: against SQL, and on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixtures as X
from rxaudit.operators import findings as FD
from rxaudit.operators import reconcile as R
from rxaudit.operators import related as RT
from rxaudit.operators import sales as S
from rxaudit.plans import catalog, workbooks
from rxaudit.plans import findings_sql as SQL

TABLES = ["fills", "invoice_lines", "audit_runs", "distributor_codes", "bin_members", "pharmacy_roster", "group_distributors",
          "upload_files"]


def moves(spark, rows):
    """Fills and purchase lines of one drug, as (kind, day of March, quantity)."""
    fill, line = X.fills(spark).first().asDict(), X.lines(spark).first().asDict()
    day = lambda d: None if d is None else dt.date(2024, 3, d) if d else dt.date(1900, 1, 1)
    fills = [fill | {"fill_date": day(d), "quantity": q} for kind, d, q in rows if kind == "fill"]
    lines = [line | {"purchase_date": day(d), "quantity": q} for kind, d, q in rows if kind == "line"]
    return spark.createDataFrame(fills, X.FILLS_SCHEMA), spark.createDataFrame(lines, X.LINES_SCHEMA)


def test_balance_per_day(spark):
    rows = [("fill", 2, 5.0), ("line", 2, 5.0), ("fill", 4, 2.5), ("fill", 5, 1.5), ("line", 6, -1.0), ("line", 9, 20.0),
            ("fill", None, 90.0), ("fill", 0, 90.0), ("line", 0, 9.0)]
    got = FD.dispensed_before_bought(*moves(spark, rows)).collect()
    assert [tuple(r)[2:] for r in got] == [(dt.date(2024, 3, 4), -5.0, dt.date(2024, 3, 6), 15.0)]
    assert FD.dispensed_before_bought(*moves(spark, [("line", 1, 0.3), ("fill", 2, 0.1), ("fill", 2, 0.2)])).count() == 0


@pytest.mark.parametrize("rows, effect", [
    ([("fill", 2, 5.0), ("fill", 2, 5.0), ("line", 1, 6.0)], "feigns"),
    ([("fill", 2, 5.0), ("line", 1, 3.0), ("line", 1, 3.0)], "hides"),
    ([("fill", 2, 5.0), ("fill", 2, 5.0), ("line", 1, 3.0)], "none")])
def test_effect_of_double_entries(spark, rows, effect):
    fills, lines = moves(spark, rows)
    report = R.reconcile(fills, lines, X.distributors(spark))
    again = FD.double_entries(R.reconcile(fills.union(fills), lines.union(lines), X.distributors(spark)),
                              fills.union(fills), lines.union(lines)).first()
    got = FD.double_entries(report, fills, lines).first()
    assert (got.effect, got.corrected) == (effect, again.corrected)


def test_to_one_relation_and_missing_keys(spark):
    parents = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "id string, owner long")
    owners = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "owner long, name string")
    one = RT.Relation("held_by", owners, "owner", "owner", "name", ("name",), many=False)
    assert {r.id: r.held_by and r.held_by.name for r in RT.attach(parents, one).collect()} == {"a": "x", "b": None, "c": None}
    many = RT.Relation("owner", owners, "owner", "owner", "name", ("name",))
    assert {r.id: [x.name for x in r.owner] for r in RT.attach(parents, many).collect()} == {"a": ["x", "y"], "b": [], "c": []}


def test_names_are_found_inside_corporate_names(spark):
    names = spark.createDataFrame([("Elm",), ("Elm",), ("A_b",), ("Oak Drug",), ("x",), (None,)], "customer_name string")
    known = spark.createDataFrame([("2", "Elm Elm Drug"), ("1", "New Elm"), ("3", "Acb"), ("4", "Tax"), ("5", None)],
                                  "pharmacy_id string, corp_name string")
    got = {tuple(r) for r in RT.resolve_names(names, known).collect()}
    assert got == {("Elm", "1", 2), ("A_b", None, 0), ("Oak Drug", None, 0), ("x", "4", 1)}


def test_created_pharmacies_are_found_the_next_time(spark):
    names = spark.createDataFrame([("Elm",)], "customer_name string")
    assert RT.resolve_names(names, spark.createDataFrame([("new", "Elm")], "pharmacy_id string, corp_name string")).first().matches == 1


def test_forms_keep_booleans(spark):
    profile = spark.createDataFrame([("p", True, dt.date(2024, 5, 1), None)], "pharmacy_id string, lead boolean, day date, phone long")
    form = RT.fill_form(profile, {"Lead?": "lead", "Date": "day", "Phone": "phone", "Fax": "fax"})
    assert form.first().asDict() == {"pharmacy_id": "p", "Lead?": True, "Date": "2024-05-01", "Phone": None}
    assert {tuple(r)[1:] for r in RT.form_rows(form).collect()} == {("Lead?", "true"), ("Date", "2024-05-01"), ("Phone", None)}


def test_form_fields_of_all_pharmacies(spark, sf01):
    got = catalog.form_fields_query(spark, sf01)
    assert got.count() == 8 * spark.read.parquet(f"{sf01}/pharmacy_roster.parquet").count()
    assert got.where("field = 'Fax'").count() == 0 and got.where("field = 'Phone' and value is null").count() == 0


def workbook(spark, file, received, *sheets):
    rows = [(file, sheet, i, cells, dt.datetime(2025, 1, received)) for sheet, lines in sheets for i, cells in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, sheet string, row_no long, cells array<string>, received_at timestamp")


def sales(spark, day, received, total, campus="7"):
    """A small sales workbook whose period ends on a day of March 2025."""
    return workbook(spark, f"2025-03-{day:02d}_sales.xlsx", received,
                    (S.SUMMARY_SHEET, [["Level 1 Group", "#MULTIVALUE"], ["Reporting Period", f"03/01/25 - 03/{day:02d}/25"]]),
                    (S.ACCOUNT_SHEET, [["Ship To Customer Name", "Campus Number", "Total Sales"]] + [["Elm", campus, total]] * bool(total)),
                    (S.VOLUME_GROUP_SHEET, [["Volume Group Number", "Total Sales"]] + [["3", total]] * bool(total)))


def test_stored_sales_replace_a_workbook_at_every_level(spark, tmp_path):
    roster = spark.createDataFrame([("p", 7, 3, "G")], "pharmacy_id string, campus_master long, volume_group_num long, volume_group_name string")
    out = str(tmp_path / "sales")
    workbooks.store_sales(sales(spark, 5, 1, "10"), roster, out)
    workbooks.store_sales(sales(spark, 6, 2, "25"), roster, out)
    read = lambda: {(r.level, r.file_name[8:10], r.name, r.campus_number, r.total_sales) for r in workbooks.stored_sales(spark, out).collect()}
    both = {(level, day, *rest) for day, total in (("05", 10.0), ("06", 25.0))
            for level, *rest in (("account", "Elm", 7, total), ("volume_group", None, None, total), ("buying_group", None, None, 0.0))}
    assert read() == both
    workbooks.store_sales(sales(spark, 5, 3, None), roster, out)
    assert read() == {r for r in both if r[1] == "06" or r[0] == "buying_group"}


def test_month_figures_come_from_the_last_workbook(spark):
    roster = spark.createDataFrame([("p", 7)], "pharmacy_id string, campus_master long")
    cells = sales(spark, 6, 2, "25").union(sales(spark, 5, 9, "10")).union(sales(spark, 9, 3, "99", campus="8"))
    months = workbooks.monthly_group_sales(S.volume_group_rows(cells)).collect()
    assert [tuple(r) for r in months] == [(3, dt.date(2025, 3, 1), dt.date(2025, 3, 9), 99.0, 0.0, None)]
    rebate = workbook(spark, "rebates_2025-03_x.xlsx", 1, ("Rebates", [["Title"], ["Customer #", "Campus Number", "Net Sales", "Monthly Source"],
                                                          ["1", "7", "20", "2"], ["1", "7", "4", "-1"], [None, None, "1", None]]))
    paid = workbooks.campus_rebates(S.rebate_rows(rebate, roster), roster)
    assert {tuple(r) for r in paid.collect()} == {(7, dt.date(2025, 3, 1), "p", 1, 24.0, 0.0, 2.0, 0.0, 0.0),
                                                  (0, dt.date(2025, 3, 1), None, 0, 1.0, 0.0, 0.0, 0.0, 0.0)}
    accounts = S.account_rows(cells, roster).join(cells.groupBy("file_name").agg(F.max("received_at").alias("received_at")), "file_name")
    got = {r.campus_number: tuple(r)[2:] for r in workbooks.sales_against_rebates(accounts, paid).collect()}
    assert got == {7: (dt.date(2025, 3, 6), 25.0, 24.0, -1.0), 8: (dt.date(2025, 3, 9), 99.0, None, None)}


def test_unresolved_volume_groups_become_issues(spark, sf001, tmp_path):
    from rxaudit.sources import store

    roster = spark.read.parquet(f"{sf001}/pharmacy_roster.parquet")
    known = workbooks.known_groups(roster).orderBy("volume_group_num").limit(3)
    out = str(tmp_path / "roster")
    workbooks.store_roster(roster, out, known, create=False)
    ids = [r[0] for r in known.select("volume_group_num").collect()]
    expected = roster.where(F.col("volume_group_num").isNotNull() & ~F.col("volume_group_num").isin(ids)).count()
    assert store.read_runs(spark, f"{out}/issues", key="source").count() == expected > 0
    assert workbooks.stored_roster(spark, out).count() == roster.count()
