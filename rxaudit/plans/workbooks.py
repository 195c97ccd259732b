"""Queries over wholesaler workbooks and the pharmacy roster: (spark, tables_folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.functions.numbers import default_number, digits_only
from rxaudit.functions.text import clean_cell, strip_ws
from rxaudit.operators import sales as S
from rxaudit.session import cut_lineage, new_work_dir
from rxaudit.sources import store
from rxaudit.tables import Tables

ACCOUNT_OUT = ("file_name", "row_no", "period_start", "period_end", "affiliation_number", "ship_to_number",
               "volume_group_number", "campus_number", "pharmacy_id", "total_sales", "rx_sales", "source")
REBATE_OUT = ("file_name", "row_no", "customer_number", "campus_number", "pharmacy_id", "net_sales", "fee_rate",
              "fee_amount", "total_brand", "source")
VOLUME_GROUP_OUT = ("file_name", "row_no", "volume_group_number", "volume_group_name", "locations", "total_sales",
                    "rx_sales", "period_start", "period_end")


def _cells(spark, folder) -> DataFrame:
    return Tables(spark, folder).wholesaler_cells


def drop_disclaimer_query(spark, folder):
    return S.drop_disclaimer(_cells(spark, folder)).select("file_name", "sheet", "row_no", "cells")


def transpose_summary_query(spark, folder):
    return S.transpose_summary(_cells(spark, folder))


def parse_period_query(spark, folder):
    return S.periods(_cells(spark, folder))


def buying_group_sales_query(spark, folder):
    g = _cells(spark, folder)
    return S.transpose_summary(g).join(S.periods(g), "file_name", "left").select(
        "file_name", "group_name", "period_start", "period_end", "total_sales", "rx_sales", "net_source_sales")


def infer_fee_columns_query(spark, folder):
    return S.fee_columns(_cells(spark, folder))


def source_json_query(spark, folder):
    g = S.drop_disclaimer(_cells(spark, folder))
    source = S.source_json(F.col("header"), F.col("cells"), F.col("names")).alias("source")
    acc = S.sheet_rows(g, S.ACCOUNT_SHEET, **S.header_facts()).select("file_name", "sheet", "row_no", source)
    reb = S.sheet_rows(S.rebate_files(g), None, header_row=1, trim_names=True, **S.header_facts()).select(
        "file_name", "sheet", "row_no", source)
    return acc.unionByName(reb).unionByName(S.summary_json(_cells(spark, folder)))


def default_number_query(spark, folder):
    g = _cells(spark, folder)
    heads = [h for h, _ in S.MEASURES]
    rows = S.sheet_rows(g, (S.ACCOUNT_SHEET, S.VOLUME_GROUP_SHEET))
    pos = F.filter(F.transform(F.array(*[F.lit(h) for h in heads]), lambda h: F.array_position(F.col("header"), h)),
                   lambda p: p > 0)
    vals = rows.select(F.explode(F.transform(pos, lambda p: F.try_element_at(F.col("cells"), p.cast("int"))))
                       .alias("value")).distinct()
    return vals.select("value", default_number(F.col("value")).alias("number"))


def _accounts(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return S.account_rows(t.wholesaler_cells, t.pharmacy_roster)


def load_sales_query(spark, folder):
    """Load every sales workbook, store rows per file (reloads replace), return the account rows."""
    t = Tables(spark, folder)
    root = new_work_dir(spark, "sales")
    store_sales(t.wholesaler_cells, t.pharmacy_roster, root)
    accounts = store.read_runs(spark, f"{root}/account_sales", key="file_name").select(*ACCOUNT_OUT)
    store.write_runs(load_log(t.wholesaler_cells.where(F.col("sheet") == S.ACCOUNT_SHEET), accounts, "sales"),
                     f"{root}/log", key="file_name")
    return accounts


def store_sales(cells: DataFrame, roster: DataFrame, out: str) -> None:
    """Store the sales workbooks among the given ones: accounts, volume groups and buying groups with all 25 measures.

    Each offered workbook replaces its earlier rows at every level, even if it now has
    none. The known volume groups are stored with their latest name and location count.
    """
    files = cells.select("file_name").distinct()
    groups = S.volume_group_rows(cells)
    levels = {"account_sales": S.account_rows(cells, roster), "volume_group_sales": groups.drop("received_at"),
              "group_sales": S.transpose_summary(cells).join(S.periods(cells), "file_name", "left")}
    for name, rows in levels.items():
        store.write_runs(rows, f"{out}/{name}", runs=files, key="file_name")
    refreshed = refresh_volume_groups(known_groups(roster), groups).withColumn("source", F.lit("sales"))
    store.write_runs(refreshed, f"{out}/volume_groups", key="source")


STORED_SALES = ("level", "file_name", "row_no", "name", "ship_to_number", "sold_to_number", "volume_group_number",
                "campus_number", "period_start", "period_end", *S.MEASURE_COLUMNS)


def stored_sales(spark: SparkSession, out: str) -> DataFrame:
    """Every stored sales row of the three levels in one table; columns that a level's sheet lacks are null."""
    def level(of: str, table: str, **columns) -> DataFrame:
        none = F.lit(None).cast("long")
        filled = {c: none for c in ("ship_to_number", "sold_to_number", "volume_group_number", "campus_number")} | columns
        return store.read_runs(spark, f"{out}/{table}", key="file_name").withColumns(
            {"level": F.lit(of)} | filled).select(*STORED_SALES)

    def number(name: str):
        return F.coalesce(S.integer_of(F.col(name)), F.lit(0).cast("long"))

    accounts = level("account", "account_sales", name=F.col("ship_to_name"), campus_number=F.col("campus_number"),
                     **{c: number(c) for c in ("ship_to_number", "sold_to_number", "volume_group_number")})
    groups = level("volume_group", "volume_group_sales", name=F.col("volume_group_name"),
                   volume_group_number=F.col("volume_group_number"))
    buying = level("buying_group", "group_sales", name=clean_cell(F.col("group_name"), S.NULL_TOKENS),
                   row_no=F.lit(0).cast("long"))
    return accounts.unionByName(groups).unionByName(buying)


def stored_sales_query(spark, folder):
    """Load every sales workbook and read all stored figures back."""
    t = Tables(spark, folder)
    root = new_work_dir(spark, "sales")
    store_sales(t.wholesaler_cells, t.pharmacy_roster, root)
    return stored_sales(spark, root)


def load_log(cells: DataFrame, loaded: DataFrame, route: str) -> DataFrame:
    """Per workbook offered to a load: route, status and rows loaded (a file with no rows failed)."""
    files = cells.select("file_name").distinct()
    n = loaded.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded"))
    j = files.join(n, "file_name", "left")
    rows = F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long")
    return j.select("file_name", F.lit(route).alias("route"),
                    F.when(rows > 0, "success").otherwise("failure").alias("status"), rows.alias("rows_loaded"))


def load_rebates_query(spark, folder):
    t = Tables(spark, folder)
    offered = S.rebate_files(t.wholesaler_cells).select("file_name")
    root = new_work_dir(spark, "rebates")
    store.write_runs(S.rebate_rows(t.wholesaler_cells, t.pharmacy_roster), f"{root}/rebates", runs=offered, key="file_name")
    rebates = store.read_runs(spark, f"{root}/rebates", key="file_name").select(*REBATE_OUT)
    store.write_runs(load_log(S.rebate_files(t.wholesaler_cells), rebates, "rebates"), f"{root}/log", key="file_name")
    return rebates


def campus_sales_query(spark, folder):
    return S.campus_totals(_accounts(spark, folder))


# The reporting month of the period-restricted campus totals example.
PERIOD_EXAMPLE = (dt.date(2025, 3, 1), dt.date(2025, 3, 31))


def campus_sales_for_period_query(spark, folder, month=PERIOD_EXAMPLE):
    acc = _accounts(spark, folder).where(F.col("period_start").between(*month))
    return S.campus_totals(acc, ("total_sales", "rx_sales"))


def volume_group_sales_query(spark, folder):
    return S.volume_group_rows(_cells(spark, folder)).select(*VOLUME_GROUP_OUT)


def refresh_volume_groups(groups: DataFrame, vg_rows: DataFrame) -> DataFrame:
    """Known groups with name and location count from their latest sales row; never adds groups."""
    win = vg_rows.groupBy("volume_group_number").agg(
        F.max(F.struct("received_at", "file_name", "row_no", "volume_group_name", "locations")).alias("_w"))
    j = groups.join(win, groups["volume_group_num"] == win["volume_group_number"], "left")
    return j.select("volume_group_num",
                    F.when(F.col("_w").isNotNull(), F.col("_w.volume_group_name")).otherwise(F.col("name")).alias("name"),
                    F.col("_w.locations").cast("long").alias("location_count"))


def first_name():
    """A volume group's name: that of the lowest pharmacy with one."""
    return F.min_by("volume_group_name", F.when(F.col("volume_group_name").isNotNull(), F.col("pharmacy_id")))


def known_groups(roster: DataFrame) -> DataFrame:
    """Distinct roster volume groups, named after their lowest pharmacy's entry."""
    r = roster.where(F.col("volume_group_num").isNotNull())
    return r.groupBy("volume_group_num").agg(first_name().alias("name"))


def refresh_volume_groups_query(spark, folder):
    t = Tables(spark, folder)
    return refresh_volume_groups(known_groups(t.pharmacy_roster), S.volume_group_rows(t.wholesaler_cells))


def link_pharmacy_query(spark, folder):
    t = Tables(spark, folder)
    g = S.drop_disclaimer(t.wholesaler_cells)
    acc = S.sheet_rows(g, S.ACCOUNT_SHEET)
    reb = S.sheet_rows(S.rebate_files(g), None, header_row=1, trim_names=True)
    def camp(df: DataFrame) -> DataFrame:
        return df.select(F.coalesce(S.integer_of(S.cell(S.CAMPUS_NUMBER)), F.lit(0).cast("long"))
                         .alias("campus_number"))

    rows = camp(acc).unionByName(camp(reb))
    counts = rows.groupBy("campus_number").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(S.campus_links(t.pharmacy_roster), "campus_number", "left").select(
        "campus_number", "pharmacy_id", "rows")


def resolve_or_create(numbers: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve group numbers against known groups by equality: (resolved, created)."""
    known = groups.select(F.col("volume_group_num").alias("volume_group_number")).distinct() \
        .withColumn("existed", F.lit(True))
    r = numbers.distinct().join(known, "volume_group_number", "left") \
        .withColumn("existed", F.coalesce("existed", F.lit(False)))
    created = r.where(~F.col("existed")).select(F.col("volume_group_number").alias("volume_group_num"))
    return r, created


def resolve_or_create_query(spark, folder):
    """Resolve the sales workbooks' group numbers; append new groups to a group table."""
    t = Tables(spark, folder)
    g = S.drop_disclaimer(t.wholesaler_cells)
    nums = S.sheet_rows(g, (S.ACCOUNT_SHEET, S.VOLUME_GROUP_SHEET)).select(
        S.integer_of(S.cell(S.VOLUME_GROUP_NUMBER)).alias("volume_group_number")).where(
        F.col("volume_group_number").isNotNull())
    path = new_work_dir(spark, "volume_groups")
    known_groups(t.pharmacy_roster).select("volume_group_num").write.parquet(path)
    resolved, created = resolve_or_create(nums, spark.read.parquet(path))
    resolved = cut_lineage(resolved)
    created.write.mode("append").parquet(path)
    return resolved


def load_pharmacies(roster: DataFrame, groups: DataFrame, create: bool = True) -> tuple[DataFrame, DataFrame]:
    """Roster → (pharmacy rows with cleaned digits and group keys, new groups).

    Every roster row stays. A volume group that isn't among ``groups`` is created or, without
    ``create``, left unresolved: its pharmacies get no group key.
    """
    new = roster.where(F.col("volume_group_num").isNotNull()).join(
        groups.select("volume_group_num"), "volume_group_num", "left_anti") \
        .groupBy("volume_group_num").agg(first_name().alias("name")).where(F.lit(create))
    all_groups = groups.select("volume_group_num").unionByName(new.select("volume_group_num"))
    p = roster.join(all_groups.withColumn("volume_group_key", F.col("volume_group_num")), "volume_group_num", "left")
    zero = F.lit(0).cast("long")
    rows = p.select("pharmacy_id", digits_only(F.col("phone")).alias("phone_digits"),
                    digits_only(F.col("zip")).alias("zip_digits"), F.upper(strip_ws(F.col("state"))).alias("state"),
                    F.col("volume_group_key").cast("long").alias("volume_group_key"), "corp_name", "dba", "ship_to_no",
                    F.coalesce("campus_master", zero).alias("campus_master"),
                    F.coalesce("volume_group_num", zero).alias("volume_group_num"),
                    F.coalesce("software", F.lit("")).alias("software"))
    return rows, new


def store_roster(roster: DataFrame, out: str, groups: DataFrame | None = None, create: bool = True) -> None:
    """Store a roster as pharmacies, addresses, contacts and volume groups; loading it again replaces it.

    Pharmacies whose volume group can't be resolved are stored too, and listed in ``issues``.
    """
    known = roster.sparkSession.createDataFrame([], "volume_group_num bigint, name string") if groups is None else groups
    rows, new_groups = load_pharmacies(roster, known, create)
    issues = rows.where("volume_group_key is null and volume_group_num <> 0").select(
        "pharmacy_id", F.lit("ER").alias("severity"),
        F.format_string("unknown volume group %d", "volume_group_num").alias("message"))
    tables = {
        "pharmacies": rows,
        "addresses": roster.join(rows.select("pharmacy_id", F.col("state").alias("_state"), "zip_digits"), "pharmacy_id")
        .select("pharmacy_id", "address_line1", "city", F.col("_state").alias("state"), F.col("zip_digits").alias("zip")),
        "contacts": roster.select("pharmacy_id", "contact_first_name", "contact_last_name",
                                  F.coalesce("contact_email", F.lit("")).alias("contact_email"),
                                  digits_only(F.col("phone")).alias("phone")),
        "volume_groups": known.select("volume_group_num", "name").unionByName(new_groups),
        "issues": issues}
    whole = roster.sparkSession.createDataFrame([("roster",)], "source string")
    for name, table in tables.items():
        store.write_runs(table.withColumn("source", F.lit("roster")), f"{out}/{name}", runs=whole, key="source")


STORED_ROSTER = ("pharmacy_id", "corp_name", "dba", "ship_to_no", "campus_master", "volume_group_num", "group_name",
                 "software", "address_line1", "city", "state", "zip", "phone", "contact_first_name",
                 "contact_last_name", "contact_email")


def stored_roster(spark: SparkSession, out: str) -> DataFrame:
    """The stored pharmacies with their address, contact and volume group."""
    p, a, c, g = (store.read_runs(spark, f"{out}/{name}", key="source").drop("source")
                  for name in ("pharmacies", "addresses", "contacts", "volume_groups"))
    g = g.select("volume_group_num", F.col("name").alias("group_name"))
    return (p.drop("state").join(a, "pharmacy_id", "left").join(c, "pharmacy_id", "left")
            .join(g, "volume_group_num", "left").select(*STORED_ROSTER))


def load_pharmacies_query(spark, folder):
    """Load the roster into pharmacies, addresses, contacts and volume groups tables."""
    root = new_work_dir(spark, "roster")
    store_roster(Tables(spark, folder).pharmacy_roster, root)
    return store.read_runs(spark, f"{root}/pharmacies", key="source").select(
        "pharmacy_id", "phone_digits", "zip_digits", "state", "volume_group_key")


def stored_roster_query(spark, folder):
    """Load the roster and read it back whole."""
    root = new_work_dir(spark, "roster")
    store_roster(Tables(spark, folder).pharmacy_roster, root)
    return stored_roster(spark, root)


def digits_only_query(spark, folder):
    r = Tables(spark, folder).pharmacy_roster
    v = r.select(F.lit("phone").alias("column"), F.col("phone").alias("value")).unionByName(
        r.select(F.lit("zip").alias("column"), F.col("zip").alias("value"))).distinct()
    return v.select("column", "value", digits_only(F.col("value")).alias("digits"))


def campus_period_sales_query(spark, folder):
    """Campus totals per reporting period: one row per campus number and period start."""
    acc = _accounts(spark, folder)
    return acc.groupBy("campus_number", "period_start").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("total_sales").alias("total_sales"),
        F.sum("rx_sales").alias("rx_sales"))


def month_of(day):
    return F.trunc(day, "month")


def monthly_group_sales(groups: DataFrame) -> DataFrame:
    """Per volume group and month: its last running total, and the change from the month before.

    ``groups`` are volume-group rows. Among rows of equal ``period_end`` the one received
    last counts, then the largest file name and row.
    """
    keys = ["volume_group_number", "month"]
    last = groups.where("period_end is not null").groupBy("volume_group_number", month_of("period_end").alias("month")).agg(
        F.max(F.struct("period_end", "received_at", "file_name", "row_no", "total_sales", "rx_sales")).alias("last"))
    months = last.select(*keys, F.col("last.period_end").alias("as_of"), "last.total_sales", "last.rx_sales")
    before = months.select("volume_group_number", F.add_months("month", 1).alias("month"), F.col("total_sales").alias("before"))
    return months.join(before, keys, "left").select(
        *keys, "as_of", "total_sales", "rx_sales", (F.col("total_sales") - F.col("before")).alias("change"))


def monthly_group_sales_query(spark, folder):
    """Each volume group's final sales per calendar month."""
    return monthly_group_sales(S.volume_group_rows(_cells(spark, folder)))


def campus_rebates(rebates: DataFrame, roster: DataFrame) -> DataFrame:
    """Per campus and month of the workbook's name: customers, net sales, rebates and fees."""
    named = F.regexp_extract("file_name", rf"^{S.REBATE_PREFIX}(\d{{4}}-\d{{2}})", 1)
    month = F.try_to_date(F.concat(named, F.lit("-01")), "yyyy-MM-dd")
    sums = {"net_sales": "net_sales", "payment_terms_rebate": "payment_terms_rebate", "monthly_source": "monthly_source",
            "admin_fee": "fee_amount", "total_brand": "total_brand"}
    totals = rebates.groupBy("campus_number", month.alias("month")).agg(
        F.count_distinct("customer_number").alias("customers"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in sums.items()])
    return totals.join(S.campus_links(roster), "campus_number", "left").select(
        "campus_number", "month", "pharmacy_id", "customers", *sums)


def campus_rebates_query(spark, folder):
    """What each campus earned in rebates and fees per month."""
    t = Tables(spark, folder)
    return campus_rebates(S.rebate_rows(t.wholesaler_cells, t.pharmacy_roster), t.pharmacy_roster)


def sales_against_rebates(accounts: DataFrame, rebates: DataFrame) -> DataFrame:
    """Per campus and month: sales in the latest workbook that names the campus, and those its rebates rest on.

    ``accounts`` are account rows with ``received_at``, ``rebates`` rows of :func:`campus_rebates`.
    """
    keys = ["campus_number", "month"]
    workbooks = accounts.where("period_end is not null and campus_number <> 0").groupBy(
        "campus_number", month_of("period_end").alias("month"), "period_end", "file_name").agg(
        F.max("received_at").alias("received_at"), F.sum("total_sales").alias("total_sales"))
    last = workbooks.groupBy(*keys).agg(F.max(F.struct("period_end", "received_at", "file_name", "total_sales")).alias("last"))
    reported = last.select(*keys, F.col("last.period_end").alias("as_of"), F.col("last.total_sales").alias("reported_sales"))
    paid = rebates.where("month is not null and campus_number <> 0").select(*keys, F.col("net_sales").alias("rebate_sales"))
    return reported.join(paid, keys, "full").select(
        *keys, "as_of", "reported_sales", "rebate_sales", (F.col("rebate_sales") - F.col("reported_sales")).alias("difference"))


def sales_against_rebates_query(spark, folder):
    """Check the net sales behind each campus's rebates against its reported sales."""
    t = Tables(spark, folder)
    received = t.wholesaler_cells.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return sales_against_rebates(_accounts(spark, folder).join(received, "file_name"), campus_rebates_query(spark, folder))
