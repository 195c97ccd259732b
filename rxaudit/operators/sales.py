"""Wholesaler sales and rebate workbooks, read from a grid of decoded sheets.

Grid: ``(file_name, sheet, row_no, cells, received_at)``. Daily sales workbooks
carry three sheets: a key/value summary for the buying group, one row per
account, and one row per volume group, all month to date. Rebate workbooks
carry a title row, a header row and one row per customer.

Header-keyed sheets are read by joining each row to its file's header (one row
per file) and picking cells by header position, so files with different column
orders load in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxaudit.operators.lookups import small

from rxaudit.functions.dates import parse_period
from rxaudit.functions.numbers import default_number, default_numbers, read_number
from rxaudit.functions.text import clean_cell, strip_ws
from rxaudit.operators.grid import positions

SUMMARY_SHEET = "Summary for Buying Group"
ACCOUNT_SHEET = "By Account MTD"
VOLUME_GROUP_SHEET = "Volume Group MTD"
REBATE_PREFIX = "rebates_"

# The wholesaler's closing disclaimer, whose row and the one before it are dropped.
DISCLAIMER = "complimentary estimate from wholesaler"

# The 25 month-to-date measures: workbook header and column name, in report order.
MEASURES = (
    ("Source Compliance % Base Member", "source_compliance_pct_base_member"),
    ("Source Compliance % New Member", "source_compliance_pct_new_member"),
    ("Total Sales", "total_sales"),
    ("Rx Sales", "rx_sales"),
    ("Brand Rx Sales", "brand_rx_sales"),
    ("Generic Rx Sales", "generic_rx_sales"),
    ("GPO Generic Sales", "gpo_generic_sales"),
    ("Source Sales", "source_sales"),
    ("Source Override Sales", "source_override_sales"),
    ("Net Source Sales", "net_source_sales"),
    ("Generic Source Sales", "generic_source_sales"),
    ("Generic Source Overrides", "generic_source_overrides"),
    ("Net Generic Source Sales", "net_generic_source_sales"),
    ("Antidiabetic Sales", "antidiabetic_sales"),
    ("Antidiabetic GLP-1 Sales", "antidiabeticglp1_sales"),
    ("Antipsychotic Sales", "antipsychotic_sales"),
    ("SPX Sales", "spx_sales"),
    ("SPX HIV", "spx_hiv"),
    ("SPX Hep C", "spx_hep_c"),
    ("SPX Cancer", "spx_cancer"),
    ("SPX RA", "spx_ra"),
    ("SPX MS", "spx_ms"),
    ("SPD Sales", "spd_sales"),
    ("Brand Rx Dropship Sales", "brand_rx_dropship_sales"),
    ("Non RX Sales", "non_rx_sales"),
)
MEASURE_COLUMNS = tuple(c for _, c in MEASURES)

# Account sheet identity columns; affiliation headers come in two spellings.
AFFILIATION_NUMBER = ("Affiliation Level 3 Number", "Affiliation Level 3 Number - Current Version")
SHIP_TO_NUMBER = "Ship To Customer Number"
SHIP_TO_NAME = "Ship To Customer Name"
SOLD_TO_NUMBER = "Sold To Customer Number"
VOLUME_GROUP_NUMBER = "Volume Group Number"
VOLUME_GROUP_NAME = "Volume Group  Name"
CAMPUS_NUMBER = "Campus Number"
CAMPUS_LOCATIONS = "Number of Campus Locations"
# A volume-group sheet column that is not loaded.
IGNORED_VOLUME_GROUP_COLUMN = "Ship to Affiliation Level3 Customer Name_Current Version"

# Rebate sheet columns.
FEE_HEADER = "Monthly Source Admin Fee"
REBATE_CAMPUS = "Campus Number"
# Text and number columns of a rebate workbook besides campus and admin fees: header and column name.
REBATE_TEXTS = (
    ("Customer #", "customer_number"),
    ("Customer Name", "customer_name"),
    ("DBA Name", "dba"),
    ("Affiliation Level 2", "affiliation_number"),
    ("Affiliation Level 2 Name", "affiliation_name"),
    ("Volume Group", "volume_group"),
    ("Payer Customer Number", "payer_customer_number"),
)
REBATE_MEASURES = (
    ("Net Sales", "net_sales"),
    ("Total Rx", "total_rx"),
    ("Brand Net", "brand_net"),
    ("Source Sales", "source_sales"),
    ("SPX 1 Net", "spx_1_net"),
    ("SPX 2 Net", "spx_2_net"),
    ("SPX 3 Net", "spx_3_net"),
    ("SPX 4 Net", "spx_4_net"),
    ("SPX 5 Net", "spx_5_net"),
    ("GLP-1 Anti-Diabetics", "glp1_antidiabetics"),
    ("SPD Sales", "spd_sales"),
    ("Dropship", "dropship"),
    ("Brand Rebatable", "brand_rebatable"),
    ("Net RX After exclusions", "net_rx"),
    ("Source Rebatable", "source_rebatable"),
    ("Campus Source Sales", "campus_source_sales"),
    ("Campus \nNet RX After exclusions", "campus_net_rx"),
    ("Generic Compliance", "generic_compliance"),
    ("Campus Compliance based on Net RX Sales (after exclusions)", "campus_compliance"),
    ("Volume Group Compliance based on Net RX Sales (after exclusions)", "volume_group_compliance"),
    ("Net Sales per Location", "net_sales_per_location"),
    ("Revised Payment Terms", "revised_payment_terms"),
    ("Payment Terms Rebate %", "payment_terms_rebate_pct"),
    ("Payments Terms Rebate $", "payment_terms_rebate"),
    ("Monthly Source Rebate % - via Campus Compliance", "monthly_source_rebate_pct"),
    ("Monthly Source", "monthly_source"),
    ("Brand Rebate %", "brand_rebate_pct"),
    ("Brand Rebate $", "brand_rebate"),
    ("Total Brand Rebate %", "total_brand_rebate_pct"),
    ("Total Brand", "total_brand"),
)

NULL_TOKENS = ("#MULTIVALUE",)
SHEET_KEYS = ("file_name", "sheet")


def drop_disclaimer(grid: DataFrame, phrase: str = DISCLAIMER) -> DataFrame:
    """Drop a sheet's last two rows when its last row's first cell holds ``phrase``."""
    last = grid.groupBy(*SHEET_KEYS).agg(F.max(F.struct("row_no", "cells")).alias("_l"))
    flag = F.coalesce(F.try_element_at(F.col("_l.cells"), F.lit(1)).contains(phrase), F.lit(False))
    cut = last.where(flag).select(*SHEET_KEYS, F.col("_l.row_no").alias("_last"))
    j = grid.join(cut, list(SHEET_KEYS), "left")
    keep = F.col("_last").isNull() | (F.col("row_no") < F.col("_last") - 1)
    return j.where(keep).drop("_last")


def integer_of(c: Column) -> Column:
    """Whole number of a cell (``420826`` or ``420826.0``); null when unreadable."""
    n = read_number(clean_cell(c, NULL_TOKENS))
    return F.when(n == F.floor(n), n.cast("long"))


def sheet_rows(grid: DataFrame, sheet: str | tuple[str, ...] | None = None, header_row: int = 0,
               trim_names: bool = False, **facts: Column) -> DataFrame:
    """Data rows of header-keyed sheets with their own sheet's header as an array column.

    ``sheet`` names one sheet or several; None means each file's first sheet (by name).
    ``facts`` are more columns made from ``header``, computed once for each sheet, not for each row.
    """
    g = grid
    if sheet is not None:
        g = g.where(F.col("sheet").isin(*((sheet,) if isinstance(sheet, str) else sheet)))
    else:
        first = grid.groupBy("file_name").agg(F.min("sheet").alias("sheet"))
        g = g.join(first, ["file_name", "sheet"], "left_semi")
    hdr = g.where(F.col("row_no") == header_row).select(
        *SHEET_KEYS, (F.transform("cells", strip_ws) if trim_names else F.col("cells")).alias("header")).withColumns(facts)
    return g.where(F.col("row_no") > header_row).join(hdr, list(SHEET_KEYS))


def cell(name: str | tuple[str, ...]) -> Column:
    """The raw cell under a header name (first match; alternatives tried in order)."""
    names = (name,) if isinstance(name, str) else name
    out = None
    for n in names:
        p = F.array_position(F.col("header"), n)
        v = F.when(p > 0, F.try_element_at(F.col("cells"), p.cast("int")))
        out = v if out is None else F.coalesce(out, v)
    return out


def present(name: str) -> Column:
    return F.array_position(F.col("header"), name) > 0


def unique_names(header: Column) -> Column:
    """Header names with repeats suffixed by occurrence: ``x``, ``x.1``, ``x.2``."""
    h = F.transform(header, lambda x: F.coalesce(x, F.lit("")))
    return F.transform(h, lambda x, i: F.when(
        i == 0, x).otherwise(F.concat_ws(".", x, F.nullif(
            F.size(F.filter(F.slice(h, 1, i), lambda y: y == x)).cast("string"), F.lit("0")))))


def source_json(header: Column, cells: Column, names: Column | None = None) -> Column:
    """The source row as a JSON object of header name → cell text (JSON null when missing).

    ``names`` are the header's :func:`unique_names`, if they are known.
    """
    keys = unique_names(header) if names is None else names
    vals = F.transform(positions(header), lambda i: F.try_element_at(cells, i + 1))
    return F.to_json(F.map_from_arrays(keys, vals))


def summary_pairs(grid: DataFrame) -> DataFrame:
    """Summary-sheet (file, key, value) with the last row of a repeated key winning."""
    s = grid.where(F.col("sheet") == SUMMARY_SHEET).select(
        "file_name", "row_no", strip_ws(F.try_element_at(F.col("cells"), F.lit(1))).alias("key"),
        F.try_element_at(F.col("cells"), F.lit(2)).alias("value"))
    return s.where(F.col("key").isNotNull()).groupBy("file_name", "key").agg(
        F.max_by("value", "row_no").alias("value"))


def transpose_summary(grid: DataFrame) -> DataFrame:
    """One record per summary sheet: group name, raw period text and the 25 measures."""
    p = summary_pairs(grid)
    sheets = grid.where(F.col("sheet") == SUMMARY_SHEET).select("file_name").distinct()
    def pick(k: str) -> Column:
        return F.max(F.when(F.col("key") == k, F.col("value")))

    agg = p.groupBy("file_name").agg(
        pick("Level 1 Group").alias("group_name"), pick("Reporting Period").alias("reporting_period"),
        *[pick(h).alias(c) for h, c in MEASURES])
    out = sheets.join(agg, "file_name", "left")
    return out.select("file_name", "group_name", "reporting_period",
                      *[default_number(F.col(c)).alias(c) for c in MEASURE_COLUMNS])


def summary_json(grid: DataFrame) -> DataFrame:
    """Each summary sheet as one JSON object of key → value (row_no null)."""
    p = summary_pairs(grid)
    return p.groupBy("file_name").agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("key", "value"))))
                                      .alias("source")).select(
        "file_name", F.lit(SUMMARY_SHEET).alias("sheet"), F.lit(None).cast("long").alias("row_no"), "source")


def periods(grid: DataFrame) -> DataFrame:
    """Per file with a summary sheet: period start and end."""
    files = grid.where(F.col("sheet") == SUMMARY_SHEET).select("file_name").distinct()
    text = summary_pairs(grid).where(F.col("key") == "Reporting Period").select("file_name", F.col("value").alias("t"))
    j = files.join(text, "file_name", "left")
    pp = parse_period(F.col("t"), F.col("file_name"))
    return j.select("file_name", pp["period_start"].alias("period_start"), pp["period_end"].alias("period_end"))


def campus_links(roster: DataFrame) -> DataFrame:
    """Campus number → lowest pharmacy id on that campus (a fixed roster, broadcast)."""
    return small(roster.where(F.col("campus_master").isNotNull())
                       .groupBy(F.col("campus_master").alias("campus_number"))
                       .agg(F.min("pharmacy_id").alias("pharmacy_id")))


def header_facts(measures: tuple[tuple[str, str], ...] = MEASURES) -> dict[str, Column]:
    """What rows need of their sheet's header: its unique ``names``, and the measures' positions ``measures_at``."""
    names = F.array(*[F.lit(h) for h, _ in measures])
    return {"names": unique_names(F.col("header")),
            "measures_at": F.transform(names, lambda h: F.array_position(F.col("header"), h))}


def raw_measures() -> Column:
    """All measures as one array ``_m`` (missing → 0), in the order of ``measures_at``.

    One array keeps the generated code small whatever the number of measures.
    """
    texts = F.transform("measures_at", lambda p: F.when(p > 0, F.try_element_at(F.col("cells"), p.cast("int"))))
    return default_numbers(texts).alias("_m")


def measure_values(measures: tuple[tuple[str, str], ...] = MEASURES) -> list[Column]:
    """The measures of the ``_m`` array as named columns."""
    return [F.element_at(F.col("_m"), i + 1).alias(c) for i, (_, c) in enumerate(measures)]


def account_rows(grid: DataFrame, roster: DataFrame) -> DataFrame:
    """Account rows of every sales workbook, stamped with its period and linked pharmacy."""
    g = drop_disclaimer(grid)
    rows = sheet_rows(g, ACCOUNT_SHEET, **header_facts())
    campus = F.coalesce(integer_of(cell(CAMPUS_NUMBER)), F.lit(0).cast("long"))
    acc = rows.select(
        "file_name", "row_no",
        clean_cell(cell(AFFILIATION_NUMBER), NULL_TOKENS).alias("affiliation_number"),
        clean_cell(cell(SHIP_TO_NUMBER), NULL_TOKENS).alias("ship_to_number"),
        clean_cell(cell(SHIP_TO_NAME), NULL_TOKENS).alias("ship_to_name"),
        clean_cell(cell(SOLD_TO_NUMBER), NULL_TOKENS).alias("sold_to_number"),
        clean_cell(cell(VOLUME_GROUP_NUMBER), NULL_TOKENS).alias("volume_group_number"),
        campus.alias("campus_number"), raw_measures(),
        source_json(F.col("header"), F.col("cells"), F.col("names")).alias("source"))
    acc = acc.select("file_name", "row_no", "affiliation_number", "ship_to_number", "ship_to_name", "sold_to_number",
                     "volume_group_number", "campus_number", *measure_values(), "source")
    per = periods(grid)
    files = rows.select("file_name").distinct()
    stamped = files.join(per, "file_name", "left").select(
        "file_name",
        F.coalesce("period_start", F.try_to_date(F.split_part("file_name", F.lit("_"), F.lit(1)), "yyyy-MM-dd"))
        .alias("period_start"),
        F.coalesce("period_end", F.try_to_date(F.split_part("file_name", F.lit("_"), F.lit(1)), "yyyy-MM-dd"))
        .alias("period_end"))
    return acc.join(stamped, "file_name").join(campus_links(roster), "campus_number", "left")


def volume_group_rows(grid: DataFrame) -> DataFrame:
    """Volume-group rows of every sales workbook, stamped with the period."""
    rows = sheet_rows(drop_disclaimer(grid), VOLUME_GROUP_SHEET, **header_facts())
    vg = rows.select(
        "file_name", "row_no", "received_at",
        F.coalesce(integer_of(cell(VOLUME_GROUP_NUMBER)), F.lit(0).cast("long")).alias("volume_group_number"),
        clean_cell(cell(VOLUME_GROUP_NAME), NULL_TOKENS).alias("volume_group_name"),
        F.coalesce(integer_of(cell(CAMPUS_LOCATIONS)), F.lit(0).cast("long")).alias("locations"),
        raw_measures())
    vg = vg.select("file_name", "row_no", "received_at", "volume_group_number", "volume_group_name", "locations",
                   *measure_values())
    return vg.join(periods(grid), "file_name", "left")


def rebate_files(grid: DataFrame) -> DataFrame:
    return grid.where(F.col("file_name").startswith(REBATE_PREFIX))


def fee_columns(grid: DataFrame) -> DataFrame:
    """Per rebate file: position of the admin-fee rate and of the amount (0-based).

    The rate is the first ``Monthly Source Admin Fee`` column whose values are all
    below 1 (missing or non-numeric as 0); the amount is the second such column.
    """
    rows = sheet_rows(drop_disclaimer(rebate_files(grid)), None, header_row=1, trim_names=True)
    fee_pos = F.filter(positions(F.col("header")), lambda i: F.element_at(F.col("header"), i + 1) == FEE_HEADER)
    hdr = rows.select("file_name", fee_pos.alias("fee_pos")).dropDuplicates(["file_name"])
    e = rows.select("file_name", "cells", F.explode(fee_pos).alias("pos"))
    val = F.coalesce(read_number(clean_cell(F.try_element_at(F.col("cells"), F.col("pos") + 1), NULL_TOKENS)),
                     F.lit(0.0))
    below = e.groupBy("file_name", "pos").agg(F.bool_and(val < 1).alias("below"))
    rate = below.groupBy("file_name").agg(F.min(F.when(F.col("below"), F.col("pos"))).alias("rate_position"))
    out = hdr.join(rate, "file_name", "left")
    return out.select("file_name", F.col("rate_position").cast("long").alias("rate_position"),
                      F.try_element_at(F.col("fee_pos"), F.lit(2)).cast("long").alias("amount_position"))


def rebate_rows(grid: DataFrame, roster: DataFrame) -> DataFrame:
    """Customer rebate rows with fee rate and amount, linked to pharmacies by campus."""
    g = drop_disclaimer(rebate_files(grid))
    rows = sheet_rows(g, None, header_row=1, trim_names=True, **header_facts(REBATE_MEASURES)).join(
        fee_columns(grid), "file_name", "left")

    def at(p: Column) -> Column:
        return F.when(p.isNotNull(), F.try_element_at(F.col("cells"), (p + 1).cast("int")))

    out = rows.select(
        "file_name", "row_no", *[clean_cell(cell(h), NULL_TOKENS).alias(c) for h, c in REBATE_TEXTS],
        F.coalesce(integer_of(cell(REBATE_CAMPUS)), F.lit(0).cast("long")).alias("campus_number"),
        default_number(at(F.col("rate_position"))).alias("fee_rate"),
        default_number(at(F.col("amount_position"))).alias("fee_amount"),
        raw_measures(), source_json(F.col("header"), F.col("cells"), F.col("names")).alias("source"))
    out = out.select(*[c for c in out.columns if c != "_m"], *measure_values(REBATE_MEASURES))
    return out.join(campus_links(roster), "campus_number", "left")


def campus_totals(accounts: DataFrame, measures: tuple[str, ...] = MEASURE_COLUMNS) -> DataFrame:
    """Per campus number: account rows and the sum of every measure."""
    return accounts.groupBy("campus_number").agg(
        F.count(F.lit(1)).alias("accounts"), *[F.sum(c).alias(c) for c in measures])
