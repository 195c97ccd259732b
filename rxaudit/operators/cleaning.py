"""Sheet cleaning: filters and projections over a grid of many files.

The full cleaner (:func:`clean_files`) runs, per file and sheet:

1. :func:`drop_short_rows` (delimited files only),
2. :func:`normalize_cells`,
3. :func:`drop_empty_columns`,
4. :func:`promote_header`,
5. :func:`drop_keyless_rows` on the ``NDC`` columns,
6. :func:`drop_metadata_rows`,
7. :func:`drop_empty_columns` again over the data rows,
8. :func:`name_blank_columns`.

Each step is a column expression or an aggregate per file joined back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxaudit.functions.text import clean_cell, strip_ws
from rxaudit.operators.grid import FILE_KEYS, join_on_file, positions
from rxaudit.session import cut_lineage

# Report footer and summary markers (case-insensitive substrings).
METADATA_KEYWORDS = (
    "Summaries", "Sum", "thru", "Purchases from:", "INTERNAL REQUEST", "Copyright", "Created Date",
    "GRAND TOTAL", "TOTAL QTY SHIPPED", "Report Total", "Powered by", "Generated:", "records returned",
    "The information provided", "Page", "Overall - Summary", "Run Date",
)

# Markers of HTML banner rows above the header.
BANNER_MARKERS = ("<div", "<DIV")

# Header names that count as blank when looking for the header row.
PSEUDO_HEADER_MARKERS = ("Unnamed", "Field ")


def drop_short_rows(grid: DataFrame, min_fields: int = 4) -> DataFrame:
    """Drop delimited lines (null ``sheet``) with fewer than ``min_fields`` cells."""
    return grid.where(F.col("sheet").isNotNull() | (F.size("cells") >= min_fields))


def normalize_cells(grid: DataFrame, null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Trim cells; blanks and ``null_tokens`` become null; drop rows left with no value."""
    # The filter comes first and stops at a row's first value. After the projection, Spark would
    # push it below and clean every cell twice. Likewise, cells are trimmed before they are compared.
    valued = grid.where(F.exists("cells", lambda c: clean_cell(c, null_tokens).isNotNull()))
    trimmed = F.transform("cells", strip_ws)
    return valued.withColumn("cells", F.transform(trimmed, lambda c: F.when(~c.isin("", *null_tokens), c)))


def live_positions(grid: DataFrame, keys: tuple[str, ...] = FILE_KEYS) -> DataFrame:
    """Per file: sorted positions holding a value in some row.

    Distinct (file, position) pairs are reduced map-side before the shuffle, so
    the per-file list is bounded by the file's column count.
    """
    cols = grid.select(*keys, F.posexplode("cells").alias("pos", "v")).where(F.col("v").isNotNull())
    return (cols.select(*keys, "pos").distinct()
            .groupBy(*keys).agg(F.array_sort(F.collect_list("pos")).alias("live")))


def _project(col: str, live: str = "live") -> Column:
    return F.transform(F.col(live), lambda p: F.try_element_at(F.col(col), p + 1))


def drop_empty_columns(grid: DataFrame, keys: tuple[str, ...] = FILE_KEYS,
                       also: tuple[str, ...] = ()) -> DataFrame:
    """Keep only positions that hold a value in some row of the file.

    Short rows are padded with nulls to the live width. Columns named in
    ``also`` (such as a header) are projected onto the same positions.
    """
    j = join_on_file(grid, live_positions(grid, keys), keys)
    j = j.withColumn("cells", _project("cells"))
    for c in also:
        j = j.withColumn(c, _project(c))
    return j.drop("live")


def _non_blank_names(cells: Column) -> Column:
    def ok(x):
        cond = x.isNotNull() & (strip_ws(x) != "")
        for m in PSEUDO_HEADER_MARKERS:
            cond = cond & ~x.contains(m)
        return cond
    return F.size(F.filter(cells, ok))


def header_rows(grid: DataFrame, keys: tuple[str, ...] = FILE_KEYS, min_names: int = 4) -> DataFrame:
    """Per file: the header row (after leading banner rows) and its cells."""
    has_banner = F.exists("cells", lambda c: _any_contains(c, BANNER_MARKERS))
    flagged = grid.withColumn("_banner", has_banner).withColumn("_names", _non_blank_names(F.col("cells")))
    first = flagged.groupBy(*keys).agg(F.min(F.when(~F.col("_banner"), F.col("row_no"))).alias("_first"))
    j = join_on_file(flagged, first, keys)
    cand = F.when((F.col("row_no") >= F.col("_first")) & (F.col("_names") >= min_names),
                  F.struct(F.col("row_no"), F.col("cells")))
    h = j.groupBy(*keys).agg(F.min(cand).alias("_h"))
    return h.where(F.col("_h").isNotNull()).select(
        *keys, F.col("_h.row_no").alias("header_row"), F.col("_h.cells").alias("header"))


def _any_contains(c: Column, markers) -> Column:
    cond = None
    for m in markers:
        x = c.contains(m)
        cond = x if cond is None else cond | x
    return F.coalesce(cond, F.lit(False))


def promote_header(grid: DataFrame, keys: tuple[str, ...] = FILE_KEYS, headers: DataFrame | None = None) -> DataFrame:
    """Rows under each file's header, with the header as a column; files without one vanish.

    The header is the first row, after leading rows with an HTML banner cell, that
    has more than three non-blank names (``Unnamed…`` and ``Field …`` are blank).
    ``headers`` are the grid's :func:`header_rows`, if they are known.
    """
    j = join_on_file(grid, header_rows(grid, keys) if headers is None else headers, keys)
    return j.where(F.col("row_no") > F.col("header_row")).drop("header_row")


def drop_keyless_rows(df: DataFrame, key: str = "NDC") -> DataFrame:
    """Drop rows blank in any column whose header name contains ``key`` (case-sensitive)."""
    key_pos = F.filter(positions(F.col("header")),
                       lambda i: F.coalesce(F.try_element_at(F.col("header"), i + 1).contains(key), F.lit(False)))
    blank = F.exists(key_pos, lambda i: F.coalesce(strip_ws(F.try_element_at(F.col("cells"), i + 1)) == "",
                                                   F.lit(True)))
    return df.where(~blank)


def metadata_pattern(keywords: tuple[str, ...] = METADATA_KEYWORDS, vendor_names: tuple[str, ...] = ()) -> str:
    """A case-insensitive regex matching any keyword as a substring."""
    words = [w for w in (*keywords, *vendor_names) if w]
    return "(?i)(" + "|".join(re.escape(w) for w in words) + ")"


def drop_metadata_rows(df: DataFrame, keywords: tuple[str, ...] = METADATA_KEYWORDS,
                       vendor_names: tuple[str, ...] = ()) -> DataFrame:
    """Drop footer/summary rows: a cell matches a keyword and over half the cells are empty."""
    pat = metadata_pattern(keywords, vendor_names)
    hit = F.exists("cells", lambda c: F.coalesce(c.rlike(pat), F.lit(False)))
    empty = F.size(F.filter("cells", lambda c: c.isNull() | (c == "")))
    return df.where(~(hit & (empty * 2 > F.size("cells"))))


#: What a column without a name is called, followed by its 1-based position.
BLANK_NAME = "Blank Named Column "


def name_blank_columns(header: Column) -> Column:
    """Null or blank names at 1-based position i become ``Blank Named Column i``."""
    return F.transform(header, lambda x, i: F.when(x.isNull() | (strip_ws(x) == ""),
                                                   F.concat(F.lit(BLANK_NAME), (i + 1).cast("string")))
                       .otherwise(x))


def clean_files(grid: DataFrame, keys: tuple[str, ...] = FILE_KEYS, key: str = "NDC",
                vendor_names: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The whole cleaner. Returns (rows, issues).

    ``rows``: one row per surviving data row with the file's final header and
    its cells aligned to it, original ``row_no`` kept. ``issues``: one row per
    file that has cells but no header row.
    """
    g = drop_short_rows(grid)
    g = normalize_cells(g)
    g = cut_lineage(drop_empty_columns(g, keys))
    headers = cut_lineage(header_rows(g, keys))
    data = promote_header(g, keys, headers)
    data = drop_keyless_rows(data, key)
    data = cut_lineage(drop_metadata_rows(data, vendor_names=vendor_names))
    data = drop_empty_columns(data, keys, also=("header",))
    # Loads and exports read the rows many times.
    data = cut_lineage(data.withColumn("header", name_blank_columns(F.col("header"))))
    found = headers.select(*keys)
    files = grid.select(*keys).distinct()
    missing = files.join(found, [*keys], "left_anti") if "sheet" not in keys else \
        join_on_file(files, found.withColumn("_found", F.lit(True)), keys, "left").where(F.col("_found").isNull())
    issues = missing.select(*keys, F.lit("ER").alias("severity"), F.lit("Clean Error").alias("type"),
                            F.lit("header row not found").alias("message"))
    return data, issues
