"""Dates read from export text, and workbook reporting periods.

Formats are strftime style, as vendors configure them. Each format is turned into
an anchored regular expression (where needed) with the same field rules as Python's ``strptime``
(unpadded day and month allowed, two-digit years 69-99 in the 1900s and 00-68 in
the 2000s, month names in any case), then the captured parts are assembled into an
ISO date and read with ``try_to_date``, so impossible dates such as 02/30 fail and
the next format is tried. Formats whose fields are separated are read with Spark's
own ``try_to_date`` and a translated pattern; formats with touching numeric
fields (``%m%d%Y``) use the regex path, since Spark reads those at fixed width
where ``strptime`` accepts unpadded fields. Everything stays a JVM expression.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxaudit.functions.text import blank_to_null

# The unknown-date sentinel stored for text no format reads.
SENTINEL_DATE = _dt.date(1900, 1, 1)

# Formats tried after the vendor's own, in this order.
FALLBACK_FORMATS = (
    "%m/%d/%Y", "%m-%d-%Y", "%m%d%Y", "%m/%d/%y", "%m-%d-%y", "%m%d%y",
    "%Y/%m/%d", "%Y-%m-%d", "%Y%m%d", "%y/%m/%d", "%y-%m-%d", "%y%m%d",
    "%d-%m-%Y", "%d-%m-%y", "%d/%m/%Y", "%d/%m/%y",
)

# The default vendor format when none is configured.
DEFAULT_FORMAT = "%m/%d/%Y"

_MONTHS = ("january", "february", "march", "april", "may", "june", "july",
           "august", "september", "october", "november", "december")

_FIELD = {
    "d": r"(3[01]|[12]\d|0[1-9]|[1-9]| [1-9])",
    "m": r"(1[0-2]|0[1-9]|[1-9])",
    "y": r"(\d\d)",
    "Y": r"(\d\d\d\d)",
    "b": "(" + "|".join(m[:3] for m in _MONTHS) + ")",
    "B": "(" + "|".join(_MONTHS) + ")",
    "H": r"(2[0-3]|[01]\d|\d)",
    "M": r"([0-5]\d|\d)",
    "S": r"(6[01]|[0-5]\d|\d)",
}


def strftime_regex(fmt: str) -> tuple[str, list[str]]:
    """An anchored, case-insensitive regex for ``fmt`` and its group field codes."""
    out, fields, i = ["(?i)^"], [], 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%" and i + 1 < len(fmt):
            code = fmt[i + 1]
            if code in _FIELD:
                out.append(_FIELD[code])
                fields.append(code)
            elif code == "%":
                out.append("%")
            else:
                out.append(re.escape(fmt[i:i + 2]))
            i += 2
        elif ch.isspace():
            out.append(r"\s+")
            i += 1
        else:
            out.append(re.escape(ch))
            i += 1
    out.append("$")
    return "".join(out), fields


def _numeric_run(fmt: str) -> bool:
    """True when two numeric fields touch (``%m%d%Y``): Spark parses those at fixed width."""
    codes = re.findall(r"%(.)", fmt)
    return bool(re.search(r"%[dmyYHMS]%[dmyYHMS]", fmt)) or not codes


def spark_pattern(fmt: str) -> str:
    """The Spark datetime pattern for a strftime format with separated fields."""
    table = {"d": "d", "m": "M", "Y": "yyyy", "y": "yy", "b": "MMM", "B": "MMMM", "H": "H", "M": "m", "S": "s"}
    out, i = [], 0
    while i < len(fmt):
        if fmt[i] == "%" and i + 1 < len(fmt) and fmt[i + 1] in table:
            out.append(table[fmt[i + 1]])
            i += 2
        else:
            ch = fmt[i]
            out.append(ch if not ch.isalpha() else f"'{ch}'")
            i += 1
    return "".join(out)


def _regex_parse(t: Column, fmt: str) -> Column:
    rx, fields = strftime_regex(fmt)
    grp = {code: F.regexp_extract(t, rx, k + 1) for k, code in enumerate(fields)}
    if "Y" in grp:
        year = grp["Y"].cast("int")
    elif "y" in grp:
        yy = grp["y"].cast("int")
        year = F.when(yy < 69, yy + 2000).otherwise(yy + 1900)
    else:
        year = F.lit(1900)
    month = grp["m"].cast("int") if "m" in grp else F.lit(1)
    day = F.trim(grp["d"]).cast("int") if "d" in grp else F.lit(1)
    iso = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"),
                      F.lpad(month.cast("string"), 2, "0"), F.lpad(day.cast("string"), 2, "0"))
    return F.when(t.rlike(rx), F.try_to_date(iso, "yyyy-MM-dd"))


def _parse_with(t: Column, fmt: str) -> Column:
    """Read ``t`` with one strftime format; null when it does not read the whole text."""
    if _numeric_run(fmt):
        return _regex_parse(t, fmt)
    d = F.try_to_date(t, spark_pattern(fmt))
    if "%y" in fmt:
        # two-digit years 69-99 belong to the 1900s
        d = F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)
    return d


_ISO = r"^(\d{4})-(\d{2})-(\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"

# Month-name forms: 'Mar 04 2024', 'March 4, 2024', '04 Mar 2024', '4 March 2024'.
_NAMED = ("%b %d %Y", "%B %d %Y", "%b %d, %Y", "%B %d, %Y", "%d %b %Y", "%d %B %Y")


def _iso(t: Column) -> Column:
    return F.when(t.rlike(_ISO), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def parse_date(c: Column, vendor_format: str | Column | None = None,
               formats: list[str] | tuple[str, ...] = (), cleaned: bool = False) -> Column:
    """Export date text → date.

    Blank or null gives null. Otherwise the first reading that consumes the whole
    text wins: the vendor's format (``DEFAULT_FORMAT`` when none), an ISO date or
    date-time, a month-name form, then :data:`FALLBACK_FORMATS` in order. Text no
    format reads gives :data:`SENTINEL_DATE`.

    ``vendor_format`` may be a column (one format per row); then ``formats`` must
    list its distinct values, since each format compiles to its own expression.
    With ``cleaned`` the input is already trimmed with blanks as null, which keeps
    the expression small.
    """
    t = c if cleaned else blank_to_null(c)
    if isinstance(vendor_format, Column):
        fmt_col = F.coalesce(vendor_format, F.lit(DEFAULT_FORMAT))
        first = F.lit(None).cast("date")
        for f in sorted(set(formats) | {DEFAULT_FORMAT}):
            first = F.when(fmt_col == f, _parse_with(t, f)).otherwise(first)
    else:
        first = _parse_with(t, vendor_format or DEFAULT_FORMAT)
    tries = [first, _iso(t)] + [_parse_with(t, f) for f in _NAMED] + [_parse_with(t, f) for f in FALLBACK_FORMATS]
    return F.when(t.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(*tries, F.lit(SENTINEL_DATE)))


def parse_period(text: Column, file_name: Column) -> Column:
    """Reporting period ``mm/dd/yy - mm/dd/yy`` → struct(period_start, period_end).

    When either side is blank both dates come from the file name's leading
    ``YYYY-MM-DD`` (before the first ``_``). Unreadable parts give null.
    """
    lo = F.trim(F.split_part(text, F.lit("-"), F.lit(1)))
    hi = F.trim(F.split_part(text, F.lit("-"), F.lit(2)))
    both = text.isNotNull() & (lo != "") & (hi != "")
    fdate = F.try_to_date(F.split_part(file_name, F.lit("_"), F.lit(1)), "yyyy-MM-dd")
    start = F.when(both, _parse_with(lo, "%m/%d/%y")).otherwise(fdate)
    end = F.when(both, _parse_with(hi, "%m/%d/%y")).otherwise(fdate)
    return F.struct(start.alias("period_start"), end.alias("period_end"))
