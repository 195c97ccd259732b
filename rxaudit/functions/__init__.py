"""Column expressions used across loads and reports.

Every function takes and returns a :class:`pyspark.sql.Column`, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from rxaudit.functions.dates import SENTINEL_DATE, parse_date, parse_period, strftime_regex
from rxaudit.functions.ndc import format_ndc, normalize_ndc
from rxaudit.functions.numbers import (
    default_number,
    digits_only,
    normalize_bin,
    parse_quantity,
    read_number,
    units_to_packs,
)
from rxaudit.functions.text import blank_to_null, clean_cell, lineage_columns, strip_ws, utc_date

__all__ = [
    "SENTINEL_DATE",
    "blank_to_null",
    "clean_cell",
    "default_number",
    "digits_only",
    "format_ndc",
    "lineage_columns",
    "normalize_bin",
    "normalize_ndc",
    "parse_date",
    "parse_period",
    "parse_quantity",
    "read_number",
    "strftime_regex",
    "strip_ws",
    "units_to_packs",
    "utc_date",
]
