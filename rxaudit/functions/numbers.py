"""Numbers read from export text: quantities, pack sizes, BINs, digits, measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxaudit.functions.text import blank_to_null, strip_ws

_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def read_number(c: Column, cleaned: bool = False) -> Column:
    """Trimmed text read as a decimal number; null when it is not one."""
    t = c if cleaned else strip_ws(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_quantity(c: Column, thousands: bool | Column = False, cleaned: bool = False) -> Column:
    """Quantity text → number. Blank or null is 0; the sign is kept.

    With ``thousands`` (distributor files) commas are removed first, so
    ``1,200`` reads as 1200. Unreadable text gives null. With ``cleaned`` the
    input is already trimmed with blanks as null.
    """
    t = c if cleaned else blank_to_null(c)
    if isinstance(thousands, Column):
        t = F.when(thousands, F.regexp_replace(t, ",", "")).otherwise(t)
    elif thousands:
        t = F.regexp_replace(t, ",", "")
    return F.when(t.isNull(), F.lit(0.0)).otherwise(read_number(t, cleaned=True))


def units_to_packs(quantity: Column, pack_size: Column) -> Column:
    """Units ÷ pack size; a null, zero or unreadable size counts as 1."""
    size = read_number(pack_size)
    return quantity / F.coalesce(F.when(size != 0, size), F.lit(1.0))


def pack_divisor(pack_size: Column) -> Column:
    """The divisor :func:`units_to_packs` uses for a pack-size text."""
    size = read_number(pack_size)
    return F.coalesce(F.when(size != 0, size), F.lit(1.0))


def digits_only(c: Column) -> Column:
    """Phone or ZIP text → its digits as a number; null or no digits → 0.

    A trailing ``.0`` (a float rendering) is removed first.
    """
    t = F.regexp_replace(F.regexp_replace(c, r"\.0+$", ""), r"[^0-9]", "")
    return F.coalesce(F.when(t != "", t.try_cast("long")), F.lit(0).cast("long"))


def normalize_bin(c: Column) -> Column:
    """BIN text → number: trimmed, blank or null → 0, leading zeros drop.

    A float rendering (``610084.0``) reads as its integer; other text is null.
    """
    t = blank_to_null(c)
    n = read_number(t)
    return F.when(t.isNull(), F.lit(0).cast("long")).otherwise(
        F.when(n == F.floor(n), n.cast("long"))
    )


def default_number(c: Column, null_tokens: tuple[str, ...] = ("#MULTIVALUE",), cleaned: bool = False) -> Column:
    """Workbook measure text → number; missing, NaN and the -1 placeholder → 0.

    With ``cleaned`` the input is already trimmed with blanks as null.
    """
    t = c if cleaned else blank_to_null(c)
    n = read_number(t, cleaned=True)
    is_nan = F.lower(t).isin("nan", "+nan", "-nan")
    missing = t.isNull() | t.isin(list(null_tokens)) | is_nan
    return F.when(missing, F.lit(0.0)).when(n == -1, F.lit(0.0)).otherwise(n)


def default_numbers(texts: Column) -> Column:
    """:func:`default_number` of every text of an array.

    Texts are trimmed in a step of their own, since a lambda computes an expression again
    for each time that it is used.
    """
    cleaned = F.transform(F.transform(texts, strip_ws), lambda c: F.when(c != "", c))
    return F.transform(cleaned, lambda c: default_number(c, cleaned=True))
