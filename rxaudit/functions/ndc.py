"""Drug codes (NDC): the 11-character join key and its printed 5-4-2 form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxaudit.functions.text import blank_to_null

MISSING_NDC = "00000000000"


def normalize_ndc(c: Column) -> Column:
    """Raw export text → the 11-character key.

    Null or blank gives eleven zeros. A trailing ``.0`` (a float rendering) is
    removed, then every character that is not an ASCII letter or digit, then the
    result is left-padded with zeros to 11 and never truncated.
    """
    t = blank_to_null(c)
    t = F.regexp_replace(t, r"\.0*$", "")
    t = F.regexp_replace(t, r"[^A-Za-z0-9]", "")
    padded = F.lpad(t, F.greatest(F.length(t), F.lit(11)), "0")
    return F.coalesce(padded, F.lit(MISSING_NDC))


def format_ndc(c: Column) -> Column:
    """Stored code → ``xxxxx-xxxx-xx``: padded to 11, extra characters dropped."""
    p = F.lpad(c, 11, "0")  # lpad also cuts longer text to its first 11 characters
    return F.when(
        c.isNotNull(),
        F.concat_ws("-", F.substring(p, 1, 5), F.substring(p, 6, 4), F.substring(p, 10, 2)),
    )
