"""Text cleanup and lineage stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every white-space character (as Python's str.isspace defines it), Unicode included.
WHITESPACE = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space, Unicode spaces included (no regex)."""
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column) -> Column:
    """Null when the text is empty after trimming; else the trimmed text."""
    return F.nullif(strip_ws(c), F.lit(""))


def clean_cell(c: Column, null_tokens: tuple[str, ...] = ()) -> Column:
    """Trimmed cell text; blanks and the given tokens become null."""
    t = blank_to_null(c)
    if null_tokens:
        t = F.when(t.isin(list(null_tokens)), F.lit(None)).otherwise(t)
    return t


def lineage_columns(df, key_cols: list[str], run_col: str = "run_id", expiry_days: int = 7):
    """Stamp rows with a stable ``row_id``, load time and an expiry ``expiry_days`` later.

    ``row_id`` hashes the run and the given key columns (which must identify the
    row), so stamping the same input again gives the same ids.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in [run_col, *key_cols]]
    now = F.current_timestamp()
    return (
        df.withColumn("row_id", F.sha2(F.concat_ws("\u0001", *parts), 256))
        .withColumn("loaded_at", now)
        .withColumn("expires_at", now + F.expr(f"INTERVAL {int(expiry_days)} DAYS"))
        .withColumn("expiry_days", F.datediff(F.col("expires_at"), F.col("loaded_at")).cast("int"))
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
