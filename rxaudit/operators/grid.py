"""Helpers for grids: ``(file keys..., row_no, cells array<string>)`` tables.

A grid holds the decoded rows of many files at once. Per-file facts (header
row, live columns, end row) are computed as aggregates over the file keys and
joined back, so every step runs over all files in parallel and no file is ever
gathered in one place. ``sheet`` is null for delimited files, so joins on the
file keys are null-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_KEYS = ("upload_id", "sheet")


def join_on_file(df: DataFrame, facts: DataFrame, keys: tuple[str, ...] = FILE_KEYS,
                 how: str = "inner") -> DataFrame:
    """Join per-file facts back onto the rows, matching null sheets to null sheets."""
    renamed = facts
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_f_{k}")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_f_{k}"])
        cond = c if cond is None else cond & c
    out = df.join(renamed, cond, how)
    return out.drop(*[f"_f_{k}" for k in keys])


def positions(arr: F.Column) -> F.Column:
    """0-based positions of an array: [0, 1, ..., size-1] (empty for an empty array)."""
    return F.when(F.size(arr) > 0, F.sequence(F.lit(0), F.size(arr) - 1)).otherwise(
        F.array().cast("array<int>"))
