"""Labelled rows to fit a classifier on: a bounded number, drawn evenly over the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drawn_labels(labels: DataFrame, id_col: str, label_col: str, limit: int) -> DataFrame:
    """``(id, label)`` of at most ``limit`` rows, one for each id, those with the smallest hashes.

    Ids that are null or whose label is null are left out; an id with several labels has the highest.
    """
    rows = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    return rows.filter("id is not null and label is not null").orderBy(F.xxhash64("id"), "id").limit(limit)
