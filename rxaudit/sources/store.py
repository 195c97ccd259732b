"""Run-partitioned fact store where a re-run replaces that run's rows.

Layout under the store folder::

    data/batch=<id>/key_part=<n>/part-*.parquet    rows, appended per write
    manifest/part-*.parquet                        (key, batch, written_at)
    schema/part-*.parquet                          zero rows: the table's schema

Rows are partitioned by run: the hash of a run picks one of ``KEY_PARTS`` folders, and
a file holds its runs one after the other. So the number of files follows the amount of
data, not the number of runs, and reading chosen runs opens only their folders.

A write appends its rows under a fresh batch id, then appends one manifest row
for every run it replaces (including runs that now have no rows). Readers keep,
per run, only the batch of its latest manifest row. Nothing is deleted or
rewritten in place, a write is all-or-nothing (the manifest row commits it), and
writing the same batch again gives the same current rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.operators.lookups import LOOKUP_MAX_ROWS

#: Folders that the keys of a batch are spread over. Stored data depends on it.
KEY_PARTS = 32


def _key_part(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_PARTS)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def write_runs(df: DataFrame, path: str, runs: DataFrame | None = None, key: str = "run_id",
               partitions: tuple[str, ...] = ()) -> str:
    """Replace the rows of ``runs`` (default: the keys present in ``df``) with ``df``'s rows.

    ``key`` is the replacement unit: ``run_id`` for facts, ``file_name`` for
    workbook loads. ``partitions`` adds partition columns with few values below the key's (such as
    a BIN group). Returns the batch id written.
    """
    batch = uuid.uuid4().hex
    df.limit(0).write.mode("ignore").parquet(os.path.join(path, "schema"))
    # Rebalance by folder: each folder's rows go to few writers (few files), and
    # adaptive execution splits one holding much of the data over many tasks and
    # merges small partitions, with no sampling pass over the input.
    folders = ("batch", "key_part", *partitions)
    (df.withColumns({"batch": F.lit(batch), "key_part": _key_part(F.col(key))})
     .hint("rebalance", "key_part").sortWithinPartitions(*folders, key)
     .write.mode("append").partitionBy(*folders).parquet(os.path.join(path, "data")))
    replaced = (runs if runs is not None else df).select(key).distinct()
    (replaced.select(F.col(key).alias("key"), F.lit(batch).alias("batch"),
                     F.current_timestamp().alias("written_at"))
     .coalesce(1).write.mode("append").parquet(os.path.join(path, "manifest")))
    return batch


def read_runs(spark: SparkSession, path: str, keys: list[str] | None = None, key: str = "run_id") -> DataFrame:
    """The current rows of the store, optionally of some keys only (pruned at the scan)."""
    data_path, man_path = os.path.join(path, "data"), os.path.join(path, "manifest")
    if not _exists(spark, man_path):
        raise FileNotFoundError(path)
    man = spark.read.parquet(man_path)
    if keys is not None:
        man = man.where(F.col("key").isin(list(keys)))
    current = (man.groupBy("key").agg(F.max(F.struct("written_at", "batch")).alias("_c"))
               .select(F.col("key").alias(key), F.col("_c.batch").alias("batch")))
    schema = spark.read.parquet(os.path.join(path, "schema")).schema.add("batch", "string").add("key_part", "integer")
    if _exists(spark, data_path):
        data = spark.read.schema(schema).parquet(data_path)
    else:
        data = spark.createDataFrame([], schema)
    if keys is not None:
        parts = [_key_part(F.lit(k)) for k in keys]
        data = data.where(F.col(key).isin(list(keys)) & F.col("key_part").isin(parts))
    # One row per key and write: broadcast while that is small, so that the facts aren't shuffled.
    if man.count() <= LOOKUP_MAX_ROWS:
        current = F.broadcast(current)
    return data.join(current, [key, "batch"]).drop("batch", "key_part")


def read_table(facts: DataFrame, run_ids: list[str]) -> DataFrame:
    """Rows of chosen runs only; on a run-partitioned scan the filter prunes partitions."""
    return facts.where(F.col("run_id").isin(list(run_ids)))
