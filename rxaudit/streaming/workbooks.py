"""Ingest wholesaler workbooks as their decoded rows arrive.

Each micro-batch stages its rows (keyed by batch id, so a replay rewrites the
same stage), then reloads every workbook it touched from all rows staged for
it: a workbook split over several drops is simply reloaded until complete.
Routing is by content and name: a ``By Account MTD`` sheet means a sales
workbook, a ``rebates_`` name a rebate workbook, anything else fails. The
per-file log records route, status and rows loaded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.operators import sales as S
from rxaudit.plans.workbooks import store_sales
from rxaudit.session import cut_lineage
from rxaudit.sources import store

LOG_COLUMNS = ("file_name", "route", "status", "rows_loaded")


def load_workbooks(cells: DataFrame, roster: DataFrame, out: str) -> DataFrame:
    """Load the given workbooks' rows into the sales and rebate stores; returns their log rows."""
    files = cells.select("file_name").distinct()
    is_sales = cells.where(F.col("sheet") == S.ACCOUNT_SHEET).select("file_name").distinct() \
        .withColumn("_sales", F.lit(True))
    acc = S.account_rows(cells, roster)
    reb = S.rebate_rows(cells, roster)
    store_sales(cells, roster, out)
    store.write_runs(reb, os.path.join(out, "rebates"), runs=files, key="file_name")
    n_acc = acc.groupBy("file_name").agg(F.count(F.lit(1)).alias("_acc"))
    n_reb = reb.groupBy("file_name").agg(F.count(F.lit(1)).alias("_reb"))
    j = files.join(is_sales, "file_name", "left").join(n_acc, "file_name", "left").join(n_reb, "file_name", "left")
    route = (F.when(F.col("_sales"), "sales").when(F.col("file_name").startswith(S.REBATE_PREFIX), "rebates")
             .otherwise("unknown"))
    rows = F.when(route == "sales", F.coalesce("_acc", F.lit(0))).when(route == "rebates", F.coalesce("_reb", F.lit(0))) \
        .otherwise(F.lit(0))
    return j.select("file_name", route.alias("route"),
                    F.when(route == "unknown", "failure").otherwise("success").alias("status"),
                    rows.cast("long").alias("rows_loaded"))


def workbook_batch(roster: DataFrame, out: str):
    """The ``foreachBatch`` function: stage the drop, reload touched workbooks, log them."""
    def process(batch: DataFrame, batch_id: int) -> None:
        staged = os.path.join(out, "staged")
        store.write_runs(batch.withColumn("arrival", F.lit(str(batch_id))), staged, key="arrival")
        touched = batch.select("file_name").distinct()
        spark = batch.sparkSession
        # Each level and check of the load reads these rows again.
        rows = cut_lineage(store.read_runs(spark, staged, key="arrival").drop("arrival")
                           .join(touched, "file_name", "left_semi").dropDuplicates(["file_name", "sheet", "row_no"]))
        log = load_workbooks(rows, roster, out)
        store.write_runs(log, os.path.join(out, "log"), runs=touched, key="file_name")
    return process


def stream_workbooks(spark: SparkSession, inbox: str, checkpoint: str, out: str, roster: DataFrame,
                     schema, max_files_per_trigger: int | None = None):
    """Start the ingest over ``inbox`` (Parquet drops of decoded cells); returns the query."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.parquet(inbox)
    return (src.writeStream.foreachBatch(workbook_batch(roster, out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def workbook_log(spark: SparkSession, out: str) -> DataFrame:
    return store.read_runs(spark, os.path.join(out, "log"), key="file_name").select(*LOG_COLUMNS)
