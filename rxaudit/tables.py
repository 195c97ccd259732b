"""Reading the audit tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` under a folder the
caller names. Stored grids (``upload_cells``, ``wholesaler_cells``) hold each row once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder as a DataFrame."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


class Tables:
    """Lazy access to every table of one folder: ``Tables(spark, path).fills``.

    Tables given by name stand in for the folder's own.
    """

    def __init__(self, spark: SparkSession, folder: str, **given: DataFrame):
        self.spark = spark
        self.folder = folder
        self.__dict__.update(given)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return table(self.spark, self.folder, name)
