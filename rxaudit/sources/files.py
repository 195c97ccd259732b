"""Spark sources over uploaded files: grids from delimited files, workbooks, archives.

Files are listed with the ``binaryFile`` source (one row per file, content as
bytes) and decoded per file inside tasks with ``mapInArrow``; files decode in
parallel and a file that fails to decode becomes a status row, never a failed
job. Large regular CSV exports that need no positional cleaning are better read
with ``spark.read.csv`` directly.
"""

from __future__ import annotations

import posixpath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.session import ship_package
from rxaudit.sources import decode as D

GRID_SCHEMA = "file string, sheet string, row_no long, cells array<string>"
ARCHIVE_SCHEMA = "archive string, member string, bytes long, severity string, content binary"
SCAN_SCHEMA = "path string, file_name string, reader string, rows long, status string"


def list_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """(path, content) of every file under ``path`` (recursively), optionally matching ``pattern``."""
    ship_package(spark, "rxaudit")
    r = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    return r.load(path).select("path", "content")


def _base(path: str) -> str:
    return posixpath.basename(path)


def _grid_batches(batches, sheets, first_only, delimited):
    """One batch for each file that can be read, so that a task holds one file's rows at a time."""
    schema = pa.schema([("file", pa.string()), ("sheet", pa.string()), ("row_no", pa.int64()),
                        ("cells", pa.list_(pa.string()))])
    for b in batches:
        for path, content in zip(b.column("path").to_pylist(), b.column("content")):
            try:
                data = content.as_py()
                rows = ([(None, i, r) for i, r in enumerate(D.read_delimited(data))] if delimited
                        else list(D.read_workbook(data, sheets, first_only)))
            except Exception:
                continue  # unreadable_files reports it
            if rows:
                columns = [[_base(path)] * len(rows), *map(list, zip(*rows))]
                yield pa.RecordBatch.from_pydict(dict(zip(schema.names, columns)), schema=schema)


def scan_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Every delimited file under ``path`` as a grid (row_no = record order from 0).

    A file that can't be decoded has no rows here and an issue in :func:`unreadable_files`.
    """
    files = list_files(spark, path)
    return files.mapInArrow(lambda it: _grid_batches(it, None, False, True), GRID_SCHEMA)


def scan_workbooks(spark: SparkSession, path: str, sheets: list[str] | None = None,
                   first_only: bool = False) -> DataFrame:
    """Rows of the named sheets (default all; or only each workbook's first) as a grid.

    A file that can't be decoded has no rows here and an issue in :func:`unreadable_files`.
    """
    files = list_files(spark, path, "*.xlsx")
    return files.mapInArrow(lambda it: _grid_batches(it, sheets, first_only, False), GRID_SCHEMA)


def _archive_batches(batches):
    schema = pa.schema([("archive", pa.string()), ("member", pa.string()), ("bytes", pa.int64()),
                        ("severity", pa.string()), ("content", pa.binary())])
    for b in batches:
        out = {n: [] for n in schema.names}
        for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
            stem = _base(path)
            stem = stem[:-4] if stem.lower().endswith(".zip") else stem
            try:
                members = list(D.read_archive(content))
            except Exception:
                members = None
            if members is None:
                for k, v in (("archive", stem), ("member", None), ("bytes", None), ("severity", "CR"),
                             ("content", None)):
                    out[k].append(v)
                continue
            for name, data in members:
                for k, v in (("archive", stem), ("member", name), ("bytes", len(data)), ("severity", None),
                             ("content", data)):
                    out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def scan_archives(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Members of every ZIP under ``path``; a corrupt archive gives one ``CR`` row.

    Members are repartitioned after expansion so decoding spreads over tasks
    even when one archive holds many files.
    """
    files = list_files(spark, path, "*.zip")
    out = files.mapInArrow(_archive_batches, ARCHIVE_SCHEMA)
    return out.repartition(partitions) if partitions else out


def _scan_batches(batches):
    schema = pa.schema([("path", pa.string()), ("file_name", pa.string()), ("reader", pa.string()),
                        ("rows", pa.int64()), ("status", pa.string())])
    for b in batches:
        out = {n: [] for n in schema.names}
        for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
            name = _base(path)
            reader = D.reader_for(name)
            rows, status = 0, "ok"
            try:
                if reader == "delimited":
                    rows = len(D.read_delimited(content))
                elif reader == "workbook":
                    rows = sum(1 for _ in D.read_workbook(content))
                else:
                    status = "ER"
            except Exception:
                rows, status = 0, "ER"
            for k, v in (("path", path), ("file_name", name), ("reader", reader), ("rows", rows), ("status", status)):
                out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Each file under ``path``: reader by extension, decoded row count, ``ok`` or ``ER``."""
    return list_files(spark, path).mapInArrow(_scan_batches, SCAN_SCHEMA)


def file_issues(scanned: DataFrame) -> DataFrame:
    """One issue row per file that could not be read."""
    return scanned.where(F.col("status") != "ok").select(
        "path", "file_name", F.lit("ER").alias("severity"), F.lit("File Error").alias("type"),
        F.concat(F.lit("cannot read "), F.col("reader"), F.lit(" file "), F.col("file_name")).alias("message"))


def unreadable_files(spark: SparkSession, path: str) -> DataFrame:
    """The issues of every file under ``path`` that the scans can't read."""
    return file_issues(scan_files(spark, path))
