"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured as the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("rxaudit")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("RXAUDIT_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    A session on one machine that names none gets a fresh private folder, recorded
    in the session so later calls agree. On a cluster that is an error, since
    executors wouldn't see each other's files.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        master = spark.sparkContext.master
        if master.split("[")[0] != "local":
            raise ValueError(f"{CHECKPOINT_KEY} must name a folder that all machines of {master} share")
        path = tempfile.mkdtemp(prefix="rxaudit-")
        spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job's outputs."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with a short lineage.

    Used where a result is read several times (per-file facts joined back), so
    the upstream work runs once and a lost executor does not replay it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable in executor tasks (zipped once per session).

    Needed where tasks run library Python (file decoders, grouped pandas steps).
    The zip is written under the shared folder and distributed by Spark. On a
    cluster the package can instead be shipped with ``--py-files``.
    """
    import importlib
    import zipfile

    mod = importlib.import_module(package) if isinstance(package, str) else package
    name = mod.__name__.split(".")[0]
    key = (id(spark.sparkContext), name)
    if key in _SHIPPED:
        return
    top = importlib.import_module(name)
    pkg_dir = os.path.dirname(os.path.abspath(top.__file__))
    base = os.path.dirname(pkg_dir)
    shared = shared_dir(spark)
    if "://" in shared and not shared.startswith("file:"):
        # Python writes files locally; Spark then serves the zip to executors.
        folder = tempfile.mkdtemp(prefix="rxaudit-code-")
    else:
        folder = os.path.join(shared.replace("file:", "", 1), f"code-{uuid.uuid4().hex[:12]}")
        os.makedirs(folder, exist_ok=True)
    out = os.path.join(folder, f"{name}.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, base))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(key)
