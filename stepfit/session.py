"""Shared-storage locations taken from the Spark session.

Intermediate tables (checkpoints, ordered chunks, streaming state) must live on
storage every executor can reach.  The cluster names that place in
``spark.checkpoint.dir``; this module reads it, and only on a local master
(where every task runs on this machine) falls back to a fresh local folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A local master runs every task on this machine, so a local folder is the shared one.
        root = tempfile.mkdtemp(prefix="stepfit-run-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: stepfit needs a shared folder for "
            "intermediate tables; set it on the session or the cluster"
        )
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame ``checkpoint()`` at the shared folder if it is not yet set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))


_LAST_STAMP = 0


def run_stamp() -> str:
    """A unique name for one run's output folder; names sort in the order in which they were made."""
    global _LAST_STAMP
    _LAST_STAMP = max(time.time_ns(), _LAST_STAMP + 1)
    return f"{_LAST_STAMP:020d}-{uuid.uuid4().hex[:10]}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for this run only."""
    return f"{checkpoint_root(spark)}/stepfit/{purpose}/{run_stamp()}"


def table_root(spark: SparkSession) -> str:
    """Default root of the tables the jobs write (models, traces, registries)."""
    return f"{checkpoint_root(spark)}/stepfit/tables"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes ``stepfit`` importable in executor Python workers (once per application).

    Arrow/pandas stages pickle functions that refer to this package.  The
    package is zipped in memory, written under the shared checkpoint folder with
    the Hadoop FileSystem API, and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import io
    import os
    import zipfile

    import stepfit

    pkg = os.path.dirname(os.path.abspath(stepfit.__file__))
    base = os.path.dirname(pkg)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for dirpath, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, base))
    target = f"{scratch_dir(spark, 'pyfiles')}/stepfit.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    out = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
