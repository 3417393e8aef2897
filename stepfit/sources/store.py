"""Versioned output tables on shared storage.

Every write of a table goes to a new version folder ``<root>/<name>/v=<stamp>``;
readers take the newest version.  A rerun therefore replaces the table as a
whole for its readers without deleting or rewriting anything a previous run
left behind, and a job that dies halfway never exposes a half-written version
(the version only counts once Spark's ``_SUCCESS`` marker is there).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfit.session import run_stamp, scratch_dir

#: Groups whose weights are sent to every executor, at most; a row has a few numbers and a key.
BROADCAST_GROUPS = 100_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def modified(spark: SparkSession, path: str) -> tuple[int, int]:
    """Time of the last change of a file or folder and the bytes in it."""
    fs, at = _fs(spark, path)
    return fs.getFileStatus(at).getModificationTime(), fs.getContentSummary(at).getLength()


def list_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, base = _fs(spark, f"{root}/{name}")
    if not fs.exists(base):
        return []
    out = []
    for st in fs.listStatus(base):
        p = st.getPath()
        if st.isDirectory() and p.getName().startswith("v=") and fs.exists(p.suffix("/_SUCCESS")):
            out.append(p.toString())
    return sorted(out)


def write_version(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and return its folder."""
    path = f"{root}/{name}/v={run_stamp()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest committed version of table ``name``, or None if there is none."""
    versions = list_versions(spark, root, name)
    if not versions:
        return None
    return spark.read.parquet(versions[-1])


def write_and_read(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a new version and return a DataFrame over exactly what was written."""
    path = write_version(df, root, name)
    return df.sparkSession.read.parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Joins ``rows`` with a table of one row per group, without moving the rows if that table is small.

    The groups are written first and their number is checked.  Up to ``BROADCAST_GROUPS`` of
    them are broadcast, so a group with a large share of the rows stays spread over all tasks;
    beyond that, Spark chooses the join and splits skewed groups.
    """
    groups = write_and_read(groups, scratch_dir(rows.sparkSession, "groups"), "groups")
    return rows.join(F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups, keys, how)


def upsert(df: DataFrame, root: str, name: str, keys: list[str]) -> DataFrame:
    """New version of ``name``: the latest version's rows whose ``keys`` are not in ``df``, plus ``df``.

    Meant for model-sized tables (registries, one row per scope and method).
    """
    spark = df.sparkSession
    prev = read_latest(spark, root, name)
    merged = df if prev is None else prev.select(*df.columns).join(df.select(*keys), keys, "left_anti").unionByName(df)
    return write_and_read(merged, root, name)
