"""Table versions as folders: ``<table>/v=<n>``, committed when ``_SUCCESS`` exists.

A job that publishes a new version of a table writes ``v=<n>`` for its batch
number ``n``, reading the newest committed version *below* ``n``.  Re-running
batch ``n`` therefore rewrites the same folder from the same input, which makes
replays harmless.  Listing is metadata only (the Hadoop file system API).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below a path; none if it doesn't exist."""
    hpath, fs = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()) if fs.exists(hpath) else []


def started_versions(spark: SparkSession, table_root: str) -> list[int]:
    """Numbers of all versions of a table, ascending, also those whose writer broke off."""
    return sorted(int(n[len(VERSION_PREFIX):]) for n in subfolders(spark, table_root) if n.startswith(VERSION_PREFIX))


def committed_versions(spark: SparkSession, table_root: str) -> list[int]:
    """Numbers of the committed versions of a table, ascending."""
    return [v for v in started_versions(spark, table_root) if path_exists(spark, version_path(table_root, v) + "/_SUCCESS")]


def version_path(table_root: str, n: int) -> str:
    return os.path.join(table_root, f"{VERSION_PREFIX}{n}")


def latest_below(spark: SparkSession, table_root: str, n: int | None = None) -> int | None:
    """The newest committed version number below ``n`` (any, when ``n`` is None)."""
    vs = [v for v in committed_versions(spark, table_root) if n is None or v < n]
    return vs[-1] if vs else None


def read_version(spark: SparkSession, table_root: str, n: int) -> DataFrame:
    return spark.read.parquet(version_path(table_root, n))


def read_versions_below(spark: SparkSession, table_root: str, n: int | None = None) -> DataFrame | None:
    """All committed versions below ``n`` read together (for tables published as increments)."""
    vs = [v for v in committed_versions(spark, table_root) if n is None or v < n]
    if not vs:
        return None
    return spark.read.parquet(*[version_path(table_root, v) for v in vs])


def write_version(df: DataFrame, table_root: str, n: int) -> str:
    """Write (or rewrite, on replay) version ``n``."""
    path = version_path(table_root, n)
    df.write.mode("overwrite").parquet(path)
    return path
