"""Readers of the stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers declare nothing: Parquet carries the schema, and Catalyst prunes the
columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chronoledger.specs import TableSpec

# Rows of one table that a task sorts or counts at once.
ROWS_PER_TASK = 250_000


def tasks_for(n_rows: int) -> int:
    """How many tasks a table is spread over by key, so that more rows mean more tasks and not larger ones."""
    return max(1, -(-n_rows // ROWS_PER_TASK))


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_raw_log(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The append-only RAW change log of a source table."""
    return read_table(spark, root, spec.raw_table)
