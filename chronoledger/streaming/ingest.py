"""Streaming ingest of landed change files into the RAW logs.

The input is a stream of files -- one row per file with its landing path,
table name and text -- such as :func:`landing_file_stream` builds from a
landing folder.  Each micro-batch is one load of the batch loader, which is
complete or absent and skips files that an earlier load holds.  So every file
is loaded exactly once across stops, restarts and replays, and a trigger
without new files writes nothing.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronoledger.sources.landing import REPORT, load_change_files
from chronoledger.sources.loads import read_loads


def landing_file_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files at any depth under ``<landing_root>/<table>/`` as a stream: ``path, table_name, body``.

    ``path`` is relative to the landing root's parent (``landing/<table>/...``).
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", landing_root).rstrip("/")
    below = F.substring_index(F.col("_metadata.file_path"), root + "/", -1)
    return reader.load(landing_root).select(
        F.concat(F.lit(os.path.basename(root) + "/"), below).alias("path"),
        F.substring_index(below, "/", 1).alias("table_name"),
        F.col("value").alias("body"),
    )


def start_ingest(files: DataFrame, raw_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start loading a stream of landed files into the RAW logs under ``raw_root``."""

    def handler(df: DataFrame, batch_id: int) -> None:
        if not df.isEmpty():
            load_change_files(df, raw_root)

    writer = files.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def loaded_records(spark: SparkSession, raw_root: str) -> DataFrame:
    """Accepted records of every loaded file: ``path, record_no, table_name, key``."""
    return read_loads(spark, raw_root, REPORT).where(F.col("accepted")).select("path", "record_no", "table_name", "key")
