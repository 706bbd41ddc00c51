"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.sources.workspace import new_run_folder


def id_remainder(column: str, modulus: int) -> Column:
    """The fold of a row: crc32 of its id written as text, modulo ``modulus``."""
    return F.crc32(F.col(column).cast("string")) % modulus


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so that later steps never recompute it."""
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def gathered_turns(rows: DataFrame, key: str = "conv_id", copies: Column | None = None) -> DataFrame:
    """One row for each conversation, ``key`` and ``turns``: structs of turn, role and text, in turn order.

    Turns of the same number follow by role, then by text; nulls come first.  With
    ``copies`` each row counts that many times, and a conversation left without
    any has an empty array.  A conversation is one example and must fit in a row.
    """
    turn = F.array(F.struct("turn", "role", "text"))
    turn = turn if copies is None else F.flatten(F.array_repeat(turn, copies))
    return rows.groupBy(key).agg(F.sort_array(F.flatten(F.collect_list(turn))).alias("turns"))
