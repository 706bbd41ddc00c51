"""Where jobs write: the shared folder a cluster names in ``spark.checkpoint.dir``.

Jobs with outputs (landed files, RAW appends, state versions, stream
checkpoints) write below a fresh run folder inside that shared folder, so
executors on any host can read what another wrote and a lost executor's work
can be recomputed.  Only a local session without a checkpoint folder gets a
fresh temporary one, since there every executor shares the machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession

from chronoledger.sources.publication import Store

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh temporary folder only for a local session without one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="chronoledger-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job``."""
    return os.path.join(_local_path(shared_root(spark)), f"{job}-{uuid.uuid4().hex[:12]}")


def store_of(spark: SparkSession, root: str) -> Store:
    """Where the tables derived from the folder ``root`` are published: the same place in every run."""
    return Store(spark, os.path.join(_local_path(shared_root(spark)), f"warehouse-{md5(root.encode()).hexdigest()[:12]}"))


def published(df: DataFrame, root: str, name: str) -> DataFrame:
    """``df`` published as the table ``name`` of the folder ``root``, in place of the last one, and read back."""
    return store_of(df.sparkSession, root).replace({name: df})[name]
