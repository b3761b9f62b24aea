"""Where jobs keep checkpoints, snapshots and tables.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; every
executor and the driver see it, so lineage cut there survives lost executors.
Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        configured = tempfile.mkdtemp(prefix="inspectlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back from there.

    Later counts and joins read the stored rows instead of re-running the
    lineage, and a lost executor recomputes nothing before this point.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
