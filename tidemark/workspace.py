"""Where jobs keep checkpoints and intermediate tables.

On a cluster the shared folder named by `spark.checkpoint.dir` holds
streaming checkpoints, cut lineages and sink folders; it must be set by
whoever starts the session. Only a local-mode session without one gets a
fresh scratch folder, so tests and single-machine runs work unconfigured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        try:
            master = spark.sparkContext.master
        except Exception:
            master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tidemark-", dir="/tmp")
        spark.conf.set(CHECKPOINT_KEY, root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of job `name`."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise `df` into the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
