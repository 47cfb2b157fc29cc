"""Session settings and the shared scratch location.

Jobs that cut lineage (stream checkpoints, materialised intermediate tables) write
under the folder named by ``spark.checkpoint.dir``. On a cluster this must be a
shared file system (HDFS, S3, ...), never a machine-local folder, so that lost
executors and restarted drivers find the data again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job on this library expects; callers may add more.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Raises when
    neither is set: writing lineage cuts to a local temp folder would not survive
    executor loss on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/txlens/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint folder and scan it back.

    This cuts the lineage like ``checkpoint()`` but computes the input only once
    (a reliable RDD checkpoint runs the lineage a second time to write it), and the
    written table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
