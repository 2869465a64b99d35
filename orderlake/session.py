"""Session settings and the shared work folder.

Jobs that store tables, stream progress or cut a long lineage write below the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never to a
machine-local temporary folder, so their files survive the loss of any
executor.  Each run takes a fresh sub-folder and never removes earlier ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster deployment passes them at submit time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming deduplication and per-order totals keep one state entry per key.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for this session.

    When the session names none, the folder ``_checkpoints`` below the SQL
    warehouse folder (the session's shared table storage) is used and set as
    the checkpoint folder, so ``DataFrame.checkpoint`` writes there too.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found:
            found = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(found)
    return str(found).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a shared folder to write to."""
    shared_root(spark)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{shared_root(spark)}/orderlake/{job}/{uuid.uuid4().hex}"
