"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC session time (timestamps are read as UTC
# instants), adaptive execution (runtime broadcast of small join sides, skew
# splitting, partition coalescing), Arrow transfer for the decode UDFs, and
# co-partitioning on a subset of the join keys: packets are hash-partitioned
# once on the channel packet key, and joins on wider keys (the packet key with
# its payload type) reuse that partitioning instead of shuffling payloads again.
# Persisted rows are coalesced like others: micro-batches persist small results, and
# would otherwise start a task, and write a file, for each shuffle partition.
# Python workers get at most 8 MB of rows at a time, however large the table.
RECOMMENDED_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_conf(spark: SparkSession) -> SparkSession:
    """Apply the settings of RECOMMENDED_CONF to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming checkpoints write below it, so the
    folder must be reachable from every executor.  It is never set here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
