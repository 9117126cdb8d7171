"""Session settings and shared storage locations.

Jobs that persist intermediate or output tables place them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that a
lost executor or a restarted driver still finds them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings these jobs are designed for. Adaptive execution re-plans joins
# from measured sizes (a side is broadcast only when its materialized size is
# under the broadcast threshold) and splits skewed join partitions.
# Requiring all clustering keys stops a window or aggregate keyed on several
# columns from reusing a partitioning on only one of them, which would put a
# busy parcel into a single task. RocksDB keeps streaming state off the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: writing to a machine-local folder
    would lose data when an executor or the driver goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running this job"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidyledger/{label}-{uuid.uuid4().hex}"
