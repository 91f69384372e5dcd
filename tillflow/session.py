"""Session helpers: recommended settings and a shared work folder.

Jobs that keep tables (fact tables, marts, replicas, stream checkpoints)
write below the folder the cluster names in ``spark.checkpoint.dir``, which
must be a shared file system on a cluster.  A local session without that
setting gets a private temporary folder, which is only acceptable in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # keep small rebalanced writes parallel (one writer per date partition, not one for all)
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8, app: str = "tillflow",
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are tuned for.

    Pass ``master=None`` under spark-submit to keep the cluster's master, and
    ``shuffle_partitions=None`` to keep the cluster's shuffle width.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, setting a local one only if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tillflow jobs")
    root = tempfile.mkdtemp(prefix="tillflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/tillflow/{job}/{uuid.uuid4().hex}"
