"""Session settings and the shared work folder.

Jobs that write snapshots, stream checkpoints or stage markers put them under
the folder the cluster names in ``spark.checkpoint.dir``: a shared file system
every executor and a restarted driver can see. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry; ``build_session`` applies them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # stream state (30 days of audit ids, open windows) lives in RocksDB, not
    # on the executor heap, and checkpoints only the changes
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "deskbook",
                  conf: dict[str, str] | None = None) -> SparkSession:
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job that must survive executor or
    driver loss cannot keep its state anywhere else.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, or a network file system) before running this job")
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, e.g. ``work_dir(spark, 'snapshots', 'x')``."""
    return "/".join([work_root(spark), "deskbook", *parts])


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
