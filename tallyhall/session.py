"""Spark session settings and the shared work folder.

Jobs that publish tables or checkpoint streams write under the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage (HDFS, S3,
ABFS ...).  Only a local-mode session without the setting gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins from runtime sizes, so a
# dimension that turns out small is broadcast, and a skewed partition of a
# shuffle join, such as a popular address, is split across tasks.  Usage is
# summed per employee before any join.
#
# On a large cluster start with many shuffle partitions and let AQE coalesce
# them to the advisory size: partitions then fit executor memory whatever the
# data volume of a run, and small runs do not pay for thousands of tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

# Shuffle partitions for a cluster run; AQE coalesces them at runtime.
CLUSTER_SHUFFLE_PARTITIONS = "4000"


def build_session(app_name: str = "tallyhall", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied.

    Without a local ``master`` the session is assumed to run on a cluster and
    starts with :data:`CLUSTER_SHUFFLE_PARTITIONS` shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    if master:
        builder = builder.master(master)
    if not master or not master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = CLUSTER_SHUFFLE_PARTITIONS
    for key, value in {**settings, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A session running in local mode (one machine, nothing to share) without
    the setting gets a fresh folder under the system temporary folder, set
    as its checkpoint folder.  Any other session must name shared storage.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhall-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "published tables and stream checkpoints survive executor loss")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/tallyhall/{job}-{uuid.uuid4().hex[:12]}"
