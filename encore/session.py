"""Session helpers: where jobs keep their durable intermediate state.

Jobs that cut lineage or write intermediate tables put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  A session on a single
machine may leave the setting out and gets a folder of its own; on a cluster
its absence is an error, because executors could not read a local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class MissingSharedFolder(RuntimeError):
    """Raised when a job needs durable scratch space but none is configured."""


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, without a trailing slash."""
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not path:
        if not is_local(context.master):
            raise MissingSharedFolder(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach "
                "(for example on HDFS or object storage)"
            )
        path = tempfile.mkdtemp(prefix="encore-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def is_local(master: str) -> bool:
    """Whether all tasks of a session run inside the driver's own process."""
    return master == "local" or master.startswith("local[")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for intermediate tables of a job."""
    return "/".join([shared_dir(spark), "encore", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A never-used path under the shared folder, one per job run."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def local_session(app: str = "encore", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session with the settings the jobs are tuned for."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark
