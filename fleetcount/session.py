"""Session settings and the shared folder used for checkpoints, table versions and stream state."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every fleetcount job expects.  UTC keeps day and hour boundaries stable; AQE
# re-plans joins and coalesces shuffle partitions from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetcount", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, table versions and lineage cuts go here because every executor
    can reach it and it survives the loss of any one machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, NFS) "
            "or call spark.sparkContext.setCheckpointDir(...) before running fleetcount jobs"
        )
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one job run."""
    return f"{shared_folder(spark)}/fleetcount/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_python_batches(spark: SparkSession, size: str = "4m"):
    """Jobs and streams started within hand rows to Python workers in batches of about ``size``.

    A worker holds a batch several times over (as Arrow, as pandas, as Python objects), and each core
    has a worker, so for pictures Spark's own 64 MB take gigabytes of an executor."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)
