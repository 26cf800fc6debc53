"""Session helpers: a sensible local session and the shared working folder."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pricelake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and no web UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster, as named by ``spark.checkpoint.dir``.

    Jobs that write tables (histories, catalogs, stream state) put them below
    this folder so that every executor sees them and lineage can be cut by a
    written table.  When the setting is absent a local session gets a private
    folder, registered as the checkpoint folder; a cluster session is refused,
    since a machine-local folder is not visible to its executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jsc = spark.sparkContext._jsc
        current = jsc.sc().getCheckpointDir()
        path = current.get() if current.isDefined() else None
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        # a single-process session (laptop, tests): every task sees the local disk
        path = tempfile.mkdtemp(prefix="pricelake-")
        log.warning("spark.checkpoint.dir is unset; using %s", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder below the shared folder for the outputs of one run of a job."""
    return os.path.join(shared_dir(spark), "pricelake", job, uuid.uuid4().hex)


def job_dir(spark: SparkSession, job: str, key: str) -> str:
    """A stable folder below the shared folder for one job and one input."""
    import hashlib

    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "pricelake", job, digest)
