"""Session construction and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or output folders put them under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session with no such setting
gets a private temporary folder, so that tests and notebooks run without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "murmur", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, adaptive execution with skew handling, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir``. A local session without it gets a fresh temporary folder,
    which is then also registered as the checkpoint folder; a cluster session must name one.
    """
    base = spark.conf.get(_CHECKPOINT_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="murmur-")
        spark.conf.set(_CHECKPOINT_KEY, base)
        spark.sparkContext.setCheckpointDir(base)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work folder, unique to this call."""
    return f"{work_dir(spark)}/murmur/{name}-{uuid.uuid4().hex[:12]}"
