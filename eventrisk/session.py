"""Session construction and the shared work folder.

Jobs that must cut lineage or write artefacts use the folder named by the
session's ``spark.checkpoint.dir`` setting, which on a cluster points at shared
storage.  Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "eventrisk") -> SparkSession:
    """A local session for tests and small runs: UI off, UTC clock, adaptive execution on."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    work_dir(spark)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``; when it is unset on a local master a private
    folder is created and registered, and on a cluster the call fails, since a
    machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a shared folder before running eventrisk jobs")
        path = tempfile.mkdtemp(prefix="eventrisk-work-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for one run of ``job``."""
    return os.path.join(work_dir(spark), "eventrisk", job, uuid.uuid4().hex[:12])
