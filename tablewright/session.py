"""Session helpers: a local session for scripts and tests, and a shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared storage on a
cluster, so anything written there survives the loss of an executor. A local
folder is only chosen when the session names none (local runs and tests).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "tablewright", cores: str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with settings suited to small inputs (tests, examples)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a new local one only when unset."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            root = configured
        elif re.match(r"local(\[|$)", spark.sparkContext.master):
            root = tempfile.mkdtemp(prefix="tablewright-")
        else:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tablewright/{name}/{uuid.uuid4().hex}"