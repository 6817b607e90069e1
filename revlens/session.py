"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be on shared
storage so that any executor (and a restarted job) can read it. Only a
``local[...]`` session without that setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "revlens") -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset on a local session, a private folder is created and
    registered; on a cluster an unset value is an error, because a
    machine-local folder is invisible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="revlens-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/revlens/{job}/{uuid.uuid4().hex}"
