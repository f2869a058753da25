"""Session settings and the shared work folder.

Jobs cut lineage with reliable checkpoints and write warehouse snapshots under the folder
the cluster names in ``spark.checkpoint.dir``. Only a local-mode session that names no
such folder gets one of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, app: str = "platewise", extra: dict | None = None) -> SparkSession:
    """A local-mode session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Read from the SparkContext or from ``spark.checkpoint.dir``. A local-mode session
    without one gets a fresh folder; any other session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="platewise-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's written tables, beside the checkpoints."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
