"""Session helpers: the shared work folder and a local session for development."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "tallakit.work.dir"


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach: ``tallakit.work.dir``, else ``spark.checkpoint.dir``."""
    conf = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or tallakit.work.dir) "
            "to a location all executors can reach"
        )
    return conf.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run's intermediate tables and outputs."""
    return f"{shared_dir(spark)}/tallakit/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared folder when none is set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/tallakit/checkpoints")
    return sc.getCheckpointDir()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallakit") -> SparkSession:
    """A development session with AQE on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
