"""Session helpers: a local session for tests and tools, and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Session setting naming the folder where jobs store their tables. When unset,
#: jobs store under ``spark.sql.warehouse.dir``.
OUTPUT_DIR_CONF = "spark.retentio.outputDir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "retentio",
                  extra: dict | None = None, driver_memory: str = "16g") -> SparkSession:
    """A local-mode session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def output_dir(spark: SparkSession) -> str:
    """Folder under which jobs store their tables.

    Read from the session: ``spark.retentio.outputDir`` when set, otherwise a
    ``retentio`` folder inside the warehouse directory. On a cluster both point
    at shared storage, never at a machine-local folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/retentio"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when none is set.

    Iterative jobs cut lineage with ``DataFrame.checkpoint()`` into this shared
    folder so that a lost executor recomputes from the last checkpoint rather
    than from the raw tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    if target is None:
        raise ValueError("no checkpoint directory: set spark.checkpoint.dir")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one intermediate table, never used by any other run.

    It lies in the shared folder that ``spark.checkpoint.dir`` names; where that is unset,
    under the output directory.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or f"{output_dir(spark)}/_scratch"
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Plain filesystem path for a ``file:`` URI (used only by local tools and tests)."""
    return os.path.abspath(_strip_scheme(path))
