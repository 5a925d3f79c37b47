"""Where jobs keep the tables they write.

Stored tables live below a shared folder every executor can reach: the
session's ``spark.checkpoint.dir``. Only a local session may leave it unset; the
SQL warehouse folder is used then. Each run takes a fresh sub-folder, so runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, making sure ``checkpoint()`` can use it."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(base)
    return base


def fresh_root(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run's tables."""
    return f"{shared_dir(spark)}/spendlens/{label}-{uuid.uuid4().hex[:12]}"
