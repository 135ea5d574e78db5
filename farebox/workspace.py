"""Where jobs keep the tables they write.

Stored tables, landing copies and stream checkpoints live under the shared
folder the cluster names in ``spark.checkpoint.dir``. A session that names
none keeps them beside its catalog tables, under ``spark.sql.warehouse.dir``.
Every job takes a fresh sub-folder, so concurrent or repeated runs never touch
each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for stored tables, from the session settings."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get(WAREHOUSE_CONF).rstrip('/')}/farebox-work"
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
