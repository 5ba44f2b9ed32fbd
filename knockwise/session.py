"""Session settings and shared storage locations.

Jobs that materialise intermediate data (staging loads, lineage cuts,
stream progress) write under the cluster's shared checkpoint folder, read
from the session's ``spark.checkpoint.dir`` setting, never to a
machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings for a production-sized run.  Shuffle partitions are sized for
# ~100-200 MB per task at the largest scale and coalesced at run time by
# adaptive execution; skewed join partitions are split automatically.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "knockwise", **conf: str) -> SparkSession:
    """Create a session with the library's settings; ``conf`` overrides them.

    An already active session is returned unchanged, so calling this from
    inside an application never rewrites that application's settings.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**CLUSTER_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: intermediate data must live on
    storage every executor can reach.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "knockwise", f"{name}-{uuid.uuid4().hex[:12]}")
