"""Session construction and the shared working folder.

Jobs that must write intermediate or output data without an explicit target use a
fresh folder below the session's checkpoint directory (``spark.checkpoint.dir``),
which a cluster points at shared storage. Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "runway",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with adaptive execution on.

    ``shuffle_partitions`` should follow the data: about one partition per
    128-256 MB of shuffled data on a cluster, about the core count locally.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up for local sessions only.

    A cluster must name shared storage in ``spark.checkpoint.dir``; a local session
    without it gets a fresh temporary folder, registered as its checkpoint dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage so that "
                "intermediate tables survive the loss of an executor"
            )
        configured = tempfile.mkdtemp(prefix="runway-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint directory."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/runway-{name}-{uuid.uuid4().hex}"
