"""Session helpers: building a session and resolving the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "scholarflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    On a cluster, leave ``master`` unset and let the launcher decide; the
    settings here only fill in what the launcher did not already set.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if master and master.startswith("local"):
        # Local mode runs every task in the driver's JVM.
        conf["spark.driver.memory"] = "16g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  Only a local-mode session without either gets a fresh folder
    of its own; a cluster session without one is an error, since a folder on
    one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if current:
        # The context appends a per-application subfolder; keep the root the
        # cluster named when it is known, so that stores outlive the session.
        return configured or current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs and stores need a shared folder"
        )
    folder = tempfile.mkdtemp(prefix="scholarflow-ckpt-")
    spark.conf.set(_CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; return the root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for a job's own tables."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "scholarflow", *parts])


def fresh_scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder (one per call)."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


