"""Session helpers: a configured SparkSession and per-run work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "quayside", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a folder of its own
    (as in tests); a cluster session must name one.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if base and not sc.getCheckpointDir():
        # The setting is read at start-up only; make DataFrame.checkpoint() use it too.
        sc.setCheckpointDir(base)
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="quayside-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/quayside/{purpose}-{uuid.uuid4().hex}"
