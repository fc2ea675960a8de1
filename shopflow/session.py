"""Session helpers: building a session, locating shared work folders, scoped settings."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Settings every job relies on: UTC display, adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting) and Arrow for the few Python functions.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shopflow", master: str | None = None,
                  settings: dict[str, str] | None = None) -> SparkSession:
    """Return the active session or create one with the job defaults.

    ``master`` is only used when no master is configured elsewhere (spark-submit sets it).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged inputs and job outputs.

    It is the cluster's ``spark.checkpoint.dir``, or else the checkpoint folder already
    set on the SparkContext. When neither exists, a local session gets a fresh private
    folder (set as the context's checkpoint folder); a cluster session raises, because a
    machine-local folder is not visible to executors on other hosts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root, named after ``label``."""
    return f"{work_root(spark)}/shopflow/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable (shared) folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str | int | None]) -> Iterator[None]:
    """Apply session settings for the duration of a block, then restore the old values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            if value is not None:
                spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
