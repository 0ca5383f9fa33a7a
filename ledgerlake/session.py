"""Session settings and shared work folders.

The lake is defined in UTC wall time, so every job pins the session time zone
to UTC before it builds a plan.  Jobs that need scratch or output space take it
from the folder the cluster names in ``spark.checkpoint.dir``; a fresh
sub-folder is used per run so that no run ever deletes another's files.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

LAKE_TIME_ZONE = "UTC"
# Input that one task reads.  The cleaning rules sort each task's lines before they
# are shuffled, and lines take some twenty times their Parquet size in memory.
SPLIT_SIZE = "16m"
# Parts into which a shuffle is dealt before small ones are read together.  With few
# parts, the lines that one task sorts would grow with the table.
SHUFFLE_PARTS = 2000
# Size from which one key's part of a join is split between tasks.
SKEWED_PART = "64m"


def build_session(master: str = "local[*]", app_name: str = "ledgerlake", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the lake expects (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", LAKE_TIME_ZONE)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_lake_settings(spark: SparkSession) -> None:
    """Pin the runtime settings every lake plan depends on."""
    spark.conf.set("spark.sql.session.timeZone", LAKE_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_SIZE)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(SHUFFLE_PARTS))
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", SKEWED_PART)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Runtime settings for the duration of a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A machine-local temporary folder is only used when the setting is absent
    and the session runs in local mode; a cluster without the setting is an
    error, because executors could not see a local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "rdd-checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that belongs to this run of ``job`` only."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/ledgerlake/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def run_timestamp() -> _dt.datetime:
    """One audit timestamp for all tables written by a run (naive UTC)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def ship_by_value(*modules) -> None:
    """Send these modules' functions to Python workers by value.

    Functions used inside ``applyInPandas`` or ``mapInPandas`` then run on
    executors that do not have this package installed.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)
