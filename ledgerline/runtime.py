"""Session settings, run identity and the shared work folder.

Every job pins the session time zone to UTC (the feeds write UTC times) and
relies on adaptive query execution for join strategy, partition coalescing
and skewed-join splitting.  Work files (checkpoints, landed tables of the
incremental jobs) live under the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Session settings every job relies on.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Landing folders hold many small files: Spark would start a task for each one that it looks up.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to ``spark`` and make sure a checkpoint folder exists."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def build_session(app_name: str = "ledgerline", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return prepare(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and work tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, a local session (as in tests) gets a fresh local
    folder; on a cluster, whose executors could not share one, that is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


@dataclass(frozen=True)
class RunInfo:
    """Identity and clock of one run: every row landed by a run carries them."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    clock: _dt.datetime = field(default_factory=lambda: _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0))
