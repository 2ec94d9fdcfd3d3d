"""Session construction and the shared work folder.

Jobs that write intermediate tables, dictionaries or models put them under
the folder the cluster names in ``spark.checkpoint.dir``.  Only when that is
unset (local runs and tests) does :func:`work_root` pick a fresh local folder
and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime broadcast of
# small sides, skew splitting, partition coalescing), UTC timestamps, no UI,
# and small Arrow batches because stored pages are large strings.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}


def build_session(master: str | None = None, app_name: str = "revlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for this application's intermediate output.

    It is the session's checkpoint folder.  Only a local-mode session without
    one gets a new local folder; on a cluster ``spark.checkpoint.dir`` must
    name a folder every executor can reach.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
            root = tempfile.mkdtemp(prefix="revlens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under :func:`work_root` for one job run."""
    return f"{work_root(spark)}/revlens/{name}-{uuid.uuid4().hex[:12]}"


def store_root(spark: SparkSession) -> str:
    """The folder for output that later applications use too, such as trained models.

    It is the configured checkpoint folder itself, while :func:`work_root` lies
    in a part of it that belongs to this application.
    """
    root = work_root(spark)
    return (spark.conf.get("spark.checkpoint.dir", None) or root).rstrip("/")
