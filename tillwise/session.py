"""Session construction and the shared work folder.

Jobs that cut lineage or keep state write below the folder the cluster names
in ``spark.checkpoint.dir``; nothing ever falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: AQE re-plans joins and coalesces partitions at
# run time, splits skewed join partitions, dates are read in UTC, and Spark
# removes checkpoint files once nothing references them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tillwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, a folder below the session's warehouse serves, which
    driver and executors share as well.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return ensure_checkpoint_dir(spark, f"{warehouse}/_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tillwise/{purpose}/{uuid.uuid4().hex}"


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created with ``new_run_folder`` and has
    finished reading; never called on a path that came from a caller."""
    root = f"{checkpoint_root(spark)}/tillwise/"
    if not path.startswith(root):
        raise ValueError(f"refusing to remove {path}: not a run folder")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
