"""Session and scratch-folder helpers.

Jobs that write intermediate tables or streaming checkpoints put them under the
cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.  Only
when the session has none (a local run or a test) is a private folder set.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tabcorpus") -> SparkSession:
    """A local session configured like the tests and the timing runs."""
    spark = (SparkSession.builder.master(f"local[{cores}]").appName(app)
             .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.driver.memory", "8g")
             .config("spark.sql.execution.arrow.pyspark.enabled", "true")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, if any."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder; only a local session without one gets a private folder.

    On a cluster, executors would each write to their own disk, so an unset folder is an error.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="tabcorpus-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex}"


def writer_tasks(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for writes of many small files.

    Such a write takes its time for each file, not each byte.  A number given explicitly
    keeps adaptive execution from leaving all files to a few tasks.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage of a plan that later steps use many times, so each
    use scans a stored table instead of recomputing (and re-planning) the whole
    subtree; a lost executor then costs one stage, not the full lineage.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
