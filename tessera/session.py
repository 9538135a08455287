"""Session configuration and the shared work folder used for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on: UTC wall clock, adaptive execution for runtime re-planning and
# skew handling, and Arrow for the few pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tessera",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system; it is read from the session.
    Only a local-mode session without the setting gets a fresh private folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tessera jobs")
    folder = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


_made: list[str] = []  # folders named by this process for tables in the shared folder


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A fresh path in the shared folder for a table written by one run of a job, or ``name`` in ``out_dir``."""
    if out_dir is not None:
        return os.path.join(out_dir, name)
    _made.append(os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}"))
    return _made[-1]


def remove_written(spark: SparkSession) -> int:
    """Delete the tables that this process's jobs wrote under fresh names in the shared folder.

    Results are lazy and may read those tables, so call it once all results are read or saved
    elsewhere. Tables written to a caller's ``out_dir`` stay. Returns the number of folders deleted.
    """
    removed = 0
    while _made:
        path = spark._jvm.org.apache.hadoop.fs.Path(_made.pop())
        removed += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return removed


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back, which cuts the lineage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
