"""Total duration per connection type, kept current while capture files of the network log arrive.

Lines have no key, and identical ones are records of their own. What counts a line exactly once is its
file: the stream reads each file in one micro-batch, and a batch that is repeated replaces its own totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.relational import rank_rows
from tessera.sources.delimited import parse_connections
from tessera.streaming.batches import earlier, latest, start, write_partition

LINE_SCHEMA = "src_file string, line string"


def start_durations_stream(spark: SparkSession, landing_dir: str, totals_path: str, quarantine_path: str,
                           checkpoint_path: str, available_now: bool = True, max_files: int = 1) -> StreamingQuery:
    """After every batch write the complete totals, one row per type, and the batch's rejected lines."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_connections(batch).persist()
        try:
            before = latest(earlier(batch.sparkSession, totals_path, batch_id, "conn_type string, total_duration bigint"))
            totals = (parsed.where(F.col("reason").isNull()).groupBy("conn_type").agg(F.sum("duration").cast("bigint").alias("total_duration"))
                      .unionByName(before.select("conn_type", "total_duration")))
            rejected = parsed.where(F.col("reason").isNotNull()).select("src_file", "line", "reason")
            write_partition(rejected, quarantine_path, batch_id)
            write_partition(totals.groupBy("conn_type").agg(F.sum("total_duration").alias("total_duration")), totals_path, batch_id)
        finally:
            parsed.unpersist()

    lines = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files)
             .option("latestFirst", False).parquet(landing_dir))
    return start(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path), available_now)


def latest_durations(spark: SparkSession, totals_path: str) -> DataFrame:
    """The totals after the last batch, largest first."""
    totals = latest(spark.read.parquet(totals_path))
    ranked = rank_rows(totals, [F.col("total_duration").desc(), F.col("conn_type").asc()])
    return ranked.select("conn_type", "total_duration", F.col("rank").cast("int"))
