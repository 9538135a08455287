"""Wide acoustic detection records: parse 318-field CSV lines by a declared field list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import output_path, write_table
from tessera.sources.delimited import ACOUSTIC_COLUMNS, parse_acoustic
from tessera.sources.tables import read_table


def acoustic_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed records, one per valid line; malformed lines go to a quarantine table."""
    parsed = parse_acoustic(read_table(spark, data_dir, "acoustic_lines").select("line"))
    write_table(parsed.where(F.col("reason").isNotNull()).select("line", "reason"),
                output_path(spark, "acoustic_quarantine", out_dir))
    typed = parsed.where(F.col("reason").isNull()).select(*ACOUSTIC_COLUMNS)
    return write_table(typed, output_path(spark, "acoustic_records", out_dir))
