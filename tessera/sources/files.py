"""File sources: plain text, manifests of files, JSON lines and header CSV, plus in-memory rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the text files, column ``value``, with the file name kept."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).withColumn("src_path", F.input_file_name())


def manifest_filter(lines: DataFrame, manifest: DataFrame, file_col: str = "src_file") -> DataFrame:
    """Rows of ``lines`` whose file is named in ``manifest`` (one name per row).

    A name listed twice selects its file once, so this is a semi join on distinct names and the
    repeated rows of ``lines`` are kept as often as they occur.
    """
    names = manifest.select(F.col(manifest.columns[0]).alias(file_col)).distinct()
    return lines.join(names, file_col, "left_semi")


def scan_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """Read every text file named in a list file (one path per line) as one scan."""
    names = [r[0] for r in spark.read.text(manifest_path).distinct().collect() if r[0].strip()]
    return scan_text(spark, sorted(names))


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; pass ``schema`` to skip inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line; every column is read as a string."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def table_from_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """A small local table, for lookups such as label names."""
    return spark.createDataFrame(list(rows), schema)
