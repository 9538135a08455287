"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import output_path, write_table


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the written table: nothing is computed twice, and a lost executor
    costs no more than the step that was running.
    """
    return write_table(df, output_path(df.sparkSession, name), partition_by)
