"""Relational building blocks: ranking, top-k, lookups with a default, set operations, histograms.

Each operator takes DataFrames and column names and returns a DataFrame. Sorting and ranking use
window functions partitioned by the group columns, so Spark applies a per-partition group limit
before the shuffle instead of sorting every row in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: str | Sequence[str] | None) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def rank_rows(df: DataFrame, order: Sequence[Column], group: str | Sequence[str] | None = None,
              rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order`` (which must break every tie).

    Without ``group`` the numbering runs in a single task, so it is meant for aggregated results
    (one row per type or class) or for the k rows left after a sorted limit.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*order) if _cols(group) else \
        Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(df: DataFrame, k: int, order: Sequence[Column],
                    group: str | Sequence[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group by ``order``, with their rank.

    ``row_number() <= k`` lets Spark insert a group limit on the map side of the shuffle, so at
    most k rows per group and partition cross the network.
    """
    return rank_rows(df, order, group, rank_col).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows overall (a sorted limit, planned as a take-ordered), with their rank."""
    ranked = df.orderBy(*order).limit(k)
    return rank_rows(ranked, order, None, rank_col)


def lookup_with_default(df: DataFrame, lookup: DataFrame, key: str, value: str,
                        default) -> DataFrame:
    """Left join a unique-keyed lookup and replace a missing value with ``default``.

    The lookup must be unique on ``key``; the planner broadcasts it when its size statistics are
    below the broadcast threshold and shuffles both sides otherwise.
    """
    slim = lookup.select(key, value)
    return df.join(slim, key, "left").withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def subtract_rows(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop every row of ``left`` that has a match in ``right``; duplicates of the rest stay."""
    cond = [left[c].eqNullSafe(right[c]) for c in cols]
    return left.join(right.select(*cols).distinct(), cond, "left_anti")


def row_number_of_scan() -> Column:
    """A number for each row of a Parquet scan: its file's name and place in it, hashed.

    It does not depend on how Spark cuts the files into partitions, and tells repeated rows apart.
    """
    return F.xxhash64("_metadata.file_name", "_metadata.row_index")


def uniform(key: Column, seed: int) -> Column:
    """A number from 0 to below 1 that depends on the key and the seed only."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (such as a grand total) to every row of ``df``.

    ``totals`` must be a global aggregate, so it holds exactly one row; it is broadcast and joined
    on a constant key, which keeps ``df`` where it is instead of moving it to one partition the
    way an unpartitioned window would.
    """
    key = "_attach_key"
    one = F.broadcast(totals.withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(one, key).drop(key)


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "n") -> DataFrame:
    return df.groupBy(*_cols(key)).agg(F.count(F.lit(1)).alias(name))


def share_of_total(df: DataFrame, count_col: str, name: str = "share",
                   group: str | Sequence[str] | None = None) -> DataFrame:
    """Add ``count / total`` where the total runs over the group (or the whole, small, table)."""
    w = Window.partitionBy(*_cols(group))
    return df.withColumn(name, F.col(count_col) / F.sum(count_col).over(w))


def equal_width_histogram(df: DataFrame, value: str, group: str | Sequence[str], bins: int) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins between each group's min and max.

    The bounds are one aggregate per group joined back; a value falls in
    ``floor((v - lo) / width) + 1`` capped at ``bins``; when all values are equal they are in bin 1.
    Every bin 1..bins appears, empty ones with n = 0.
    """
    keys = _cols(group)
    bounds = df.groupBy(*keys).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = df.join(bounds, keys).withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col(value) - F.col("lo")) / width).cast("int") + 1, F.lit(bins))))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (grid.join(counts, keys + ["bin"], "left")
            .select(*keys, "bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
