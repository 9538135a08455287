"""The k-th largest value of a column, found without sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 4096


def kth_largest(df: DataFrame, column: str, k: int) -> float | None:
    """The exact ``k``-th largest value of a double column; None if it has fewer values.

    Counts the values in equal-width bins, then does the same within the one bin that holds the
    answer, until that bin holds a single value. Each step returns at most ``BINS`` counts.
    """
    low, high, n = df.where(F.col(column).isNotNull()).agg(F.min(column), F.max(column), F.count(column)).first()
    if k < 1 or k > n:
        return None
    inside = df.select(column).where(F.col(column).isNotNull())
    while low < high:
        width = (high - low) / BINS
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(BINS - 1)) if width else F.lit(0)
        bins = (inside.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                .orderBy(F.desc("bin")).collect())
        for row in bins:
            if row.n >= k:
                break
            k -= row.n
        if (row.low, row.high) == (low, high):
            return _kth_distinct(inside, column, low, high, k)
        low, high = row.low, row.high
    return low


def _kth_distinct(inside: DataFrame, column: str, low: float, high: float, k: int) -> float:
    """For values so close that bins of doubles no longer part them: count each distinct value."""
    counts = inside.where(F.col(column).between(low, high)).groupBy(column).count().orderBy(F.desc(column))
    for value, n in counts.toLocalIterator():
        if n >= k:
            return value
        k -= n
    return low
