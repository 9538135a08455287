"""Embedding columns as numpy matrices, and which vectors can be compared at all."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: Column) -> Column:
    """Not null, no null or non-finite component, and not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def numbered(vectors: DataFrame, *columns: str) -> DataFrame:
    """Usable vectors with a number of their own (``node``), the named columns and ``embedding``."""
    return (vectors.where(usable(F.col("embedding")))
            .select(F.monotonically_increasing_id().alias("node"), *columns, F.col("embedding").cast("array<double>")))


def matrix(lists: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix of doubles."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first avoids overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def spherical_means(rows: np.ndarray, k: int, seed: int = 1, rounds: int = 12) -> np.ndarray:
    """Centres of ``k`` cells of unit vectors by spherical k-means."""
    random = np.random.RandomState(seed)
    centres = rows[random.choice(len(rows), k, replace=False)]
    for _ in range(rounds if k > 1 else 1):
        cells = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cells, rows)
        size = np.sqrt((sums * sums).sum(axis=1))
        centres = np.where(size[:, None] > 1e-9, sums / np.maximum(size, 1e-9)[:, None], centres)
    return centres
