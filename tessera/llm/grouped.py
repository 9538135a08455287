"""Running a numpy function over groups of rows without a Python call per Spark group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_groups(df: DataFrame, keys: list[str], run: Callable[[pa.Table], Iterable[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """Apply ``run`` to the rows of each group of ``keys``, all columns of a group as one table.

    Groups are sorted within their partition and cut apart in Arrow, which suits many small
    groups; callers bound the size of a group, for example with ``in_blocks``.
    """
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, keys):
            yield from run(group)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(mapped, schema)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    open_parts: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for values in columns:
            change[1:] |= values[1:] != values[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        table = pa.Table.from_batches([batch])
        for begin, end in zip(cuts, cuts[1:]):
            key = tuple(values[begin] for values in columns)
            if open_parts and key != last:
                yield pa.concat_tables(open_parts)
                open_parts = []
            open_parts.append(table.slice(begin, end - begin))
            last = key
    if open_parts:
        yield pa.concat_tables(open_parts)


def in_blocks(df: DataFrame, group: str, row: str, weight: str, limit: int, few: bool = False) -> DataFrame:
    """Cut groups whose total ``weight`` is above ``limit`` into blocks and pair the blocks up.

    Adds ``left_block`` and ``right_block`` (never smaller) and ``own_block``. Each pair of rows
    of a group meets in exactly one pair of blocks if they lie in different blocks, and in the
    pair of their block with itself otherwise, so every task sees two blocks of bounded size. ``few``
    says that there are a few thousand groups at most; then the rows aren't moved to count them.
    """
    sizes = df.groupBy(group).agg(F.ceil(F.sum(weight) / F.lit(limit)).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64(F.col(row), F.lit(11)), F.col("n_blocks")).cast("int")
    return (df.join(F.broadcast(sizes) if few else sizes, group).withColumn("own_block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .withColumn("left_block", F.least("own_block", "other"))
            .withColumn("right_block", F.greatest("own_block", "other"))
            .drop("other", "n_blocks"))
