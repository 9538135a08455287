"""Packed yearly series: 365 little-endian IEEE half floats per row, NaN marking a missing day.

Unpacking and packing run in ``mapInArrow``: each Arrow batch of fixed-width byte strings is
viewed as one numpy matrix, so the conversion is vectorised and never leaves the executor.
Spark has no half-float type, so values are widened to double and gaps become SQL nulls.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from tessera.functions.shipping import ship_by_value

ship_by_value(__name__)

DAYS = 365
PACKED_BYTES = DAYS * 2
QUIET_NAN = 0x7E00
BATCH_ROWS = 1000  # unpacked at a time, so that a task's memory doesn't follow the size of Arrow batches
MONTH_DAYS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BATCH_ROWS``."""
    for batch in batches:
        for begin in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(begin, BATCH_ROWS)


def _binary_matrix(col: pa.Array, width: int) -> np.ndarray:
    """View a binary column whose values all have ``width`` bytes as an (n, width) uint8 matrix."""
    n = len(col)
    if n == 0:
        return np.zeros((0, width), dtype=np.uint8)
    offset_type = np.int64 if pa.types.is_large_binary(col.type) else np.int32
    offsets = np.frombuffer(col.buffers()[1], dtype=offset_type)[col.offset: col.offset + n + 1]
    data = np.frombuffer(col.buffers()[2], dtype=np.uint8)
    return data[offsets[0]: offsets[-1]].reshape(n, width)


def _list_column(values: np.ndarray, mask: np.ndarray) -> pa.Array:
    n, width = values.shape
    flat = pa.array(values.ravel(), type=pa.float64(), mask=mask.ravel())
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, flat)


def _halves(col: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(_binary_matrix(col, PACKED_BYTES)).view("<f2")


def gap_count(vector_col: str = "vector") -> Column:
    """Number of missing days of a packed row, counted without unpacking its values."""

    @F.arrow_udf("int")
    def count(vectors: pa.Array) -> pa.Array:
        return pa.array(np.isnan(_halves(vectors)).sum(axis=1).astype(np.int32))

    return count(F.col(vector_col))


def monthly_sums(df: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Replace packed rows by ``months``: the sum and number of observed days of each month."""
    starts = np.cumsum([0, *MONTH_DAYS[:-1]])

    @F.arrow_udf("array<struct<total: double, n_days: int>>")
    def sums(vectors: pa.Array) -> pa.Array:
        values = _halves(vectors).astype(np.float64)
        observed = ~np.isnan(values)
        total = np.add.reduceat(np.where(observed, values, 0.0), starts, axis=1)
        n_days = np.add.reduceat(observed.astype(np.int32), starts, axis=1)
        months = pa.StructArray.from_arrays([pa.array(total.ravel()), pa.array(n_days.ravel())], ["total", "n_days"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * 12, pa.int32()), months)

    return df.withColumn("months", sums(F.col(vector_col))).drop(vector_col)


def unpacked_schema(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [
        StructField("vals", ArrayType(DoubleType())), StructField("n_missing", IntegerType())])


def unpack_vectors(df: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Add ``vals`` (365 doubles, null for NaN) and ``n_missing``.

    Every row must hold exactly 730 bytes; filter with :func:`packed_reason` first.
    """
    out_schema = unpacked_schema(df.schema)

    def decode(batches):
        for batch in small_batches(batches):
            halves = _halves(batch.column(vector_col)).astype(np.float64)
            mask = np.isnan(halves)
            vals = _list_column(halves, mask)
            missing = pa.array(mask.sum(axis=1).astype(np.int32))
            yield pa.RecordBatch.from_arrays(batch.columns + [vals, missing],
                                             names=batch.schema.names + ["vals", "n_missing"])

    return df.mapInArrow(decode, out_schema)


def pack_vectors(df: DataFrame, vals_col: str = "vals", vector_col: str = "vector") -> DataFrame:
    """Add ``vector``: the values as little-endian half floats, nulls written as quiet NaN 0x7E00."""
    out_schema = StructType(list(df.schema.fields) + [StructField(vector_col, BinaryType())])

    def encode(batches):
        for batch in small_batches(batches):
            lists = batch.column(vals_col)
            n = len(lists)
            flat = lists.flatten()
            values = flat.to_numpy(zero_copy_only=False).astype(np.float64)
            nulls = np.asarray(flat.is_null().to_numpy(zero_copy_only=False))
            halves = np.where(nulls, 0.0, values).astype("<f2").view("<u2")
            halves = np.where(nulls, np.uint16(QUIET_NAN), halves).astype("<u2")
            data = halves.tobytes()
            offsets = pa.array(np.arange(0, (n + 1) * PACKED_BYTES, PACKED_BYTES, dtype=np.int32))
            packed = pa.BinaryArray.from_buffers(pa.binary(), n, [None, offsets.buffers()[1],
                                                                 pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(batch.columns + [packed],
                                             names=batch.schema.names + [vector_col])

    return df.mapInArrow(encode, out_schema)


def packed_reason(vector_col: str = "vector"):
    """Why a packed row is unusable, or null: a null vector or one of another length."""
    v = F.col(vector_col)
    return (F.when(v.isNull(), F.lit("null_vector"))
            .when(F.octet_length(v) != PACKED_BYTES, F.lit("wrong_length")))
