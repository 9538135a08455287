"""Finding the keys that two or more texts share, without a row per key.

Keys travel in packed columns, one row per piece of text and partition: every key goes to the
partition of its hash range, which sees all texts that have it. Keys found in one text only are
dropped there, and the others go back to the partition of their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tessera.llm import flat

LOW = np.uint64(2**40 - 1)
SCHEMA = ("part int, doc_id array<bigint>, text_id array<bigint>, size array<int>, "
          "count array<int>, grams binary")


def send(keys: np.ndarray, rows: np.ndarray, ids: np.ndarray, sizes: np.ndarray, parts: int) -> pa.RecordBatch:
    """Send distinct keys of each text, sorted by text, to the partitions of their hash ranges."""
    return by_part((keys >> np.uint64(40)) % np.uint64(parts), keys & LOW, rows, ids, sizes, parts, 5)


def shared_form(keys: np.ndarray, parts: int) -> np.ndarray:
    """Keys as they come back, without the leading count of texts."""
    return ((keys >> np.uint64(40)) % np.uint64(parts) % np.uint64(65536) << np.uint64(40)) | keys & LOW


def by_part(part, keys, rows, ids, sizes, parts, key_bytes):
    """One row per partition with the keys that belong there, listed text by text."""
    order = np.argsort(part.astype(np.uint16) if parts < 65536 else part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    keys, rows = keys[order], rows[order]
    packed = np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :key_bytes]
    columns = [], [], [], [], [], []
    for p in range(parts):
        begin, end = bounds[p], bounds[p + 1]
        if begin < end:
            heads = np.flatnonzero(np.diff(rows[begin:end], prepend=-1))
            texts = rows[begin:end][heads]
            for column, value in zip(columns, (p, None, ids[texts], sizes[texts],
                                               np.diff(heads, append=end - begin), packed[begin:end].tobytes())):
                column.append(value)
    return packed_rows(*columns)


def packed_rows(part, doc_id, text_id, size, count, grams) -> pa.RecordBatch:
    lists = [pa.array([None if v is None else pa.array(v, kind) if isinstance(v, np.ndarray) else v for v in column],
                      pa.list_(kind))
             if column is not doc_id else pa.array([None if v is None else v.to_pylist() for v in column], pa.list_(kind))
             for column, kind in ((doc_id, pa.int64()), (text_id, pa.int64()), (size, pa.int32()), (count, pa.int32()))]
    return pa.record_batch([pa.array(part, pa.int32()), *lists, pa.array(grams, pa.binary())],
                           names=["part", "doc_id", "text_id", "size", "count", "grams"])


def unpacked(batches: list[pa.RecordBatch], key_bytes: int):
    """The texts, sizes and keys of exchanged rows, one entry per key."""
    ids, sizes, counts = (np.concatenate([b.column(c).flatten().to_numpy() for b in batches])
                          for c in ("text_id", "size", "count"))
    raw = np.concatenate([np.frombuffer(g.as_py(), np.uint8) for b in batches for g in b.column("grams")])
    keys = np.zeros((len(raw) // key_bytes, 8), np.uint8)
    keys[:, :key_bytes] = raw.reshape(-1, key_bytes)
    return np.repeat(ids, counts), np.repeat(sizes, counts), keys.view(np.uint64).ravel()


def keep_shared(parts: int):
    """Keep the n-grams found in two or more texts and send them back to their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[int, list[pa.RecordBatch]] = {}
        for batch in batches:
            part = batch.column("part").to_numpy()
            if (part < 0).any():
                yield batch.filter(pa.array(part < 0))
            for p in np.unique(part[part >= 0]):
                gathered.setdefault(int(p), []).append(batch.filter(pa.array(part == p)))
        for p, own in gathered.items():
            ids, sizes, keys = unpacked(own, 5)
            order = np.lexsort((ids, keys))
            ids, sizes, keys = ids[order], sizes[order], keys[order]
            fresh = np.ones(len(keys), bool)
            fresh[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
            ids, sizes, keys = ids[fresh], sizes[fresh], keys[fresh]
            heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            texts = np.diff(heads, append=len(keys))
            texts = np.repeat(texts, texts)
            keep = texts > 1
            # Rare first: the number of texts leads the key.
            ranked = (np.minimum(texts, 255).astype(np.uint64) << np.uint64(56)) | np.uint64(p % 65536 << 40) | keys
            ids, sizes, ranked = ids[keep], sizes[keep], ranked[keep]
            if len(ids):
                unique, rows = np.unique(ids, return_inverse=True)
                size_of = np.zeros(len(unique), np.int32)
                size_of[rows] = sizes
                order = np.argsort(rows, kind="stable")
                yield by_part((flat.mix(unique.view(np.uint64)) % np.uint64(parts))[rows[order]], ranked[order],
                               rows[order], unique, size_of, parts, 8)
    return run
