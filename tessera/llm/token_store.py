"""Token ids in binary files with constant-time access by document key.

A store is a set of shards, in ascending order of document id. Each shard has a payload file with
nothing but ids (unsigned integers, two or four bytes each, little-endian), so that a training job
can map it as one array, and an index file:

    8 bytes   length of the header
    header    JSON: id_bytes, n_rows, n_null_keys and the sizes of the hash levels
    levels    the bit arrays of a minimal perfect hash of the distinct document ids, packed
    slots     per distinct id: a 32-bit fingerprint, and the row of its first document (64 bits)
    offsets   per row: where its ids begin in the payload, and one end (64 bits)

A third file lists the document id of each row (64 bits, zero for null), for reading a shard through.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.functions.shipping import ship_by_value
from tessera.llm import flat, perfect_hash, pretokens, remote
from tessera.llm.stored import stored
from tessera.session import output_path

PIECE_BYTES = 1 << 20  # text encoded at a time
READ_BYTES = 32 << 20  # payload read at once


class LibraryEncoder:
    """Encodes pieces of text with the ``tokenizers`` library."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special_id, token = next(((i, str(t.content)) for i, t in added.items()), (-1, ""))
        self.special = token.encode()

    def encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw, bounds = data.tobytes(), offsets.tolist()
        pieces = [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]
        if not self.special:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found])
        # One call for all pieces: the library never merges across its special tokens.
        joined = self.special.decode().join(pieces)
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(ids == self.special_id)
        return ids[ids != self.special_id], np.diff(np.concatenate(([-1], ends, [len(ids)]))) - 1


def write_store(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode all texts, each followed by ``end_id``, and write them as a store.

    ``docs`` has ``doc_id`` and ``text``; null and empty texts have the end id only. Rows that repeat
    an id follow each other, and null ids come first. There is one shard per shuffle partition at
    most. Returns the manifest: ``shard``, ``path``, ``n_rows`` and ``n_ids``. Tasks write to names
    of their own, so files left by a lost executor are never listed.
    """
    for module in (flat, perfect_hash, pretokens, remote):
        ship_by_value(module.__name__)
    ship_by_value(__name__)
    spark = docs.sparkSession
    folder = folder or output_path(spark, "token-store")
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    wide = max(Tokenizer.from_str(spec).get_vocab_size(), end_id + 1) > 1 << 16
    kind = np.dtype("<u4" if wide else "<u2")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / shards for i in range(1, shards)]
    bounds = np.unique(docs.approxQuantile("doc_id", steps, 0.1 / shards) if steps else []).astype(np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = LibraryEncoder(spec)
        encoder = pretokens.PieceEncoder(library.encode_pieces, library.special, library.special_id)
        for batch in batches:
            keys = batch.column("doc_id")
            shard = np.searchsorted(bounds, keys.fill_null(-2**63).to_numpy(), "right").astype(np.int32)
            for first, end, data, offsets in flat.text_pieces(batch.column("text"), PIECE_BYTES):
                ids, firsts = encoder(data, offsets)
                ids = np.insert(ids, firsts[1:], end_id).astype(kind)
                starts = (firsts + np.arange(len(firsts))) * kind.itemsize
                packed = pa.Array.from_buffers(pa.binary(), end - first, [
                    None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.record_batch([pa.array(shard[first:end]), keys.slice(first, end - first), packed],
                                      names=["shard", "doc_id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes, shard, path = [], [], None, f"{folder}/shard-{uuid.uuid4().hex}"
        payload = None
        for batch in batches:
            if batch.num_rows:
                payload = payload or remote.create(path + ".ids")
                shard = batch.column("shard")[0].as_py()
                keys.append(batch.column("doc_id"))
                for ids in batch.column("ids"):
                    payload.write(ids.as_buffer())
                    sizes.append(len(ids.as_buffer()) // kind.itemsize)
        if payload:
            payload.close()
            keys = pa.chunked_array(keys)
            with remote.create(path + ".index") as index:
                index.write(_index(keys, np.array(sizes), kind.itemsize))
            with remote.create(path + ".keys") as listed:
                listed.write(keys.fill_null(0).to_numpy().astype("<i8").tobytes())
            yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([path]), pa.array([len(sizes)]),
                                   pa.array([sum(sizes)])], names=["shard", "path", "n_rows", "n_ids"])

    encoded = docs.select("doc_id", "text").mapInArrow(flat.tidied(encode), "shard int, doc_id bigint, ids binary")
    return stored(encoded.repartitionById(shards, F.col("shard")).sortWithinPartitions(F.asc_nulls_first("doc_id"))
                  .mapInArrow(write, "shard int, path string, n_rows bigint, n_ids bigint"), "token-manifest")


def _index(keys: pa.ChunkedArray, sizes: np.ndarray, id_bytes: int) -> bytes:
    n_null = keys.null_count
    unique, rows = np.unique(keys.slice(n_null).to_numpy(), return_index=True)
    levels = perfect_hash.build(unique.view(np.uint64))
    places = perfect_hash.numbers(levels, unique.view(np.uint64))
    slots = np.zeros(len(unique), [("print", "<u4"), ("row", "<i8")])
    slots["print"][places], slots["row"][places] = fingerprint(unique), rows + n_null
    header = json.dumps({"id_bytes": id_bytes, "n_rows": len(sizes), "n_null_keys": n_null,
                         "levels": [len(level) for level in levels]}).encode()
    return b"".join([len(header).to_bytes(8, "little"), header, *(np.packbits(level).tobytes() for level in levels),
                     slots.tobytes(), np.append(0, np.cumsum(sizes)).astype("<i8").tobytes()])


def fingerprint(keys: np.ndarray) -> np.ndarray:
    """32 bits of a key that tell whether a slot is its own."""
    return (flat.mix(keys.view(np.uint64) ^ np.uint64(0xA5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """One shard opened for reading."""

    def __init__(self, path: str):
        with remote.open_at(path + ".index") as file:
            raw = file.read()
        size = int.from_bytes(raw[:8], "little")
        header, at = json.loads(raw[8:8 + size]), 8 + size
        self.levels = []
        for bits in header["levels"]:
            packed = np.frombuffer(raw, np.uint8, -(-bits // 8), at)
            self.levels.append(np.unpackbits(packed, count=bits).astype(bool))
            at += len(packed)
        n_slots = sum(int(level.sum()) for level in self.levels)
        self.slots = np.frombuffer(raw, [("print", "<u4"), ("row", "<i8")], n_slots, at)
        self.offsets = np.frombuffer(raw, "<i8", header["n_rows"] + 1, at + self.slots.nbytes)
        self.kind = np.dtype(f"<u{header['id_bytes']}")
        self.n_rows, self.n_null = header["n_rows"], header["n_null_keys"]
        self.payload, self.listed = remote.open_at(path + ".ids"), remote.open_at(path + ".keys")

    def keys(self, first: int, end: int) -> np.ndarray:
        """The document ids of the rows from ``first`` to before ``end``."""
        return np.frombuffer(self.listed.read_at(8 * (end - first), 8 * first), "<i8").astype(np.int64)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The row of the first document with each key, -1 for keys that are not in the shard."""
        places = perfect_hash.numbers(self.levels, keys.view(np.uint64))
        known = places >= 0
        known[known] = self.slots["print"][places[known]] == fingerprint(keys[known])
        rows = np.full(len(keys), -1, np.int64)
        rows[known] = self.slots["row"][places[known]]
        return rows

    def ids(self, first: int, end: int) -> np.ndarray:
        """All ids of the rows from ``first`` to before ``end``."""
        begin, stop = self.offsets[first] * self.kind.itemsize, self.offsets[end] * self.kind.itemsize
        return np.frombuffer(self.payload.read_at(int(stop - begin), int(begin)), self.kind)


def read_store(manifest: DataFrame) -> DataFrame:
    """Look up every document of a store by its key.

    Returns ``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (the checksum of its ids as unsigned 32-bit integers).
    """
    for module in (flat, perfect_hash, remote):
        ship_by_value(module.__name__)
    ship_by_value(__name__)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("shard", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist()):
                shard = Shard(path)
                first = 0
                while first < shard.n_rows:
                    end = int(np.searchsorted(shard.offsets, shard.offsets[first] + READ_BYTES // shard.kind.itemsize, "right"))
                    end = min(max(end - 1, first + 1), shard.n_rows)
                    yield _documents(shard, first, end, base)
                    first = end

    n = max(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return placed.repartitionById(n, F.col("shard")).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _documents(shard: Shard, first: int, end: int, base: int) -> pa.RecordBatch:
    """Documents ``first`` to before ``end``, each found through the index by its key."""
    keys = shard.keys(first, end)
    n_null = max(shard.n_null - first, 0)
    rows = shard.rows(keys)
    rows[:n_null] = np.arange(first, first + n_null)[:end - first]
    copies = np.arange(first, end) - rows  # documents that share a key follow the first of them
    rows = rows + copies
    ids, start = shard.ids(first, end), shard.offsets[first]
    sums = [zlib.crc32(ids[a - start:b - start].astype("<u4")) for a, b in zip(shard.offsets[rows], shard.offsets[rows + 1])]
    known = pa.array(np.arange(first, end) >= shard.n_null)
    return pa.record_batch([pa.array(keys, mask=~np.asarray(known)), pa.array(shard.offsets[rows] + base),
                            pa.array(shard.offsets[rows + 1] - shard.offsets[rows]), pa.array(sums, pa.int64())],
                           names=["doc_id", "start", "n_tokens", "ids_crc32"])
