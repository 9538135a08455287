"""Removing passages that already occur in an earlier document, found with suffix arrays.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a document with a smaller
id. All strings of that length that could be equal are brought together first: neighbouring strings
whose smallest short substring (by hash) is the same form one stretch of text, and equal strings
always fall under the same short substring. Stretches whose substring occurs in one document only are
dropped; the others go to the shard of their substring.

Each shard builds the suffix array of the strings in its distinct stretches, as deep as they are long.
Strings that are equal are neighbours in it, and the smallest document id among them decides for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value
from tessera.llm import flat, shared_keys, suffix_array

LENGTH = 50  # bytes of the strings compared
SHORT = 16  # bytes of the substrings that bring them together; two hashed words
SPLIT = 8  # shards per shuffle partition, sorted one after the other
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
# One row per piece of text and shuffle partition; each array has an entry per shard of the partition.
_STRETCHES = "part int, doc_id array<binary>, start array<binary>, size array<binary>, text array<binary>"


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document without the passages of earlier ones.

    ``docs`` has ``doc_id`` (unique) and ``text``. Texts are compared as UTF-8 bytes, and all strings
    are judged on the input. Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes, end to end, as binary). A
    null text is empty. Documents without an id keep all their text and take none from others; rows
    that repeat a document in full count once. An empty input gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    return texts.join(repeated_spans(texts), "doc_id", "left").withColumn("rest", _rest(F.col("text"), F.col("spans"))) \
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "rest") \
        .select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("rest.kept")).alias("n_removed"),
                "rest.n_spans", "rest.kept")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with all their columns, their texts cut as ``remove_repeats`` cuts them.

    Characters of which a cut leaves a part are dropped, ``n_chars`` follows the text if there is such
    a column, and documents of which nothing is left go.
    """
    rows, text = docs.select(F.struct("*").alias("document"), "doc_id"), F.col("document.text")
    cut = (rows.join(repeated_spans(docs.select("doc_id", "text")), "doc_id", "left")
           .withColumn("rest", F.when(F.col("spans").isNotNull(), _rest(text, F.col("spans")))))
    new = {"text": F.when(F.col("spans").isNull(), text).otherwise(F.col("rest.text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length(new["text"]).cast(docs.schema["n_chars"].dataType)
    return cut.where("spans is null or rest.text <> ''").select(
        *[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def _rest(text: Column, spans: Column) -> Column:
    """The bytes outside the spans, as they are and as valid text, and the number of removed runs."""
    _ship()

    @F.arrow_udf("struct<kept: binary, text: string, n_spans: bigint>")
    def run(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        kept, n_spans = [], []
        for text, spans in zip(texts.cast(pa.binary()), all_spans):
            data = np.frombuffer(text.as_py() or b"", np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            if spans.is_valid:
                bounds = np.concatenate([np.frombuffer(s, np.int32) for s in spans.as_py()]).reshape(-1, 2)
                np.add.at(change, np.minimum(bounds[:, 0], len(data)), 1)
                np.add.at(change, np.minimum(bounds[:, 1], len(data)), -1)
            gone = np.cumsum(change)[:-1] > 0
            kept.append(data[~gone].tobytes())
            n_spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()),
                                           pa.array(n_spans, pa.int64())], ["kept", "text", "n_spans"])
    return run(text, spans)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """The byte ranges to remove, per document: ``doc_id`` and ``spans`` (packed begins and ends)."""
    _ship()
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, end, data, offsets in flat.text_pieces(batch.column("text")):
                _, _, key, row = stretches(data, offsets)
                order = np.lexsort((key, row))
                key, row = key[order], row[order]
                fresh = np.ones(len(key), bool)
                fresh[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
                yield shared_keys.send(key[fresh], row[fresh], ids[first:end], np.zeros(end - first, np.int32), parts)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            ids, _, found = shared_keys.unpacked(batches, 8)
            order = np.argsort(ids, kind="stable")
            ids, found = ids[order], found[order] & np.uint64(2**56 - 1)
            heads = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
            offsets = np.append(heads, len(ids)) * 8
            packed = pa.Array.from_buffers(pa.large_binary(), len(heads), [None, pa.py_buffer(offsets), pa.py_buffer(found)])
            for begin in range(0, len(heads), 5000):
                yield pa.record_batch([pa.array(ids[heads[begin:begin + 5000]]), packed[begin:begin + 5000].cast(pa.binary())],
                                      names=["doc_id", "shared"])

    known = texts.where("doc_id is not null")
    shared = (known.mapInArrow(flat.tidied(keys), shared_keys.SCHEMA).repartitionById(parts, F.col("part"))
              .mapInArrow(flat.tidied(shared_keys.keep_shared(parts)), shared_keys.SCHEMA).repartitionById(parts, F.col("part"))
              .mapInArrow(gather, "doc_id bigint, shared binary"))
    found = (texts.join(shared, "doc_id", "left").select("doc_id", "text", "shared")
             .mapInArrow(flat.tidied(_to_shards(parts)), _STRETCHES).repartitionById(parts, F.col("part"))
             .mapInArrow(flat.tidied(_judge), "doc_id bigint, span binary"))
    return found.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and size of each stretch of text, the hash that names it, and its row.

    A stretch covers neighbouring strings of ``LENGTH`` bytes with the same smallest hash of ``SHORT``
    bytes, so it overlaps the next one by ``LENGTH`` - 1 bytes.
    """
    n = len(data)
    windows = np.diff(offsets) - LENGTH + 1
    rows = np.flatnonzero(windows > 0)
    if not len(rows):
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none
    padded = np.append(data, np.zeros(LENGTH, np.uint8))
    eights = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (n + LENGTH - 7,), (1,))
    low = eights[:n] * _FACTORS[0]
    low = (low ^ (low >> np.uint64(29)) ^ eights[8:n + 8]) * _FACTORS[1]
    low ^= low >> np.uint64(32)
    low = np.append(low * _FACTORS[0], np.full(LENGTH, 2**64 - 1, np.uint64))
    width, span = LENGTH - SHORT + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:len(low) - (width - span)], low[width - span:]) if span < width else low

    change = np.ones(n + 1, bool)
    change[1:n] = low[1:n] != low[:n - 1]
    change[offsets[rows]] = True
    ends = offsets[rows] + windows[rows]
    change[ends] = True
    inside = np.zeros(n + 1, np.int32)
    np.add.at(inside, offsets[rows], 1)
    np.add.at(inside, ends, -1)
    bounds = np.flatnonzero(change)
    starts = bounds[:-1][np.cumsum(inside)[bounds[:-1]] > 0]
    stops = bounds[np.searchsorted(bounds, starts) + 1]
    return starts, stops - starts + LENGTH - 1, low[starts], np.searchsorted(offsets, starts, "right") - 1


def _to_shards(parts: int):
    """Send the stretches of each document whose key is shared to the shard of the key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            batch = batch.filter(batch.column("shared").is_valid())
            if not batch.num_rows:
                continue
            ids, wanted = batch.column("doc_id").to_numpy(), batch.column("shared")
            for first, end, data, offsets in flat.text_pieces(batch.column("text")):
                start, size, key, row = stretches(data, offsets)
                lists = [np.frombuffer(w.as_buffer(), np.uint64) for w in wanted.slice(first, end - first)]
                owner = np.repeat(np.arange(end - first), [len(w) for w in lists]).astype(np.uint64)
                known = flat.mix(np.concatenate(lists) + (owner << np.uint64(56)) + owner)
                own = row.astype(np.uint64)
                keep = np.isin(flat.mix(shared_keys.shared_form(key, parts) + (own << np.uint64(56)) + own), known)
                shard = (flat.mix(key[keep]) % np.uint64(parts * SPLIT)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                shard, start, size, row = shard[order], start[keep][order], size[keep][order], row[keep][order]
                bounds = np.searchsorted(shard, np.arange(parts * SPLIT + 1))
                used = np.flatnonzero(bounds[SPLIT::SPLIT] > bounds[:-SPLIT:SPLIT])
                cuts = [slice(bounds[i], bounds[i + 1]) for p in used for i in range(p * SPLIT, (p + 1) * SPLIT)]
                begin = (start - offsets[row]).astype(np.int32)
                columns = ([ids[first:end][row[c]].tobytes() for c in cuts], [begin[c].tobytes() for c in cuts],
                           [size[c].astype(np.int32).tobytes() for c in cuts],
                           [packer.compress(_gather(data, start[c], size[c]).tobytes()) for c in cuts])
                each = pa.array(np.arange(len(used) + 1) * SPLIT, pa.int32())
                yield pa.record_batch([pa.array(used, pa.int32()),
                                       *(pa.ListArray.from_arrays(each, pa.array(c, pa.binary())) for c in columns)],
                                      names=["part", "doc_id", "start", "size", "text"])
    return run


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find, for each stretch of a shard, the strings that an earlier document has too."""
    shards: dict[tuple[int, int], list[tuple]] = {}
    for batch in batches:
        for part, *columns in zip(*(c.to_pylist() for c in batch.columns)):
            for shard, packed in enumerate(zip(*columns)):
                if packed[0]:
                    shards.setdefault((part, shard), []).append(packed)
    for shard in list(shards):
        yield from _judge_shard(*(np.concatenate(c) for c in zip(*map(_unpack, shards.pop(shard)))))


def _unpack(packed: tuple[bytes, bytes, bytes, bytes]) -> tuple[np.ndarray, ...]:
    """The stretches of one piece: document, start, size and hash of each, then its distinct texts."""
    sizes = np.frombuffer(packed[2], np.int32).astype(np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed[3], max_output_size=int(ends[-1])), np.uint8)
    hashes = flat.span_hashes(data, ends - sizes, ends)
    unique, kept = np.unique(hashes, return_index=True)
    return (np.frombuffer(packed[0], np.int64), np.frombuffer(packed[1], np.int32), sizes, hashes,
            unique, sizes[kept], _gather(data, (ends - sizes)[kept], sizes[kept]))


def _judge_shard(docs, starts, sizes, hashes, names, name_sizes, texts) -> Iterator[pa.RecordBatch]:
    unique, kept = np.unique(names, return_index=True)
    sizes_of = name_sizes[kept]
    text = _gather(texts, (np.cumsum(name_sizes) - name_sizes)[kept], sizes_of)
    begins = np.cumsum(sizes_of) - sizes_of

    stretch = np.searchsorted(unique, hashes)
    earliest = np.full(len(unique), 2**63 - 1, np.int64)
    np.minimum.at(earliest, stretch, docs)
    # Only strings that end within their stretch count.
    windows = sizes_of - LENGTH + 1
    strings = np.repeat(begins - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    first_doc = np.zeros(len(text), np.int64)
    first_doc[strings] = np.repeat(earliest, windows)
    order = suffix_array.suffix_array(text, strings, LENGTH)
    same = suffix_array.prefix_hashes(text, LENGTH)[order]
    heads = np.flatnonzero(np.concatenate(([True], same[1:] != same[:-1])))
    first_doc[order] = np.repeat(np.minimum.reduceat(first_doc[order], heads), np.diff(heads, append=len(order)))

    for begin in range(0, len(docs), 100_000):
        some = slice(begin, begin + 100_000)
        windows = sizes[some] - LENGTH + 1
        place = np.repeat(np.arange(len(windows)), windows)
        step = np.arange(len(place)) - np.repeat(np.cumsum(windows) - windows, windows)
        seen = first_doc[begins[stretch[some]][place] + step] < docs[some][place]
        edge = np.diff(seen.astype(np.int8), prepend=0)
        edge[1:][(place[1:] != place[:-1]) & seen[1:]] = 1
        heads = np.flatnonzero(edge == 1)
        last = seen & np.append((place[1:] != place[:-1]) | ~seen[1:], True)
        tails = np.flatnonzero(last)
        at = place[heads]
        spans = np.column_stack([starts[some][at] + step[heads], starts[some][at] + step[tails] + LENGTH]).astype(np.int32)
        ids = docs[some][at]
        by_doc = np.argsort(ids, kind="stable")
        ids, spans = ids[by_doc], spans[by_doc]
        cuts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1]))) if len(ids) else np.zeros(0, np.int64)
        packed = pa.Array.from_buffers(pa.binary(), len(cuts), [
            None, pa.py_buffer((np.append(cuts, len(ids)) * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(spans))])
        yield pa.record_batch([pa.array(ids[cuts]), packed], names=["doc_id", "span"])


def _ship() -> None:
    for module in (flat.__name__, shared_keys.__name__, suffix_array.__name__, __name__):
        ship_by_value(module)
