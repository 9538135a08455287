"""Flat numpy views of many texts at once, and the word and n-gram hashes taken from them.

The texts of an Arrow batch already lie end to end in one buffer. The helpers here work on that
buffer as a whole, so no Python code runs per word or per document. Batches are cut into pieces of
a few megabytes to bound memory; a single longer text is a piece of its own.
"""

from __future__ import annotations

import ctypes
import gc
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20

# A-Z to a-z; every other byte stays as it is.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Words are runs of anything but the space and the characters 9 to 13.
WORDS = np.ones(256, dtype=bool)
WORDS[[32, 9, 10, 11, 12, 13]] = 0

_BASE = 0x9E3779B97F4A7C15
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_FIRST_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)  # masks for the first n of eight bytes
LONG_SPAN = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def tidied(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, giving its memory back to the system at the end of a task.

    Python workers live on between tasks, and what they keep would count against the next stage.
    """
    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)
    return tidy


def text_pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow array of texts into pieces ``(first row, end row, bytes, offsets)``.

    ``offsets`` has one entry more than the piece has rows; null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + piece_bytes, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        own = offsets[first:end + 1]
        yield first, end, data[own[0]:own[-1]], own - own[0]
        first = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span ``starts[i]:ends[i]``.

    All spans are read eight bytes at a time, side by side. The few long ones are hashed one by one.
    """
    sizes = ends - starts
    padded = np.append(data, np.zeros(8, np.uint8))
    eights = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    hashes = mix(sizes.astype(np.uint64) * np.uint64(_BASE) ^ eights[starts] & _FIRST_BYTES[np.minimum(sizes, 8)])
    more, read = np.flatnonzero((sizes > 8) & (sizes <= LONG_SPAN)), 8
    while len(more):
        left = np.minimum(sizes[more] - read, 8)
        hashes[more] = mix(hashes[more] ^ eights[starts[more] + read] & _FIRST_BYTES[left])
        read += 8
        more = more[sizes[more] > read]
    for i in np.flatnonzero(sizes > LONG_SPAN).tolist():
        digest = hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, np.uint64)[0]
    return hashes


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased) and, per text, the index of its first word.

    The second array has one entry more than there are texts.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = WORDS[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = inside[1:] != inside[:-1]
    cut[offsets] = True
    starts = np.flatnonzero(inside & cut[:-1])
    ends = np.flatnonzero(inside & cut[1:]) + 1
    return span_hashes(_LOWER[data], starts, ends), np.searchsorted(starts, offsets)


def rows_of(firsts: np.ndarray) -> np.ndarray:
    """The text each item belongs to, from the per-text first-item indexes."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def shingles(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each text, as ``(hashes, first index per text)``.

    A text with fewer than ``width`` words has its whole sequence as its only n-gram; a text
    without words has none. Hashes are sorted within each text.
    """
    counts = np.diff(firsts)
    rows = rows_of(firsts)
    left = firsts[1:][rows] - np.arange(len(hashes))
    grams = hashes.copy()
    for step in range(1, width):
        here = np.flatnonzero(left > step)
        grams[here] = mix(grams[here] * np.uint64(_BASE) + hashes[here + step])
    keep = (left >= width) | (left == counts[rows]) & (counts[rows] < width)
    grams, rows = grams[keep], rows[keep]
    order = np.argsort(grams)
    order = order[np.argsort(rows[order], kind="stable")]
    grams, rows = grams[order], rows[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[fresh], np.searchsorted(rows[fresh], np.arange(len(counts) + 1))
