"""Byte-level BPE encoding and decoding with batched numpy merges.

The symbols of many words lie in one flat array. Each round looks up the rank of every changed
pair by binary search over the sorted pair keys, finds the lowest rank of each word, and merges
all its occurrences; words without a pair to merge are done.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value
from tessera.llm import flat, pretokens

PIECE_BYTES = 1 << 20  # text encoded at a time
_NEVER = np.int64(2**62)


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Bpe:
    """A byte-level BPE vocabulary, read from the tokenizer file of a public format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, characters = spec["model"]["vocab"], _byte_characters()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special, self.special_id = next(((t.encode(), i) for t, i in added.items()), (b"", -1))
        self.size = max([*vocabulary.values(), *added.values()]) + 1
        self.byte_ids = np.zeros(256, np.int32)
        tokens = [b""] * self.size
        for token, number in vocabulary.items():
            tokens[number] = bytes(characters[c] for c in token)
            if len(token) == 1:
                self.byte_ids[characters[token]] = number
        for token, number in added.items():
            tokens[number] = token.encode()
        self.token_bytes = tokens
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.merged = keys[order], order, pairs[:, 2].astype(np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NEVER)

    def encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of each piece; pieces are not empty."""
        symbols = self.byte_ids[data]
        word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        ranks = np.full(len(symbols), _NEVER)
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        done_words, done_symbols = [], []
        while len(symbols):
            heads = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(heads, append=len(word))
            lowest = np.minimum.reduceat(ranks, heads)
            if not (lowest < _NEVER).all():
                active = np.repeat(lowest < _NEVER, lengths)
                done_words.append(word[~active])
                done_symbols.append(symbols[~active])
                symbols, word, ranks = symbols[active], word[active], ranks[active]
                lengths, lowest = lengths[lowest < _NEVER], lowest[lowest < _NEVER]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # In a row of equal symbols hits overlap: every other one counts, from the left.
            place = np.arange(len(hits))
            fresh = np.diff(hits, prepend=-2) > 1
            hits = hits[(place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            moved = hits - np.arange(len(hits))  # where the merged symbols are without the dropped ones
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            redo = np.unique(np.concatenate([moved, moved[moved > 0] - 1]))
            ranks[redo] = _NEVER
            redo = redo[redo < len(word) - 1]
            redo = redo[word[redo] == word[redo + 1]]
            ranks[redo] = self.rank(symbols[redo], symbols[redo + 1])
        words, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        return symbols[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(offsets) - 1)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every text.

    ``docs`` has ``doc_id`` and ``text``; ``path`` names a byte-level BPE file readable by the
    driver. Returns one row per input row: ``doc_id``, ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit integers). The file's special text, such as an end-of-text mark, becomes its own
    id wherever it occurs. Null and empty texts have no ids. An empty input gives an empty result.
    """
    _ship()
    bpe = Bpe(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pretokens.PieceEncoder(bpe.encode_pieces, bpe.special, bpe.special_id)
        for batch in batches:
            for first, end, data, offsets in flat.text_pieces(batch.column("text"), PIECE_BYTES):
                ids, firsts = encoder(data, offsets)
                packed = pa.Array.from_buffers(pa.binary(), end - first, [
                    None, pa.py_buffer((firsts * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch([batch.column("doc_id").slice(first, end - first), pa.array(np.diff(firsts)), packed],
                                      names=["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(flat.tidied(run), "doc_id bigint, n_tokens bigint, ids binary")


def decode(ids: Column, path: str) -> Column:
    """The text of packed token ids; bytes that are not valid UTF-8 become replacement characters."""
    _ship()
    tokens = Bpe(path).token_bytes

    @F.arrow_udf("string")
    def run(packed: pa.Array) -> pa.Array:
        texts = (b"".join(map(tokens.__getitem__, np.frombuffer(p.as_py() or b"", "<u4").tolist())) for p in packed)
        return pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())
    return run(ids)


def _ship() -> None:
    for module in (flat.__name__, pretokens.__name__, __name__):
        ship_by_value(module)
