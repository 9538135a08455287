"""Splitting texts for byte-level BPE, and encoding each distinct piece only once.

Byte-level BPE cuts a text into contractions, words, numbers and symbol runs, each with one space
before it, and white space, and merges bytes within these pieces only. The split is done here on
all texts of an Arrow batch at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tessera.llm.flat import span_hashes

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
CACHE_LIMIT = 3_000_000  # distinct pieces remembered in a task


class Splitter:
    """Finds where pieces start. ``special`` is a text that is always a piece of its own."""

    def __init__(self, special: bytes = b""):
        self.special = special
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.rule = ByteLevel(add_prefix_space=False, use_regex=True)
        self._learn(range(128))

    def _learn(self, points) -> None:
        """Classify characters as the library does: what joins a letter is a letter, and so on."""
        for point in points:
            joins = [len(self.rule.pre_tokenize_str(c + chr(point))) == 1 for c in "a1!"]
            self.kinds[point] = [LETTER, NUMBER, OTHER][joins.index(True)] if any(joins) else SPACE

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        kind = self.kinds[data]
        heads = np.flatnonzero(data >= 0xC0)
        if len(heads):
            wide = np.append(data, np.zeros(3, np.uint8)).astype(np.int64)
            size = 2 + (data[heads] >= 0xE0) + (data[heads] >= 0xF0).astype(np.int64)
            point = wide[heads] & np.array([0, 0, 0x1F, 0x0F, 0x07])[size]
            for step in (1, 2, 3):
                more = size > step
                point[more] = point[more] << 6 | wide[heads[more] + step] & 0x3F
            point = np.where((point < 0x110000) & ((point < 0xD800) | (point > 0xDFFF)), point, 0xFFFD)
            new = self.kinds[point] == UNKNOWN
            if new.any():
                self._learn(np.unique(point[new]).tolist())
            for step in range(4):
                part = (size > step) & (heads + step < len(data))
                kind[heads[part] + step] = self.kinds[point[part]]
        return kind

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all pieces, and whether each is the special text."""
        n = len(data)
        if not n:
            none = np.zeros(0, np.int64)
            return none, none, none.astype(bool)
        cut = np.zeros(n + 3, bool)
        cut[offsets] = True
        cut[n:] = True
        specials = self._specials(data, offsets)
        for at in specials:
            cut[[at, at + len(self.special)]] = True
        kind = self._kinds_of(data)
        start = np.ones(n + 3, bool)
        start[1:n] = (kind[1:] != kind[:-1]) | cut[1:n]
        runs = np.flatnonzero(start[:n])
        ends = np.append(runs[1:], n)

        # White space before other text gives up its last character: a plain space joins what follows.
        blank = np.flatnonzero((kind[runs] == SPACE) & ~cut[ends])
        last = ends[blank] - 1
        for _ in range(3):
            last = last - ((data[last] & 0xC0) == 0x80)
        start[last] = True
        start[ends[blank][data[last] == 32]] = False

        # Contractions: an apostrophe on its own, with the letters that complete it.
        marks = runs[(data[runs] == 39) & (ends == runs + 1)]
        marks = marks[start[marks] & ~cut[marks + 1]]
        after = np.append(data, np.zeros(3, np.uint8))
        one, two = after[marks + 1], after[marks + 2]
        short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
        pair = one.astype(np.int64) << 8 | two
        long = np.isin(pair, [int.from_bytes(p, "big") for p in (b"re", b"ve", b"ll")]) & ~cut[marks + 2]
        start[marks[short | long] + 1] = False
        start[marks[short] + 2] = True
        start[marks[long] + 3] = True

        for at in specials:
            start[at:at + len(self.special)] = False
            start[[at, at + len(self.special)]] = True
        starts = np.flatnonzero(start[:n])
        return starts, np.append(starts[1:], n), np.isin(starts, specials)

    def _specials(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        found, raw, at = [], data.tobytes() if self.special else b"", 0
        while self.special and (at := raw.find(self.special, at)) >= 0:
            row = np.searchsorted(offsets, at, "right")
            inside = at + len(self.special) <= offsets[row]
            if inside:
                found.append(at)
            at += len(self.special) if inside else 1
        return np.array(found, np.int64)


class PieceEncoder:
    """Encodes texts piece by piece, remembering the ids of pieces seen before.

    ``encode`` takes the bytes of distinct pieces, end to end, with their offsets, and returns all
    ids, end to end, with the number of ids of each piece.
    """

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
                 special: bytes = b"", special_id: int = -1):
        self.splitter, self.encode, self.special_id = Splitter(special), encode, special_id
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat, self.n_ids = np.zeros(0, np.int32), 0

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the first of each text (one more than texts)."""
        starts, ends, special = self.splitter.split(data, offsets)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        ends = np.where(special, starts + 1, ends)  # its id is put in later
        hashes, where, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > CACHE_LIMIT:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            self._add(data, starts[where[new]], ends[where[new]], hashes[new], at[new])
            at = np.searchsorted(self.known, hashes)
        counts = self.count[at][back]
        first = self.first[at][back]
        stops = np.cumsum(counts)
        ids = self.flat[np.repeat(first - stops + counts, counts) + np.arange(stops[-1])]
        if special.any():
            ids, counts = self._with_specials(ids, counts, stops, special)
            stops = np.cumsum(counts)
        return ids, np.append(0, stops)[np.searchsorted(starts, offsets)]

    def _with_specials(self, ids, counts, stops, special):
        drop = np.repeat(special, counts)
        kept = np.where(special, 0, counts)
        places = (np.cumsum(kept))[special]
        return np.insert(ids[~drop], places, self.special_id), np.where(special, 1, counts)

    def _add(self, data, starts, ends, hashes, at) -> None:
        sizes = ends - starts
        bounds = np.append(0, np.cumsum(sizes))
        own = data[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])]
        ids, counts = self.encode(own, bounds)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, self.n_ids + np.cumsum(counts) - counts)
        self.count = np.insert(self.count, at, counts)
        self.flat = np.concatenate([self.flat, ids.astype(np.int32)])
        self.n_ids += len(ids)
