"""A minimal perfect hash for a fixed set of 64-bit keys.

Keys are thrown at a bit array of twice their number. Those that land alone own their bit, the
others go on to the next, smaller array. A key's number is the count of set bits before its own,
so n keys get the numbers 0 to n - 1 at about five bits each.
"""

from __future__ import annotations

import numpy as np

from tessera.llm.flat import mix

_STEP = 0xD1342543DE82EF95


def build(keys: np.ndarray) -> list[np.ndarray]:
    """The bit arrays for distinct ``keys``, as boolean arrays."""
    levels, left = [], keys.astype(np.uint64)
    while len(left):
        size = 2 * len(left) + 1
        places = _places(left, len(levels), size)
        hits = np.bincount(places, minlength=size)
        levels.append(hits == 1)
        left = left[hits[places] != 1]
    return levels


def numbers(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of each key. A key that is not in the set gets any number, or -1."""
    keys = keys.astype(np.uint64)
    out = np.full(len(keys), -1, np.int64)
    open_keys, before = np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        ranks = np.cumsum(bits)
        places = _places(keys[open_keys], level, len(bits))
        hit = bits[places]
        out[open_keys[hit]] = before + ranks[places[hit]] - 1
        open_keys = open_keys[~hit]
        before += int(ranks[-1])
    return out


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(_STEP * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)
