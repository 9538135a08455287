"""Suffix arrays in numpy: of whole texts by induced sorting, and of chosen suffixes up to some depth.

Suffixes are classified as smaller or larger than the one after them. The leftmost smaller ones are
sorted first; all others follow from their order in two linear sweeps over the buckets of first
bytes. A sweep handles a whole bucket at a time: the suffixes one byte longer go to the ends of their
own buckets in one step, and those that stay in the bucket form the next wave.

Where only the first bytes of some suffixes matter, these are sorted by their first eight bytes, and then
by the next ones within each group that still holds different strings.
"""

from __future__ import annotations

import numpy as np

from tessera.llm.flat import span_hashes

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def suffix_array(text: np.ndarray, starts: np.ndarray | None = None, depth: int = 8) -> np.ndarray:
    """Start positions of all suffixes of a byte array in lexicographic order.

    With ``starts``, only the suffixes that start there, in the order of their first ``depth`` bytes (at
    least eight). Each must have so many; equal ones are neighbours.
    """
    if starts is not None:
        return _to_depth(text, starts, depth)
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if len(leftmost) > 1:
        order = _induce(text, smaller, leftmost)
        first = np.zeros(n, bool)
        first[leftmost] = True
        order = order[first[order]]  # the substrings between leftmost smaller suffixes are in order now
        ends = np.append(leftmost[1:] + 1, n)
        hashes = np.zeros(n, np.uint64)
        hashes[leftmost] = span_hashes(text, leftmost, ends)
        fresh = np.ones(len(order), bool)
        fresh[1:] = hashes[order[1:]] != hashes[order[:-1]]
        names = np.zeros(n, np.int64)
        names[order] = np.cumsum(fresh) - 1
        leftmost = leftmost[np.argsort(_ranks(names[leftmost]))]
    return _induce(text, smaller, leftmost)


def _to_depth(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    eights = _eights(text, depth, ">u8")
    first = eights[starts].astype(np.uint64)
    place = np.argsort(first)
    order, first = starts[place], first[place]
    names = prefix_hashes(text, depth)[order]
    fresh = np.ones(len(order), bool)  # whether a string differs from the one before it in the bytes read
    fresh[1:] = first[1:] != first[:-1]
    rows, read = np.arange(len(order)), 8
    while read < depth:
        # Go on with the groups that still hold different strings.
        group = np.cumsum(fresh[rows]) - 1
        unlike = np.zeros(len(rows), bool)
        unlike[1:] = names[rows[1:]] != names[rows[:-1]]
        mixed = np.zeros(len(rows), bool)
        mixed[group[unlike & ~fresh[rows]]] = True
        rows = rows[mixed[group]]
        if not len(rows):
            break
        group = np.cumsum(fresh[rows]).astype(np.uint64)
        step = (64 - int(group[-1]).bit_length()) // 8  # bytes that fit beside the number of the group
        key = (group << np.uint64(8 * step)) | (eights[order[rows] + read].astype(np.uint64) >> np.uint64(64 - 8 * step))
        place = np.argsort(key)
        order[rows], names[rows], key = order[rows[place]], names[rows[place]], key[place]
        fresh[rows[1:]] = key[1:] != key[:-1]
        read += step
    return order


def prefix_hashes(text: np.ndarray, depth: int) -> np.ndarray:
    """A 64-bit hash of the ``depth`` bytes (at least eight) from each position on."""
    eights = _eights(text, depth)
    hashes = np.zeros(len(text), np.uint64)
    for at in (*range(0, depth - 8, 8), depth - 8):
        hashes ^= eights[at:at + len(text)]
        hashes *= _FACTOR
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _eights(text: np.ndarray, beyond: int, kind: str = "u8") -> np.ndarray:
    """The eight bytes at each position as one number, with zeros after the end."""
    padded = np.append(text, np.zeros(beyond + 8, np.uint8))
    return np.lib.stride_tricks.as_strided(padded[:8].view(kind), (len(text) + beyond,), (1,))


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one is larger than the empty suffix."""
    n = len(text)
    differs = np.ones(n, bool)
    differs[:-1] = text[:-1] != text[1:]
    deciding = np.minimum.accumulate(np.where(differs, np.arange(n, dtype=np.int32), n)[::-1])[::-1]
    less = np.zeros(n, bool)
    less[:-1] = text[:-1] < text[1:]
    return less[deciding]


def _ranks(names: np.ndarray) -> np.ndarray:
    """Ranks of the suffixes of the reduced string, whose symbols are substring names.

    Its alphabet is too large for buckets, so each recursion joins the names of several neighbours, as
    many as fit into 63 bits, and names the result anew.
    """
    n, covered = len(names), 1
    while (top := int(names.max())) < n - 1:
        bits = (top + 1).bit_length()
        joined = names + 1
        for step in range(1, 63 // bits):
            joined <<= bits
            if step * covered < n:
                joined[:n - step * covered] |= names[step * covered:] + 1
        _, names = np.unique(joined, return_inverse=True)
        covered *= 63 // bits
    return names


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the order of the leftmost smaller ones."""
    n = len(text)
    counts = np.bincount(text, minlength=256)
    begins = np.cumsum(counts) - counts
    larger_counts = np.bincount(text[~smaller], minlength=256)
    out = np.zeros(n, np.int32)

    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    seed_ends = np.cumsum(np.bincount(text[leftmost], minlength=256))
    fill = begins.copy()
    _append(out, fill, np.array([n - 1], np.int32), text, 1)
    for byte in np.flatnonzero(counts):
        done = begins[byte]
        while done < fill[byte]:
            done, wave = fill[byte], out[done:fill[byte]]
            before = wave[wave > 0] - 1
            _append(out, fill, before[~smaller[before]], text, 1)
        before = seeds[seed_ends[byte - 1] if byte else 0:seed_ends[byte]] - 1
        _append(out, fill, before, text, 1)

    fill = begins + counts - 1
    for byte in np.flatnonzero(counts)[::-1]:
        done = begins[byte] + counts[byte] - 1
        while done > fill[byte]:
            done, wave = fill[byte], out[fill[byte] + 1:done + 1][::-1]
            before = wave[wave > 0] - 1
            _append(out, fill, before[smaller[before]], text, -1)
        wave = out[begins[byte]:begins[byte] + larger_counts[byte]][::-1]
        before = wave[wave > 0] - 1
        _append(out, fill, before[smaller[before]], text, -1)
    return out


def _append(out: np.ndarray, fill: np.ndarray, suffixes: np.ndarray, text: np.ndarray, step: int) -> None:
    """Add suffixes, in order, to the buckets of their first bytes, upwards or downwards."""
    if not len(suffixes):
        return
    first = text[suffixes]
    order = np.argsort(first, kind="stable")
    first = first[order]
    sizes = np.bincount(first, minlength=256)
    place = np.arange(len(first)) - (np.cumsum(sizes) - sizes)[first]
    out[fill[first] + step * place] = suffixes[order]
    fill += step * sizes


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, the length it shares with the one before it in sorted order.

    The permuted lengths drop by one at most from one position to the next, and do so wherever the
    bytes before both suffixes agree. Only the other positions are compared, eight bytes at a time.
    """
    n = len(text)
    before = np.zeros(n, np.int32)
    before[suffixes[1:]] = suffixes[:-1]
    start = np.ones(n, bool)
    start[1:] = (before[1:] == 0) | (text[:-1] != text[before[1:] - 1])
    start[suffixes[0]] = True
    if suffixes[0] + 1 < n:
        start[suffixes[0] + 1] = True
    here = np.flatnonzero(start)
    other = before[here].astype(np.int64)
    padded = np.append(text, np.zeros(16, np.uint8))
    eights = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (n + 8,), (1,))
    shared = np.zeros(len(here), np.int64)
    open_rows = np.flatnonzero(here != suffixes[0])
    limit = n - np.maximum(here, other)
    while len(open_rows):
        at = shared[open_rows]
        unlike = eights[here[open_rows] + at] ^ eights[other[open_rows] + at]
        equal = np.bitwise_count((unlike & (~unlike + np.uint64(1))) - np.uint64(1)) >> 3  # bytes before the first unlike one
        shared[open_rows] = np.minimum(at + equal, limit[open_rows])
        open_rows = open_rows[(unlike == 0) & (shared[open_rows] < limit[open_rows])]
    since = np.cumsum(start) - 1
    return shared[since] - (np.arange(n) - here[since])
