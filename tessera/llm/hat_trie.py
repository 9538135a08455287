"""A burst trie that counts phrases of word ids in bounded memory.

The phrases that begin with neighbouring word ids lie in one container. A container that grows too large
bursts into two, cut between two leading words where it can be. When the trie as a whole grows too
large, its largest containers are spilled as sorted runs of phrases with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORD_BITS = 21  # word ids of a task; a phrase of up to three is one number
MOST_WORDS = 1 << WORD_BITS


class _Container:
    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def settle(self) -> None:
        """Count the phrases that wait."""
        if self.waiting:
            new, times = np.unique(np.concatenate(self.waiting), return_counts=True)
            self.waiting, self.n_waiting = [], 0
            keys, counts = np.concatenate([self.keys, new]), np.concatenate([self.counts, times])
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], counts[order]
            heads = np.flatnonzero(np.diff(keys, prepend=-1))
            self.keys, self.counts = keys[heads], np.add.reduceat(counts, heads)


class HatTrie:
    """``add`` takes phrases of ``width`` word ids below ``MOST_WORDS`` as columns of an array."""

    def __init__(self, width: int, burst: int = 1 << 17, limit: int = 3_000_000):
        self.width, self.burst, self.limit = width, burst, limit
        self._clear()

    def _clear(self) -> None:
        self.firsts = np.zeros(1, np.int64)  # the first phrase that each container can hold
        self.containers = [_Container(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def add(self, phrases: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Count phrases; yields a sorted run for each container that has to be spilled."""
        keys = phrases[:, 0].astype(np.int64)
        for column in range(1, self.width):
            keys = keys << WORD_BITS | phrases[:, column]
        keys.sort()
        bounds = np.append(np.searchsorted(keys, self.firsts), len(keys))
        for i in np.flatnonzero(np.diff(bounds))[::-1].tolist():  # from the end: bursts move later ones
            container = self.containers[i]
            container.waiting.append(keys[bounds[i]:bounds[i + 1]])
            container.n_waiting += int(bounds[i + 1] - bounds[i])
            if container.n_waiting > self.burst:
                container.settle()
                if len(container.keys) > self.burst:
                    self._burst(i)
        sizes = np.array([len(c.keys) + c.n_waiting for c in self.containers])
        if sizes.sum() > self.limit:
            order = np.argsort(-sizes)
            n_spilled = int(np.searchsorted(np.cumsum(sizes[order]), self.limit // 2)) + 1
            for i in order[:n_spilled].tolist():
                yield self._run(self.containers[i])
                self.containers[i] = _Container(np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _burst(self, i: int) -> None:
        old = self.containers[i]
        middle = old.keys[len(old.keys) // 2]
        lead = middle >> WORD_BITS * (self.width - 1) << WORD_BITS * (self.width - 1)
        cut = lead if lead > old.keys[0] else middle
        at = int(np.searchsorted(old.keys, cut))
        self.containers[i:i + 1] = [_Container(old.keys[:at], old.counts[:at]), _Container(old.keys[at:], old.counts[at:])]
        self.firsts = np.insert(self.firsts, i + 1, cut)

    def _run(self, container: _Container) -> tuple[np.ndarray, np.ndarray]:
        container.settle()
        shifts = np.arange(self.width - 1, -1, -1) * WORD_BITS
        return container.keys[:, None] >> shifts & (MOST_WORDS - 1), container.counts

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All that is left, as sorted runs; the trie is empty afterwards."""
        for container in self.containers:
            run = self._run(container)
            if len(run[1]):
                yield run
        self._clear()
