"""Sorting many short suffixes at once by hash comparisons, in numpy.

Equal prefix hashes tell how far two suffixes agree: a binary search over the length finds their
common extension in a few steps, whatever they hold. A bottom-up merge sort uses only that
comparison, for all suffixes of a block at the same time.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.words import powers, prefix_hashes


class Suffixes:
    """Suffixes ``data[starts[i]:ends[i]]`` of one block of bytes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.lengths = np.append(data, np.uint8(0)), starts, ends - starts
        self.prefix, self.down = prefix_hashes(data), powers(len(data) + 1)[1]

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes ``i`` and ``j``, pair by pair."""
        a, b = self.starts[i], self.starts[j]
        low, high = np.zeros(len(i), np.int64), np.minimum(self.lengths[i], self.lengths[j])
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) // 2
            same = ((self.prefix[a + middle] - self.prefix[a]) * self.down[a]
                    == (self.prefix[b + middle] - self.prefix[b]) * self.down[b])
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        return low

    def before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether suffix ``i`` sorts before ``j``; a suffix sorts after its own prefixes."""
        n = self.common(i, j)
        ended_i, ended_j = n == self.lengths[i], n == self.lengths[j]
        smaller = self.data[self.starts[i] + np.where(ended_i, 0, n)] < self.data[self.starts[j] + np.where(ended_j, 0, n)]
        return np.where(ended_i | ended_j, ended_i & ~ended_j, smaller)

    def sort(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of the suffixes within each group, and each one's common extension with the one before.

        ``groups`` are the groups' borders; the extension is -1 at a group's first suffix. The bytes of
        neighbours are compared as well: where hashes had agreed on different bytes, the block is
        sorted by its bytes instead.
        """
        n = len(self.starts)
        size = np.diff(groups)
        base, size = np.repeat(groups[:-1], size), np.repeat(size, size)
        order, at, width = np.arange(n), np.arange(n) - base, 1
        while width < size.max(initial=0):
            pair = at // (2 * width) * (2 * width)
            right = at - pair >= width
            low = np.where(right, pair, np.minimum(pair + width, size))
            high = np.where(right, pair + width, np.minimum(pair + 2 * width, size))
            first = low.copy()
            while (todo := np.flatnonzero(low < high)).size:
                middle = (low[todo] + high[todo]) // 2
                own, other = order[todo], order[base[todo] + middle]
                goes_on = np.where(right[todo], ~self.before(own, other), self.before(other, own))
                low[todo] = np.where(goes_on, middle + 1, low[todo])
                high[todo] = np.where(goes_on, high[todo], middle)
            place = base + pair + (at - pair - right * width) + (low - first)
            merged = np.empty_like(order)
            merged[place] = order
            order, width = merged, 2 * width
        shared = np.full(n, -1)
        later = np.flatnonzero(at > 0)
        shared[later] = self.common(order[later - 1], order[later])
        if not self._agree(order[later - 1], order[later], shared[later]):
            return self._sort_bytes(groups)
        return order, shared

    def _agree(self, i: np.ndarray, j: np.ndarray, lengths: np.ndarray) -> bool:
        offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return np.array_equal(self.data[np.repeat(self.starts[i], lengths) + offset],
                              self.data[np.repeat(self.starts[j], lengths) + offset])

    def _sort_bytes(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = [self.data[s:s + n].tobytes() for s, n in zip(self.starts, self.lengths)]
        order = [i for lo, hi in zip(groups[:-1], groups[1:]) for i in sorted(range(lo, hi), key=texts.__getitem__)]
        firsts = set(groups.tolist())
        shared = [-1 if k in firsts else _common_bytes(texts[order[k - 1]], texts[i]) for k, i in enumerate(order)]
        return np.array(order, np.int64), np.array(shared, np.int64)


def _common_bytes(a: bytes, b: bytes) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
