"""Hamming-distance search in a hierarchical index over Gray-ordered fingerprints.

Fingerprints are sorted by their rank in the reflected Gray code, which puts
those with few differing bits side by side. Runs of neighbours become nodes;
a node holds the bits that all fingerprints below it share (a mask and a
pattern), less those that its parent holds already. A search walks down from
the roots, adding up the differing shared bits, and leaves a whole group as
soon as the sum exceeds the distance.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
# (fingerprint, node) pairs that a search holds at a time.
FRONTIER = 1 << 21


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each unsigned 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _starts(groups: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else groups[:0]


class GrayIndex:
    """Index over `codes`, one tree per value of `groups`; the codes must be
    sorted by group, then Gray rank. Codes of different groups never meet."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        self.codes = codes
        # Per level, leaves first: first child of each node (and one past the
        # last), bits shared below it, and their values.
        child = [np.arange(len(codes) + 1)]
        low, high, group = codes, codes, groups
        self.first_leaf = [np.arange(len(codes) + 1)]
        while True:
            run = _starts(group)
            within = np.arange(len(group)) - np.repeat(run, np.diff(np.r_[run, len(group)]))
            first = np.flatnonzero(within % FANOUT == 0)
            child.append(np.r_[first, len(group)])
            self.first_leaf.append(self.first_leaf[-1][child[-1]])
            low = np.bitwise_and.reduceat(low, first)
            high = np.bitwise_or.reduceat(high, first)
            group = group[first]
            if len(_starts(group)) == len(group):
                break
        self.child = child
        self.root = np.searchsorted(self.first_leaf[-1], np.arange(len(codes)), "right") - 1
        # Masks and patterns, and the bits that each node adds to its parent's.
        self.pattern, masks = [], []
        for leaf in self.first_leaf:
            low = np.bitwise_and.reduceat(codes, leaf[:-1])
            high = np.bitwise_or.reduceat(codes, leaf[:-1])
            self.pattern.append(low)
            masks.append(~(low ^ high))
        self.added = masks[:]
        for level in range(len(masks) - 1):
            parent = np.repeat(masks[level + 1], np.diff(child[level + 1]))
            self.added[level] = masks[level] & ~parent

    def components(self, distance: int) -> np.ndarray:
        """For each code, the position of the first code that it reaches through
        links of at most `distance` differing bits within its group."""
        label = np.arange(len(self.codes))
        sizes = np.diff(self.first_leaf[-1])[self.root]
        ends = np.cumsum(sizes)
        start = 0
        while start < len(label):
            done = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, done + FRONTIER, "right")), start + 1)
            self._link(np.arange(start, stop), distance, label)
            start = stop
        return label

    def _link(self, query: np.ndarray, distance: int, label: np.ndarray) -> None:
        """Search for the codes at `query` and merge the labels of what they link to."""
        node, differing = self.root[query], np.zeros(len(query), np.uint8)
        for level in range(len(self.child) - 1, 0, -1):
            first, last = self.child[level][node], self.child[level][node + 1]
            count = last - first
            query = np.repeat(query, count)
            offset = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
            node = np.repeat(first, count) + offset
            below = level - 1
            differing = np.repeat(differing, count) + np.bitwise_count(
                (self.codes[query] ^ self.pattern[below][node]) & self.added[below][node]
            )
            leaf = self.first_leaf[below]
            # Each pair once; nothing is left to find in a node that has the
            # query's label throughout.
            low = np.minimum.reduceat(label, leaf[:-1])
            high = np.maximum.reduceat(label, leaf[:-1])
            keep = (differing <= distance) & (leaf[node + 1] > query)
            keep &= (low[node] != label[query]) | (high[node] != label[query])
            query, node, differing = query[keep], node[keep], differing[keep]
        merge(label, query, node)


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions `a` and `b` a common label, the smallest of either."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label[:] = up
