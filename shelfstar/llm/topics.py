"""An order of texts in which those about the same things are near each other.

Texts are vectors of BM25 weights. The main directions of a bounded sample make
them short; the sample is then split in two again and again, each part along
the line between its two centres. Where a text ends up in this tree, and its
position along the line of the last part, is its place in the order, so any run
of the order holds related texts, whatever its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

K1, B = 1.2, 0.75
# Main directions that are kept of the terms.
DIRECTIONS = 32
# Texts of the sample in a part that is not split any further, at most.
LEAF_TEXTS = 8


def weights(ids: np.ndarray, idf: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of a text and their BM25 weights."""
    terms, count = np.unique(ids, return_counts=True)
    norm = K1 * (1 - B + B * len(ids) / mean_length)
    return terms, (idf[terms] * count * (K1 + 1) / (count + norm)).astype(np.float32)


@dataclass
class TopicOrder:
    """The main directions and the tree, whose nodes are numbered from the root."""

    idf: np.ndarray
    mean_length: float
    directions: np.ndarray  # one row per term
    lines: np.ndarray  # one row per node
    middles: np.ndarray
    children: np.ndarray  # the first of each node's two, or 0
    leaves: np.ndarray  # of each node its place among the leaves

    @classmethod
    def fit(cls, texts: list[np.ndarray], idf: np.ndarray, mean_length: float) -> TopicOrder:
        """From a sample of texts, given as arrays of token ids."""
        found = [weights(t, idf, mean_length) for t in texts]
        found = [(t, w / max(np.linalg.norm(w), 1e-9)) for t, w in found]
        basis = np.random.default_rng(0).standard_normal((len(idf), DIRECTIONS)).astype(np.float32)
        for _ in range(3):  # each time nearer to the main directions
            longer = np.zeros_like(basis)
            for terms, weight in found:
                longer[terms] += weight[:, None] * (weight @ basis[terms])
            basis = np.linalg.qr(longer)[0]
        order = cls(idf, mean_length, basis, *[np.zeros(0)] * 4)
        order._split(order._points(texts))
        return order

    def _points(self, texts: list[np.ndarray]) -> np.ndarray:
        points = np.zeros((len(texts), self.directions.shape[1]), np.float32)
        for k, ids in enumerate(texts):
            terms, weight = weights(ids, self.idf, self.mean_length)
            points[k] = weight @ self.directions[terms]
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)

    def _split(self, points: np.ndarray) -> None:
        lines, middles, children = [], [], []
        parts = [np.arange(len(points))]
        for own in parts:  # grows while it is read
            line, middle = _line(points[own])
            side = points[own] @ line > middle
            lines.append(line)
            middles.append(middle)
            split = len(own) > LEAF_TEXTS and side.any() and not side.all()
            children.append(len(parts) if split else 0)
            if split:
                parts += [own[~side], own[side]]
        self.lines, self.middles = np.array(lines, np.float32), np.array(middles, np.float32)
        self.children, self.leaves = np.array(children), np.zeros(len(parts), np.int32)
        open_, place = [0], 0
        while open_:
            node = open_.pop()
            if children[node]:
                open_ += [children[node] + 1, children[node]]
            else:
                self.leaves[node], place = place, place + 1

    def places(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Leaf of each text and its position along the leaf's line."""
        points = self._points(texts)
        node = np.zeros(len(texts), np.int64)
        while True:
            along = np.einsum("ij,ij->i", points, self.lines[node])
            below = self.children[node]
            if not below.any():
                return self.leaves[node], along
            node = np.where(below > 0, below + (along > self.middles[node]), node)


def _line(points: np.ndarray) -> tuple[np.ndarray, float]:
    """Direction between the two centres of some points, and its middle."""
    if len(points) < 2:
        return np.ones(points.shape[1], np.float32), 0.0
    away = points - points.mean(0)
    line = away[np.argmax((away**2).sum(1))]
    for _ in range(8):  # towards the direction in which the points differ most
        line = away.T @ (away @ line)
        line /= max(np.linalg.norm(line), 1e-9)
    middle = float(np.median(points @ line))
    for _ in range(8):
        side = points @ line > middle
        if not side.any() or side.all():
            break
        low, high = points[~side].mean(0), points[side].mean(0)
        line, middle = high - low, float((high @ high - low @ low) / 2)
    return line, middle
