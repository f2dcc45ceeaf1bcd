"""Sets of word n-grams as hashes, and links between similar sets through a prefix tree."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

# Words whose hashes a task remembers before it starts anew.
REMEMBERED = 1_000_000
# Bytes of text that are cut into words at once.
BLOCK = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = re.compile(rb"[\t-\r ]")
# Pairs of a set and a tree node that are looked at together, and tokens of theirs.
PAIRS = 1 << 17
TOKENS = 1 << 21
# Tokens on the first level of the tree; each further level takes twice as many.
FIRST_LEVEL = 8


class WordHashes(dict):
    """XXH64 of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _pieces(text: bytes) -> Iterator[bytes]:
    """``text`` in blocks that end between words."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + BLOCK)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def shingle_set(text: bytes | None, length: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``length`` words; a shorter text is one run.

    Only A-Z are lower-cased, and only ASCII white space separates words.
    """
    parts = [p.lower().split() for p in _pieces(text)] if text and len(text) > BLOCK else [(text or b"").lower().split()]
    words = np.concatenate([np.fromiter(map(hashes.__getitem__, p), np.uint64, len(p)) for p in parts])
    if not len(words):
        return words
    length = min(length, len(words))
    runs = np.zeros(len(words) - length + 1, dtype=np.uint64)
    for k in range(length):
        runs = (runs ^ words[k : k + len(runs)]) * MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


class Components:
    """Union-find over numbers from 0."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        """False if both were joined before."""
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b

    def roots(self) -> np.ndarray:
        roots = np.array(self.parent)
        while (roots[roots] != roots).any():
            roots = roots[roots]
        return roots


def _ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range its number and its elements, one after another."""
    which = np.repeat(np.arange(len(starts)), counts)
    return which, np.arange(len(which)) - np.repeat(counts.cumsum() - counts, counts) + starts[which]


class SetTree:
    """Prefix trees of sets, one for each group, that find links between similar sets of a group.

    Tokens that only one set has can't be shared and are left out; the others
    are ordered by falling frequency, so similar sets share long paths. A level
    holds a run of tokens. Rows are (group, set) pairs, sorted as paths are, so
    the sets below a node are neighbours.
    """

    def __init__(self, sets: Sequence[np.ndarray], groups: Sequence[tuple[int, int]], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets], dtype=np.int64)
        _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        place = np.empty(len(count), dtype=np.int64)
        place[np.argsort(-count, kind="stable")] = np.arange(len(count))
        self.width = len(count)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        # (set, token) as one number; sorted, they are all sets one after another.
        self.keys = np.sort((owner * self.width + place[token])[count[token] > 1])
        self.ends = np.searchsorted(self.keys, np.arange(1, len(sets) + 1) * self.width)
        self.starts = np.append(0, self.ends[:-1])
        self.shared = self.ends - self.starts
        able = self.shared >= self._least(self.sizes)
        paths = {s: (self.keys[self.starts[s] : self.ends[s]] - s * self.width).astype(">u4").tobytes() for s in {s for _, s in groups} if able[s]}
        rows = sorted((g, paths[s], s) for g, s in groups if able[s])
        self.rows = np.array([s for *_, s in rows], dtype=np.int64)
        self.group = np.array([g for g, *_ in rows], dtype=np.int64)
        # First row of each node, level by level, down to where every path has ended.
        self.cuts, self.levels = [0], []
        longest = max((len(p) for _, p, _ in rows), default=0) // 4
        while self.cuts[-1] < longest:
            self.cuts.append(self.cuts[-1] + (FIRST_LEVEL << len(self.levels)))
            heads = [(g, p[: 4 * self.cuts[-1]]) for g, p, _ in rows]
            self.levels.append(np.array([i for i, h in enumerate(heads) if not i or h != heads[i - 1]]))

    def _least(self, size: np.ndarray, other: np.ndarray | None = None) -> np.ndarray:
        """Tokens that a set shares with any similar one, or with one of ``other`` tokens."""
        if other is None:
            return -(-self.percent * size // 100)
        return -(-self.percent * (size + other) // (100 + self.percent))

    def links(self) -> Iterator[tuple[int, int]]:
        """Pairs of similar sets that connect all which similar pairs connect."""
        joined = Components(len(self.sizes))
        if not self.levels:
            return
        # Each row meets the first nodes of its group that start before it.
        first = self.levels[0]
        begin = np.searchsorted(self.group[first], self.group)
        count = np.searchsorted(first, np.arange(len(self.rows))) - begin
        # The row's own node, where it isn't the first row, holds rows before it too.
        count = np.maximum(count, 0)
        total = count.cumsum()
        start = 0
        while start < len(self.rows):
            end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS, "right")))
            row, node = _ranges(begin[start:end], count[start:end])
            for a, b in self._similar(row + start, node, joined.roots()):
                if joined.join(a, b):
                    yield a, b
            start = end

    def _similar(self, row: np.ndarray, node: np.ndarray, roots: np.ndarray) -> Iterator[tuple[int, int]]:
        """Similar pairs of sets: that of each ``row`` and those below its ``node`` in rows before it."""
        own, shared = roots[self.rows], np.zeros(len(row), dtype=np.int64)
        sizes, lengths = self.sizes[self.rows], self.shared[self.rows]
        for level, first in enumerate(self.levels):
            one, all_ = np.minimum.reduceat(own, first), np.maximum.reduceat(own, first)
            # Sets that are connected already need no comparison.
            open_ = (one[node] != own[row]) | (all_[node] != own[row])
            row, node, shared = row[open_], node[open_], shared[open_]
            if not len(row):
                return
            low, high = self.cuts[level], self.cuts[level + 1]
            found, left = self._overlap(self.rows[row], self.rows[first[node]], low, high)
            shared = shared + found
            rest = np.maximum.reduceat(lengths, first)[node] - high
            bound = shared + np.minimum(left, np.maximum(rest, 0))
            fits = bound >= self._least(sizes[row], np.minimum.reduceat(sizes, first)[node])
            row, node, shared = row[fits], node[fits], shared[fits]
            last = np.append(first[1:], len(self.rows))
            ended = lengths[first[node]] <= high
            which, other = _ranges(first[node[ended]], (last - first)[node[ended]])
            a, both = row[ended][which], shared[ended][which]
            hit = (other < a) & (both >= self._least(sizes[a], sizes[other]))
            yield from zip(self.rows[other[hit]].tolist(), self.rows[a[hit]].tolist())
            if level + 1 == len(self.levels):
                return
            row, node, shared = row[~ended], node[~ended], shared[~ended]
            below = self.levels[level + 1]
            child = np.searchsorted(below, first)
            which, node_below = _ranges(child[node], np.diff(np.append(child, len(below)))[node])
            before = below[node_below] < row[which]
            row, node, shared = row[which][before], node_below[before], shared[which][before]

    def _overlap(self, a: np.ndarray, b: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of ``b`` from place ``low`` to ``high`` that ``a`` has, and tokens of ``a`` after these."""
        begin = self.starts[b] + low
        count = np.minimum(self.ends[b], begin + high - low) - begin
        found, left = np.zeros(len(a), dtype=np.int64), np.zeros(len(a), dtype=np.int64)
        step = max(1, TOKENS // (high - low))
        for k in range(0, len(a), step):
            part = slice(k, k + step)
            which, at = _ranges(begin[part], count[part])
            wanted = self.keys[at] + ((a[part] - b[part]) * self.width)[which]
            place = np.searchsorted(self.keys, wanted)
            hit = self.keys[np.minimum(place, len(self.keys) - 1)] == wanted
            found[part] = np.bincount(which[hit], minlength=len(count[part]))
            end = count[part].cumsum() - 1
            left[part] = self.ends[a[part]] - place[end] - hit[end]
        return found, left
