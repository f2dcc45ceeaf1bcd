"""Byte-level BPE by replaying the merges over a whole vocabulary of words.

All distinct words of a batch of texts lie in one array of tokens. An inverted
index leads from each mergeable pair to its positions. Merges are applied in
rank order, each to all its positions at once, and only the pairs next to a
merged token are looked up again.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from docmigrate.llm.common import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of words and their tokens that a task remembers before it starts anew,
# and what Python adds to each word.
REMEMBERED = 64 << 20
PER_WORD = 160
# Texts whose words are merged together, and their bytes.
ROWS = 2048
BYTES = 4 << 20
NONE = np.iinfo(np.int32).max


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, which are their ids too, from lines of a base64 token and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class MergeTable:
    """Which neighbouring tokens merge into which token."""

    def __init__(self, rank_file: bytes):
        self.ranks = read_ranks(rank_file)
        self.width = max(self.ranks.values()) + 1
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        get = self.ranks.get
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = get(token[:cut]), get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.merged = np.array([*(pairs[p] for p in self.pairs[:-1].tolist()), NONE], dtype=np.int32)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, NONE where there is none."""
        pair = left * self.width + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], NONE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as little-endian 32-bit integers."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = lengths.cumsum()
        size = int(ends[-1])
        # The last place is a wall: it ends every word and matches no pair.
        tokens = np.append(self.bytes[np.frombuffer(b"".join(words), np.uint8)], -1)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends[lengths > 0] - 1] = size
        before[(ends - lengths)[lengths > 0]] = size
        rank = np.full(size + 1, NONE, dtype=np.int32)
        inner = np.nonzero(after[:size] != size)[0]
        rank[inner] = self.lookup(tokens[inner], tokens[inner + 1])
        index: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []
        merging = np.zeros(size + 1, dtype=bool)

        def add(places: np.ndarray) -> None:
            places = places[rank[places] != NONE]
            places = places[np.argsort(rank[places], kind="stable")]
            found = rank[places]
            cuts = np.nonzero(found[1:] != found[:-1])[0] + 1
            for part in np.split(places, cuts) if len(places) else ():
                r = int(rank[part[0]])
                if r not in index:
                    index[r] = []
                    heappush(heap, r)
                index[r].append(part)

        add(inner)
        heapify(heap)
        while heap:
            r = heappop(heap)
            places = index.pop(r)
            places = np.unique(np.concatenate(places)) if len(places) > 1 else places[0]
            places = places[rank[places] == r]
            while len(places):
                # Of overlapping pairs, as in "aaa", the left one is merged.
                merging[places] = True
                first = places[~merging[before[places]]]
                merging[places] = False
                right = after[first]
                beyond = after[right]
                tokens[first], after[first], before[beyond] = r, beyond, first
                rank[right], tokens[right] = NONE, -1
                ahead = before[first]
                first_inner, ahead_of = first[beyond != size], first[ahead != size]
                ahead = ahead[ahead != size]
                rank[first] = NONE
                rank[first_inner] = self.lookup(tokens[first_inner], tokens[after[first_inner]])
                rank[ahead] = self.lookup(tokens[ahead], tokens[ahead_of])
                places = places[rank[places] == r] if len(first) < len(places) else places[:0]
                add(np.concatenate([first_inner, ahead]))
        kept = tokens[:size] >= 0
        ids = tokens[:size][kept].astype("<u4").tobytes()
        stops = (np.append(0, kept.cumsum())[ends] * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]


class TextEncoder:
    """Encodes batches of texts, remembering the tokens of the words it has met."""

    def __init__(self, table: MergeTable, pattern: str):
        self.table, self.split = table, regex.compile(pattern).findall
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.held = 0

    def remember(self, known: dict[str, bytes], new: dict[str, bytes]) -> None:
        known.update(new)
        self.held += sum(map(len, new)) + sum(map(len, new.values())) + PER_WORD * len(new)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text.

        The pattern joins a single space to the word after it, so texts are
        cut at spaces and each chunk is split only once; a chunk of letters is
        a word as it is. Texts with longer runs of spaces are split as a whole.
        """
        if self.held > REMEMBERED:
            self.words, self.chunks, self.held = {}, {}, 0
        whole = {t for t in texts if "  " in t or t.endswith(" ")}
        regular = [t for t in texts if t not in whole]
        # Texts are cut again below, as all their chunks at once would take several times their size.
        fresh: set[str] = set()
        for t in regular:
            fresh.update(t.split(" "))
        fresh.difference_update(self.chunks.keys())
        letters = [c for c in fresh if c.isalpha()]
        self.remember(self.chunks, dict(zip(letters, self.table.encode([b" " + c.encode() for c in letters]))))
        split = {c: self.split(" " + c) for c in fresh.difference(letters)}
        heads = {t: self.split(t) for t in {*whole, *(t.partition(" ")[0] for t in regular)}}
        new = list(set(chain.from_iterable(chain(split.values(), heads.values()))) - self.words.keys())
        self.remember(self.words, dict(zip(new, self.table.encode([w.encode() for w in new]))))
        ids = self.words.__getitem__
        self.remember(self.chunks, {c: b"".join(map(ids, found)) for c, found in split.items()})
        heads = {t: b"".join(map(ids, found)) for t, found in heads.items()}
        known = self.chunks.__getitem__

        def joined(text: str) -> bytes:
            head, *rest = text.split(" ")
            return b"".join([heads[head], *map(known, rest)])

        return [heads[t] if t in whole else joined(t) for t in texts]


@lru_cache(maxsize=2)
def merge_table(rank_file: bytes) -> MergeTable:
    return MergeTable(rank_file)


def _decoder(ranks: dict[bytes, int]) -> Callable[[bytes | None], bytes]:
    token = {rank: token for token, rank in ranks.items()}.__getitem__
    return lambda ids: b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist()))


def encode_texts(docs: DataFrame, rank_file: bytes, keep: Iterable[str] = ("doc_id",), pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Columns ``keep`` and ``ids``, the tokens of the whole text as little-endian 32-bit integers.

    ``pattern`` must keep letters together and join a single space before them. Null and empty
    texts have no ids.
    """

    def compute():
        encoder = TextEncoder(merge_table(rank_file), pattern)
        return lambda texts: [pa.array(encoder.encode([(t or b"").decode() for t in texts]), pa.binary())]

    return map_texts(docs, list(keep), "ids binary", compute, ROWS, BYTES)


def decode_ids(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """The columns of ``encoded`` and ``decoded``, the bytes that its ``ids`` stand for; none for null ids."""

    def compute():
        decode = _decoder(read_ranks(rank_file))
        return lambda ids: [pa.array(map(decode, ids), pa.binary())]

    columns = encoded.columns
    return map_texts(encoded.withColumn("text", encoded["ids"]), columns, "decoded binary", compute)


def encode_and_check(docs: DataFrame, rank_file: bytes, keep: Iterable[str] = ("doc_id",), pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encode_texts`` with ``decoded_sha256``, the checksum of the bytes that the ids decode to.

    Both are done in one pass, so a task runs one Python process with one vocabulary.
    """

    def compute():
        table = merge_table(rank_file)
        encoder, decode = TextEncoder(table, pattern), _decoder(table.ranks)

        def on_batch(texts: list[bytes | None]) -> list[pa.Array]:
            ids = encoder.encode([(t or b"").decode() for t in texts])
            return [pa.array(ids, pa.binary()), pa.array(sha256(decode(i)).hexdigest() for i in ids)]

        return on_batch

    return map_texts(docs, list(keep), "ids binary, decoded_sha256 string", compute, ROWS, BYTES)
