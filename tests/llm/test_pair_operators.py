"""Similar sets, hard negatives and conversation repair against plain models; all rows are made up for the tests."""

import hashlib
import heapq
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from docmigrate.llm import set_join
from docmigrate.llm.conversation_repair import repair_conversations
from docmigrate.llm.hard_negatives import best_in_windows, hard_negatives
from docmigrate.llm.set_join import jaccard_components
from docmigrate.llm.shingle_sets import BLOCK, WordHashes, shingle_set


def shingles(text, length=4):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()


def components(texts, percent=85):
    """Smallest id that each id reaches, by comparing all pairs."""
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {(i, len(sets[i]), root[i]) for i in texts}


def edited_copies():
    """Texts of groups of near copies, some exact, some short or odd."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for group in range(12):
        base = draw.choices(words, k=draw.choice([5, 30, 90, 200]))
        for _ in range(draw.randrange(1, 14)):
            copy = list(base)
            for _ in range(draw.randrange(0, max(2, len(base) // 25))):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts[len(texts)] = " ".join(copy)
    odd = [None, "", " \t\n", "one", "One", "one two three", "a b c d", "A\vb\fc\rd", "ä b c d", "Ä b c d", "  b c d"]
    return texts | {1000 + i: t for i, t in enumerate(odd)}


@pytest.mark.parametrize("compared", [set_join.COMPARED, 500])
def test_similar_sets(spark, monkeypatch, compared):
    # A small bound cuts hubs into blocks.
    monkeypatch.setattr(set_join, "COMPARED", compared)
    texts = edited_copies()
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, node int")
    assert set(map(tuple, jaccard_components(docs).collect())) == components(texts)


def test_similar_sets_of_odd_tables(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (None, "x y z q"), (9, text)], "doc_id long, text string")
    rows = sorted(map(str, jaccard_components(docs).collect()))
    assert len(rows) == 5 and sum("component_id=4" in r for r in rows) == 4 and sum("component_id=None" in r for r in rows) == 1
    assert jaccard_components(docs.limit(0)).count() == 0


def test_sets_of_long_texts_are_those_of_their_whole_words():
    text = " ".join(f"word{i % 70_000}" for i in range(3 * BLOCK // 9)).encode()
    assert len(text) > 2 * BLOCK
    runs = len(shingles(text.decode()))
    assert len(shingle_set(text, 4, WordHashes())) == runs
    assert len(shingle_set(b"x" * (2 * BLOCK), 4, WordHashes())) == 1


def test_windows_of_a_deep_tree_are_exact():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16)) * 200
    vectors = np.floor(centres[rng.integers(40, size=6000)] + rng.normal(size=(6000, 16)) * 15)
    vectors[100:900] = vectors[100]
    ids, labels = rng.permutation(6000), rng.integers(3, size=6000)
    low, high = np.full(60, 1e5), rng.integers(2e5, 9e5, size=60).astype(float)
    row, hit, score = best_in_windows(vectors, ids, labels, vectors[:60], ids[:60], labels[:60], low, high, 7, False)
    expected = []
    for q in range(60):
        scores = vectors @ vectors[q]
        fits = (labels != labels[q]) & (scores >= low[q]) & (scores <= high[q])
        expected += [(q, i, s) for s, i in sorted(zip(-scores[fits], ids[fits]))[:7]]
    assert [(q, i, -s) for q, i, s in zip(row, hit, score)] == expected


def test_hard_negatives(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=8) + 1).round(2).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(300 + i, rows[20][1], i % 3) for i in range(9)] + [(400, [1.0, 2.0], 0), (401, [1.0, 2.5], 0), (402, [0.5, 1.0], 1)]
    odd = [(0, None, 1), (20, [float("nan")] * 8, 1), (40, [None] * 8, 1), (None, [1.0] * 8, 1), (60, [], 1), (1000, [1.0] * 8, None)]
    table = spark.createDataFrame([(*r, 1) for r in [*rows, *odd, rows[7]]], "vec_id long, embedding array<double>, label int, rank int")
    expected = []
    for anchor, a, label in rows:
        if anchor % 20 == 0:
            scored = [(-int(np.floor(np.array(a) * 256) @ np.floor(np.array(v) * 256)), i, own) for i, v, own in rows if i != anchor and len(v) == len(a)]
            for p, positive, _ in sorted(s for s in scored if s[2] == label)[:5]:
                near = sorted(s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p)
                expected += [(anchor, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(near[:10])]
    assert sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 20 == 0).collect())) == sorted(expected)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def cheapest(turns):
    """Faults, cost, initials and checksum by a search over all edits, the cheapest and least first."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", i, due[0], (*out, due + ":")))
        if i < len(turns):
            (role, text), fault = turns[i], faults[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate"):
                more = cost + 3 * (fault == "truncated")
                if role[:1] == due[0] or role[:1] == "s" and not last:
                    heapq.heappush(heap, (more, audit + "K", i + 1, role[:1], (*out, f"{role}:{text}")))
                heapq.heappush(heap, (more + 3, audit + "R", i + 1, due[0], (*out, f"{due}:{text}")))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (*counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_conversation_repair(spark):
    draw = random.Random(8)
    rows, expected = [], {}
    for conv in range(300):
        # One conversation is much longer than the others.
        turns = []
        for turn in range(900 if conv == 5 else draw.randrange(1, 9)):
            text = draw.choice(["", " \n", "cut", "same.", f"no {turn}?", f"text ü {turn}.\t", None])
            turns.append((3 * turn + draw.choice([0, 0, 2]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]), text))
        numbers = [t[0] for t in turns]
        rows += [(conv, *t, 1) for t in turns]
        plain = [tuple(" " if x is None else x for x in t[1:]) for t in turns]
        expected[conv] = (numbers[-1] - numbers[0] + 1 - len(numbers), *cheapest(plain))
    rows += [(None, None, "user", "a.", 1), (None, None, "user", "a.", 1)]
    expected[None] = (0, *cheapest([("user", "a.")] * 2))
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, code int")
    empty = spark.createDataFrame([(9999, 1), (5, 1), (5, 2)], "conv_id long, cost int")
    expected[9999] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    found = repair_conversations(table, empty).collect()
    assert len(found) == len(expected) and {r.conv_id: tuple(r)[1:] for r in found} == expected
    assert repair_conversations(table.limit(0)).count() == 0
