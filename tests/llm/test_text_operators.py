"""Training-data operators over texts against plain models; all texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from docmigrate.llm import bpe_merge, simhash, token_records
from docmigrate.llm.common import split_by_id
from docmigrate.llm.hamming import close_pairs
from docmigrate.llm.language_id import fit_language_model, predict_languages
from docmigrate.llm.mixing import mix_sources, source_targets, take_mix, word_count
from docmigrate.llm.quality import drop_poor_quality, fit_quality_model, isotonic
from docmigrate.llm.simhash import drop_near_duplicates, near_duplicate_components
from docmigrate.llm.simhash_text import fingerprint
from docmigrate.llm.stream_dedup import drop_exact_duplicates, exact_duplicates, seen_digests

# Columns beyond text and ids have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size long, digest string, share double"
ODD = [None, "", " ", "\t\n", "a", "Ä ö", "aaa aaaa", "  two  spaces ", "don't  I'll", "<|endoftext|> x", "日本語 テキスト", "x" * 5000]
WORDS = {"en": "the and with that ship house river", "de": "der und mit das schiff haus fluss", "fr": "le et avec que bateau maison fleuve"}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [(lang, prose(rng, lang, rng.randint(5, 80))) for lang in WORDS for _ in range(60)]
    rows = [(i, t, lang, f"s{i % 3}" if i % 7 else None) for i, (lang, t) in enumerate(texts)]
    rows += [(1000 + i, t, None, "odd") for i, t in enumerate(ODD)]
    rows += [(2000, texts[0][1], "en", "s0"), (2000, texts[0][1], "en", "s0"), (None, "no id", None, None)]
    return spark.createDataFrame([(*r, 1, "d", 0.5) for r in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_languages(docs, empty):
    model = fit_language_model(docs.where("doc_id % 3 <> 1"))
    found = {r.doc_id: r for r in predict_languages(docs, model, ["doc_id", "lang"]).collect()}
    held = [r for r in found.values() if r.lang and r.doc_id % 3 == 1]
    assert sum(r.lang == r.lang_pred for r in held) / len(held) > 0.95
    assert all(found[1000 + i].lang_pred == "und" and found[1000 + i].score == 0 for i in range(4))
    assert all(0 <= r.score <= 1 for r in found.values())
    assert predict_languages(empty, model, ["doc_id"]).count() == 0
    assert {r.lang_pred for r in predict_languages(docs, fit_language_model(empty), ["doc_id"]).collect()} == {"und"}


def test_quality(spark, docs, empty):
    bad = docs.where("doc_id < 180 and doc_id % 4 = 0").withColumn("text", F.upper(F.replace("text", F.lit(" "), F.lit(" ### "))))
    mixed = docs.where("doc_id is null or doc_id >= 180 or doc_id % 4 <> 0").unionByName(bad)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), "x") for i in range(120)] + [(None, 1, "x"), (5, None, "x")], "doc_id long, quality int, text string")
    model = fit_quality_model(mixed, labels)
    held = mixed.where("doc_id between 120 and 179").select("doc_id", model.score(F.col("text")).alias("p")).collect()
    assert all((r.p >= 0.5) == (r.doc_id % 4 > 0) for r in held)
    kept = drop_poor_quality(mixed, labels)
    assert kept.columns == docs.columns and kept.where("doc_id < 180 and doc_id % 4 = 0").isEmpty()
    assert drop_poor_quality(docs, labels.limit(0)).count() == docs.count()
    assert drop_poor_quality(empty, labels).count() == 0
    assert isotonic(np.array([[0, 0, 1], [1, 2, 2], [2, 0, 1], [3, 3, 3]]))[:, 1].tolist() == [0, 2 / 3, 1]


def test_source_targets():
    targets = source_targets({"a": 10, "b": 1000, "c": 100, None: 890})
    assert targets["a"] == 30 and sum(targets.values()) == pytest.approx(2000)
    # b, c and the null source weigh 2, 1 and 5.
    assert targets["b"] / targets["c"] == pytest.approx(2) and targets[None] / targets["c"] == pytest.approx(5)


def test_mix(docs, empty):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes = Counter(len((r.text or "").encode().split()) for r in docs.collect())
    assert Counter(r["size"] for r in rows) == sizes and max(r.copies for r in rows) <= 3
    taken, largest = Counter(), Counter()
    for r in rows:
        source = r.source_size, r.target
        taken[source] += r["size"] * r.copies
        largest[source] = max(largest[source], r["size"])
    assert all(abs(taken[s] - s[1]) <= largest[s] / 2 for s in taken)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert take_mix(docs).columns == docs.columns and mix_sources(empty).count() == take_mix(empty).count() == 0
    assert word_count(b" a\x0bb  c ") == 3


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(docs, weak):
    given = {"digest": lambda t: F.substring(F.sha2(t.cast("binary"), 256), 1, 1)} if weak else {}
    groups = {}
    for r in docs.collect():
        groups.setdefault(r.text or "", []).append(r.doc_id)
    expected = Counter((i, max((j for j in ids if j is not None), default=None), len(ids)) for ids in groups.values() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.copies) for r in exact_duplicates(docs, **given).collect()) == expected


def test_dropped_duplicates_and_later_arrivals(spark, docs, empty, tmp_path):
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (0, 1000)").isEmpty()
    assert exact_duplicates(empty).count() == 0
    folder = str(tmp_path / "state")
    for rows in ([("x", 1, "f"), ("y", 2, "f")], [("x", 7, "g")]):
        spark.createDataFrame(rows, "digest string, doc_id long, file string").write.mode("append").parquet(f"{folder}/arrivals")
        seen = {r.digest: (r.keep_id, r.file, r.copies) for r in seen_digests(spark, folder).collect()}
    assert seen == {"x": (7, "g", 2), "y": (2, "f", 1)}


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_dropping_keeps_each_text_once(spark, drop):
    a, b, c = prose(random.Random(1), "en", 40), prose(random.Random(2), "de", 40), prose(random.Random(3), "fr", 40)
    rows = [(1, a), (1, b), (2, a), (3, c), (3, c), (None, c), (None, None), (None, "")]
    kept = [tuple(r) for r in drop(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    first = 2 if drop is drop_exact_duplicates else 1
    assert Counter((i, t or "") for i, t in kept) == Counter([(first, a), (1, b), (3, c), (None, "")])


def test_fingerprint():
    words = "One two  THREE four five".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(2)]
    assert fingerprint(b"One two  THREE four five", 4) == hashes[0] & hashes[1]
    assert fingerprint(b"One", 4) == xxhash.xxh64_intdigest("one", 42) and fingerprint(None, 4) == fingerprint(b" ", 4) == 0


@pytest.mark.parametrize("distance", [0, 1, 4])
def test_close_pairs(spark, distance):
    rng = random.Random(distance)
    bits = {rng.getrandbits(64) for _ in range(60)}
    for b in list(bits):
        for _ in range(3):
            b ^= sum(1 << i for i in rng.sample(range(64), rng.randint(1, 3)))
            bits.add(b)
    nodes = [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(sorted(bits))]
    found = {(r.a, r.b) for r in close_pairs(spark.createDataFrame(nodes, "node long, bits long"), distance).collect()}
    apart = lambda x, y: ((x ^ y) & (1 << 64) - 1).bit_count()
    assert found == {(i, j) for i, x in nodes for j, y in nodes if i < j and apart(x, y) <= distance}


def test_near_duplicate_components(docs, empty):
    rows = near_duplicate_components(docs).collect()
    assert len(rows) == docs.count()
    prints = {int(r.fingerprint, 16) for r in rows}
    group = {p: {p} for p in prints}
    for p in prints:
        for q in prints:
            if (p ^ q).bit_count() <= 4 and group[p] is not group[q]:
                group[p] |= group[q]
                for x in group[q]:
                    group[x] = group[p]
    least = {}
    for r in rows:
        key = id(group[int(r.fingerprint, 16)])
        least[key] = min(least.get(key, 1 << 60), r.doc_id if r.doc_id is not None else 1 << 60)
    named = {k: None if v == 1 << 60 else v for k, v in least.items()}
    assert all(r.component_id == named[id(group[int(r.fingerprint, 16)])] for r in rows)
    assert near_duplicate_components(empty).count() == 0


def test_rows_without_id_link_components(spark, monkeypatch):
    # Made-up fingerprints: the middle one is close to both others, which are 6 bits apart.
    monkeypatch.setattr(simhash, "map_texts", lambda docs, *_: docs.select("doc_id", F.col("text").alias("bits")))
    # An id that repeats doesn't link its texts.
    far = 0xFFFF << 30
    rows = [(20, 0), (None, 7), (9, 63), (20, far), (15, far + 1)]
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text long")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter([(20, 9), (None, 9), (9, 9), (20, 15), (15, 15)])


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def test_byte_bpe(docs, empty):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    table = bpe_merge.MergeTable(ranks)
    reference = tiktoken.Encoding("own", pat_str=bpe_merge.SPLIT_PATTERN, mergeable_ranks=table.ranks, special_tokens={})
    decoded = bpe_merge.decode_ids(bpe_merge.encode_texts(docs, ranks, keep=("doc_id", "text")).withColumnRenamed("text", "t"), ranks)
    for r in decoded.collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(r.t or "")
        assert bytes(r.decoded).decode() == (r.t or "")
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab  \n\t'slé.1½　the ") for _ in range(rng.randint(1, 60))) for _ in range(500)]
    found = bpe_merge.TextEncoder(table, bpe_merge.SPLIT_PATTERN).encode(texts)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [reference.encode_ordinary(t) for t in texts]
    assert bpe_merge.encode_texts(empty, ranks).count() == 0


def test_pipeline_decodes_its_tokens(spark, docs):
    found = corpus_pipeline.tokenize(spark, docs, "").collect()
    texts = Counter((r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in docs.collect())
    assert Counter((r.doc_id, r.decoded_sha256) for r in found) == texts


def test_token_records(spark, docs, empty, tmp_path):
    source = tokenizer_file("word_bpe_49k.json").decode()
    tokenizer, folder = Tokenizer.from_str(source), str(tmp_path / "records")
    token_records.write_token_records(docs, source, 1, folder)
    rows = token_records.read_token_records(spark, folder).join(token_records.file_starts(spark, folder), "file").collect()
    rows.sort(key=lambda r: r.tokens_before + r.first_token)
    expected = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    at = 0
    for r, doc in zip(rows, expected, strict=True):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.tokens_before + r.first_token, np.frombuffer(r.ids, "<u4").tolist()) == (doc.doc_id, at, ids)
        at += len(ids)
    picks = spark.read.parquet(f"{folder}/index").where("doc_id % 10 = 3").select("file", "offset")
    some = token_records.read_token_records(spark, folder, picks).collect()
    assert {r.doc_id for r in some} == {r.doc_id for r in expected if r.doc_id is not None and r.doc_id % 10 == 3}
    token_records.write_token_records(empty, source, 1, f"{folder}-empty")
    assert token_records.read_token_records(spark, f"{folder}-empty").count() == 0


def test_damaged_record():
    record = bytearray(token_records.frame(5, b"\x01\x00\x02\x00", False))
    assert next(token_records.frames(bytes(record)))[2:] == (5, b"\x01\0\0\0\x02\0\0\0")
    record[-8] ^= 1
    with pytest.raises(ValueError):
        next(token_records.frames(bytes(record)))


def test_few_rows_are_compared_with_the_copies(spark):
    docs = spark.createDataFrame([(i, "x") for i in range(2000)] + [(None, "y"), (7, None)], "doc_id int, text string")
    for ids in ([7, 1999], [7, None], []):
        named, others = split_by_id(docs, spark.createDataFrame([(i,) for i in ids], "id long"))
        assert Counter(named.union(others).collect()) == Counter(docs.collect())
        assert {r.doc_id for r in named.collect()} == set(ids)
