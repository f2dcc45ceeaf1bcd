"""Results of whole queries and of the smallest parts of mixing and token files; all rows are made up for the tests."""

import itertools
from zlib import crc32

import corpus_pipeline
import pytest

from docmigrate.llm import queries
from docmigrate.llm.mixing import close, word_count
from docmigrate.llm.token_records import starts_of


@pytest.mark.parametrize("sizes, shares, last", [([900, 337, 9], [0, 1, 0], (800, 0.3)), ([5, 5], [1, 1], (7, 0.5)), ([], [], (10, 0.4))])
def test_last_open_document_leaves_the_nearest_total(sizes, shares, last):
    rows = [[0, 0, i, s, float(x)] for i, (s, x) in enumerate(zip(sizes, shares))]
    wanted = sum(r[3] * r[4] for r in rows) + last[0] * last[1]
    settled = close([0, 0, 99, *last], rows)
    assert [r[:4] for r in settled] == [r[:4] for r in rows] + [[0, 0, 99, last[0]]] and {r[4] for r in settled} <= {0.0, 1.0}
    all_sizes = [*sizes, last[0]]
    nearest = min(abs(sum(c) - wanted) for n in range(len(all_sizes) + 1) for c in itertools.combinations(all_sizes, n))
    assert abs(sum(r[3] * r[4] for r in settled) - wanted) == pytest.approx(nearest)


def test_token_files_are_added_up_by_number(spark):
    numbers = [0, 1, 4095, 4096, 99_999, 100_000, 100_001]
    files = spark.createDataFrame([(f"part-{n:05d}-x-c000.txt", 10 + i) for i, n in enumerate(numbers)], "file string, n long")
    found = {int(r.file.split("-")[1]): r.tokens_before for r in starts_of(files).collect()}
    assert found == {n: sum(range(10, 10 + i)) for i, n in enumerate(numbers)}


def test_held_out_documents_and_mixed_words(spark, sf_small):
    texts = {r.doc_id: r.text for r in queries.read_documents(spark, sf_small).collect()}
    for query in (queries.document_languages, queries.document_quality):
        rows = query(spark, sf_small).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(r.predicted == (r.score >= 0.5) for r in rows)
    mixed = queries.source_mix(spark, sf_small).collect()
    assert {r.doc_id: r["size"] for r in mixed} == {i: word_count((t or "").encode()) for i, t in texts.items()}
    assert all(r.taken % r["size"] == 0 and r.taken <= 3 * r["size"] for r in mixed if r["size"])


def test_pipeline_result(spark, sf_small):
    texts = {r.doc_id: r for r in queries.read_documents(spark, sf_small).collect()}
    rows = corpus_pipeline.run(spark, sf_small).collect()
    assert rows and {r.doc_id for r in rows} <= set(texts)
    for r in rows:
        assert r.source == texts[r.doc_id].source and r.n_tokens == len(r.ids) // 4
    # Equal texts are kept once, however often the mix repeats a document.
    kept = {r.doc_id for r in rows}
    assert len({texts[i].text for i in kept}) == len(kept)
    checks = {r[0]: r[1] for r in spark.read.parquet(f"{sf_small}/documents.parquet").selectExpr("doc_id", "sha2(text, 256)").collect()}
    assert all(r.decoded_sha256 == checks[r.doc_id] for r in rows)
