"""Every corpus job and pipeline stage on empty tables and on rows with nulls, repeats and columns
named like its own results. All rows are made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from orderlens.llm import chat, jobs

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["score", "held_out", "predicted", "fingerprint", "component_id", "leaks", "items", "shard",
            "slot", "size", "start", "ids", "n_tokens", "length", "sequence", "bin", "piece", "toxicity",
            "cluster", "hash", "key", "id", "features", "label", "place", "part", "copy"]
TEXTS = [None, "", " \n\n ", "One plain sentence about a river and a lamp.", "you STUPID f00l!!!",
         "é" * 3000, "word " * 8000, "same text again", "same text again"]
ROWS = ([(i, t, "en", "web", len(t or "")) for i, t in enumerate(TEXTS)]
        + [(3, TEXTS[3], "en", "web", 44), (None, "text without an id", None, None, None),
           (None, None, None, None, None), (50, "a text without a source", None, None, None)])
LABELS = [(i, i % 2, (i + 1) % 2) for i in range(9)] + [(None, 1, None), (3, None, 1), (99, 1, 1)]
BENCHMARK = [(1, "a river and a lamp"), (2, None), (None, "text without an id"), (1, ""), (3, "...")]

JOBS = [jobs.document_quality, jobs.document_toxicity, jobs.similar_documents, jobs.benchmark_leaks,
        jobs.token_counts, jobs.document_shards, jobs.token_files]


@pytest.fixture(scope="module", params=["empty", "odd"])
def folder(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp(request.param)
    odd = request.param == "odd"
    docs = spark.createDataFrame(ROWS if odd else [], DOCS)
    docs = docs.selectExpr("*", *[f"'own' AS `{c}`" for c in CLASHING])
    tables = {"documents": docs,
              "labels": spark.createDataFrame(LABELS if odd else [], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame(BENCHMARK if odd else [], "item_id long, text string")}
    for name, df in tables.items():
        df.write.parquet(str(root / f"{name}.parquet"))
    return str(root), len(ROWS) if odd else 0


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_one_row_for_every_document(spark, folder, job):
    path, n = folder
    assert len(job(spark, path).collect()) == n


def test_packing_places_every_text(spark, folder):
    path, n = folder
    placed = {r["doc_id"] for r in jobs.packed_sequences(spark, path).collect()}
    assert placed >= ({3, 4, 5, 6, 7, 8, 50} if n else set())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_keep_the_columns(spark, folder, name, stage):
    path, n = folder
    docs = jobs.table(spark, path, "documents")
    kept = stage(spark, docs, path)
    if name != "packing":
        assert len(kept.collect()) <= n
        assert kept.columns == docs.columns


def test_packed_texts_are_those_of_the_documents(spark, folder):
    path, n = folder
    packed = corpus_pipeline.pack_sequences(spark, jobs.table(spark, path, "documents"), path)
    size = jobs.SEQUENCE_CHARS
    pieces = Counter((r[0], start // size, (r[1] or "")[start:start + size])
                     for r in ROWS[:n] for start in range(0, max(len(r[1] or ""), 1), size))
    assert Counter((r["doc_id"], r["part"], r["text"]) for r in packed.collect()) == pieces


def test_one_document_of_each_group_of_copies_stays(spark):
    same, other = "one text about a river and a lamp", "quite another text, on stones and bread"
    rows = [(1, same), (1, same), (2, same), (2, other), (None, same), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, same), (2, other), (None, "no id")])


def test_near_copies_do_not_share_a_sequence(spark, tmp_path):
    words = [f"word{i}" for i in range(400)]
    rows = [(i, " ".join([*words, f"end{i}"]), f"site{i}") for i in range(4)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    placed = jobs.packed_sequences(spark, str(tmp_path)).collect()
    assert len({r["sequence_id"] for r in placed}) == len(placed) == 4


def test_conversations_with_nulls(spark):
    schema = "conv_id long, turn long, role string, text string, example string"
    rows = [(1, 0, None, None, "own"), (1, None, "assistant", "hi", "own"), (None, 0, "user", "q", "own"),
            (None, 1, "assistant", None, "own"), (2, 0, "user", "x", "own"), (2, 0, "user", "x", "own")]
    assert chat.examples(spark.createDataFrame([], schema)).collect() == []
    made = chat.examples(spark.createDataFrame(rows, schema)).collect()
    assert {r["conv_id"] for r in made} == {1, 2, None}
