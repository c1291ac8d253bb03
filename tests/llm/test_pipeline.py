"""Stages of the corpus pipeline one after another."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES


def test_one_of_several_copies_keeps_its_text(spark, scratch):
    """Rows without an id and repeated rows, made up for this test."""
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))
    a, b, c, d = (prose() for _ in range(4))
    rows = [(None, a)] * 3 + [(7, b)] * 2 + [(None, c), (8, c), (7, d), (None, None), (None, None)]
    rows = [(i, text, "web", len(text or "")) for i, text in rows]
    schema = "doc_id long, text string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    for name, stage in STAGES[:3]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    assert docs.columns == columns
    left = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(left, key=str) == sorted([(None, a), (7, b), (8, c), (7, d), (None, None), (None, None)], key=str)


def test_all_stages_with_clashing_columns(spark, scratch):
    """Made-up documents with columns named like those that the stages use inside."""
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    clashing = ["row_id", "key", "score", "size", "epochs", "cut_key", "_rest", "target", "taken", "_column_0"]
    rows = [(i, prose(), "ab"[i % 2], 360, *clashing) for i in range(30)] + [(None, None, None, None, *clashing)]
    schema = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{c} string" for c in clashing)
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    columns = docs.columns
    for name, stage in STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        if name in ("near_duplicates", "repeated_passages", "mixing"):
            assert docs.columns == columns
            assert tuple(docs.select(*clashing).distinct().first()) == tuple(clashing)
    packed = {r["doc_id"] for r in docs.select("doc_id").distinct().collect()}
    assert packed >= set(range(0, 30, 2)) and packed <= set(range(30))  # source a repeats, source b is cut
