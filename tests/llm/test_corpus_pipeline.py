"""Stages of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_documents_with_four_fifths_in_common_are_near_duplicates(spark):
    words = [f"w{i}" for i in range(204)]  # 200 shingles, of which the second text shares 180
    texts = [words, words[:-20] + [f"x{i}" for i in range(20)], [f"y{i}" for i in range(204)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.deduplicate(spark, docs, "").collect()} == {0, 2}


def test_decontamination_drops_only_documents_with_benchmark_passages(spark, tmp_path):
    passage = " ".join(f"q{i}" for i in range(20))
    spark.createDataFrame([("a", passage), ("b", None)], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"Before it, {passage.upper()}", "x"), (2, passage + " other" * 400, "x"), (3, None, None),
            (None, "clean", "x"), (None, passage, "x"), (4, " ".join(passage.split()[:12]), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = corpus_pipeline.decontaminate(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(repr, kept.collect())) == sorted(
        map(repr, docs.where("doc_id IN (2, 3, 4) OR text = 'clean'").collect()))
