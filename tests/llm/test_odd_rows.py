"""Every corpus operator takes nulls, empty and long texts, repeated rows, clashing
column names and empty tables. All texts here are made up for the test."""

from __future__ import annotations

import pytest

from noctua.llm import (decontamination, html_text, language, language_model, mixing,
                        near_duplicates, quality_model, quality_rules, repeated_passages,
                        suffix_duplicates)

SCHEMA = ("doc_id long, text string, lang string, source string, key string, n_words string, "
          "taken string, size string")
LONG = " ".join(f"word{i % 5000}" for i in range(60_000))
ROWS = [(1, None, "en", "a"), (2, "", "en", "a"), (3, " \t\n", None, None), (4, "one", "en", "b"),
        (5, "Ünïcode été 123", "fr", "b"), (6, LONG, "en", "a"), (7, LONG, "en", None),
        (8, "?!? 42", None, "a"), (9, "same text here", "en", "a"), (9, "same text here", "en", "a"),
        (None, "a row without an id", "en", None), (None, None, None, None)]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    rows = ROWS if request.param == "odd" else []
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1), (5, 0), (6, 1), (7, None), (None, 1)],
                                 "doc_id long, quality int")


def jobs(docs, labels):
    spark = docs.sparkSession
    items = spark.createDataFrame([("i1", "one"), ("i2", None), (None, ""), ("i1", "one")],
                                  "item_id string, text string")
    return {
        "repeats": lambda: repeated_passages.remove_repeats(docs),
        "language": lambda: language.identify_languages(docs),
        "mixture": lambda: mixing.mixture(docs),
        "language model": lambda: language_model.score_texts(docs, docs),
        "quality": lambda: quality_model.score_quality(docs, labels),
        "benchmark": lambda: decontamination.benchmark_overlap(docs, items),
        "rules": lambda: quality_rules.judge(docs, quality_rules.likelihood_ratios(docs, labels)),
        "passages": lambda: suffix_duplicates.cut_copies(docs),
        "groups": lambda: near_duplicates.near_duplicate_groups(docs),
    }


@pytest.mark.parametrize("name", ["repeats", "language", "mixture", "language model", "quality",
                                  "benchmark", "rules", "passages", "groups"])
def test_one_row_per_document(docs, labels, name):
    rows = jobs(docs, labels)[name]().collect()
    expected = [r["doc_id"] for r in docs.select("doc_id").collect()]
    key = lambda i: (i is None, i or 0)
    assert sorted((r["doc_id"] for r in rows), key=key) == sorted(expected, key=key)


def test_filters_keep_the_columns(docs):
    for job in (language.drop_unidentified, near_duplicates.drop_near_duplicates,
                suffix_duplicates.drop_copied_passages):
        kept = job(docs)
        assert kept.columns == docs.columns
        assert kept.count() <= docs.count()


def test_repeated_rows_are_one_place_for_passages(docs):
    if docs.isEmpty():
        return
    texts = {r["doc_id"]: r["text"] for r in suffix_duplicates.drop_copied_passages(docs).collect()}
    assert texts[9] == "same text here" and texts[1] is None
    assert sorted([len(texts[6]), len(texts[7])])[1] < len(LONG)


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p"), (4, "u", "<nav>x")],
                                  "page_id long, url string, html string")
    assert [r["n_chars"] for r in html_text.extract_text(pages).orderBy("page_id").collect()][:2] == [0, 0]
    assert html_text.extract_text(pages.limit(0)).count() == 0
