"""The language model against plain Python, whatever part of its counts the workers hold.
All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import pytest

from noctua.llm import language_model


@pytest.mark.parametrize("words, bits", [(0, 1 << 20), (12, 1 << 20), (1 << 21, 0), (1 << 21, 1 << 20)])
def test_every_pair_counts(spark, monkeypatch, words, bits):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", words)
    monkeypatch.setattr(language_model, "SEGMENT_BITS", max(bits, 64))
    if not bits:  # no pair fits into the filter
        monkeypatch.setattr(language_model, "LEAST_ENTRY_BITS", 1 << 30)
    rng = random.Random(3)
    # Every pair of words occurs once or twice, which the filter tells exactly.
    texts = [f"a{i} b{i} c{i}" for i in range(20)] + [f"a{i} b{i} d{i}" for i in range(20)]
    asked = texts + [f"a{rng.randrange(25)} b{rng.randrange(25)}" for _ in range(20)]
    token_lists = [t.split() + ["</s>"] for t in texts]
    single = Counter(w for t in token_lists for w in t)
    pairs = Counter(p for t in token_lists for p in zip(t, t[1:]))
    unit = single.total() + len(single) + 1
    weight = sum(n for n in pairs.values() if n > 1) / pairs.total()

    def expected(text):
        tokens, total = text.split() + ["</s>"], 0.0
        for before, word in zip([None, *tokens], tokens):
            alone = (single[word] + 1) / unit
            total += log10(alone if not single[before] else
                           weight * pairs[before, word] / single[before] + (1 - weight) * alone)
        return total

    table = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(table(asked), table(texts)).collect()}
    assert got == pytest.approx({i: expected(t) for i, t in enumerate(asked)}, abs=0.01)
