"""Shared lines, source vocabularies and ranked search against plain Python.
All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from noctua.llm import lexical_search, repeated_lines, source_divergence

BLANKS = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string, lang string, source string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcÉñ的") for _ in range(n)) for n in
                  (1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 12, 16, 17, 30, 33, 70, 400) for _ in range(4)]
    lines = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(25)]
    found = []
    for i in range(150):
        own = []
        for _ in range(rng.randint(0, 12)):
            line = rng.choice(lines) if rng.random() < 0.4 else " ".join(
                rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.randint(0, 15)))
            line = line.upper().replace("É", "é") if rng.random() < 0.2 else line
            own.append(rng.choice(["", " ", "\t"]) + line + rng.choice(["", "  ", "\r", "-x9"]))
        found.append((i, "\n".join(own), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None])))
    return found + [(200, None, "en", "a"), (201, "\n\n", None, "d"), (202, "12 !", "xx", "a"),
                    (203, "", "xx", None), (None, lines[3], "en", "a"), *found[:3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", n string").repartition(3)


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("least, bits, part", [(2, 1 << 20, 1000), (10, 64, 1000), (10, 1 << 12, 1)])
def test_shared_lines(docs, rows, monkeypatch, keep_first, least, bits, part):
    monkeypatch.setattr(repeated_lines, "ONCE_BITS", bits)
    monkeypatch.setattr(repeated_lines, "TWICE_BITS", bits)
    monkeypatch.setattr(repeated_lines, "FREQUENT_PART", part)
    key = lambda line: lower(line.strip(BLANKS))
    texts = [(i, (text or "").split("\n")) for i, text, *_ in rows]
    n = Counter(k for _, lines in texts for k in {key(line) for line in lines} if k)
    owner = {}
    for i, lines in texts:
        for k in map(key, lines):
            owner[k] = min(owner.get(k, math.inf), math.inf if i is None else i)
    expected = []
    for i, lines in texts:
        left, kept = [], set()
        for line in lines:
            k = key(line)
            first = keep_first and owner[k] == i and k not in kept
            if n[k] < least or first:
                left.append(line)
                kept.add(k) if n[k] >= least else None
        expected.append((i, len(lines), len(lines) - len(left), "\n".join(left)))
    got = repeated_lines.drop_shared_lines(docs, least, keep_first).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("slice_rows", [1 << 20, 50])
def test_source_divergence(docs, rows, monkeypatch, slice_rows):
    monkeypatch.setattr(source_divergence, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", slice_rows)
    n, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        n[lang, source].update(terms)
        documents[lang].update(set(terms))
    expected = []
    for lang in documents:
        kept = [t for t, d in documents[lang].items() if d >= 3]
        whole = sum((n[g] for g in groups if g[0] == lang), Counter())
        share = lambda counts: {t: 1 + 10 ** 9 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept))
                                for t in kept}
        shares, of_lang = {s: share(n[lang, s]) for one, s in groups if one == lang}, share(whole)
        value = lambda p, q: (p - q) ** 2 // q
        for source, p in shares.items():
            pair = [(-sum(value(p[t], q[t]) for t in kept), s) for s, q in shares.items() if s != source]
            term = [(-value(p[t], of_lang[t]), t) for t in kept if n[lang, source][t] and p[t] > of_lang[t]]
            by_bytes = lambda row: (row[0], row[1].encode())
            for part, found in (("pair", pair), ("term", sorted(term, key=by_bytes)[:5])):
                expected += [(lang, source, part, item, -v, rank + 1)
                             for rank, (v, item) in enumerate(sorted(found, key=by_bytes))]
    got = source_divergence.source_divergence(docs, top_terms=5).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_search(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 3)
    monkeypatch.setattr(lexical_search, "STAGE_SHARES", (1 / 10, 1 / 4))
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
    items = [(f"i{k}", rows[k][1]) for k in range(0, 60, 7)] + [("none", None), ("i0", rows[0][1]), (None, "ab")]
    found = [(i, Counter(terms(text))) for i, text, *_ in rows]
    df = Counter(t for _, counts in found for t in counts)
    n, total = sum(1 for _, c in found if c), sum(c.total() for _, c in found)
    expected = []
    for item_id, text in dict.fromkeys(items):
        scored = []
        for i, counts in found:
            room = 75 + 25 * counts.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * room)) for t in terms(text) if counts[t])
            scored.append((-score, math.inf if i is None else i)) if score else None
        expected += [(item_id, rank + 1, None if i == math.inf else i, -score)
                     for rank, (score, i) in enumerate(sorted(scored)[:7])]
    got = lexical_search.search(docs, spark.createDataFrame(items, "item_id string, text string"), 7).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([("a", "abc")], "item_id string, text string")
    assert repeated_lines.drop_shared_lines(none).count() == 0
    assert source_divergence.source_divergence(none).count() == 0
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
