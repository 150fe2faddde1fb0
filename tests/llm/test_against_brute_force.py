"""Corpus operators against plain Python over small documents made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from noctua.llm import (decontamination, html_text, language, mixing, near_duplicates,
                        quality_model, repeated_passages, suffix_duplicates)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    passages = [[word() for _ in range(rng.randint(30, 90))] for _ in range(6)]
    found = {}
    for i in range(120):
        words = [word() for _ in range(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(passages)
        if i % 5 == 4:  # a copy with a few changed words
            words = WORD.findall(found[i - 1])
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words)):][:1] = [word()] if words else []
        found[i] = " ".join(words) if words else "x"
    found[120] = "to be " * 60
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 4}" if i % 7 else None) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def kept_words(texts, size, later_only=None):
    """Words outside windows that occur elsewhere; with an order, outside later copies."""
    words = {i: WORD.findall(t) for i, t in texts.items()}
    places = {}
    for i in sorted(words, key=later_only) if later_only else words:
        for k in range(len(words[i]) - size + 1):
            places.setdefault(tuple(words[i][k:k + size]), []).append((i, k))
    cut = {i: set() for i in words}
    for found in places.values():
        for i, k in (found[1:] if later_only else found if len(found) > 1 else []):
            cut[i].update(range(k, k + size))
    return {i: [w for k, w in enumerate(ws) if k not in cut[i]] for i, ws in words.items()}


def test_repeats(docs, texts):
    got = {r["doc_id"]: r["kept_text"] for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == {i: " ".join(w) for i, w in kept_words(texts, 35).items()}


def test_later_copies(docs, texts):
    order = {r[0]: r[1] for r in docs.selectExpr("doc_id", "xxhash64(doc_id, text)").collect()}
    got = {r["doc_id"]: WORD.findall(r["text"]) for r in suffix_duplicates.cut_copies(docs).collect()}
    assert got == kept_words(texts, 50, order.get)


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicate_groups(docs, texts, percent):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}
            for i, w in ((i, WORD.findall(t)) for i, t in texts.items())}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates.near_duplicate_groups(docs, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == group


@pytest.mark.parametrize("lone_word, broadcast_pairs", [("zzz", 5_000_000), ("be", 5_000_000), (None, 7)])
def test_benchmark_windows(spark, texts, monkeypatch, lone_word, broadcast_pairs):
    monkeypatch.setattr(decontamination, "BROADCAST_PAIRS", broadcast_pairs)
    texts = texts | {200: "Be, TO-be! Été 7\x00x", 201: None, 202: " .,", 203: "Q " * 59 + "be to be"}
    items = {"long": " ".join(texts[0].split()[:40]), "short": "Be to be", "B": "to be", "one": lone_word, "empty": "?",
             "repeats": "to be " * 12, "other": " ".join(texts[7].split()[-30:])}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.benchmark_overlap(docs, table).collect()}
    plain = lambda text: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    for i, text in texts.items():
        words, hit, found = plain(text), set(), set()
        for item_id, item in ((k, plain(t)) for k, t in items.items()):
            n = min(13, len(item))
            windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(item_id)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["n_items"], got[i]["items_sha256"],
                got[i]["contaminated"]) == (len(words), len(hit), len(found), digest,
                                            bool(hit) and 20 * len(hit) >= len(words)), i


def test_mixture_reaches_targets(docs):
    rows = mixing.mixture(docs).collect()
    targets, taken = {}, Counter()
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        targets[r["target"]] = targets.get(r["target"], 0)
        taken[r["target"]] += r["taken"]
    assert sum(taken.values()) == pytest.approx(sum(r["size"] for r in rows), abs=5)
    assert sorted(rows) == sorted(mixing.mixture(docs).collect())


def test_a_small_source_stops_at_three_times_its_size(spark):
    docs = spark.createDataFrame([(1, "w " * 90, "a"), (2, "w " * 10, "b")],
                                 "doc_id long, text string, source string")
    assert {r["doc_id"]: r["taken"] for r in mixing.mixture(docs).collect()} == {1: 70, 2: 30}


def test_stretches_of_the_mix_have_the_target_shares(spark):
    docs = spark.createDataFrame([(i, f"w{i} " * 400, "ab"[i % 4 == 0]) for i in range(400)],
                                 "doc_id long, text string, source string")
    mixed = mixing.mix_documents(docs).orderBy("slot").collect()
    whole = sum(r["taken"] for r in mixed if r["source"] == "b") / sum(r["taken"] for r in mixed)
    for at in range(0, len(mixed) - 100, 50):
        part = mixed[at:at + 100]
        share = sum(r["taken"] for r in part if r["source"] == "b") / sum(r["taken"] for r in part)
        assert share == pytest.approx(whole, abs=0.08)


def test_mixing_keeps_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c", "x"), (None, "d e", "x"), (1, "f", None)],
                                 "doc_id long, text string, source string")
    mixed = mixing.mix_documents(docs).collect()
    # Half of all words each: three of the first source's five, and the only one of the other thrice.
    assert sorted((r["source"] or "", r["taken"]) for r in mixed if r["doc_id"] == 1) == [("", 1)] * 3
    assert sum(r["taken"] for r in mixed if r["doc_id"] is None) == 3


def test_language_filter(spark, mid_root):
    docs = spark.read.parquet(f"{mid_root}/documents.parquet")
    assert language.drop_unidentified(docs).count() > 0.995 * docs.count()
    known, other = docs.where("lang != 'de'"), docs.where("lang = 'de' AND length(text) > 600")
    kept = language.drop_unidentified(known.unionByName(other.withColumn("lang", F.lit(None).cast("string"))))
    assert kept.where("lang IS NULL").count() < 0.02 * other.count()
    assert kept.where("lang IS NOT NULL").count() > 0.99 * known.where("lang IS NOT NULL").count()
    unlabelled = spark.createDataFrame([(1, "some text", None), (2, "?!", None)],
                                       "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in language.drop_unidentified(unlabelled).collect()] == [1]


def test_held_out_accuracy(spark, mid_root):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{mid_root}/documents.parquet").collect()}
    held = [r for r in language.document_languages(spark, mid_root).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) > 0.97 * len(held)
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{mid_root}/labels.parquet").collect()}
    scored = [r for r in quality_model.document_quality(spark, mid_root).collect()
              if r["held_out"] and r["doc_id"] in labels]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in scored) > 0.93 * len(scored)


@pytest.mark.parametrize("page", [
    "<body class='right-sidebar'>{}</body>",
    "<body><div class='content no-sidebar'><article>{}</article></div></body>",
    "<div class='header'><h1>Site</h1></div><div id='nav-page'><main>{}</main></div>",
    "<div class='widget'><h1>Title</h1>{}</div>"])
def test_layout_names_around_an_article(spark, page):
    article = f"<p>{'Some words of the article. ' * 12}<p>{'More of its words. ' * 12}"
    page = page.format(article) + ("<div class='related'><article>Another story</article></div>"
                                   if "<article>" in page else "<div class='sidebar'>Aside</div>")
    text = html_text.main_text(page, html_text.train_tree(spark))
    assert "Some words of the article." in text and "More of its words." in text
    assert "Another story" not in text and "Aside" not in text


@pytest.mark.parametrize("page", [
    "<form id='page'><nav>Menu</nav><article>{}</article></form>",
    "<form id='page'><div class='header'>Site</div><h1>Title</h1>{}</form>",
    "<div class='search-results-page'>{}</div><div class='sidebar'>Aside</div>"])
def test_an_article_inside_a_form_or_an_oddly_named_wrapper(spark, page):
    page = page.format(f"<p>{'Some words of the article. ' * 12}<p>{'More of its words. ' * 12}")
    text = html_text.main_text(page + "<form class=login>Name</form>", html_text.train_tree(spark))
    assert "Some words of the article." in text and "More of its words." in text
    assert not any(word in text for word in ("Menu", "Aside", "Name"))


def test_article_text(spark):
    page = ("<header><a href=/>Home</a></header><div class='cookie-notice'>We use cookies</div><main>"
            "<h1>Big <b>news</b></h1><p>One&nbsp;two.<p title='a > b'>Caf&eacute; 3 < 4"
            "<form>Subscribe</form><section id=comments><p>A reader's long comment on all this"
            "</section></main><aside>More</aside><script>x='</p>'</script><footer>(c)</footer>")
    tree = html_text.train_tree(spark)
    assert html_text.main_text(page, tree) == "Big news One two. Café 3 < 4"
