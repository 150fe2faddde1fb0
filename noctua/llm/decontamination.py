"""Find benchmark passages in documents.

Every benchmark item is cut into windows of 13 words. A document can hold a
window only if it holds the window's rarest pair of adjacent words. One read of
the documents keeps the places of such pairs with the words around them. Only
these places are joined to the windows. The place of the pair fixes where the
window would lie in the document; it is compared there, word by word.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.sources.landing import read_table
from noctua.sources.tables import materialize

WINDOW_WORDS = 13
#: A document is contaminated from this share of hit words: one in twenty.
CONTAMINATED_PART = 20
#: Hashes of rarest pairs that are sent to every executor at once, at some 50
#: bytes each. Neighbouring windows mostly share their rarest pair, so this is
#: enough for about 30 million benchmark words. Each further such part of a
#: larger benchmark takes one more read of the documents.
BROADCAST_PAIRS = 5_000_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words before A-Z are lower-cased.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Lower-cased runs of digits, letters and non-ASCII characters; null has none."""
    spaced = F.trim(F.regexp_replace(F.translate(text, string.ascii_uppercase,
                                                 string.ascii_lowercase), _SEPARATORS, " "))
    return F.when(F.length(spaced) > 0, F.split(spaced, " ")).otherwise(
        F.array().cast("array<string>"))


def _pair(words: Column, at: Column) -> Column:
    """Hash of the word at a position, from 0, and the next one; of a last word alone."""
    return F.xxhash64(F.get(words, at), F.get(words, at + 1))


def item_windows(items: DataFrame) -> DataFrame:
    """Windows of each item with their rarest pair of words and its place in the window.

    An item shorter than a window is one window. A pair is the rarer the less
    often the benchmark uses it; among equals the longer pair is taken as rarer,
    as frequent words are short. Any choice finds the same windows. A rare pair
    only leaves fewer places to compare.
    """
    n_words, words = F.size("item_words"), F.col("item_words")
    keyed = items.withColumn("item_key", F.xxhash64("item", "item_words"))
    at = F.col("at")
    pairs = (keyed.withColumn("at", F.explode(F.sequence(F.lit(0), F.greatest(n_words - 2, F.lit(0)))))
             .select("item_key", "at", _pair(words, at).alias("pair"),
                     F.length(F.concat_ws("", F.get(words, at), F.get(words, at + 1))).alias("length")))
    rank = F.struct("count", -F.col("length"), "pair", "at")
    ranks = (pairs.join(pairs.groupBy("pair").count(), "pair").groupBy("item_key")
             .agg(F.sort_array(F.collect_list(F.struct("at", rank.alias("rank"))))["rank"].alias("ranks")))
    size = F.least(n_words, F.lit(WINDOW_WORDS))
    begin = F.col("from")
    return (keyed.join(ranks, "item_key")
            .withColumn("from", F.explode(F.sequence(F.lit(1), n_words - size + 1)))
            .select("item", F.slice(words, begin, size).alias("window"),
                    F.array_min(F.slice("ranks", begin, F.greatest(size - 1, F.lit(1)))).alias("rarest"),
                    "from")
            .select("item", "window", "rarest.pair", (F.col("rarest.at") - begin + 1).alias("place"))
            .distinct())


def _places(texts: DataFrame, pairs: DataFrame, lone_words: bool) -> DataFrame:
    """Places of the given pairs in the texts, with the words that a window there can cover.

    With ``lone_words``, every word is also looked up by itself, for items of one word.
    The outer explode and the default for missing words keep Spark from adding null checks
    that would split every text twice and copy the words around every place.
    """
    at, words = F.col("at"), F.col("words")
    pair = F.xxhash64("word", F.get(words, at + 1))
    found = texts.select("key", "words", F.posexplode_outer("words").alias("at", "word"))
    found = found.select("key", "words", "at", F.explode(F.array_distinct(F.array(pair, F.xxhash64("word"))))
                         .alias("pair")) if lone_words else found.select("key", "words", "at", pair.alias("pair"))
    first = F.greatest(at - (WINDOW_WORDS - 2), F.lit(0))
    return (found.join(F.broadcast(pairs), "pair", "left_semi")
            .select("key", "pair", "at", first.alias("first"),
                    F.coalesce(F.slice(words, first + 1, at - first + WINDOW_WORDS),
                               F.array().cast("array<string>")).alias("around")))


def window_matches(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur: rows of (key, begin, end, item)."""
    pairs = windows.select("pair").distinct()
    n_pairs, shortest = windows.agg(F.count_distinct("pair"), F.min(F.size("window"))).first()
    blocks = max(1, math.ceil(n_pairs / BROADCAST_PAIRS))
    parts = [pairs.where(F.pmod("pair", F.lit(blocks)) == block) for block in range(blocks)]
    places = reduce(DataFrame.unionByName,
                    [_places(texts, part if blocks > 1 else pairs, shortest == 1) for part in parts])
    begin, size = F.col("at") - F.col("place"), F.size("window")
    inside = F.greatest(begin - F.col("first"), F.lit(0))
    return (places.join(windows, "pair")
            .where((begin >= 0) & (F.slice("around", inside + 1, size) == F.col("window")))
            .select("key", begin.alias("begin"), (begin + size).alias("end"), "item"))


def _covered(spans: Column) -> Column:
    """Number of positions inside any of the spans, which are sorted."""
    step = lambda done, span: F.struct(
        (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["begin"], done["end"])))
        .alias("n"), F.greatest(done["end"], span["end"]).alias("end"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step,
                       lambda done: done["n"]).cast("long")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlap of every document with the benchmark.

    Returns one row per row of ``docs``: ``doc_id``, a ``key`` made of id and
    text, ``n_words``, ``n_hit`` (words inside an occurring window), ``n_items``
    and ``items_sha256`` for the items whose windows occur, and ``contaminated``
    (at least a twentieth of the words hit). A text without words has no hits.
    Items without words match nothing; an item without an id counts under the
    empty id. Other columns play no part.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"),
                        plain_words(F.col("text")).alias("words"))
    items = materialize(benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
        plain_words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
        .distinct())
    found = window_matches(texts, materialize(item_windows(items)))
    hits = found.groupBy("key").agg(
        _covered(F.sort_array(F.collect_set(F.struct("begin", "end")))).alias("n_hit"),
        F.sort_array(F.collect_set("item")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    return (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), n_words.alias("n_words"))
            .join(hits, "key", "left")
            .select("doc_id", "key", "n_words", n_hit.alias("n_hit"),
                    F.size(items_found).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items_found, ",").cast("binary"), 256)
                    .alias("items_sha256"),
                    ((n_hit > 0) & (n_hit * CONTAMINATED_PART >= F.col("n_words")))
                    .alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without those that the benchmark contaminates, columns unchanged."""
    bad = benchmark_overlap(docs, benchmark).where("contaminated").select("key")
    return docs.join(bad, F.xxhash64(docs["doc_id"], docs["text"]) == bad["key"], "left_anti")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of all documents of a data folder with its benchmark items."""
    return benchmark_overlap(read_table(spark, root, "documents"),
                             read_table(spark, root, "benchmark")).drop("key")
