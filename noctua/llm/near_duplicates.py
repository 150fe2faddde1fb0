"""Group near-duplicate documents by the Jaccard similarity of their shingles.

Documents with equal shingle sets form a class, and one of each class goes on.
Its MinHash signature is posted under every (coordinate, value) pair. Similar
sets collide in many coordinates, so a pair of documents must share one of each
document's rarest postings; frequent postings are skipped. In a posting list,
documents are compared with the one that is most typical, not with each other.
Only those that it doesn't tie together are compared further, and only if their
sizes, the shingles that nobody shares with them and short hashes of the others
leave room for enough similarity. Each link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.llm.graph import components
from noctua.llm.words import Words, mix, pieces, split, window_hashes
from noctua.sources.landing import read_table
from noctua.sources.tables import materialize

SHINGLE_WORDS = 5
COORDINATES = 32
#: How often two sets of the least similarity may collide too rarely to be compared.
MISSED = 1e-5
#: Linked documents share this percentage of their shingles, unless told otherwise.
SIMILAR_PERCENT = 85
#: Largest set whose short hashes go into the join of posting lists. Pairs with a
#: larger set are all compared in full.
BRIEF_SHINGLES = 1000

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(percent: int) -> int:
    """Least number of equal coordinates of a candidate pair.

    Two sets that share ``percent`` of their shingles fall short of it in no more
    than ``MISSED`` of all cases.
    """
    p, short, matches = percent / 100, 0.0, 0
    while matches < COORDINATES:
        short += math.comb(COORDINATES, matches) * p ** matches * (1 - p) ** (COORDINATES - matches)
        if short > MISSED:
            break
        matches += 1
    return max(matches, 1)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and their texts, in text order.

    A text shorter than a shingle is one shingle; a text without words has none.
    """
    hashes, counts = words.hashes(lower=True), words.counts
    at = words.windows(SHINGLE_WORDS)
    found = [window_hashes(hashes, SHINGLE_WORDS)[at] if len(at) else np.empty(0, np.uint64)]
    text_of = [words.text_of[at]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == size)
        if len(short):
            found.append(mix(window_hashes(hashes, size)[words.first[short]] + np.uint64(size)))
            text_of.append(short)
    found, text_of = np.concatenate(found), np.concatenate(text_of)
    order = np.argsort(found ^ mix(text_of.astype(np.uint64)), kind="stable")
    found, text_of = found[order], text_of[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (text_of[1:] != text_of[:-1])
    found, text_of = found[new], text_of[new]
    order = np.argsort(text_of, kind="stable")
    return found[order], text_of[order]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words = split(piece["text"])
        shingles, text_of = _shingles(words)
        n = np.bincount(text_of, minlength=len(words.counts))
        filled = np.flatnonzero(n)
        first = np.concatenate(([0], np.cumsum(n[filled])))[:-1].astype(np.int64)
        digest = np.zeros(len(n), dtype=np.uint64)
        signature = np.zeros((len(n), COORDINATES), dtype=np.int32)
        if len(filled):
            digest[filled] = np.add.reduceat(mix(shingles), first)
            for i, factor in enumerate(_FACTORS):
                ranks = ((shingles * factor) >> np.uint64(32)).astype(np.uint32)
                signature[filled, i] = np.minimum.reduceat(ranks, first).view(np.int32)
        flat = pa.array(signature.ravel(), pa.int32())
        offsets = np.arange(len(n) + 1, dtype=np.int32) * COORDINATES
        yield pa.RecordBatch.from_arrays(
            [piece["doc_id"], pa.array(n.astype(np.int64)),
             pa.array(digest.view(np.int64), mask=n == 0),
             pa.ListArray.from_arrays(offsets, flat)],
            ["doc_id", "n_shingles", "digest", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words = split(piece["text"])
        shingles, text_of = _shingles(words)
        offsets = np.searchsorted(text_of, np.arange(len(words.counts) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [piece["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(shingles.view(np.int64)))],
            ["doc_id", "shingles"])


def _postings(classes: DataFrame, matches: int) -> DataFrame:
    """Rarest postings of each class that may have a partner: (doc_id, posting, weight).

    Only postings of two or more classes count, and a class needs ``matches`` of
    them. Leaving out its ``matches - 1`` most frequent ones keeps at least one
    in common with every partner. ``weight`` tells how typical a class is.
    """
    posted = classes.select("doc_id", F.posexplode("signature").alias("i", "value")).select(
        "doc_id", F.xxhash64("i", "value").alias("posting"))
    shared = posted.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    rarest = F.sort_array(F.collect_list(F.struct("n", "posting")))
    return (posted.join(shared, "posting").groupBy("doc_id")
            .agg(rarest.alias("own"), F.sum("n").alias("weight"))
            .where(F.size("own") >= matches)
            .select("doc_id", "weight", F.explode(
                F.slice("own", F.lit(1), F.size("own") - matches + 1)).alias("p"))
            .select("doc_id", "weight", F.col("p.posting").alias("posting")))


def _reach(sets: DataFrame, percent: int) -> DataFrame:
    """Size of each set and of the largest set it can be similar to.

    Shingles that no other set has can't be shared. With ``s`` shared ones, the
    similarity to a set of size ``m`` is at most ``s / (size + m - s)``.
    """
    own = (sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
           .groupBy("doc_id").agg(F.count("*").alias("own")))
    size = F.size("shingles").cast("long")
    shared = F.col("size") - F.coalesce("own", F.lit(0))
    return (sets.select("doc_id", size.alias("size")).join(own, "doc_id", "left")
            .select("doc_id", "size", F.floor(shared * (100 + percent) / percent + 1e-6 - F.col("size")).alias("reach")))


def _briefs(sets: DataFrame) -> DataFrame:
    """Each set as distinct 16-bit hashes of its shingles; null for large sets."""
    short = F.array_distinct(F.transform("shingles", lambda h: (h % (1 << 15)).cast("short")))
    return sets.select("doc_id", F.when(F.size("shingles") <= BRIEF_SHINGLES, short).alias("brief"))


def _may_link(size_a: str, brief_a: str, size_b: str, brief_b: str, percent: int) -> Column:
    """Whether two sets can be similar, judged by their short hashes.

    Sets share at most as many shingles as short hashes, plus those that fell
    together within a set. So no similar pair is ruled out.
    """
    merged = F.least(F.col(size_a) - F.size(brief_a), F.col(size_b) - F.size(brief_b))
    shared = F.size(F.array_intersect(brief_a, brief_b)) + merged
    enough = shared * (100 + percent) >= (F.col(size_a) + F.col(size_b)) * percent
    # The size of null is -1 without ANSI mode, so sets without short hashes come first.
    return F.when(F.isnull(brief_a) | F.isnull(brief_b), True).otherwise(enough)


def _similar(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that collide often enough and whose full sets are similar."""
    side = lambda table, column, to: table.select(
        F.col("doc_id").alias(to), F.col(column).alias(f"{column}_{to}"))
    equal = F.aggregate(F.zip_with("signature_a", "signature_b",
                                   lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, e: n + e)
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - both
    return (pairs.join(side(classes, "signature", "a"), "a")
            .join(side(classes, "signature", "b"), "b").where(equal >= least_matches(percent)).select("a", "b")
            .join(side(sets, "shingles", "a"), "a").join(side(sets, "shingles", "b"), "b")
            .where(both * 100 >= union * percent).select("a", "b"))


def _typical_pairs(postings: DataFrame) -> DataFrame:
    """Pairs of each posting list's most typical member and its other members."""
    order = F.struct("weight", -F.col("doc_id"), "doc_id", "size", "reach")
    hubs = (postings.groupBy("posting").agg(F.max(order).alias("hub"))
            .select("posting", F.col("hub.doc_id").alias("hub"), F.col("hub.size").alias("hub_size"),
                    F.col("hub.reach").alias("hub_reach")))
    return (postings.join(hubs, "posting").where("doc_id != hub")
            .where("size <= hub_reach AND hub_size <= reach")
            .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
            .distinct())


def _open_lists(postings: DataFrame, links: DataFrame) -> DataFrame:
    """Posting lists that still hold several components, with each member's component."""
    labelled = postings.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id",
                             "left").withColumn("component", F.coalesce("component", "doc_id"))
    split_lists = (labelled.groupBy("posting").agg(
        F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high").select("posting"))
    return labelled.join(split_lists, "posting")


def class_links(classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join all similar classes, directly or by others."""
    postings = materialize(_postings(classes, least_matches(percent)))
    partners = postings.select("doc_id").distinct()
    sets = materialize(docs.select("doc_id", "text").join(partners, "doc_id", "left_semi")
                       .dropDuplicates(["doc_id"])
                       .mapInArrow(_sets, "doc_id long, shingles array<long>"))
    classes = classes.join(partners, "doc_id", "left_semi")
    # A set that can't reach even its smallest possible partner has none.
    reach = _reach(sets, percent).where(F.col("reach") * 100 >= F.col("size") * percent)
    postings = materialize(postings.join(reach, "doc_id"))
    links = materialize(_similar(_typical_pairs(postings), classes, sets, percent))
    lists = materialize(_open_lists(postings, links)).join(_briefs(sets), "doc_id")
    rest = _remaining_pairs(lists, percent)
    return materialize(links.union(_similar(rest, classes, sets, percent)))


def _remaining_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components in a list that can still be similar."""
    sizes = lists.groupBy("posting", "component").count()
    largest = sizes.groupBy("posting").agg(
        F.max(F.struct("count", "component")).getField("component").alias("largest"))
    marked = lists.join(largest, "posting")
    strays = marked.where("component != largest").select(
        "posting", F.col("doc_id").alias("other"), F.col("component").alias("other_component"),
        F.col("size").alias("other_size"), F.col("reach").alias("other_reach"),
        F.col("brief").alias("other_brief"))
    return (marked.join(strays, "posting").where("component != other_component")
            .where("size <= other_reach AND other_size <= reach")
            .where(_may_link("size", "brief", "other_size", "other_brief", percent))
            .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
            .distinct())


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group of every document: ``doc_id, n_shingles, component_id, kept``.

    Shingles are five lower-cased words; linked documents share at least
    ``percent`` of them. ``component_id`` is the least id that links reach, and that
    document is ``kept``. A text without words is linked with nothing. Rows
    that repeat an id share its group. A row without an id is kept, without a
    group. Returns one row per row of ``docs``.
    """
    sketches = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                           .mapInArrow(_sketch, "doc_id long, n_shingles long, digest long, "
                                                "signature array<int>"))
    classes = materialize(sketches.where("digest IS NOT NULL AND doc_id IS NOT NULL")
                          .groupBy("digest", "n_shingles")
                          .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
                          .select("digest", "first.doc_id", "first.signature"))
    groups = components(class_links(classes, docs, percent))
    component = (classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                 .select("digest", F.coalesce("component", "doc_id").alias("component_id")))
    found = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sketches.drop("signature").join(component, "digest", "left")
            .select("doc_id", "n_shingles", found.alias("component_id"),
                    F.coalesce(found == F.col("doc_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Documents without the later members of each group, columns unchanged."""
    later = near_duplicate_groups(docs, percent).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document of a data folder."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
