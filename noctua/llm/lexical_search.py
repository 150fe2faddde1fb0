"""Rank documents for many search items at once.

Documents are indexed in blocks: a row for each term of a block lists the documents
that hold it. Terms belong to successive owner stages, the rarest to the first. An
item travels through the stages with its documents' scores so far. Each stage is a
cogroup of the items with the stage's part of the index, block by block.

Rare terms decide most of a score. After each stage, documents go that the terms
still to come can't lift among a block's best. So items carry few documents on to
the frequent terms, and the result is exact.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noctua.llm.words import alphabet, pieces, split
from noctua.sources.landing import read_table
from noctua.sources.tables import materialize

BEST = 20
#: Terms of up to these shares of all documents belong to the first stages; the last
#: stage owns all others.
STAGE_SHARES = (1 / 256, 1 / 16)
#: Text bytes of a block of documents.
BLOCK_BYTES = 16 << 20
#: About so many items travel together.
BUNDLE_ITEMS = 1000
#: The index leaves out most terms that no item has, by a table of this fixed size.
SLOTS = 1 << 22
#: Most that an occurring term adds to a score for each unit of its weight.
MOST_GAIN = 1_000_000

_TERMS = alphabet((string.digits + string.ascii_letters).encode())


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin in sorted columns."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words = split(piece["text"], _TERMS)
        term, text_of = words.hashes(), words.text_of
        order = np.lexsort((term, text_of))
        term, text_of = term[order], text_of[order]
        runs = _runs(term, text_of)
        yield pa.RecordBatch.from_arrays(
            [piece["item"].take(pa.array(text_of[runs])), pa.array(term[runs].view(np.int64)),
             pa.array(np.diff(np.append(runs, len(term))))], ["item", "term", "repeats"])


def _index_blocks(wanted):
    """Index each block of documents: a row for each wanted term, and one without a
    term that has the ids and lengths of the block's documents, in the order of ids."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, block = wanted.value, TaskContext.get().partitionId() << 32
        for piece in pieces(batches, size=BLOCK_BYTES):
            piece = piece.take(pc.sort_indices(piece["doc_id"]))
            words = split(piece["text"], _TERMS)
            term, document = words.hashes(), words.text_of
            held = slots[(term & np.uint64(SLOTS - 1)).astype(np.int64)]
            term, document = term[held], document[held]
            order = np.argsort(term, kind="stable")
            term, document = term[order], document[order]
            first = _runs(term, document)
            count = np.diff(np.append(first, len(term)))
            term, document = term[first], document[first]
            lists = _runs(term)
            size = len(words.counts)
            offsets = np.concatenate(([0], size + np.append(lists, len(term)))).astype(np.int32)
            listed = lambda own, rest: pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(np.concatenate((own, rest)).astype(np.int32)))
            terms = pa.array(np.concatenate(([0], term[lists].view(np.int64))),
                             mask=np.arange(len(lists) + 1) == 0)
            ids = pa.ListArray.from_arrays(
                pa.array(np.minimum(np.arange(len(lists) + 2), 1).astype(np.int32) * size), piece["doc_id"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(terms), block)), terms, listed(np.arange(size), document),
                 listed(words.counts, count), ids], ["block", "term", "documents", "counts", "ids"])
            block += 1
    return index


def _add_scores(n_documents: int, n_terms: int, best: int, last: bool):
    """One stage: add what its terms contribute and keep the documents still in play."""
    def add(items: pa.Table, index: pa.Table) -> pa.Table:
        terms = pc.fill_null(index["term"], 0).to_numpy()
        head = int(np.flatnonzero(index["term"].is_null())[0]) if index.num_rows else 0
        documents, counts = index["documents"].combine_chunks(), index["counts"].combine_chunks()
        offsets = documents.offsets.to_numpy()
        document, count = (column.values.to_numpy().astype(np.int64) for column in (documents, counts))
        ids = index["ids"].combine_chunks()[head].values if index.num_rows else None
        length = count[offsets[head]:offsets[head + 1]] if index.num_rows else None
        found: dict[str, list] = {"item": [], "documents": [], "scores": [], "ids": []}
        if items.num_rows and index.num_rows:
            room = 75 + 25 * length * n_documents // n_terms
            part = 1_000_000_000 * count // (1000 * count + 12 * room[document])
            places = {int(t): i for i, t in enumerate(terms) if i != head}
            items = items.sort_by("item")
            item, asked = items["item"].to_numpy(), items["term"]
            weight, rest = items["weight"].to_pylist(), items["rest"].to_pylist()
            starts = _runs(item)
            for a, b in zip(starts, np.append(starts[1:], len(item))):
                score, later = np.zeros(len(length), dtype=np.int64), None
                for i in range(a, b):
                    if weight[i] is None:  # scores of earlier stages
                        score[items["documents"][i].values.to_numpy()] += items["scores"][i].values.to_numpy()
                        continue
                    later = rest[i]
                    at = places[asked[i].as_py()]
                    list_ = slice(offsets[at], offsets[at + 1])
                    score[document[list_]] += weight[i] * part[list_]
                kept = np.flatnonzero(score)
                if len(kept) > best and (later is not None or last):
                    least = np.partition(score[kept], -best)[-best]
                    kept = kept[score[kept] + (0 if last else later) >= least]
                if last:  # documents are in the order of their ids, which breaks ties
                    kept = kept[np.argsort(-score[kept], kind="stable")[:best]]
                found["item"].append(int(item[a]))
                found["documents"].append(kept.astype(np.int32))
                found["scores"].append(score[kept])
                found["ids"].append(ids.take(pa.array(kept)) if last else None)
        size = len(found["item"])
        return pa.table({
            "block": pa.array([index["block"][0].as_py()] * size, pa.int64()),
            "bundle": pa.array([index["bundle"][0].as_py()] * size, pa.int64()),
            "item": pa.array(found["item"], pa.int64()), "term": pa.nulls(size, pa.int64()),
            "weight": pa.nulls(size, pa.int64()), "rest": pa.nulls(size, pa.int64()),
            "documents": pa.array(found["documents"], pa.list_(pa.int32())),
            "scores": pa.array(found["scores"], pa.list_(pa.int64())),
            "ids": pa.array([None if i is None else i.to_pylist() for i in found["ids"]], index["ids"].type)})
    return add


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of every item: ``item_id, rank, doc_id, score``.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z in lower
    case; a null text has none. A term weighs the more the fewer documents hold it,
    and adds the less for each further occurrence and in longer documents. Equal
    scores rank by ``doc_id``, null last. Documents that share no weighty term with an
    item are never listed, so an item or table without terms gives no rows. Repeated
    rows of ``docs`` rank as documents of their own; repeated rows of ``items`` count
    once. Other columns play no part.
    """
    spark = docs.sparkSession
    items = materialize(items.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text")
                        .dropDuplicates(["item"]))
    terms = materialize(items.select("item", "text")
                        .mapInArrow(_item_terms, "item long, term long, repeats long"))
    slots = np.zeros(SLOTS, dtype=bool)
    used = terms.select(F.expr(f"term & {SLOTS - 1}").alias("slot")).distinct().toArrow()
    slots[used["slot"].to_numpy()] = True
    kind = docs.schema["doc_id"].dataType.simpleString()
    index = materialize(docs.select("doc_id", "text").mapInArrow(
        _index_blocks(spark.sparkContext.broadcast(slots)),
        f"block long, term long, documents array<int>, counts array<int>, ids array<{kind}>"))
    blocks = index.where("term IS NULL")
    n_documents, n_terms = blocks.select(F.explode("counts").alias("n")).agg(
        F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    ratio = F.lit(2 * n_documents + 2) / (2 * F.col("df") + 1)
    stage = sum((F.col("df") > share * n_documents).cast("int") for share in STAGE_SHARES)
    weights = (index.where("term IS NOT NULL").groupBy("term").agg(F.sum(F.size("documents")).alias("df"))
               .select("term", F.floor(1000 * F.log(ratio)).alias("weight"), stage.alias("stage"))
               .where("weight > 0"))
    bundles = items.count() // BUNDLE_ITEMS + 1
    later = Window.partitionBy("item").orderBy("stage").rangeBetween(1, Window.unboundedFollowing)
    asked = materialize(
        terms.join(weights, "term").withColumn("weight", F.col("weight") * F.col("repeats"))
        .withColumn("rest", F.coalesce(F.sum("weight").over(later), F.lit(0)) * MOST_GAIN)
        .select("item", "term", "weight", "rest", "stage", F.pmod("item", F.lit(bundles)).alias("bundle")))
    heads = blocks.withColumn("bundle", F.explode(F.sequence(F.lit(0).cast("long"),
                                                             F.lit(bundles - 1).cast("long"))))
    columns = ["block", "bundle", "item", "term", "weight", "rest", "documents", "scores", "ids"]
    schema = ("block long, bundle long, item long, term long, weight long, rest long, documents array<int>, "
              f"scores array<long>, ids array<{kind}>")
    travelling = spark.createDataFrame([], schema)
    for number in range(len(STAGE_SHARES) + 1):
        owned = asked.where(F.col("stage") == number)
        part = index.join(owned.select("term", "bundle").distinct(), "term")
        calls = (index.select("block", "term").join(owned, "term")
                 .select("block", "bundle", "item", "term", "weight", "rest",
                         *[F.lit(None).cast(travelling.schema[c].dataType).alias(c) for c in columns[6:]]))
        travelling = (calls.unionByName(travelling).toDF(*columns).groupBy("block", "bundle")
                      .cogroup(part.unionByName(heads).groupBy("block", "bundle"))
                      .applyInArrow(_add_scores(n_documents, n_terms, best,
                                                number == len(STAGE_SHARES)), schema))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (travelling.select("item", F.explode(F.arrays_zip("ids", "scores")).alias("found"))
            .select("item", F.col("found.ids").alias("doc_id"), F.col("found.scores").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The best documents of a data folder for each of its benchmark items."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
