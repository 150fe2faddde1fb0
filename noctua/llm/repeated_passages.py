"""Remove every passage that the corpus holds more than once.

Windows of 35 words are seeded by anchors of 12 words. Anchors that occur once
need no further look. Where all occurrences of an anchor have the same
surroundings, the whole surroundings repeat. Only where surroundings differ are
the windows around the anchor compared one by one, once for each kind of
surroundings, to find how far the match extends to both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.llm.passages import covered, expand, find_runs
from noctua.llm.words import pieces, split
from noctua.sources.landing import read_table
from noctua.sources.tables import materialize

WINDOW_WORDS = 35
ANCHOR_WORDS = 12
_ALL = -1


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words = split(piece["text"])
        runs = find_runs(words, ANCHOR_WORDS, WINDOW_WORDS)
        key = piece["key"].to_numpy()[words.text_of[runs.begin]]
        yield pa.RecordBatch.from_pydict({"anchor": runs.anchor.view(np.int64),
                                          "run": runs.run.view(np.int64), "key": key})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of the runs that each text is asked for."""
    for piece in pieces(batches):
        runs = find_runs(split(piece["text"]), ANCHOR_WORDS, WINDOW_WORDS)
        asked = np.unique(piece["runs"].flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
        _, at = np.unique(runs.run, return_index=True)
        at = at[np.isin(runs.run[at], asked)]
        window = expand(runs.first[at], runs.n[at])
        place = window - np.repeat(runs.first[at], runs.n[at])
        yield pa.RecordBatch.from_pydict({
            "window": runs.windows[window].view(np.int64),
            "run": np.repeat(runs.run[at], runs.n[at]).view(np.int64),
            "bit": np.left_shift(1, place)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words = split(piece["text"])
        runs = find_runs(words, ANCHOR_WORDS, WINDOW_WORDS)
        marks = piece["marks"].flatten()
        marked, at = np.unique(marks.field("run").to_numpy(zero_copy_only=False).view(np.uint64),
                               return_index=True)
        repeated = np.empty(0, dtype=np.int64)
        if len(marked) and len(runs.run):
            mask = marks.field("mask").to_numpy(zero_copy_only=False)[at]
            found = np.minimum(np.searchsorted(marked, runs.run), len(marked) - 1)
            bits = np.where(marked[found] == runs.run, mask[found], 0)
            place = np.arange(len(runs.starts)) - np.repeat(runs.first, runs.n)
            repeated = runs.starts[(np.repeat(bits, runs.n) >> place & 1) > 0]
        kept = ~covered(words, repeated, WINDOW_WORDS)
        removed = np.diff(np.concatenate(([0], np.cumsum(~kept)))[words.first])
        texts = []
        for i, text in enumerate(piece["text"].cast(pa.binary())):
            own = (text.as_py() or b"").split()
            if removed[i]:
                own = compress(own, kept[words.first[i]:words.first[i + 1]].tolist())
            texts.append(b" ".join(own))
        yield pa.RecordBatch.from_pydict({
            "doc_id": piece["doc_id"], "n_words": words.counts, "n_removed": removed,
            "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _cut(batches):
        texts = batch["kept_text"].cast(pa.binary())
        yield batch.drop_columns("kept_text").append_column("kept_sha256", pa.array(
            [hashlib.sha256(t.as_py()).hexdigest() for t in texts], pa.string()))


def _repeated_runs(texts: DataFrame) -> DataFrame:
    """Per text, its runs with repeated windows: (key, marks).

    A mark's mask has a bit for each window of the run; -1 stands for all.
    """
    seeds = texts.select("key", "text").mapInArrow(_seeds, "anchor long, run long, key long")
    shared = (seeds.groupBy("anchor").agg(F.count("*").alias("n"), F.min("run").alias("low"),
                                          F.max("run").alias("high")).where("n > 1"))
    seeded = materialize(seeds.join(shared, "anchor")
                         .select("run", "key", (F.col("low") == F.col("high")).alias("alike")))
    differing = seeded.where("NOT alike")
    kinds = materialize(differing.groupBy("run").agg(F.count("*").alias("n"),
                                                     F.min("key").alias("key")))
    asked = kinds.groupBy("key").agg(F.collect_list("run").alias("runs"))
    windows = texts.join(asked, "key").mapInArrow(_windows, "window long, run long, bit long")
    repeated = (windows.groupBy("window").agg(F.min("run").alias("low"), F.max("run").alias("high"))
                .where("low != high").select("window"))
    extended = windows.join(repeated, "window").groupBy("run").agg(F.bit_or("bit").alias("mask"))
    marks = kinds.join(extended, "run", "left").select("run", F.when(
        F.col("n") > 1, F.lit(_ALL).cast("long")).otherwise(F.col("mask")).alias("mask"))
    return (seeded.where("alike").select("key", "run", F.lit(_ALL).cast("long").alias("mask"))
            .unionByName(differing.join(marks.where("mask IS NOT NULL"), "run")
                         .select("key", "run", "mask"))
            .groupBy("key").agg(F.collect_set(F.struct("run", "mask")).alias("marks")))


def _marked_texts(docs: DataFrame) -> DataFrame:
    # Both joins read the same columns by the same key, so texts are shuffled once.
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    return texts.join(_repeated_runs(texts), "key", "left").select("doc_id", "text", "marks")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without words that lie in a window found in more than one place.

    All copies go, also within one document and in repeated rows. Returns
    ``doc_id, n_words, n_removed, kept_text``, one row per row of ``docs``, with
    the kept words joined by spaces. A null text has no words.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _marked_texts(docs).mapInArrow(
        _cut, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document of a data folder, and a digest of the rest."""
    docs = read_table(spark, root, "documents")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _marked_texts(docs).mapInArrow(
        _digest, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string")
