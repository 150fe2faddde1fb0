"""Cut later copies of long passages, found with a sparse suffix array.

Of all suffixes of all texts, only those at minimiser positions are kept: the
least of the word groups within reach, which depends on the content alone. They
are sorted, so suffixes that begin alike become neighbours. Neighbours with the
same surroundings are copies of each other. Where surroundings differ, the match
is extended left and right over all windows of 50 words around the position.

The first place of a passage stays. Places are ordered by a hash of the document,
then by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.llm.passages import covered, expand, find_runs
from noctua.llm.words import Words, pieces, split
from noctua.sources.landing import read_table
from noctua.sources.tables import materialize

WINDOW_WORDS = 50
MINIMISER_WORDS = 16
_PLACE_BITS = 31


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words = split(piece["text"])
        runs = find_runs(words, MINIMISER_WORDS, WINDOW_WORDS)
        text_of = words.text_of[runs.begin]
        yield pa.RecordBatch.from_pydict({
            "anchor": runs.anchor.view(np.int64), "run": runs.run.view(np.int64),
            "key": piece["key"].to_numpy()[text_of],
            "begin": (runs.begin - words.first[text_of]).astype(np.int32)})


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted suffixes, the copies and those that need extending.

    A suffix is a copy if an earlier one has the same surroundings. The first of
    its kind is extended if a neighbouring kind begins alike. The first and the
    last kind of a partition may go on in the next one, so they are always
    extended. Only the last rows of a batch are carried over to the next one.
    """
    names = ["anchor", "run", "key", "begin"]
    empty = {name: np.empty(0, dtype=np.int64) for name in names}
    head, waiting, opening = None, empty, True

    def rows(table: dict, chosen: np.ndarray, copy: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "key": table["key"][chosen], "begin": table["begin"][chosen].astype(np.int32),
            "copy": np.full(int(chosen.sum()), copy)})

    for batch in batches:
        if not batch.num_rows:
            continue
        now = {name: batch[name].to_numpy().astype(np.int64) for name in names}
        # The first suffix of each kind, counting on from the last batch.
        before = np.concatenate(([head["run"] if head else ~now["run"][0]], now["run"][:-1]))
        first = before != now["run"]
        kind = np.cumsum(first) - 1
        heads = {name: now[name][first] for name in names}
        start = {name: np.concatenate(([head[name] if head else 0], heads[name]))[kind + 1]
                 for name in ("key", "begin")}
        # Repeated rows of a table are one place, not copies.
        copies = ~first & ((now["key"] != start["key"]) | (now["begin"] != start["begin"]))
        yield rows(now, copies, True)
        if first.any():
            table = {name: np.concatenate((waiting[name], heads[name])) for name in names}
            alike = table["anchor"][1:] == table["anchor"][:-1]
            extend = np.concatenate(([opening or (head or {}).get("alike", False)], alike))
            extend[:-1] |= alike
            yield rows({name: table[name][:-1] for name in names}, extend[:-1], False)
            waiting = {name: table[name][-1:] for name in names}
            head = {name: table[name][-1] for name in names} | {"alike": bool(extend[-1])}
            opening = opening and len(table["run"]) == 1
    yield rows(waiting, np.ones(len(waiting["key"]), dtype=bool), False)


def _asked(piece: pa.RecordBatch, column: str, words: Words) -> dict[str, np.ndarray]:
    """Flatten a list column of structs with ``begin`` to word positions in the piece."""
    lists = piece[column]
    sizes = np.array([len(x) if x is not None else 0 for x in lists.to_pylist()], dtype=np.int64)
    flat = lists.flatten()
    fields = {f.name: flat.field(f.name).to_numpy(zero_copy_only=False) for f in flat.type}
    return fields | {"begin": fields["begin"] + np.repeat(words.first[:-1], sizes)}


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows around the suffixes that each text is asked for."""
    for piece in pieces(batches):
        words = split(piece["text"])
        runs = find_runs(words, MINIMISER_WORDS, WINDOW_WORDS)
        at = np.flatnonzero(np.isin(runs.begin, _asked(piece, "extended", words)["begin"]))
        window = expand(runs.first[at], runs.n[at])
        text_of = words.text_of[runs.starts[window]]
        begin = runs.starts[window] - words.first[text_of]
        key = piece["key"].to_numpy()[text_of]
        yield pa.RecordBatch.from_pydict({
            "window": runs.windows[window].view(np.int64), "key": key,
            "place": (key >> _PLACE_BITS << _PLACE_BITS) | begin})


def _later_copies(texts: DataFrame) -> DataFrame:
    """Per text, where later copies begin: (key, marks of (begin, whole)).

    A whole mark covers all windows of the suffix there, another mark one window.
    """
    suffixes = texts.select("key", "text").mapInArrow(
        _suffixes, "anchor long, run long, key long, begin int")
    order = ["anchor", "run", "key", "begin"]
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = materialize(suffixes.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                           .mapInArrow(_compare_neighbours, "key long, begin int, copy boolean"))
    extended = (compared.where("NOT copy").groupBy("key")
                .agg(F.collect_set(F.struct("begin")).alias("extended")))
    windows = texts.join(extended, "key").mapInArrow(_extend, "window long, key long, place long")
    repeated = (windows.groupBy("window").agg(F.min("place").alias("first"),
                                              F.max("place").alias("last"))
                .where("first != last").select("window", "first"))
    begin = F.col("place").bitwiseAND((1 << _PLACE_BITS) - 1).cast("int")
    later = (windows.join(repeated, "window").where("place != first")
             .select("key", begin.alias("begin"), F.lit(False).alias("whole")))
    return (compared.where("copy").select("key", "begin", F.lit(True).alias("whole"))
            .unionByName(later).groupBy("key")
            .agg(F.collect_set(F.struct("begin", "whole")).alias("marks")))


def _without(words: Words, kept: np.ndarray) -> pa.Array:
    """The texts without some words and the white space behind these."""
    edges = np.zeros(len(words.data) + 1, dtype=np.int64)
    text_end = words.bounds[1:][words.text_of]
    until = np.minimum(np.append(words.start[1:], len(words.data)), text_end)
    edges[words.start[~kept]] += 1
    np.add.at(edges, until[~kept], -1)
    stays = np.cumsum(edges[:-1]) == 0
    offsets = np.concatenate(([0], np.cumsum(stays)))[words.bounds]
    return pa.LargeStringArray.from_buffers(
        len(words.bounds) - 1, pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(words.data[stays])).cast(pa.string())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words = split(piece["text"])
        removed = np.zeros(len(words.start), dtype=bool)
        marks = _asked(piece, "marks", words)
        if len(marks["begin"]):
            runs = find_runs(words, MINIMISER_WORDS, WINDOW_WORDS)
            whole = marks["whole"].astype(bool)
            at = np.flatnonzero(np.isin(runs.begin, marks["begin"][whole]))
            starts = runs.starts[expand(runs.first[at], runs.n[at])]
            removed = covered(words, np.union1d(starts, marks["begin"][~whole]), WINDOW_WORDS)
        total = np.concatenate(([0], np.cumsum(removed)))[words.first]
        text = _without(words, ~removed)
        if piece["text"].null_count:
            text = pa.array([t if known else None for t, known in zip(
                text.to_pylist(), piece["text"].is_valid().to_pylist())], pa.string())
        yield pa.RecordBatch.from_pydict({
            "row": piece["row"], "text": text, "n_words": words.counts,
            "n_removed": np.diff(total)})


def _cut_rows(docs: DataFrame) -> DataFrame:
    """Rows of (row, text, n_words, n_removed); ``row`` holds the other columns."""
    others = [c for c in docs.columns if c != "text"]
    texts = docs.select(F.struct(*others).alias("row"), "text",
                        F.xxhash64("doc_id", "text").alias("key"))
    kind = texts.schema["row"].dataType.simpleString()
    return texts.join(_later_copies(texts), "key", "left").select("row", "text", "marks").mapInArrow(
        _cut, f"row {kind}, text string, n_words long, n_removed long")


def cut_copies(docs: DataFrame) -> DataFrame:
    """Texts without later copies of passages of 50 words or more.

    Returns ``doc_id, n_words, n_removed, text``, one row per row of ``docs``. White
    space between the words that stay is unchanged. A passage that recurs within
    one text is cut from its second place on. Rows that repeat each other in full
    count as one place and stay alike. A null text stays null.
    """
    return _cut_rows(docs.select("doc_id", "text")).select(
        "row.doc_id", "n_words", "n_removed", "text")


def drop_copied_passages(docs: DataFrame) -> DataFrame:
    """All documents with later copies of long passages cut, columns unchanged."""
    return _cut_rows(docs).select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c)
                                    for c in docs.columns])


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents of a data folder without later copies of long passages."""
    return cut_copies(read_table(spark, root, "documents"))
