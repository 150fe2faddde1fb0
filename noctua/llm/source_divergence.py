"""Compare the vocabulary of every source with the other sources of its language.

Terms are counted per language and source. Within a task, terms are dealt into
buckets by length and packed: up to 8 bytes fill one machine word and up to 16 bytes
two. These are radix-sorted and their runs counted. Longer terms are sorted as bytes,
in a bucket for each power of two, so that a long one doesn't pad the short ones.

All shares are whole numbers, in parts of a billion, so results are exact.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noctua.llm.passages import expand
from noctua.llm.words import Words, alphabet, pieces, split
from noctua.sources.landing import read_table
from noctua.sources.tables import materialize

#: A term counts if so many documents of its language hold it.
LEAST_DOCUMENTS = 3
#: Most terms reported for each source.
TOP_TERMS = 200
#: Up to so many sources, their sizes go to every worker (about 10 MB). Then the terms
#: of a large source stay spread over many tasks.
BROADCAST_SOURCES = 100_000
#: Rows of term counts that are compared at once in one task.
SLICE_ROWS = 500_000
#: Cells of the table of shares that a task works on at a time.
BLOCK_CELLS = 1 << 20

_LETTERS = alphabet(string.ascii_letters.encode())


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """Stable order by unsigned keys, the last being the most significant.

    Sorts by 16 bits at a time, for which numpy's stable sort is a radix sort.
    """
    order = np.arange(len(keys[0]))
    for key in keys:
        top = int(key.max(initial=0))
        for shift in range(0, top.bit_length(), 16):
            digit = (key >> np.uint64(shift)).astype(np.uint16)
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def _packed(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Up to 8 bytes from each start as one number, filled up with zeros."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    view = np.lib.stride_tricks.sliding_window_view(padded, 8)
    unused = (8 * (8 - np.clip(size, 1, 8))).astype(np.uint64)
    packed = np.ascontiguousarray(view[np.minimum(start, len(data))]).view(">u8").ravel()
    return np.where(size > 0, packed.astype(np.uint64) >> unused << unused, np.uint64(0))


def _sorted_terms(words: Words, chosen: np.ndarray, group: np.ndarray, width: int):
    """Chosen terms in an order that puts equal ones together, and where runs begin."""
    start, size = words.start[chosen], words.end[chosen] - words.start[chosen]
    if width <= 16:
        keys = [_packed(words.data, start + at, size - at) for at in range(0, width, 8)][::-1]
        order = radix_order([*keys, group[chosen]])
    else:
        cells = np.zeros((len(chosen), width), dtype=np.uint8)
        row = np.repeat(np.arange(len(chosen)), size)
        cells[row, expand(np.zeros_like(size), size)] = words.data[expand(start, size)]
        keys = [cells.view(f"S{width}").ravel()]
        order = np.argsort(keys[0], kind="stable")
        order = order[radix_order([group[chosen][order]])]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in [*keys, group[chosen]]])
    return chosen[order], np.flatnonzero(new)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words = split(piece["text"], _LETTERS)
        if not len(words.start):
            continue
        names = list(zip(piece["lang"].to_pylist(), piece["source"].to_pylist()))
        numbers = {name: i for i, name in enumerate(dict.fromkeys(names))}
        text_of = words.text_of
        group = np.array([numbers[name] for name in names], dtype=np.uint64)[text_of]
        size = words.end - words.start
        width = np.maximum(8, 1 << np.ceil(np.log2(size)).astype(np.int64))
        for bucket in np.unique(width).tolist():
            terms, runs = _sorted_terms(words, np.flatnonzero(width == bucket), group, bucket)
            # Sorting is stable, so a term's places are in the order of their texts.
            new_text = np.ones(len(terms), dtype=np.int64)
            new_text[1:] = np.diff(text_of[terms]) != 0
            new_text[runs] = 1
            one = terms[runs]
            offsets = np.concatenate(([0], np.cumsum(size[one]))).astype(np.int64)
            letters = words.data[expand(words.start[one], size[one])]
            of_group = pa.array(group[one].astype(np.int64))
            langs, sources = (pa.array(part, pa.string()) for part in zip(*numbers))
            yield pa.RecordBatch.from_arrays(
                [langs.take(of_group), sources.take(of_group),
                 pa.LargeStringArray.from_buffers(len(one), pa.py_buffer(offsets), pa.py_buffer(letters))
                 .cast(pa.string()),
                 pa.array(np.diff(np.append(runs, len(terms)))), pa.array(np.add.reduceat(new_text, runs))],
                ["lang", "source", "term", "n", "documents"])


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Counts of the kept terms: ``lang, source, term, n, n_lang``.

    ``n`` counts the term in texts of the source, ``n_lang`` in all of the language.
    """
    everywhere = Window.partitionBy("lang", "term")  # a row for each source, no more
    return (docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
            .groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .select("lang", "source", "term", "n", F.sum("n").over(everywhere).alias("n_lang"),
                    F.sum("documents").over(everywhere).alias("documents"))
            .where(F.col("documents") >= least_documents).drop("documents"))


def _share(n: str, total: str) -> Column:
    """Parts of a billion that a term has, with one added to the count of every term."""
    return F.expr(f"1 + (1000000000bd * ({n} + 1)) div ({total} + n_terms)")


def _excess(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence between all sources of a language over one slice of its terms."""
    names = sources["source"].to_pylist()
    place = {name: i for i, name in enumerate(names)}
    absent = sources["absent"].to_numpy()
    total = np.zeros((len(names), len(names)), dtype=np.int64)
    column = np.array([place[s] for s in terms["source"].to_pylist()], dtype=np.int64)
    encoded = terms["term"].combine_chunks().dictionary_encode()
    row, n_terms = encoded.indices.to_numpy(), len(encoded.dictionary)
    share = terms["p"].to_numpy()
    step = max(1, BLOCK_CELLS // max(len(names), 1))
    for first in range(0, n_terms, step):
        here = (row >= first) & (row < first + step)
        p = np.tile(absent, (min(step, n_terms - first), 1))
        p[row[here] - first, column[here]] = share[here]
        for i in range(len(names)):
            total[i] += ((p[:, i:i + 1] - p) ** 2 // p).sum(axis=0)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.array([sources["lang"][0].as_py()] * len(a), pa.string()),
                     "source": pa.array([names[i] for i in a], pa.string()),
                     "item": pa.array([names[i] for i in b], pa.string()), "value": total[a, b]})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source's use of words differs from other sources and its language.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has a row for
    every other source of the language; ``value`` sums the chi-squared distance of
    the shares of all terms. Part ``term`` has the source's most overused terms.
    Terms are runs of letters and non-ASCII characters, with A-Z in lower case, that
    ``least_documents`` of the language hold. Null texts, languages and sources count
    as empty ones. Repeated rows count as documents of their own, other columns play
    no part, and an empty table gives an empty result.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(text("text"), text("lang"), text("source"))
    terms = materialize(term_counts(docs, least_documents))
    languages = (terms.groupBy("lang", "term").agg(F.first("n_lang").alias("n_lang")).groupBy("lang")
                 .agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("size_lang")))
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    sources = materialize(docs.select("lang", "source").distinct()
                          .join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
                          .fillna(0, ["size", "n_terms", "size_lang"]))
    known = F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources
    shares = (terms.join(known, ["lang", "source"])
              .select("lang", "source", "term", _share("n", "size").alias("p"),
                      _share("n_lang", "size_lang").alias("q")))
    slices = terms.count() // SLICE_ROWS + 1
    absent = F.when(F.col("n_terms") > 0, _share("0", "size")).otherwise(1)
    pairs = (shares.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)))
             .groupBy("lang", "slice")
             .cogroup(sources.select("lang", "source", absent.alias("absent"),
                                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long")))
                                     .alias("slice"))
                      .groupBy("lang", "slice"))
             .applyInArrow(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    overused = shares.where("p > q").select("lang", "source", F.col("term").alias("item"),
                                            _excess("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                                            F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").unionByName(
        ranked(overused, "term").where(F.col("rank") <= top_terms))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Divergence between the sources of all documents of a data folder."""
    return source_divergence(read_table(spark, root, "documents"))
