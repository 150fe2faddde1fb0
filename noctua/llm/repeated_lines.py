"""Remove lines that many documents share, such as menus and legal notices.

Two Bloom filters find the lines worth a closer look. The hash of every line goes
to the task that owns its segment of the filters. There, the first filter holds
hashes seen once, and a hash that it holds already enters the second one. Only the
second filter goes to all workers. Lines that it holds are suspected repeats: they
alone are shuffled, to count their documents exactly. A full filter only makes more
lines suspects, so results are the same at every size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.llm.words import Words, mix, pieces, split
from noctua.sources.landing import read_table
from noctua.sources.tables import materialize

LEAST_DOCUMENTS = 10
BLANKS = b" \t\n\v\f\r"
SEGMENTS = 256
#: Bits of a segment of the filter of lines seen once. Each task owns some segments.
ONCE_BITS = 1 << 23
#: Bits of a segment of the filter of lines seen twice, which takes 32 MB in all.
TWICE_BITS = 1 << 20
PROBES = 3
#: A line that makes up this part of all suspects counts as frequent. There are at
#: most so many of them, so they can be sent to every worker.
FREQUENT_PART = 1000


def _lines(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Lines with a word, without the blanks around them, and the hash of each."""
    words = split(texts)
    breaks = np.flatnonzero(words.data == ord("\n"))
    line_of = np.searchsorted(breaks, words.start)  # line breaks before each word
    text_of = words.text_of
    opens = np.ones(len(words.start) + 1, dtype=bool)
    opens[1:-1] = (line_of[1:] != line_of[:-1]) | (text_of[1:] != text_of[:-1])
    first = np.flatnonzero(opens[:-1])
    last = np.flatnonzero(opens[1:])
    lines = Words(words.data, words.bounds, words.start[first], words.end[last],
                  np.searchsorted(first, words.first))
    return lines, lines.hashes(lower=True)


def _distinct(lines: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first of equal lines of each text, and the text it is in."""
    text_of = lines.text_of
    order = np.lexsort((hashes, text_of))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(text_of[order]) != 0) | (np.diff(hashes[order]) != 0)
    return order[new], text_of[order[new]]


def _places(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    """Bit of each probe for a hash in a segment of ``size`` bits."""
    spread = mix(hashes)
    return [((spread >> np.uint64(20 * probe)) % np.uint64(size)).astype(np.int64)
            for probe in range(PROBES)]


def _segment(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(56)).astype(np.int32)


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        lines, hashes = _lines(piece["text"])
        found, n = np.unique(hashes[_distinct(lines, hashes)[0]], return_counts=True)
        found = np.repeat(found, np.minimum(n, 2))  # a third sighting tells nothing new
        yield pa.RecordBatch.from_pydict({"segment": _segment(found), "line": found.view(np.int64)})


def _fill_filters(once_bits: int, twice_bits: int):
    """Build segments of the second filter. Rows come in the order of their segments."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, None, None

        def finished() -> pa.RecordBatch:
            bits = np.packbits(twice, bitorder="little").tobytes()
            return pa.RecordBatch.from_pydict({"segment": pa.array([current], pa.int32()),
                                               "bits": pa.array([bits], pa.binary())})

        for batch in batches:
            lines, n = np.unique(batch["line"].to_numpy().view(np.uint64), return_counts=True)
            segments = _segment(lines)
            for segment in np.unique(segments).tolist():
                if segment != current:
                    if current is not None:
                        yield finished()
                    current = segment
                    once, twice = np.zeros(once_bits, dtype=bool), np.zeros(twice_bits, dtype=bool)
                own, seen = lines[segments == segment], n[segments == segment]
                places = _places(own, once_bits)
                again = (seen > 1) | np.logical_and.reduce([once[at] for at in places])
                for at in places:
                    once[at] = True
                for at in _places(own[again], twice_bits):
                    twice[at] = True
        if current is not None:
            yield finished()
    return fill


def _repeat_filter(docs: DataFrame) -> np.ndarray:
    """Filter of lines that seem to be in two documents or more."""
    segments = (docs.select("text").mapInArrow(_line_hashes, "segment int, line long")
                .repartition("segment").sortWithinPartitions("segment")
                .mapInArrow(_fill_filters(ONCE_BITS, TWICE_BITS), "segment int, bits binary").collect())
    bits = np.zeros((SEGMENTS, TWICE_BITS // 8), dtype=np.uint8)
    for row in segments:
        bits[row["segment"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def _digests(lines: Words, chosen: np.ndarray) -> list[bytes]:
    """Exact keys of lines: digests of their bytes in lower case."""
    data = lines.data
    return [hashlib.blake2b(data[a:b].tobytes().lower(), digest_size=16).digest()
            for a, b in zip(lines.start[chosen].tolist(), lines.end[chosen].tolist())]


def _find_suspects(repeat_filter):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeat_filter.value
        for piece in pieces(batches):
            lines, hashes = _lines(piece["text"])
            chosen, text_of = _distinct(lines, hashes)
            segment = _segment(hashes[chosen])
            held = np.logical_and.reduce([
                (bits[segment, at >> 3] >> (at & 7).astype(np.uint8) & 1) > 0
                for at in _places(hashes[chosen], TWICE_BITS)])
            texts = pa.array(text_of[held])
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"].take(texts), piece["key"].take(texts),
                 pa.array(_digests(lines, chosen[held]), pa.binary())], ["doc_id", "key", "line"])
    return find


def _shared_lines(texts: DataFrame, least_documents: int) -> DataFrame:
    """Lines of each text that ``least_documents`` share: ``key, lines, first``.

    ``first`` holds those of them that no text with a lesser id has.
    """
    repeat_filter = texts.sparkSession.sparkContext.broadcast(_repeat_filter(texts))
    kind = texts.schema["doc_id"].dataType.simpleString()
    suspects = materialize(texts.mapInArrow(_find_suspects(repeat_filter),
                                            f"doc_id {kind}, key long, line binary"))
    order = F.struct(F.isnull("doc_id"), "doc_id", "key")
    shared = materialize(suspects.groupBy("line").agg(F.count("*").alias("n"), F.min(order).alias("least"))
                         .where(F.col("n") >= least_documents))
    # A line that fills much of the table would put its rows into one task of a join.
    frequent = shared.where(F.col("n") * FREQUENT_PART >= suspects.count())
    marked = suspects.join(F.broadcast(frequent), "line").unionByName(
        suspects.join(F.broadcast(frequent.select("line")), "line", "left_anti")
        .join(shared.where(F.col("n") * FREQUENT_PART < suspects.count()), "line"))
    return (marked.withColumn("own", order == F.col("least")).groupBy("key")
            .agg(F.collect_set("line").alias("lines"),
                 F.collect_set(F.when(F.col("own"), F.col("line"))).alias("first")))


def _drop_lines(keep_first: bool):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            n_lines, n_dropped, kept = [], [], []
            marks = zip(piece["lines"].to_pylist(), piece["first"].to_pylist())
            for text, (shared, first) in zip(piece["text"].cast(pa.binary()), marks):
                text = text.as_py() or b""
                n_lines.append(text.count(b"\n") + 1)
                if shared:
                    shared, first = set(shared), set(first) if keep_first else set()
                    left = []
                    for line in text.split(b"\n"):
                        key = line.strip(BLANKS).lower()
                        digest = hashlib.blake2b(key, digest_size=16).digest()
                        if digest not in shared or digest in first:
                            left.append(line)
                            first.discard(digest)
                    n_dropped.append(n_lines[-1] - len(left))
                    text = b"\n".join(left)
                else:
                    n_dropped.append(0)
                kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_text"])
    return drop


def drop_shared_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      keep_first: bool = False) -> DataFrame:
    """Texts without the lines that ``least_documents`` or more of them hold.

    Lines are equal if they only differ in the case of A-Z and in blanks at their
    ends. Blank lines always stay. All copies of a shared line go; with
    ``keep_first``, its first place in the document with the least id stays. Returns
    ``doc_id, n_lines, n_dropped, kept_text``, one row per row of ``docs``. A null or
    empty text is one empty line. Repeated rows count as documents of their own, but
    as one document for ``keep_first``. Other columns are left out, and an empty
    table gives an empty result.
    """
    # Both joins read the same columns by the same key, so texts are shuffled once.
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(_shared_lines(texts, least_documents), "key", "left")
            .select("doc_id", "text", "lines", "first")
            .mapInArrow(_drop_lines(keep_first), f"doc_id {kind}, n_lines long, n_dropped long, "
                                                 "kept_text string"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from each document of a data folder, and a digest of the rest."""
    kept = drop_shared_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
