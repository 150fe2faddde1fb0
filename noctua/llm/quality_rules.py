"""Keep documents that pass plain rules and read like trusted text.

Words and word pairs are hashed into buckets. Their shares in trusted documents
and in the whole corpus give each bucket a log-likelihood ratio. A document's
mean ratio tells which of the two it resembles, whatever its length. Trusted
documents that the ratios were not fitted on show how low it may be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.llm.language import fold
from noctua.llm.words import Words, mix, pieces, split, window_hashes
from noctua.sources.landing import read_table
from noctua.sources.tables import materialize

BUCKETS = 1 << 16
#: Most trusted documents that the target distribution is fitted on.
TRUSTED_DOCUMENTS = 20_000
#: One in so many trusted documents is held out to set the least ratio.
HOLD_OUT = 10
#: Share of held-out trusted documents below the least ratio. Harmful texts differ
#: from trusted ones in few words, so a smaller share would let most of them pass.
REJECTED_SHARE = 0.1
MIN_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BLANK = " \t\n\x0b\x0c\r"


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word and word pair."""
    hashes, text_of, pairs = words.hashes(lower=True), words.text_of, words.windows(2)
    grams = np.concatenate((hashes, window_hashes(hashes, 2)[pairs]))
    return (grams >> np.uint64(48)).astype(np.int64), np.concatenate((text_of, text_of[pairs]))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, BUCKETS), dtype=np.int64)
    for piece in pieces(batches):
        bucket, text_of = _buckets(split(piece["text"]))
        trusted = piece["trusted"].to_numpy(zero_copy_only=False)[text_of]
        total[0] += np.bincount(bucket, minlength=BUCKETS)
        total[1] += np.bincount(bucket[trusted], minlength=BUCKETS)
    seen = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_pydict(
        {"bucket": seen.astype(np.int32), "raw": total[0, seen], "trusted": total[1, seen]})


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's share in trusted documents and in all of ``docs``.

    ``trusted`` holds the ids of trusted documents. At most
    ``TRUSTED_DOCUMENTS`` of them are used, chosen by a hash of the id. Without
    any, all ratios are 0.
    """
    chosen = (trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
              .withColumn("_trusted", F.lit(True)))
    counts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
              .select("text", F.coalesce("_trusted", F.lit(False)).alias("trusted"))
              .mapInArrow(_count_grams, "bucket int, raw long, trusted long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
              .toPandas())
    shares = np.zeros((2, BUCKETS))
    shares[:, counts["bucket"]] = counts[["raw", "trusted"]].to_numpy().T
    if not shares[1].any():
        return np.zeros(BUCKETS)
    # Half of the smoothing mass follows the corpus, so rare buckets stay neutral.
    corpus = (shares[0] + 1) / (shares[0] + 1).sum()
    target = (shares[1] + BUCKETS * corpus) / (shares[1].sum() + BUCKETS)
    return np.log(target / corpus)


def _repeated(words: Words) -> np.ndarray:
    """Per text, the words inside five-word windows that the text holds twice."""
    at = words.windows(REPEAT_WINDOW)
    if not len(at):
        return np.zeros(len(words.counts), dtype=np.int64)
    text_of = words.text_of
    own = window_hashes(words.hashes(), REPEAT_WINDOW)[at] ^ mix(text_of[at].astype(np.uint64))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(text_of) + 1, dtype=np.int64)
    np.add.at(edges, at[twice], 1)
    np.add.at(edges, at[twice] + REPEAT_WINDOW, -1)
    return np.bincount(text_of[np.cumsum(edges[:-1]) > 0], minlength=len(words.counts))


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(_BLANK)]
    return len(lines) - len(set(lines))


def _least_ratio(judged: DataFrame, held_out: DataFrame) -> float:
    """The low quantile of the ratios of held-out trusted documents; 0 without any."""
    known = judged.where("NOT base_failed").join(held_out, "doc_id", "left_semi")
    return known.agg(F.percentile_approx("ratio", REJECTED_SHARE)).first()[0] or 0.0


def judge(docs: DataFrame, ratios: np.ndarray, held_out: DataFrame | None = None) -> DataFrame:
    """Counts, ratio and verdict for each whole text.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, ratio, kept``. A null text has no words and
    fails. Repeated rows are judged alike. ``held_out`` has the ids of trusted
    documents that the ratios were not fitted on; they set the least ratio of a
    kept document. It is 0 without them.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split(piece["text"])
            per_text = lambda flags: np.diff(
                np.concatenate(([0], np.cumsum(flags)))[words.bounds])
            bucket, text_of = _buckets(words)
            grams = np.bincount(text_of, minlength=len(words.counts))
            ratio = np.bincount(text_of, ratios[bucket], minlength=len(grams)) / np.maximum(grams, 1)
            n_words, repeated = words.counts, _repeated(words)
            failed = (n_words < MIN_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
            space = (words.data == 0x20) | ((words.data >= 0x09) & (words.data <= 0x0D))
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece["doc_id"], "n_words": n_words,
                "word_chars": per_text(((words.data & 0xC0) != 0x80) & ~space),
                "n_symbols": per_text(_SYMBOL[words.data]),
                "n_dup_lines": np.array([_repeated_lines(t) for t in piece["text"].to_pylist()],
                                        dtype=np.int64),
                "n_repeat_words": repeated, "base_failed": failed, "ratio": ratio})

    kind = docs.schema["doc_id"].dataType.simpleString()
    judged = docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                 "n_repeat_words long, base_failed boolean, ratio double")
    least = 0.0
    if held_out is not None:
        judged = materialize(judged)
        least = _least_ratio(judged, held_out)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least))


def judge_by_trusted(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Judge documents by how they compare with those whose ids ``trusted`` holds."""
    held_out = fold(F.col("doc_id"), HOLD_OUT) == 0
    return judge(docs, likelihood_ratios(docs, trusted.where(~held_out)), trusted.where(held_out))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents of a data folder; those labelled good and harmless are trusted."""
    docs = read_table(spark, root, "documents")
    trusted = read_table(spark, root, "labels").where("quality = 1 AND toxic = 0")
    return judge_by_trusted(docs, trusted)
