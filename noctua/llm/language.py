"""Tell the language of documents with error-correcting output codes.

Each language has a codeword of bits. For each bit, a binary naive Bayes
classifier over character n-grams tells the languages with a 1 from those with
a 0. A text gets the language whose codeword fits the predicted bits best, where
each bit counts as much as its classifier separates that language. If a second
codeword fits nearly as well, the text is marked as ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.llm.words import pieces, split
from noctua.sources.landing import read_table

BUCKETS = 1 << 15
NGRAM_BYTES = 3
#: Up to so many languages, every possible split into two groups is a bit.
EXHAUSTIVE_LANGUAGES = 5
AMBIGUOUS_BELOW = 0.7
#: A text of so many words that fits its nearest codeword less than this is in none of the
#: learned languages. 1 is the fit of the training texts; other languages stay near 0.1.
LONG_WORDS = 50
LEAST_FIT = 0.3
UNKNOWN = "und"

_FOLD = np.full(256, 0x20, dtype=np.uint8)
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_LATIN_LEAD = 0xC3  # in UTF-8, capitals À-Þ lie 32 below à-þ behind this byte


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language; rows differ in many places."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= EXHAUSTIVE_LANGUAGES:
        bits = [(1, *rest) for rest in itertools.product((1, -1), repeat=languages - 1)]
        return np.array([b for b in bits if -1 in b], dtype=float).T
    length = int(np.ceil(10 * np.log2(languages)))
    rng = np.random.default_rng(languages)
    drawn = [rng.choice((-1.0, 1.0), size=(languages, length)) for _ in range(200)]
    return max(drawn, key=lambda m: -(m @ m.T - 2 * length * np.eye(languages)).max())


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram that ends at each byte.

    Bucket 0 holds what says nothing: blanks, and the first bytes of a text.
    """
    folded = _FOLD[data]
    capital = np.flatnonzero((data[:-1] == _LATIN_LEAD) & (data[1:] >= 0x80) & (data[1:] < 0x9F))
    folded[capital + 1] += 0x20
    key = folded.astype(np.uint32)
    for back in range(1, NGRAM_BYTES):
        key[back:] |= folded[:-back].astype(np.uint32) << np.uint32(8 * back)
    bucket = (key * np.uint32(2654435761)) >> np.uint32(17)
    bucket[(key & np.uint32(0xFFFF)) == 0x2020] = 0
    for back in range(NGRAM_BYTES - 1):
        early = bounds[:-1] + back
        bucket[early[early < bounds[1:]]] = 0
    return bucket


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for piece in pieces(batches):
        words = split(piece["text"])
        bucket = _ngrams(words.data, words.bounds)
        names = np.array(piece["lang"].to_pylist(), dtype=object)
        for name in np.unique(names):
            of_name = bucket[np.repeat(names == name, np.diff(words.bounds))]
            counts = np.bincount(of_name, minlength=BUCKETS)
            counts[0] = 0
            totals[name] = totals.get(name, 0) + counts
    for name, row in totals.items():
        seen = np.flatnonzero(row)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(seen), pa.string()),
                                          "bucket": seen.astype(np.int32), "n": row[seen]})


class Codebook:
    """Trained bit classifiers and codewords; small enough to send to every task."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.code = codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        ones = (self.code.T > 0) @ shares / (self.code.T > 0).sum(axis=1, keepdims=True)
        zeros = (self.code.T < 0) @ shares / np.maximum(
            (self.code.T < 0).sum(axis=1, keepdims=True), 1)
        self.weights = np.log((ones + 1e-9) / (zeros + 1e-9)).T.astype(np.float32)
        self.weights[0] = 0
        # How far each classifier pulls a text of each language the right way.
        self.pull = np.maximum(self.code * (shares @ self.weights), 1e-6)
        self.trust = self.pull / self.pull.sum(axis=1, keepdims=True)

    def evidence(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Summed weight of each text's n-grams for each bit, and the number of n-grams."""
        total, n = np.zeros((len(bounds) - 1, self.code.shape[1])), np.zeros(len(bounds) - 1)
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            ngrams = _ngrams(data, bounds)
            total[filled] = np.add.reduceat(self.weights[ngrams], bounds[filled])
            n[filled] = np.add.reduceat((ngrams > 0).astype(np.int64), bounds[filled])
        # N-grams overlap, so their evidence isn't independent.
        return total / NGRAM_BYTES, n

    def fit(self, evidence: np.ndarray, n: np.ndarray, best: np.ndarray) -> np.ndarray:
        """How far n-grams pull towards the best codeword, compared with training texts."""
        agreement = (self.code[best] * evidence * self.trust[best]).sum(axis=1) * NGRAM_BYTES
        return agreement / np.maximum(n, 1) / (self.pull[best] * self.trust[best]).sum(axis=1)

    def decode(self, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and its share of the fit."""
        agreement = self.code[None] * evidence[:, None, :]
        loss = (self.trust[None] * np.logaddexp(0, -agreement)).sum(axis=2)
        fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
        fit /= fit.sum(axis=1, keepdims=True)
        return fit.argmax(axis=1), fit.max(axis=1)


def train(docs: DataFrame) -> Codebook | None:
    """Learn the languages of rows (text, lang) by one count over all of them."""
    counts = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("text", "lang")
              .mapInArrow(_count_ngrams, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] = counts["n"]
    return Codebook(languages, table)


def predict(docs: DataFrame, model: Codebook | None) -> DataFrame:
    """Language of each whole text: ``doc_id, held_out, lang_pred, score, ambiguous, rejected``.

    ``score`` is the share of the fit that the best language has. A text that is
    null or has no letter is ``und`` with score 0, as is every text when no
    training text was given. ``rejected`` marks texts without letters and long texts
    that fit none of the learned languages. ``held_out`` is passed through. Repeated
    rows are labelled alike, and an empty table gives an empty result.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split(piece["text"])
            letters = np.concatenate(([0], np.cumsum((_FOLD[words.data] != 0x20)
                                                     & (words.data < 0x80))))
            lettered = letters[words.bounds[1:]] > letters[words.bounds[:-1]]
            for i in np.flatnonzero(~lettered & (words.counts > 0)):
                lettered[i] = any(c.isalpha() for c in piece["text"][int(i)].as_py())
            names, score = np.full(len(lettered), UNKNOWN, dtype=object), np.zeros(len(lettered))
            rejected = ~lettered
            if model:
                evidence, n = model.evidence(words.data, words.bounds)
                best, score = model.decode(evidence)
                if len(model.languages) > 1:
                    rejected |= (words.counts >= LONG_WORDS) & (model.fit(evidence, n, best) < LEAST_FIT)
                names = np.where(lettered, np.array(model.languages, dtype=object)[best], UNKNOWN)
                score = np.where(lettered, score, 0.0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece["doc_id"], "held_out": piece["held_out"],
                "lang_pred": pa.array(names, pa.string()), "score": score,
                "ambiguous": score < AMBIGUOUS_BELOW, "rejected": rejected})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "held_out", "text").mapInArrow(
        label, f"doc_id {kind}, held_out boolean, lang_pred string, score double, "
               "ambiguous boolean, rejected boolean")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: its id's CRC-32 modulo ``folds``; 0 without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Train on two thirds of the labelled documents and label all of them."""
    marked = docs.withColumn("held_out", fold(docs["doc_id"], 3) == 1)
    return predict(marked, train(marked.where(~F.col("held_out"))))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """Documents whose text is in a learned language, columns unchanged.

    Texts without letters go, and long texts that fit no learned language. Short texts
    stay, as do all texts with letters when no training text has a language.
    """
    key = F.xxhash64(docs["doc_id"], docs["text"])
    marked = docs.select(key.alias("doc_id"), "text", "lang", (fold(docs["doc_id"], 3) == 1).alias("held_out"))
    found = predict(marked, train(marked.where(~F.col("held_out")))).where("rejected")
    rejected = found.select(F.col("doc_id").alias("_key")).distinct()
    return docs.join(rejected, key == F.col("_key"), "left_anti").select(*docs.columns)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document of a data folder."""
    return identify_languages(read_table(spark, root, "documents"))
