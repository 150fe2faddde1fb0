"""Score document quality with a kernel ridge model over text statistics.

Random Fourier features turn a Gaussian kernel into plain dot products. Ridge
regression on them needs only sums over documents, which every partition adds
up by itself. Isotonic regression on rows kept out of the fit turns its output
into the probability of a good document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.llm.language import fold
from noctua.llm.words import mix, pieces, split
from noctua.sources.landing import read_table
from noctua.sources.tables import materialize

FEATURES = 200
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
CALIBRATION_BINS = 500
#: Partial sums of the normal equations that reach the driver.
PARTIAL_SUMS = 8
GOOD_FROM = 0.3
STATISTICS = ("words", "word_length", "symbols", "exclamations", "capitals", "digits",
              "bars", "distinct_words", "distinct_lines", "sentence_ends")

_CLASSES = {"symbols": b"#*$%&<>@^~=+_\\{}[]", "exclamations": b"!?", "digits": b"0123456789",
            "bars": b"|", "sentence_ends": b".", "capitals": bytes(range(65, 91))}


def _distinct_share(hashes: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    own = np.unique(hashes ^ mix(text_of.astype(np.uint64)), return_index=True)[1]
    total = np.bincount(text_of, minlength=texts)
    return np.bincount(text_of[own], minlength=texts) / np.maximum(total, 1)


def _describe(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; all 0 for a text without words."""
    words = split(texts)
    n, size = words.counts, np.maximum(np.diff(words.bounds), 1)
    columns = {"words": np.log1p(n), "word_length": np.bincount(
        words.text_of, words.end - words.start, minlength=len(n)) / np.maximum(n, 1)}
    for name, members in _CLASSES.items():
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        found = np.concatenate(([0], np.cumsum(table[words.data])))[words.bounds]
        columns[name] = np.sqrt(np.diff(found) / size)
    columns["distinct_words"] = _distinct_share(words.hashes(lower=True), words.text_of, len(n))
    lines = [(t or "").split("\n") for t in texts.to_pylist()]
    columns["distinct_lines"] = np.array([len(set(x)) / len(x) for x in lines])
    return np.column_stack([columns[name] for name in STATISTICS]) * (n > 0)[:, None]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics of each whole ``text`` as array ``x`` in its place."""
    others = [f for f in docs.schema.fields if f.name != "text"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            x = _describe(piece["text"])
            flat = pa.array(x.ravel(), pa.float64())
            offsets = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*[piece[f.name] for f in others], pa.ListArray.from_arrays(offsets, flat)],
                [*[f.name for f in others], "x"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return docs.mapInArrow(describe, f"{schema}, x array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class QualityModel:
    """Scaling, random features, ridge weights and calibration steps."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        rng = np.random.default_rng(7)
        self.mean, self.scale = mean, scale
        self.directions = rng.normal(size=(len(mean), FEATURES)) / KERNEL_WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -10, 10)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.column_stack((waves, np.ones(len(x))))

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, -0.5, 1.5)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), *self.steps), 0, 1)


def _fit_ridge(model: QualityModel, rows: DataFrame) -> None:
    """Solve the normal equations, summed within partitions, then within groups."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                z, y = model.features(_matrix(batch["x"])), batch["quality"].to_numpy()
                total += z.T @ np.column_stack((z, y))
        if total.any():
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1) * (FEATURES + 2))
        for batch in batches:
            for sums in batch["sums"]:
                total += np.frombuffer(sums.as_py())
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    parts = (rows.select("x", "quality").mapInArrow(partial, "sums binary")
             .repartition(PARTIAL_SUMS).mapInArrow(add, "sums binary").collect())
    sums = sum(np.frombuffer(p["sums"]) for p in parts).reshape(FEATURES + 1, FEATURES + 2)
    gram, target = sums[:, :-1], sums[:, -1]
    ridge = RIDGE * max(gram[-1, -1], 1) * np.eye(FEATURES + 1)
    ridge[-1, -1] = 1e-9
    model.weights = np.linalg.solve(gram + ridge / FEATURES, target)


def isotonic(centres: np.ndarray, good: np.ndarray, total: np.ndarray) -> tuple:
    """Rising steps through the share of good rows per bin, by pooling neighbours."""
    pools: list[list[float]] = []
    for centre, g, n in zip(centres, good, total):
        pools.append([g, n, centre * n])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return (np.array([weighted / n for _, n, weighted in pools]),
            np.array([g / n for g, n, _ in pools]))


def _calibrate(model: QualityModel, rows: DataFrame) -> None:
    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = ((model.raw(_matrix(batch["x"])) + 0.5) / 2 * CALIBRATION_BINS).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"bin": at, "quality": batch["quality"]})

    counts = (rows.select("x", "quality").mapInArrow(bins, "bin int, quality double")
              .groupBy("bin").agg(F.sum("quality").alias("good"), F.count("*").alias("n"))
              .toPandas().sort_values("bin"))
    if len(counts):
        centres = (counts["bin"].to_numpy() + 0.5) / CALIBRATION_BINS * 2 - 0.5
        model.steps = isotonic(centres, counts["good"].to_numpy(), counts["n"].to_numpy())


def train(rows: DataFrame) -> QualityModel:
    """Fit rows of (doc_id, x, quality); a fifth of them only calibrate.

    Without rows every document scores alike.
    """
    columns = [F.col("x")[i] for i in range(len(STATISTICS))]
    moments = rows.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    values = np.array([m or 0.0 for m in moments])
    model = QualityModel(values[:len(STATISTICS)], np.maximum(values[len(STATISTICS):], 1e-3))
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    _fit_ridge(model, rows.where(~calibrates))
    _calibrate(model, rows.where(calibrates))
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on labels of four fifths of the documents and score all of them.

    Returns ``doc_id, held_out, score, predicted``, one row per row of ``docs``.
    A null or empty text has all statistics 0 and is scored like any other.
    Labels without a quality are ignored; of several for one document the
    highest counts.
    """
    described = materialize(text_statistics(docs.select(
        "doc_id", (fold(docs["doc_id"], 5) == 0).alias("held_out"), "text")))
    known = (labels.where("quality IS NOT NULL").groupBy("doc_id")
             .agg(F.max("quality").cast("double").alias("quality")))
    model = train(described.where(~F.col("held_out")).join(known, "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(_matrix(batch["x"]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores,
                    "predicted": (scores >= GOOD_FROM).astype(np.int32)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return described.mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document of a data folder, learnt from its labels."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
