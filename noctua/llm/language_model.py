"""Score texts with a small n-gram language model learnt from the corpus.

Word counts are exact. Counts of adjacent words live in a log-frequency Bloom
filter: a pair that occurs ``2**j`` times is entered at levels 0 to j, so asking for
one level after the other until one is missing gives its count, rounded down to a
power of two. The filter grows with the pairs up to a fixed size and goes to every
worker. A full segment gives up its rarest pairs and starts at a higher level. These
pairs, and those with a word whose count the workers don't hold, are looked up in a
table, with counts rounded in the same way.

The model mixes the probability of a word after its predecessor with the
add-one probability of the word alone. The first gets the weight of the share
of pairs in the corpus that occur more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.llm.language import fold
from noctua.llm.words import PIECE_BYTES, Words, mix, pieces, split
from noctua.sources.landing import read_table
from noctua.sources.tables import materialize

#: Most words whose counts every worker holds, in 16 MB. Other counts are joined.
FREQUENT_WORDS = 1 << 20
SEGMENTS = 512
#: Most bits of a segment of the filter, which then takes 64 MB in all.
SEGMENT_BITS = 1 << 20
PROBES = 3
#: Bits for each entry, and the fewest when the filter is at its largest. With
#: those, 3 percent of the pairs that it lacks seem to be in it.
ENTRY_BITS = 16
LEAST_ENTRY_BITS = 8

END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_FILLED = pa.schema([("segment", pa.int32()), ("level", pa.int64()), ("bits", pa.binary()),
                     ("token", pa.int64()), ("before", pa.int64()), ("after", pa.int64()),
                     ("odds", pa.float64()), ("total", pa.int64()), ("repeated", pa.int64())])


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and of one end per text, and where each text's tokens begin."""
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END, dtype=np.uint64)
    is_word = np.ones(len(tokens), dtype=bool)
    is_word[first[1:] - 1] = False
    tokens[is_word] = words.hashes(lower=True)
    return tokens, first


def _tally(hashes: np.ndarray) -> pa.RecordBatch:
    found, n = np.unique(hashes, return_counts=True)
    return pa.RecordBatch.from_pydict({"token": found.view(np.int64), "n": n.astype(np.int64)})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        yield _tally(_tokens(split(piece["text"]))[0])


class FrequentWords:
    """Counts of the most frequent words, by binary search over their hashes."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        order = np.argsort(tokens)
        self.tokens, self.counts = tokens[order], counts[order]

    def counts_of(self, tokens: np.ndarray) -> np.ndarray:
        """Count of each token, 0 if it isn't frequent."""
        if not len(self.tokens):
            return np.zeros(len(tokens), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return np.where(self.tokens[at] == tokens, self.counts[at], 0)


def _pairs(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of adjacent tokens of one text, and the place of the second."""
    inside = np.ones(len(tokens) - 1, dtype=bool)
    inside[first[1:-1] - 1] = False
    at = np.flatnonzero(inside) + 1
    return mix(tokens[at - 1] * _PAIR + tokens[at]), at


def _segment(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> np.uint64(55)).astype(np.int64)


def _places(pairs: np.ndarray, level: int, size: np.ndarray | int) -> Iterator[np.ndarray]:
    """Bit of each probe for a pair at a level, in a segment of ``size`` bits."""
    spread = mix(pairs + np.uint64((level + 1) * int(_PAIR) % (1 << 64)))
    for probe in range(PROBES):
        yield ((spread >> np.uint64(20 * probe)) % np.asarray(size, dtype=np.uint64)).astype(np.int64)


class _Segment:
    """Pairs on their way into one segment of the filter, as many as it has room for."""

    def __init__(self, room: int):
        self.room, self.lowest = room, 0
        self.pairs, self.levels = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)

    def _entries(self) -> int:
        return int((self.levels - self.lowest + 1).sum())

    def add(self, pairs: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take pairs in; returns those that there is no room for, with their levels."""
        self.pairs, self.levels = np.append(self.pairs, pairs), np.append(self.levels, levels)
        low = self.levels < self.lowest
        while int((self.levels[~low] - self.lowest + 1).sum()) > self.room:
            self.lowest += 1
            low = self.levels < self.lowest
        left = self.pairs[low], self.levels[low]
        self.pairs, self.levels = self.pairs[~low], self.levels[~low]
        return left

    def bits(self) -> bytes:
        size = min(SEGMENT_BITS, 64 * (1 + self._entries() * ENTRY_BITS // 64))
        bits = np.zeros(size, dtype=bool)
        for level in range(int(self.levels.max(initial=-1)) - self.lowest + 1):
            for at in _places(self.pairs[self.levels - self.lowest >= level], level, size):
                bits[at] = True
        return np.packbits(bits, bitorder="little").tobytes()


def _fill_segments(room: int):
    """Build the filter segments whose pairs meet in a partition, in one pass.

    Gives a row for each segment, the pairs that are left for the table of exact
    counts, and the sums of all and of repeated pairs.
    """
    def rows(n: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _FILLED],
            schema=_FILLED)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: dict[int, _Segment] = {}
        total = repeated = 0
        for batch in batches:
            pairs, n = batch["token"].to_numpy().view(np.uint64), batch["n"].to_numpy()
            total, repeated = total + int(n.sum()), repeated + int(n[n > 1].sum())
            levels = np.frexp(n)[1].astype(np.int64) - 1
            held = batch["odds"].is_null().to_numpy(zero_copy_only=False)
            rare = np.flatnonzero(~held)
            if len(rare):
                lacking = batch.take(pa.array(rare))
                yield rows(len(rare), token=lacking["token"], level=levels[rare], before=lacking["before"],
                           after=lacking["after"], odds=lacking["odds"])
            pairs, levels = pairs[held], levels[held]
            order = np.argsort(_segment(pairs), kind="stable")
            of_segment, first = np.unique(_segment(pairs[order]), return_index=True)
            for s, own in zip(of_segment.tolist(), np.split(order, first[1:])):
                left, low = segments.setdefault(s, _Segment(room)).add(pairs[own], levels[own])
                if len(left):
                    yield rows(len(left), token=left.view(np.int64), level=low)
        for s, segment in segments.items():
            yield rows(1, segment=[s], level=[segment.lowest], bits=[segment.bits()])
        yield rows(1, total=[total], repeated=[repeated])
    return fill


class PairFilter:
    """Counts of word pairs, rounded down to a power of two.

    ``segments`` has rows of (segment, level, bits): the lowest level that a segment holds
    and its filter. They are fetched a few at a time, so that the driver holds one copy.
    """

    def __init__(self, segments: DataFrame):
        self.lowest, self.size = np.zeros(SEGMENTS, dtype=np.int64), np.full(SEGMENTS, 64)
        for row in segments.select("segment", "level", (8 * F.length("bits")).alias("size")).collect():
            self.lowest[row["segment"]], self.size[row["segment"]] = row["level"], row["size"]
        self.first = np.cumsum(self.size) - self.size
        self.bits = np.zeros(self.size.sum() // 8, dtype=np.uint8)
        for row in segments.select("segment", "bits").coalesce(16).toLocalIterator():
            at = self.first[row["segment"]] // 8
            self.bits[at:at + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)

    def counts_of(self, pairs: np.ndarray) -> np.ndarray:
        counts, left, level = np.zeros(len(pairs)), np.arange(len(pairs)), 0
        while len(left):
            segment, held = _segment(pairs[left]), np.ones(len(left), dtype=bool)
            for bit in _places(pairs[left], level, self.size[segment]):
                at = self.first[segment] + bit
                held &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1) > 0
            left = left[held]
            counts[left] = 2.0 ** (self.lowest[segment[held]] + level)
            level += 1
        return counts

    def may_lack(self, pairs: np.ndarray) -> np.ndarray:
        """Whether a pair that the filter doesn't hold may be in the table of exact counts."""
        return self.lowest[_segment(pairs)] > 0


def _frequent(counts: DataFrame) -> FrequentWords:
    """The most frequent words: whole classes of like counts, as long as all fit."""
    like = F.floor(F.log2("n") * 16)
    classes = counts.groupBy(like.alias("c")).count().orderBy(F.desc("c")).collect()
    room, least = FREQUENT_WORDS, None
    for row in classes:
        room -= row["count"]
        if room < 0:
            break
        least = row["c"]
    chosen = counts.where(like >= F.lit(least)).toArrow()
    return FrequentWords(chosen["token"].to_numpy().view(np.uint64), chosen["n"].to_numpy())


def _count_pairs(training: DataFrame, frequent) -> DataFrame:
    """Count of each pair: ``segment, token, n, before, after, odds``.

    ``before`` and ``after`` are the words whose counts ``odds`` still lacks, if they
    aren't frequent. ``odds`` is null if both are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=4 * PIECE_BYTES):
            tokens, first = _tokens(split(piece["text"]))
            pairs, at = _pairs(tokens, first)
            pairs, one, n = np.unique(pairs, return_index=True, return_counts=True)
            before, after = tokens[at[one] - 1], tokens[at[one]]
            n_before, n_after = (frequent.value.counts_of(t) for t in (before, after))
            held = (n_before > 0) & (n_after > 0)
            word = lambda t, known: pa.array(t.view(np.int64), mask=known > 0)
            odds = 1 / (np.maximum(n_before, 1) * np.where(n_after > 0, n_after + 1.0, 1.0))
            # Pairs are sorted, so those of a segment lie together.
            segments, begin = np.unique(_segment(pairs), return_index=True)
            offsets = pa.array(np.append(begin, len(pairs)).astype(np.int32))
            columns = {"low": pairs.astype(np.uint32).view(np.int32),
                       "middle": (pairs >> np.uint64(32)).astype(np.uint16).view(np.int16),
                       "high": (pairs >> np.uint64(48)).astype(np.uint8).view(np.int8), "n": n.astype(np.int32),
                       "before": word(before, n_before), "after": word(after, n_after),
                       "odds": pa.array(odds, mask=held)}
            yield pa.RecordBatch.from_arrays(
                [pa.array(segments), *[pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns.values()]],
                ["segment", *columns])

    # Dealt by segment, so that the filter is filled where the counts are. The pairs of a
    # segment travel as arrays of their parts, which takes half the room of a row for each.
    kinds = {"low": "int", "middle": "smallint", "high": "tinyint", "n": "int", "before": "long",
             "after": "long", "odds": "double"}
    token = F.expr("shiftleft(segment, 55) | shiftleft(high & 127L, 48) | shiftleft(middle & 65535L, 32) "
                   "| (low & 4294967295L)")
    return (training.select("text").mapInArrow(
                count, "segment long, " + ", ".join(f"{name} array<{kind}>" for name, kind in kinds.items()))
            .repartition("segment").select("segment", F.inline(F.arrays_zip(*kinds)))
            .groupBy("segment", token.alias("token"))
            .agg(F.sum("n").alias("n"), F.max("before").alias("before"), F.max("after").alias("after"),
                 F.max("odds").alias("odds")))


def _pair_counts(training: DataFrame, frequent, counts: DataFrame) -> tuple[Broadcast, DataFrame, float]:
    """Filter of pairs on every worker, counts of those it lacks, and the share of repeated ones."""
    spark = training.sparkSession
    room = SEGMENT_BITS // LEAST_ENTRY_BITS
    filled = materialize(_count_pairs(training, frequent).mapInArrow(
        _fill_segments(room), "segment int, level long, bits binary, token long, before long, after long, "
                              "odds double, total long, repeated long"))
    total, repeated = filled.agg(F.coalesce(F.sum("total"), F.lit(0)),
                                 F.coalesce(F.sum("repeated"), F.lit(0))).first()
    pair_filter = spark.sparkContext.broadcast(PairFilter(filled.where("segment IS NOT NULL")))
    exact = filled.where("token IS NOT NULL").select("token", F.pow(F.lit(2.0), "level").alias("n"),
                                                     "before", "after", "odds")
    for word, added in (("before", 0), ("after", 1)):  # only rows that lack the count of the word are joined
        n_word = F.coalesce(F.col("n_word") + added, F.lit(1))
        lacking = (exact.where(F.col(word).isNotNull())
                   .join(counts.select(F.col("token").alias(word), F.col("n").alias("n_word")), word, "left")
                   .withColumn("odds", F.col("odds") / n_word).select(*exact.columns))
        exact = exact.where(F.col(word).isNull()).unionByName(lacking)
    return pair_filter, exact.drop("before", "after"), repeated / max(total, 1)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every whole text, learnt from the texts in ``training``.

    Tokens are lower-cased words and one end per text; a null text has only the
    end. Returns ``doc_id, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (add-one probabilities of single tokens) and
    ``score`` (the model), one row per row of ``docs``.
    """
    spark = docs.sparkSession
    counts = materialize(training.select("text").mapInArrow(_count_words, "token long, n long")
                         .groupBy("token").agg(F.sum("n").alias("n")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = spark.sparkContext.broadcast(_frequent(counts))
    model, exact, repeated = _pair_counts(training, words, counts)
    weight = min(repeated, 0.95)
    unit = float(np.log10(total + distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, pairs = words.value, model.value
        for piece in pieces(batches):
            tokens, first = _tokens(split(piece["text"]))
            n_tokens, known = np.diff(first), frequent.counts_of(tokens)
            text_of = np.repeat(np.arange(len(n_tokens)), n_tokens)
            per_text = lambda values: np.add.reduceat(values, first[:-1])
            alone = np.where(known > 0, np.log10(known + 1.0) - unit, 0.0)
            # After a frequent word the word alone counts for the rest of the weight.
            follows = np.concatenate(([False], known[:-1] > 0))
            follows[first[:-1]] = False
            mixed = alone + np.where(follows, np.log10(1 - weight), 0.0)
            pair, at = _pairs(tokens, first)
            before, after = known[at - 1], known[at]
            held, seen = (before > 0) & (after > 0), np.zeros(len(pair))
            seen[held] = pairs.counts_of(pair[held])
            asked = np.flatnonzero(~held | ((seen == 0) & pairs.may_lack(pair)))
            odds = pa.array(1 / np.maximum(before * (after + 1.0), 1)[asked], mask=~held[asked])
            place, chance = at[seen > 0], np.minimum(seen / np.maximum(before, 1), 1.0)[seen > 0]
            mixed[place] = np.log10(weight * chance + (1 - weight) * 10.0 ** alone[place])
            rare = np.flatnonzero(known == 0)
            row = piece["_row"].to_numpy()
            # One row per text, and one per rare word or pair to look up. The first sort
            # carries a made-up token, so that all spread over the join.
            texts, extra = len(n_tokens), len(rare) + len(asked)
            pad = lambda values: pa.concat_arrays([values, pa.nulls(extra, values.type)])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate((row, row[text_of[rare]], row[text_of[at[asked]]]))),
                pa.array(np.concatenate((mix(row.view(np.uint64)), tokens[rare], pair[asked]))
                         .view(np.int64)),
                pa.array(np.repeat(np.arange(3, dtype=np.int32), (texts, len(rare), len(asked)))),
                pa.concat_arrays([pa.nulls(texts + len(rare), pa.float64()), odds]),
                pad(piece["doc_id"]), pad(pa.array(n_tokens)),
                pad(pa.array(per_text((known > 0).astype(np.int64)))),
                pad(pa.array(per_text(alone))), pad(pa.array(per_text(mixed)))],
                ["row", "token", "part", "own_odds", "doc_id", "n_tokens", "n_known", "base", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
              .mapInArrow(score, f"row long, token long, part int, own_odds double, doc_id {kind}, n_tokens long, "
                                 "n_known long, base double, score double"))
    found = F.coalesce("n", F.lit(0))
    known_word = (F.col("part") == 1) & (found > 0)
    rare = F.when(F.col("part") == 1, F.log10(found + 1.0) - unit).otherwise(0.0)
    # What comes after a rare word, and what a pair adds to its second word alone.
    after = F.when(known_word & (F.col("token") != int(END.view(np.int64))), float(np.log10(1 - weight)))
    odds = F.coalesce("own_odds", "odds") * (weight / (1 - weight) * 10.0 ** unit)
    pair = F.when((F.col("part") == 2) & (found > 0), F.log10(1 + found * odds))
    table = counts.withColumn("odds", F.lit(None).cast("double")).unionByName(exact)
    return (scored.join(table, "token", "left").groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
                 (F.sum("n_known") + F.sum(known_word.cast("int"))).alias("n_known"),
                 F.lit(total).cast("long").alias("train_tokens"),
                 (F.sum("base") + F.sum(rare)).alias("base_score"),
                 (F.sum("score") + F.sum(rare + F.coalesce(after, pair, F.lit(0.0)))).alias("score"))
            .drop("row"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents of a data folder; a seventh of them isn't learnt from."""
    docs = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
