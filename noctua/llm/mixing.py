"""Mix documents of several sources to target shares.

The words of each source form a line of shuffled documents, cut into blocks of
equal size. A low-discrepancy schedule says which source fills which slot: the
sources divide an interval by their number of slots, and slot ``i`` takes the
source that holds the i-th van der Corput point, the bits of ``i`` reversed.
So every stretch of the schedule has nearly the target shares.

Reversing bits is its own inverse. The slot of a block therefore follows from
the block's rank within its source, and blocks need no shuffle to meet their
slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noctua.sources.landing import read_table
from noctua.sources.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Words of one slot of the schedule.
BLOCK_WORDS = 1000
#: A source is repeated up to so many times.
MOST_REPEATS = 3
#: Parts in which the documents of a source are put on their line.
_STRETCHES = 4096
_POINT_BITS = 48


def count_words(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source, from rows of (source, size).

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share all
    words by weight. A target stops at three times its source's size, and the
    other sources share the rest by weight. With sources ordered by size per
    weight, the stopped ones come first, so running sums find them all in one
    step. The table has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * MOST_REPEATS
    by_room = Window.orderBy("room", "source_no")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(order) - 1)
            .withColumn("weight", F.col("source_no") % 3 + 1)
            .withColumn("room", cap / F.col("weight"))
            .withColumn("share", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum(cap).over(before), F.lit(0)))
                        / F.sum("weight").over(onwards))
            # The first source whose share fits sets the share of all later ones.
            .withColumn("level", F.first(F.when(F.col("share") <= F.col("room"), F.col("share")),
                                         ignorenulls=True).over(everything))
            .withColumn("target", F.least(F.col("level") * F.col("weight"), cap.cast("double")))
            .select("source", "source_no", "source_size", "target"))


def _slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's quota in whole words, its blocks and its first point."""
    rest = F.col("quota") % F.col("source_size")
    blocks = lambda words: F.ceil(words / block_words)
    return (sources.withColumn("quota", F.round("target").cast("long"))
            .withColumn("blocks", blocks(F.col("source_size")))
            .withColumn("slots", F.when(F.col("source_size") > 0, F.floor(
                F.col("quota") / F.col("source_size")) * F.col("blocks") + blocks(rest))
                .otherwise(0))
            .withColumn("first_point", F.sum("slots").over(Window.orderBy("source_no")) -
                        F.col("slots")))


def _reversed_bits(point: Column) -> Column:
    return F.conv(F.reverse(F.lpad(F.bin(point), _POINT_BITS, "0")), 2, 10).cast("long")


def mixing_schedule(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Which words of which document each slot of the mix takes.

    Reads ``doc_id``, ``text`` and ``source``; other columns play no part.
    Returns ``doc_id, key, source, size, source_size, target, line_start, repeat,
    slot, taken``, where ``key`` is made of id and text: reading the rows by ``slot`` gives the mix. A document in
    several blocks has a row for each. Documents without words, and blocks that
    the mix leaves out, have one row with null ``slot`` and ``taken`` 0.
    ``line_start`` is the document's place on its source's line, which tells
    repeated rows apart. An empty table gives an empty schedule.
    """
    sized = materialize(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        count_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("key"),
        F.xxhash64(F.col("doc_id"), F.lit("shuffle")).alias("_order")))
    sources = _slots(source_targets(sized), block_words)
    placed = (sized.alias("d").join(sources.alias("s"),
                                    F.col("d.source").eqNullSafe(F.col("s.source")))
              .select("d.*", *[f"s.{c}" for c in sources.columns if c != "source"])
              .withColumn("_stretch", F.pmod(F.shiftright("_order", 20), F.lit(_STRETCHES))))
    stretch = Window.partitionBy("source_no", "_stretch")
    offsets = (placed.groupBy("source_no", "_stretch").agg(F.sum("size").alias("_words"))
               .withColumn("_offset", F.sum("_words").over(
                   Window.partitionBy("source_no").orderBy("_stretch")) - F.col("_words"))
               .drop("_words"))
    lined = (placed.withColumn("_inner", F.sum("size").over(
                 stretch.orderBy("_order", "doc_id", "size")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size"))
             .join(offsets, ["source_no", "_stretch"])
             .withColumn("line_start", F.col("_offset") + F.col("_inner")))
    last = F.greatest(F.col("line_start"), F.col("line_start") + F.col("size") - 1)
    block = F.col("block")
    begin = F.greatest(F.col("line_start"), block * block_words)
    end = F.least(F.col("line_start") + F.col("size"), (block + 1) * block_words)
    passed = F.col("repeat") * F.col("source_size")
    rank = F.col("repeat") * F.col("blocks") + block
    return (lined.withColumn("block", F.explode(F.sequence(
                F.floor(F.col("line_start") / block_words), F.floor(last / block_words))))
            .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
            .withColumn("taken", F.greatest(F.lit(0), F.least(end, F.col("quota") - passed)
                                            - begin))
            .where((F.col("taken") > 0) | (F.col("repeat") == 0))
            .withColumn("slot", F.when(F.col("taken") > 0,
                                       _reversed_bits(F.col("first_point") + rank)))
            .select("doc_id", "key", "source", "size", "source_size", "target", "line_start", "repeat",
                    "slot", F.col("taken").cast("long").alias("taken")))


def mixture(docs: DataFrame) -> DataFrame:
    """Words that the mix takes of each document, repeats counted.

    Returns ``doc_id, size, source_size, target, taken, slot``, one row per row of
    ``docs``. ``slot`` is the first slot of the mix that the document fills, null if it
    fills none. Rows that repeat each other count as documents of their own.
    """
    schedule = mixing_schedule(docs)
    has_words = F.col("size") > 0
    columns = ["doc_id", "size", "source_size", "target", "taken", "slot"]
    return (schedule.where(has_words).groupBy("doc_id", "source", "size", "source_size", "target", "line_start")
            .agg(F.sum("taken").alias("taken"), F.min("slot").alias("slot")).select(*columns)
            .unionByName(schedule.where(~has_words).select(*columns)))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``, ``taken`` and ``slot``.

    A document appears once for each repeat of its source that takes it; read by
    ``slot``, every stretch of the result has nearly the target shares. The document at
    which a source's target is reached keeps its first ``taken`` words, joined by
    spaces. Documents that the mix doesn't take are left out. Rows that repeat each
    other share the place of the first on their source's line.
    """
    takes = (mixing_schedule(docs).where(F.col("taken") > 0)
             .groupBy("key", "line_start", "repeat", "size")
             .agg(F.sum("taken").alias("taken"), F.min("slot").alias("slot"))
             .groupBy(F.col("key").alias("_key"), "repeat")
             .agg(F.min(F.struct("line_start", "size", "taken", "slot")).alias("_take")))
    words = F.regexp_extract_all(F.col("text"), F.lit(WORD), F.lit(0))
    cut = F.when(F.col("_take.taken") < F.col("_take.size"),
                 F.array_join(F.slice(words, 1, F.col("_take.taken").cast("int")), " "))
    columns = [c for c in docs.columns if c not in ("text", "taken", "slot")]
    return (docs.join(takes, F.xxhash64(docs["doc_id"], docs["text"]) == takes["_key"])
            .select(*[docs[c] for c in columns], F.coalesce(cut, docs["text"]).alias("text"),
                    F.col("_take.taken").alias("taken"), F.col("_take.slot").alias("slot")))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents of a data folder to the weights of their sources."""
    return mixture(read_table(spark, root, "documents"))
