"""Closed tickets that resemble open ones, so operators see which fixes worked before."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noctua.sources.tables import materialize

#: Most word sets of one side that a task compares with as many of the other.
BLOCK_SETS = 50_000
#: Blocks of one side that keep a cluster busy; more are made only if these would be too large.
USUAL_BLOCKS = 48
_TEXTS = ("tecnologia", "descripcion", "avances")
_MATCH = pa.schema([("open_id", pa.int64()), ("set_id", pa.int64()), ("similitud", pa.float64())])


def ticket_words(bronze: DataFrame, closed: str) -> DataFrame:
    """One row per ticket with the distinct words, last end and fixes of all its rows.

    Words are runs of letters, in lower case. The flag column ``closed`` is true for a
    ticket with any row for which it is true. A ticket without words gets an empty list.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *_TEXTS)), F.lit(r"\p{L}+"), 0)))
    return (bronze.where(F.col("ticket").isNotNull())
            .select("ticket", closed, "hora_restablecimiento", "solucion_aplicada", words.alias("words"))
            .groupBy("ticket")
            .agg(F.bool_or(closed).alias(closed), F.max("hora_restablecimiento").alias("cierre"),
                 F.sort_array(F.collect_set("solucion_aplicada")).alias("soluciones"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("words")))).alias("words")))


def _blocks(sets: int) -> int:
    """Blocks for so many word sets: of 5,000 sets at first, of ``BLOCK_SETS`` if they are many.

    Each block is sent to all blocks of the other side, so few blocks mean little traffic.
    """
    return max(1, min(math.ceil(sets / 5_000), USUAL_BLOCKS), math.ceil(sets / BLOCK_SETS))


def closest_sets(asked: pa.Table, known: pa.Table, k: int) -> pa.Table:
    """The k sets of ``known`` that share most with each set of ``asked``.

    Among equals, the set with the latest ``cierre`` comes first, then the least ``ticket``.
    """
    if not asked.num_rows or not known.num_rows:
        return _MATCH.empty_table()
    known = known.sort_by([("cierre", "descending"), ("ticket", "ascending")])
    sizes = pc.list_value_length(known["words"]).to_numpy()
    coded = pa.concat_arrays(known["words"].chunks).flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    holders = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(codes, kind="stable")]
    lists = np.split(holders, np.cumsum(np.bincount(codes))[:-1])
    set_ids, found = known["set_id"].to_numpy(), []
    for open_id, words in zip(asked["open_id"].to_pylist(), asked["words"]):
        at = pc.index_in(words.values, value_set=coded.dictionary).drop_null().to_numpy()
        if not len(at):
            continue
        shared = np.bincount(np.concatenate([lists[i] for i in at]), minlength=len(sizes))
        similar = shared / (sizes + len(words) - shared)
        best = np.argsort(-similar, kind="stable")[:k]
        best = best[similar[best] > 0]
        found.append(pa.table([np.full(len(best), open_id), set_ids[best], similar[best]], schema=_MATCH))
    return pa.concat_tables(found) if found else _MATCH.empty_table()


def similar_incidents(bronze: DataFrame, closed: str, k: int = 3) -> DataFrame:
    """For each open ticket, the k closed tickets with a fix whose words are most alike.

    ``similitud`` is the share of words that two tickets have in common. Equals are ordered
    by the latest end, then by ticket. Open tickets that share no word with any get no row.

    Tickets with equal words are compared once, by their k foremost. Open tickets whose
    words equal those of k closed ones are settled by a join. The rest are compared with all
    closed word sets in blocks of bounded size, so no task holds more than two blocks.
    """
    tickets = materialize(ticket_words(bronze, closed).where(F.size("words") > 0))
    foremost = Window.partitionBy("words").orderBy(F.desc_nulls_last("cierre"), "ticket")
    sets = materialize(
        tickets.where(F.col(closed) & (F.size("soluciones") > 0))
        .withColumn("place", F.row_number().over(foremost)).where(F.col("place") <= k)
        .groupBy("words").agg(F.sort_array(F.collect_list(
            F.struct("place", "ticket", "cierre", "soluciones"))).alias("best"))
        .withColumn("set_id", F.monotonically_increasing_id()))
    waiting = tickets.where(~F.col(closed)).select("ticket", "words")
    asked = materialize(waiting.select("words").distinct()
                        .withColumn("open_id", F.monotonically_increasing_id()))

    full = sets.where(F.size("best") == k).select("words", "set_id")
    equal = asked.join(full, "words").select("open_id", "set_id", F.lit(1.0).alias("similitud"))
    rest = materialize(asked.join(full, "words", "left_anti").select("open_id", "words"))

    parts = _blocks(sets.count())
    blocks = math.ceil(max(1, rest.count()) / BLOCK_SETS)
    part, block = (F.pmod(F.xxhash64("words"), F.lit(n)) for n in (parts, blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = rest.select("open_id", "words", block.alias("block"), every(parts).alias("part"))
    right = sets.select("set_id", "words", F.col("best")[0]["ticket"].alias("ticket"),
                        F.col("best")[0]["cierre"].alias("cierre"), part.alias("part"),
                        every(blocks).alias("block"))
    near = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(
        lambda a, b: closest_sets(a, b, k), "open_id long, set_id long, similitud double")

    order = Window.partitionBy("open_id").orderBy(
        F.desc("similitud"), F.desc_nulls_last("cierre"), "similar_ticket")
    ranked = (equal.unionByName(near).join(sets.select("set_id", "best"), "set_id")
              .select("open_id", "similitud", F.explode("best").alias("other"))
              .select("open_id", "similitud", F.col("other.ticket").alias("similar_ticket"),
                      "other.cierre", "other.soluciones")
              .withColumn("rango", F.row_number().over(order)).where(F.col("rango") <= k))
    return (ranked.join(waiting.join(asked, "words").select("ticket", "open_id"), "open_id")
            .select("ticket", "rango", "similar_ticket", "similitud", "cierre", "soluciones"))
