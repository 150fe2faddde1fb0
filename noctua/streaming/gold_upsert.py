"""Keep gold current while landing rows stream in.

Gold is not append-only: a new ticket changes the sector statistics of every
earlier ticket in its sector. Each micro-batch therefore

1. appends its cleaned rows to silver, in partitions keyed by
   (sector bucket, batch id) so a replayed batch overwrites its own files;
2. recomputes gold only for the sector buckets the batch touched, from all
   silver rows of those buckets, and overwrites those gold partitions.

Rows of untouched buckets are never rewritten. A sector always hashes to the
same bucket, so a bucket's gold rows depend on that bucket's silver rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from noctua.config import DEFAULT, NocConfig
from noctua.operators.medallion import build_gold, build_silver, cast_bronze
from noctua.schema import GOLD_NAMES, LANDING_SCHEMA
from noctua.sources.tables import path_exists
from noctua.streaming.source import ORDER_COLUMNS


#: Gold rows that a task sorts and writes at a time, about.
ROWS_PER_TASK = 500_000


def sector_bucket(buckets: int) -> Column:
    """Stable bucket of a sector (NULL sectors share one bucket)."""
    return F.pmod(F.xxhash64(F.col("cable_padre")), F.lit(buckets)).cast("int")


def start_gold_upsert(stream: DataFrame, silver_dir: str, gold_dir: str, checkpoint: str,
                      cfg: NocConfig = DEFAULT, buckets: int = 64,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream that maintains ``gold_dir`` from landing rows."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        silver = build_silver(cast_bronze(batch.drop(*ORDER_COLUMNS), cfg.strict_bronze), cfg)
        staged = silver.select("*", sector_bucket(buckets).alias("_bucket"),
                               F.lit(batch_id).cast("long").alias("_lote"))
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_bucket", "_lote").parquet(silver_dir))
        # The touched buckets are at most ``buckets`` small integers.
        touched = [r["_bucket"] for r in staged.select("_bucket").distinct().collect()]
        if not touched:
            return
        history = (spark.read.parquet(silver_dir)
                   .filter(F.col("_bucket").isin(touched) & (F.col("_lote") <= batch_id)))
        gold = build_gold(history.drop("_bucket", "_lote"), cfg)
        # Stored silver is so compact that one file split may hold many millions of rows.
        parts = history.count() // ROWS_PER_TASK + 1
        deal = F.pmod(F.xxhash64("ticket"), F.lit(parts))
        (gold.select("*", sector_bucket(buckets).alias("_bucket"))
         .repartition(max(parts, spark.sparkContext.defaultParallelism), "_bucket", deal)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_bucket").parquet(gold_dir))

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_gold(spark, gold_dir: str) -> DataFrame:
    """The maintained gold table (27 columns)."""
    if not path_exists(spark, gold_dir):
        return spark.createDataFrame([], build_gold_schema(spark))
    return spark.read.parquet(gold_dir).select(*GOLD_NAMES)


def build_gold_schema(spark):
    empty = spark.createDataFrame([], LANDING_SCHEMA)
    return build_gold(build_silver(cast_bronze(empty))).schema
