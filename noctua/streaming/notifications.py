"""Streaming notifications: queue new tickets as landing rows arrive and log
each one exactly once, across restarts and replayed batches.

Every micro-batch writes its records into a partition of its own in the send log that
batch jobs use too. A replayed batch rewrites that partition instead of appending
twice, and tickets that anyone else has logged as sent are skipped.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from noctua.config import DEFAULT, NocConfig
from noctua.operators.medallion import build_silver, cast_bronze, recommend_action
from noctua.operators.notify import chat_group, notification_priority, sent_tickets
from noctua.sources.send_log import RUN, read_log, write_run
from noctua.streaming.source import ORDER_COLUMNS

SEND_COLUMNS = ["ticket", "grupo", "prioridad", "status_envio"]


def notification_sends(batch: DataFrame, already_sent: DataFrame, sent_at_utc: str,
                       cfg: NocConfig = DEFAULT) -> DataFrame:
    """Audit records of one micro-batch: for each queued ticket not sent yet,
    the group and priority of its first queued row in stream order."""
    positioned = batch.withColumn("_pos", F.struct(*[F.col(c) for c in ORDER_COLUMNS]))
    silver = build_silver(cast_bronze(positioned, cfg.strict_bronze, keep=("_pos",)), cfg,
                          keep=("_pos",))
    queued = (silver.filter(F.col("requiere_notificacion"))
              .withColumn("accion_recomendada", recommend_action(cfg.wait_min_sector_nodes))
              .select("ticket", "_pos", notification_priority().alias("prioridad"),
                      chat_group().alias("grupo")))
    first = (queued.groupBy("ticket")
             .agg(F.min(F.struct("_pos", "prioridad", "grupo")).alias("_first"))
             .select("ticket", F.col("_first.grupo").alias("grupo"),
                     F.col("_first.prioridad").alias("prioridad")))
    return (first.join(already_sent, "ticket", "left_anti")
            .select("ticket", "grupo", "prioridad", F.lit("simulado").alias("status_envio"),
                    F.lit("").alias("error_msg"), F.lit(sent_at_utc).alias("ts_envio_utc")))


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Identity that a stream keeps as long as its checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def start_incremental_notifications(stream: DataFrame, log: str, checkpoint: str,
                                    cfg: NocConfig = DEFAULT,
                                    available_now: bool = True) -> StreamingQuery:
    """Start the notification stream over ``stream`` (see
    :func:`noctua.streaming.source.landing_stream`); ``log`` is the folder of the send
    log, to which other jobs may write at the same time."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = f"{stream_id(spark, checkpoint)}-{batch_id}"
        # A replayed batch must find the log as it was before its first attempt.
        already = sent_tickets(read_log(spark, log).where(F.col(RUN) != run))
        at = datetime.now(timezone.utc).isoformat(timespec="microseconds")
        write_run(notification_sends(batch, already, at, cfg), log, run)

    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sends(spark: SparkSession, log: str, checkpoint: str) -> DataFrame:
    """All send records that the stream with this checkpoint has written so far."""
    own = F.startswith(F.col(RUN), F.lit(f"{stream_id(spark, checkpoint)}-"))
    return read_log(spark, log).where(own).select(*SEND_COLUMNS)
