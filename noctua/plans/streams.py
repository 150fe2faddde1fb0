"""Streaming jobs over the landing table of a data folder.

Both jobs read ``ticket_landing`` as a file stream, run to the end of the
available input (``availableNow``) and return what they maintain. Progress
lives in a checkpoint under the cluster's ``spark.checkpoint.dir``, keyed by
the input folder, so running a job again over the same folder resumes from
its checkpoint and adds nothing twice. The checkpoint sits next to the
outputs it describes (``<output>/_checkpoint``), so the two are always kept or
moved together.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from noctua.config import DEFAULT, NocConfig
from noctua.plans.notifications import open_send_log
from noctua.sources.tables import path_exists, storage_root
from noctua.streaming import gold_upsert, notifications
from noctua.streaming.source import landing_stream


def _paths(spark: SparkSession, root: str, job: str, cfg: NocConfig) -> tuple[str, str]:
    """(checkpoint, output folder) of a stream job over one input folder."""
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    out = f"{storage_root(spark, cfg)}/streams/{job}/{key}"
    checkpoint = f"{out}/_checkpoint"
    if not path_exists(spark, checkpoint) and path_exists(spark, f"{out}/data"):
        raise RuntimeError(
            f"{out} holds stream output but no checkpoint; restarting would mix old and new "
            "batches. Move the output away or restore its checkpoint.")
    return checkpoint, f"{out}/data"


def _landing_table_stream(spark: SparkSession, root: str) -> DataFrame:
    # As a glob, the path stands for a single file as well as for a folder of files.
    return landing_stream(spark, f"{root.rstrip('/')}/ticket_landing.parque[t]", pattern=None)


def incremental_notifications(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                              log: str = "envios") -> DataFrame:
    """Stream the landing rows, queue tickets that need notice and log each
    ticket the send log has not recorded, exactly once."""
    checkpoint, _ = _paths(spark, root, f"incremental_notifications/{log}", cfg)
    folder = open_send_log(spark, root, cfg, log)
    notifications.start_incremental_notifications(
        _landing_table_stream(spark, root), folder, checkpoint, cfg).awaitTermination()
    return notifications.read_sends(spark, folder, checkpoint)


def stream_gold_upsert(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                       buckets: int = 64) -> DataFrame:
    """Stream the landing rows into silver and keep gold current by sector bucket."""
    checkpoint, out = _paths(spark, root, "stream_gold_upsert", cfg)
    stream = _landing_table_stream(spark, root)
    query = gold_upsert.start_gold_upsert(stream, f"{out}/silver", f"{out}/gold",
                                          checkpoint, cfg, buckets)
    query.awaitTermination()
    return gold_upsert.read_gold(spark, f"{out}/gold")
