"""Notification jobs: the queue view, its summaries and the send cycle.

The send log starts from the ``send_audit`` table of the data folder. Sends are
recorded before a job returns, so a rerun against the updated log finds nothing left
to send.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from noctua.config import DEFAULT, NocConfig
from noctua.operators import notify
from noctua.plans.medallion import build_gold_table, gold_tickets
from noctua.plans.queue_view import publish_queue_view
from noctua.schema import AUDIT_NAMES
from noctua.sources.landing import read_table
from noctua.sources.send_log import open_log, read_log, write_run
from noctua.sources.tables import ensure_layers, materialize, write_layer


def queue_from_landing(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """The ordered notification queue built from the landing folder."""
    return notify.notification_queue(gold_tickets(spark, root, cfg), cfg.notify_min_customers)


def _queue_rows(spark: SparkSession, root: str, cfg: NocConfig) -> DataFrame:
    # Consumers that aggregate or re-sort skip the queue's global sort.
    return notify.notification_rows(gold_tickets(spark, root, cfg), cfg.notify_min_customers)


def load_queue(spark: SparkSession, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Read the published queue view; recompute it from gold when it is missing."""
    name = cfg.qualified("queue")
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return notify.notification_rows(spark.table(cfg.qualified("gold")), cfg.notify_min_customers)


def notification_queue(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Build gold from the landing folder, store it, publish the queue view and
    return the queue in priority order."""
    build_gold_table(spark, root, cfg)
    publish_queue_view(spark, cfg)
    return load_queue(spark, cfg).orderBy(*notify.queue_order())


def queue_by_group(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Notification queue totals per chat group."""
    return notify.queue_by_group(_queue_rows(spark, root, cfg))


def queue_by_priority(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Notification queue totals per priority with an example message."""
    return notify.queue_by_priority(_queue_rows(spark, root, cfg))


def top_notifications(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                      k: int = 10, priority: str = "P1") -> DataFrame:
    """The first P1 messages of the notification queue."""
    return notify.top_notifications(_queue_rows(spark, root, cfg), k, priority)


def dispatch_outbox(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Write one simulated outbox record per queue row; returns the outbox."""
    ensure_layers(spark, cfg)
    name = cfg.qualified("outbox")
    write_layer(notify.dispatch_outbox(_queue_rows(spark, root, cfg)), name,
                "Outbox of simulated notification sends", cfg)
    return spark.table(name)


def given_audit(spark: SparkSession, root: str) -> DataFrame:
    """The send log shipped in the data folder."""
    return read_table(spark, root, "send_audit").select(*AUDIT_NAMES)


def unsent_notifications(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Queue rows whose ticket the send log does not record as sent."""
    return notify.unsent_notifications(_queue_rows(spark, root, cfg), given_audit(spark, root))


def open_send_log(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                  log: str = "envios") -> str:
    """Folder of the send log over a data folder, which starts from the log shipped in it.

    All jobs share one log unless they are given the name of another, so a ticket that
    one of them has sent is skipped by the others.
    """
    return open_log(spark, root, given_audit(spark, root), cfg, log)


def utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat(timespec="microseconds")


def append_send_audit(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                      sent_at_utc: str | None = None, log: str = "envios") -> DataFrame:
    """Log one send per unsent queued ticket and return the appended records."""
    folder = open_send_log(spark, root, cfg, log)
    unsent = notify.unsent_notifications(_queue_rows(spark, root, cfg), read_log(spark, folder))
    return write_run(notify.audit_records(unsent, sent_at_utc or utc_now_iso()), folder, uuid.uuid4().hex)


def send_unsent_notifications(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                              sent_at_utc: str | None = None, log: str = "envios") -> DataFrame:
    """One batch cycle: queue -> skip already-sent tickets -> outbox -> audit.

    Returns the outbox records of this run. They are fixed before they are logged,
    so exactly these tickets count as sent.
    """
    folder = open_send_log(spark, root, cfg, log)
    unsent = notify.unsent_notifications(_queue_rows(spark, root, cfg), read_log(spark, folder))
    outbox = materialize(notify.outbox_records(unsent))
    write_layer(outbox, cfg.qualified("outbox"), "Outbox of simulated notification sends", cfg)
    write_run(notify.audit_records(outbox, sent_at_utc or utc_now_iso()), folder, uuid.uuid4().hex)
    return outbox


def rate_limit_batches(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                       per_slot: int = 20) -> DataFrame:
    """Send slots per chat group for the unsent queue rows."""
    return notify.rate_limit_batches(unsent_notifications(spark, root, cfg), per_slot)
