"""Notification queue jobs against independent reference SQL, plus the
send-once laws of the batch cycle."""

import pytest
from pyspark.sql import functions as F

from noctua.config import NocConfig
from noctua.operators import notify, notify_sql
from noctua.plans import notifications, streams
from noctua.sources.send_log import RUN, read_log
from noctua.sources.tables import warehouse_dir
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("notification_queue", notifications.notification_queue, notify_sql.NOTIFICATION_QUEUE_SQL, True),
    ("queue_by_group", notifications.queue_by_group, notify_sql.QUEUE_BY_GROUP_SQL, True),
    ("queue_by_priority", notifications.queue_by_priority, notify_sql.QUEUE_BY_PRIORITY_SQL, True),
    ("top_notifications", notifications.top_notifications, notify_sql.TOP_NOTIFICATIONS_SQL, True),
    ("dispatch_outbox", notifications.dispatch_outbox, notify_sql.DISPATCH_OUTBOX_SQL, False),
    ("unsent_notifications", notifications.unsent_notifications,
     notify_sql.UNSENT_NOTIFICATIONS_SQL, False),
    ("send_unsent_notifications", notifications.send_unsent_notifications,
     notify_sql.SEND_UNSENT_NOTIFICATIONS_SQL, False),
    ("rate_limit_batches", notifications.rate_limit_batches,
     notify_sql.RATE_LIMIT_BATCHES_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_queue_matches_reference_sql(spark, mid_root, name, job, sql, ordered):
    assert_same_rows(job(spark, mid_root), sql, mid_root, ordered=ordered)


def test_append_send_audit_then_nothing_unsent(spark, small_root):
    cfg = NocConfig(gold_db="notify_law")
    appended = notifications.append_send_audit(spark, small_root, cfg, "2026-06-01T00:00:00+00:00")
    want = duck_rows(notify_sql.QUEUE_CTE + "SELECT count(DISTINCT ticket) FROM unsent", small_root)
    assert appended.count() == want[0][0]
    assert appended.filter(F.col("status_envio") != "simulado").count() == 0
    log = read_log(spark, notifications.open_send_log(spark, small_root, cfg)).drop(RUN)
    given = notifications.given_audit(spark, small_root)
    assert given.exceptAll(log).count() == 0, "earlier records survive"
    queue = notifications._queue_rows(spark, small_root, cfg)
    assert notify.unsent_notifications(queue, log).count() == 0


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_batch_and_stream_send_each_ticket_once(spark, small_root, order):
    cfg = NocConfig(gold_db=f"notify_cycle_{order[0]}", model_root=f"{warehouse_dir(spark)}/once_{order[0]}")
    jobs = [notifications.send_unsent_notifications, notifications.append_send_audit,
            streams.incremental_notifications]
    sent = [jobs[i](spark, small_root, cfg).count() for i in order]
    want = duck_rows(notify_sql.QUEUE_CTE + "SELECT count(DISTINCT ticket) FROM unsent", small_root)
    assert sent == [want[0][0], 0, 0]
    assert jobs[order[0]](spark, small_root, cfg).count() == (0 if order[0] == 0 else sent[0])
    views = [t.name for t in spark.catalog.listTables(cfg.gold_db) if t.name.startswith(cfg.audit_table)]
    log = spark.table(f"{cfg.gold_db}.{views[0]}")
    assert log.where("envio != 'anteriores'").count() == sent[0]


def test_view_and_queue_rows_agree(spark, small_root):
    cfg = NocConfig(gold_db="notify_view")
    view = notifications.notification_queue(spark, small_root, cfg)
    rows = notifications._queue_rows(spark, small_root, cfg)
    assert view.exceptAll(rows).count() == 0 and rows.exceptAll(view).count() == 0
    spark.sql(f"DROP VIEW {cfg.qualified('queue')}")
    assert notifications.load_queue(spark, cfg).exceptAll(rows).count() == 0


def test_rate_limit_slots_are_full_and_gapless(spark, small_root):
    slots = notifications.rate_limit_batches(spark, small_root, per_slot=7)
    per = slots.groupBy("grupo_whatsapp", "slot").count()
    assert per.filter("count > 7").count() == 0
    gaps = (per.groupBy("grupo_whatsapp")
            .agg(F.max("slot").alias("m"), F.count(F.lit(1)).alias("k"))
            .filter("m + 1 != k"))
    assert gaps.count() == 0
