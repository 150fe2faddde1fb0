"""Streaming jobs: the result after the whole stream equals the batch result,
whatever the batch boundaries, across a restart and a replayed batch."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from noctua.operators import medallion_sql
from noctua.operators.medallion import build_gold, build_silver, cast_bronze
from noctua.sources.landing import read_ticket_landing
from noctua.streaming import gold_upsert, notifications
from noctua.plans import medallion, streams
from noctua.plans.notifications import open_send_log
from noctua.streaming.source import landing_stream
from tests.conftest import duck_rows, normalise


def _split_landing(root: str, folder: str, parts: int) -> list[str]:
    """Write the landing table as ``parts`` files in row order, oldest first."""
    table = pq.read_table(os.path.join(root, "ticket_landing.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"landing_{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def _drop_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


@pytest.fixture()
def landing_files(scratch, small_root, request):
    folder = os.path.join(scratch, f"stream-{request.node.name}")
    paths = _split_landing(small_root, os.path.join(folder, "all"), 4)
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    return folder, paths, incoming


def _stage(paths, incoming, upto):
    for p in paths[:upto]:
        target = os.path.join(incoming, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)
            st = os.stat(p)
            os.utime(target, (st.st_atime, st.st_mtime))


def test_gold_upsert_matches_batch_gold(spark, small_root, landing_files):
    folder, paths, incoming = landing_files
    ckpt, silver_dir, gold_dir = (os.path.join(folder, n) for n in ("ckpt", "silver", "gold"))

    def run():
        stream = landing_stream(spark, incoming, pattern="*.parquet", files_per_batch=1)
        gold_upsert.start_gold_upsert(stream, silver_dir, gold_dir, ckpt, buckets=8).awaitTermination()

    _stage(paths, incoming, 2)
    run()
    _stage(paths, incoming, 4)
    run()
    _drop_last_commit(ckpt)
    run()
    got = gold_upsert.read_gold(spark, gold_dir)
    want = build_gold(build_silver(cast_bronze(read_ticket_landing(spark, small_root))))
    assert normalise(got.collect()) == normalise(want.collect())


def test_incremental_notifications_send_each_ticket_once(spark, small_root, landing_files):
    folder, paths, incoming = landing_files
    ckpt = os.path.join(folder, "ckpt")
    log = open_send_log(spark, small_root, log="stream_test")

    def run():
        stream = landing_stream(spark, incoming, pattern="*.parquet", files_per_batch=1)
        notifications.start_incremental_notifications(stream, log, ckpt).awaitTermination()

    _stage(paths, incoming, 1)
    run()
    _stage(paths, incoming, 4)
    run()
    _drop_last_commit(ckpt)
    run()
    got = notifications.read_sends(spark, log, ckpt)
    assert got.groupBy("ticket").count().filter("count > 1").count() == 0

    files = ", ".join(f"'{p}'" for p in paths)
    ordered = (f"SELECT * EXCLUDE (filename, file_row_number), "
               f"row_number() OVER (ORDER BY filename, file_row_number) AS _rn "
               f"FROM read_parquet([{files}], filename=true, file_row_number=true)")
    bronze = medallion_sql.BRONZE_SQL.replace("\nFROM ticket_landing", ", _rn\nFROM landing")
    silver = medallion_sql.SILVER_SQL.replace("requiere_notificacion, grupo_whatsapp\nFROM bronze",
                                              "requiere_notificacion, grupo_whatsapp, _rn\nFROM bronze")
    assert "_rn" in bronze and "_rn" in silver
    expected_sql = f"""
WITH landing AS ({ordered}), bronze AS ({bronze}), silver AS ({silver}),
q AS (
  SELECT ticket, _rn, 'GRP_NOC_' || region AS grupo,
    CASE WHEN falla_simultanea_nodo_arpon OR impacto = 'Critico' OR urgencia = 'Critica' THEN 'P1'
         WHEN impacto = 'Alto' OR urgencia = 'Alta' OR nodo_vip THEN 'P2' ELSE 'P3' END AS prioridad
  FROM silver WHERE requiere_notificacion)
SELECT ticket, arg_min(grupo, _rn), arg_min(prioridad, _rn), 'simulado' FROM q
WHERE ticket NOT IN (SELECT ticket FROM send_audit WHERE status_envio IN ('simulado', 'enviado'))
GROUP BY ticket"""
    want = duck_rows(expected_sql, small_root)
    assert normalise(got.collect()) == normalise(want)


def test_stream_reads_a_folder_of_files(spark, small_root, scratch):
    folder = os.path.join(scratch, "as_folder")
    spark.read.parquet(f"{small_root}/ticket_landing.parquet").repartition(3).write.parquet(
        f"{folder}/ticket_landing.parquet")
    gold = streams.stream_gold_upsert(spark, folder)
    assert gold.count() == medallion.gold_tickets(spark, small_root).count()


def test_gold_of_a_large_sector_is_written_by_several_tasks(spark, small_root, scratch, monkeypatch):
    monkeypatch.setattr(gold_upsert, "ROWS_PER_TASK", 100)
    out = os.path.join(scratch, "one_bucket")
    stream = landing_stream(spark, small_root, pattern="ticket_landing.parquet")
    gold_upsert.start_gold_upsert(stream, f"{out}/silver", f"{out}/gold", f"{out}/ckpt", buckets=1).awaitTermination()
    sizes = [r["count"] for r in spark.read.parquet(f"{out}/gold").groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == medallion.gold_tickets(spark, small_root).count() and len(sizes) > 4
