"""Service reports against reference SQL, and small cases worked out by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from noctua.operators import outages, service_sql, similar
from noctua.plans import dashboard, medallion
from noctua.plans import service as jobs
from tests.conftest import assert_same_rows, data_root, normalise

CASES = [
    (jobs.recommendation_outcomes, service_sql.RECOMMENDATION_OUTCOMES_SQL),
    (jobs.layer_freshness, service_sql.LAYER_FRESHNESS_SQL),
    (jobs.notification_delivery, service_sql.NOTIFICATION_DELIVERY_SQL),
    (jobs.ticket_trace, service_sql.TICKET_TRACE_SQL),
    (jobs.sector_availability, service_sql.SECTOR_AVAILABILITY_SQL),
    (jobs.sector_battery_nodes, service_sql.SECTOR_BATTERY_NODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_report_matches_reference_sql(spark, mid_root, job, sql):
    assert_same_rows(job(spark, mid_root), sql, mid_root)


def test_overlapping_outages_count_once_and_split_at_month_end(spark):
    at = lambda day, hour, month=1: datetime(2026, month, day, hour)
    rows = [("A", at(31, 22), at(1, 2, 2)), ("A", at(31, 23), at(31, 23)), ("A", at(1, 1, 2), at(1, 3, 2)),
            ("A", at(31, 22), at(31, 23)), (None, at(1, 0), at(2, 0)), ("B", at(5, 5), at(5, 5))]
    silver = spark.createDataFrame(
        rows, "cable_padre string, hora_caida timestamp, hora_restablecimiento timestamp")
    found = {(r[0], r[1]): (r[2], r[3]) for r in outages.sector_availability(silver).collect()}
    assert found == {("A", date(2026, 1, 1)): (7200, pytest.approx(100 * (1 - 2 / (31 * 24)))),
                     ("A", date(2026, 2, 1)): (10800, pytest.approx(100 * (1 - 3 / (28 * 24))))}


def test_open_ticket_briefings(spark, mid_root):
    briefs = jobs.brief_open_tickets(spark, mid_root).collect()
    ends = (spark.read.parquet(f"{mid_root}/ticket_landing.parquet").where("ticket IS NOT NULL")
            .groupBy("ticket").agg(F.max("hora_restablecimiento").alias("end")))
    still_open = {r[0] for r in ends.where("coalesce(end, '') = ''").collect()}
    assert still_open and {b["ticket"] for b in briefs} == still_open
    closed = medallion.silver_tickets(spark, mid_root).select(
        "ticket", "cable_padre", "hora_restablecimiento", "solucion_aplicada").distinct().collect()
    for brief in briefs[:40]:
        fixes = [r for r in closed if brief["cable_padre"] and brief["hora_caida"]
                 and r["cable_padre"] == brief["cable_padre"] and r["ticket"] != brief["ticket"]
                 and r["hora_restablecimiento"] < brief["hora_caida"]]
        fixes.sort(key=lambda r: (r["ticket"], r["solucion_aplicada"] or ""))
        fixes.sort(key=lambda r: r["hora_restablecimiento"], reverse=True)
        assert brief["soluciones_previas"] == [r["solucion_aplicada"] for r in fixes[:3]]


@pytest.mark.parametrize("scale,block", [("sf0.01", 5000), ("odd", 70), ("sf0.001", 9)])
def test_similar_incidents(spark, monkeypatch, scale, block):
    monkeypatch.setattr(similar, "BLOCK_SETS", block)
    root = data_root(scale)
    lists = lambda column: F.array_join(column, "|")
    found = jobs.similar_incidents(spark, root).withColumn("soluciones", lists("soluciones"))
    sql = service_sql.SIMILAR_INCIDENTS_SQL.replace("cierre, soluciones\nFROM pairs",
                                                    "cierre, array_to_string(soluciones, '|')\nFROM pairs")
    assert found.count() > 0
    assert_same_rows(found, sql, root)


def test_equally_similar_tickets_are_ordered_by_end_then_ticket(spark):
    at = datetime(2026, 1, 5)
    rows = [("open", "Sin señal, 3 VECES", None, None, False), ("open", "sin SEÑAL", None, None, False),
            ("b", "señal sin veces", at, "x", True), ("a", "veces: señal sin", at, "y", True),
            ("late", "sin señal", datetime(2026, 2, 1), "z", True), ("same", "sin señal veces", None, "z", True),
            ("unfixed", "sin señal veces", at, None, True), ("other", "senal", at, "x", True),
            ("alone", "nada", None, None, False), ("mute", "12", None, None, False),
            ("b", None, datetime(2026, 1, 4), "w", True), (None, "sin señal veces", at, "x", True)]
    bronze = spark.createDataFrame(rows, "ticket string, avances string, hora_restablecimiento timestamp, "
                                         "solucion_aplicada string, ended boolean")
    bronze = bronze.withColumns({c: F.lit(None).cast("string") for c in ("tecnologia", "descripcion")})
    found = sorted(tuple(r) for r in similar.similar_incidents(bronze, "ended", 4).collect())
    assert found == [("open", 1, "a", 1.0, at, ["y"]), ("open", 2, "b", 1.0, at, ["w", "x"]),
                     ("open", 3, "same", 1.0, None, ["z"]),
                     ("open", 4, "late", 2 / 3, datetime(2026, 2, 1), ["z"])]


def test_dashboard_refresh_reads_stored_gold(spark, small_root, monkeypatch):
    medallion.run_medallion(spark, small_root)

    def unexpected(*args):
        raise AssertionError("landing was read although gold is stored")

    monkeypatch.setattr(medallion, "read_ticket_landing", unexpected)
    first = normalise(dashboard.refresh_dashboard(spark, small_root).collect())
    assert normalise(dashboard.refresh_dashboard(spark, small_root).collect()) == first
    monkeypatch.undo()
    single = {r["region"]: r["n_tickets"]
              for r in dashboard.customers_by_region(spark, small_root).collect()}
    assert {r[1]: r[4] for r in first
            if r[0] == "customers_by_region" and r[3] == "n_tickets"} == single


def test_word_sets_are_sent_to_few_blocks():
    assert [similar._blocks(n) for n in (0, 5_000, 5_001, 1_000_000, 12_000_000)] == [1, 1, 2, 48, 240]
