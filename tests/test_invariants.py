"""Invariants: shares add up, counts agree across jobs, and the number of
shuffle partitions changes no result."""

from pyspark.sql import functions as F

from noctua.plans import dashboard, notifications, profiling
from noctua.plans.medallion import gold_tickets
from tests.conftest import normalise


def test_shares_sum_to_100(spark, small_root):
    total = sum(r["porcentaje"] for r in dashboard.action_distribution(spark, small_root).collect())
    assert abs(total - 100) <= 0.01 * 3
    by_region = (dashboard.actions_by_region(spark, small_root).groupBy("region")
                 .agg(F.sum("pct_dentro_region").alias("s"), F.count(F.lit(1)).alias("k")))
    for r in by_region.collect():
        assert abs(r["s"] - 100) <= 0.005 * r["k"] + 1e-9
    impact = sum(r["porcentaje"] for r in dashboard.impact_distribution(spark, small_root).collect())
    assert abs(impact - 100) <= 0.005 * 20


def test_counts_agree_across_jobs(spark, small_root):
    gold_rows = gold_tickets(spark, small_root).count()
    summary = dashboard.executive_summary(spark, small_root).first()
    assert summary["total_tickets"] == gold_rows
    assert (summary["total_despachar"] + summary["total_esperar"]
            + summary["total_tecnico_urgente"]) == gold_rows
    queue = notifications.queue_by_group(spark, small_root).collect()
    assert sum(r["n_notificaciones"] for r in queue) == summary["total_con_notificacion"]
    assert all(r["n_p1"] + r["n_p2"] + r["n_p3"] == r["n_notificaciones"] for r in queue)
    sectors = dashboard.top_sectors(spark, small_root).collect()
    assert all(r["max_fallas_sector"] == r["n_tickets"] for r in sectors)
    confidence = profiling.rule_confidence(spark, small_root).first()
    assert confidence["p_urgente_dado_falla"] in (None, 1.0)
    assert confidence["p_espera_dada_regla"] in (None, 1.0)


def test_results_do_not_depend_on_shuffle_partitions(spark, small_root):
    jobs = [dashboard.customers_by_region, profiling.prior_solutions,
            notifications.rate_limit_batches, profiling.duplicate_count]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = [normalise(job(spark, small_root).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["3"] == results["17"]
