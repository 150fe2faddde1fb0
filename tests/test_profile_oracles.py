"""Profiling, history and report jobs against independent reference SQL."""

import pytest

from noctua.operators import profile, profile_sql, reports_sql
from noctua.plans import profiling, reports
from tests.conftest import assert_same_rows

CASES = [
    ("null_profile", profiling.null_profile, profile_sql.NULL_PROFILE_SQL, False),
    ("duplicate_count", profiling.duplicate_count, profile_sql.DUPLICATE_COUNT_SQL, False),
    ("layer_profile", profiling.layer_profile, profile_sql.LAYER_PROFILE_SQL, False),
    ("consistency_checks", profiling.consistency_checks, profile_sql.CONSISTENCY_CHECKS_SQL, False),
    ("class_imbalance", profiling.class_imbalance, profile_sql.CLASS_IMBALANCE_SQL, False),
    ("value_counts", profiling.value_counts, profile_sql.VALUE_COUNTS_SQL, True),
    ("flag_rates", profiling.flag_rates, profile_sql.FLAG_RATES_SQL, False),
    ("action_crosstab", profiling.action_crosstab, profile_sql.ACTION_CROSSTAB_SQL, True),
    ("driver_breakdown", profiling.driver_breakdown, profile_sql.DRIVER_BREAKDOWN_SQL, True),
    ("boxplot_stats", profiling.boxplot_stats, profile_sql.BOXPLOT_STATS_SQL, True),
    ("rule_confidence", profiling.rule_confidence, profile_sql.RULE_CONFIDENCE_SQL, False),
    ("correlation_matrix", profiling.correlation_matrix, profile_sql.CORRELATION_MATRIX_SQL, False),
    ("element_history", profiling.element_history, profile_sql.ELEMENT_HISTORY_SQL, True),
    ("notification_flag", profiling.notification_flag, profile_sql.NOTIFICATION_FLAG_SQL, False),
    ("histogram", profiling.histogram, profile_sql.HISTOGRAM_SQL, False),
    ("preview_layer", profiling.preview_layer, profile_sql.PREVIEW_LAYER_SQL, True),
    ("index_geography", reports.index_geography, reports_sql.INDEX_GEOGRAPHY_SQL, False),
    ("attach_geography", reports.attach_geography, reports_sql.ATTACH_GEOGRAPHY_SQL, False),
    ("decode_report_labels", reports.decode_report_labels,
     reports_sql.DECODE_REPORT_LABELS_SQL, False),
    ("format_report_identifiers", reports.format_report_identifiers,
     reports_sql.FORMAT_REPORT_IDENTIFIERS_SQL, False),
    ("restoration_time", reports.restoration_time, reports_sql.RESTORATION_TIME_SQL, False),
    ("resolution_outcome", reports.resolution_outcome, reports_sql.RESOLUTION_OUTCOME_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_profile_matches_reference_sql(spark, mid_root, name, job, sql, ordered):
    assert_same_rows(job(spark, mid_root), sql, mid_root, ordered=ordered)


def test_prior_solutions_matches_brute_force(spark, mid_root):
    assert_same_rows(profiling.prior_solutions(spark, mid_root), profile_sql.PRIOR_SOLUTIONS_SQL,
                     mid_root)


def test_prior_sector_history_matches_brute_force(spark, mid_root):
    assert_same_rows(profiling.prior_sector_history(spark, mid_root),
                     profile_sql.PRIOR_SECTOR_HISTORY_SQL, mid_root)


def _rank_ok(values, v, p):
    """A value v is an acceptable p-quantile of ``values`` within n/1000 + 1 ranks."""
    n = len(values)
    e = n / 1000 + 1
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= p * n + e and at_or_below >= p * n - e


def test_numeric_summary_quartiles_meet_the_rank_bound(spark, mid_root):
    import math

    from noctua.plans.medallion import gold_tickets
    gold = gold_tickets(spark, mid_root)
    summary = {r["columna"]: r for r in profiling.numeric_summary(spark, mid_root).collect()}
    for col in ["clientes_afectados", "tiempo_resolucion_min", "fuente_voltaje",
                "pct_autorrestablecimiento_sector", "n_fallas_sector"]:
        raw = [r[0] for r in gold.select(col).collect() if r[0] is not None]
        # NaN ranks above every number.
        values = [math.inf if isinstance(x, float) and math.isnan(x) else x for x in raw]
        row = summary[col]
        assert row["n"] == len(values)
        for name, p in (("q1", 0.25), ("mediana", 0.5), ("q3", 0.75)):
            got = row[name]
            got = math.inf if isinstance(got, float) and math.isnan(got) else got
            assert _rank_ok(values, got, p), (col, name, got)


def test_resolution_median_meets_the_rank_bound(spark, mid_root):
    from noctua.plans import dashboard
    from noctua.plans.medallion import gold_tickets
    gold = gold_tickets(spark, mid_root)
    for r in dashboard.resolution_by_action(spark, mid_root).collect():
        values = [x[0] for x in gold.filter(gold.accion_recomendada == r["accion_recomendada"])
                  .select("tiempo_resolucion_min").collect() if x[0] is not None]
        assert _rank_ok(values, r["tiempo_mediana_min"], 0.5)


def test_sector_recurrence_matches_brute_force(spark, mid_root):
    assert_same_rows(profiling.sector_recurrence(spark, mid_root),
                     profile_sql.SECTOR_RECURRENCE_SQL, mid_root, ordered=True)


def test_daily_fault_trend_matches_reference_sql(spark, mid_root):
    from noctua.operators import kpi_sql
    from noctua.plans import dashboard
    assert_same_rows(dashboard.daily_fault_trend(spark, mid_root), kpi_sql.DAILY_FAULT_TREND_SQL,
                     mid_root, ordered=True)


def test_repeated_rows_are_counted_without_carrying_them(spark):
    rows = [("a", 0.0, None, "x"), ("a", -0.0, None, "x"), ("a", 0.0, "null", "x"), ("a", 0.0, "", "x"),
            (None, float("nan"), "y", None), (None, float("nan"), "y", None), ("b", None, 'x","', "y")]
    found = profile.duplicate_count(spark.createDataFrame(rows, "ticket string, v double, s string, t string"))
    assert tuple(found.first()) == (7, 3, 4, 2)
    keys = [line for line in found._jdf.queryExecution().toString().splitlines() if "hashpartitioning" in line]
    assert keys and not any(" s#" in line or " t#" in line for line in keys)
