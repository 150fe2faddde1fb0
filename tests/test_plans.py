"""Physical-plan properties that matter at scale: pruned scans, partial
aggregation before shuffles, no row-at-a-time Python."""

import contextlib
import io

import pytest

from noctua.plans import dashboard, medallion, notifications, profiling


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_kpi_scan_reads_only_needed_columns(spark, small_root):
    text = plan_text(dashboard.action_distribution(spark, small_root))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas
    for line in schemas:
        assert "avances" not in line and "resumen" not in line and "descripcion" not in line


def test_sector_statistics_aggregate_partially_before_the_shuffle(spark, small_root):
    text = plan_text(medallion.gold_tickets(spark, small_root))
    assert "partial_count" in text
    assert "Window" not in text


@pytest.mark.parametrize("job", [
    medallion.gold_tickets, dashboard.executive_summary, dashboard.top_sectors,
    notifications.queue_by_priority, profiling.numeric_summary, profiling.histogram,
    profiling.value_counts, profiling.consistency_checks,
])
def test_no_python_udf_in_plan(spark, small_root, job):
    text = plan_text(job(spark, small_root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_does_not_sort_everything(spark, small_root):
    text = plan_text(dashboard.top_sectors(spark, small_root))
    assert "TakeOrderedAndProject" in text
