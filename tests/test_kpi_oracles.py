"""Dashboard KPIs against independent reference SQL over the same tables."""

import pytest

from noctua.operators import kpi_sql
from noctua.plans import dashboard
from tests.conftest import assert_same_rows

CASES = [
    ("action_distribution", dashboard.action_distribution, kpi_sql.ACTION_DISTRIBUTION_SQL),
    ("actions_drilldown", dashboard.actions_drilldown, kpi_sql.ACTIONS_DRILLDOWN_SQL),
    ("actions_by_region", dashboard.actions_by_region, kpi_sql.ACTIONS_BY_REGION_SQL),
    ("actions_by_technology", dashboard.actions_by_technology, kpi_sql.ACTIONS_BY_TECHNOLOGY_SQL),
    ("recovery_by_region", dashboard.recovery_by_region, kpi_sql.RECOVERY_BY_REGION_SQL),
    ("resolution_by_action", dashboard.resolution_by_action, kpi_sql.RESOLUTION_BY_ACTION_SQL),
    ("resolution_by_technology", dashboard.resolution_by_technology,
     kpi_sql.RESOLUTION_BY_TECHNOLOGY_SQL),
    ("customers_by_region", dashboard.customers_by_region, kpi_sql.CUSTOMERS_BY_REGION_SQL),
    ("notifications_by_region", dashboard.notifications_by_region,
     kpi_sql.NOTIFICATIONS_BY_REGION_SQL),
    ("notification_reasons_by_region", dashboard.notification_reasons_by_region,
     kpi_sql.NOTIFICATION_REASONS_BY_REGION_SQL),
    ("top_sectors", dashboard.top_sectors, kpi_sql.TOP_SECTORS_SQL),
    ("impact_distribution", dashboard.impact_distribution, kpi_sql.IMPACT_DISTRIBUTION_SQL),
    ("urgency_distribution", dashboard.urgency_distribution, kpi_sql.URGENCY_DISTRIBUTION_SQL),
    ("battery_risk_by_region", dashboard.battery_risk_by_region,
     kpi_sql.BATTERY_RISK_BY_REGION_SQL),
    ("executive_summary", dashboard.executive_summary, kpi_sql.EXECUTIVE_SUMMARY_SQL),
    ("executive_summary_long", dashboard.executive_summary_long,
     kpi_sql.EXECUTIVE_SUMMARY_LONG_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_kpi_matches_reference_sql(spark, mid_root, name, job, sql):
    assert_same_rows(job(spark, mid_root), sql, mid_root, ordered=True)
