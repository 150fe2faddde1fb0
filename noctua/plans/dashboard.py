"""Dashboard KPI jobs: gold built from the landing folder, then one KPI each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from noctua.config import DEFAULT, NocConfig
from noctua.operators import kpi
from noctua.plans.medallion import gold_tickets, silver_tickets, stored_gold
from noctua.sources.tables import ensure_layers, write_layer


def action_distribution(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Share of tickets for crew dispatch, self-recovery wait or urgent technician."""
    return kpi.action_distribution(gold_tickets(spark, root, cfg))


def actions_drilldown(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                      region: str = "CAPITAL", tecnologia: str = "HFC") -> DataFrame:
    """Action distribution for one region and technology."""
    return kpi.actions_drilldown(gold_tickets(spark, root, cfg), region, tecnologia)


def actions_by_region(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Action counts and shares within each region (exact region text)."""
    return kpi.actions_by_region(gold_tickets(spark, root, cfg))


def actions_by_technology(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Action counts and shares within each network technology."""
    return kpi.actions_by_technology(gold_tickets(spark, root, cfg))


def recovery_by_region(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Mean sector self-recovery rate, tickets and wait advice per region."""
    return kpi.recovery_by_region(gold_tickets(spark, root, cfg))


def resolution_by_action(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Outage minutes per action: mean, approximate median, min, max, count."""
    return kpi.resolution_by_action(gold_tickets(spark, root, cfg))


def resolution_by_technology(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Outage minutes per technology: mean, approximate median, count."""
    return kpi.resolution_by_technology(gold_tickets(spark, root, cfg))


def customers_by_region(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Affected customers per region and each region's share of all of them."""
    return kpi.customers_by_region(gold_tickets(spark, root, cfg))


def notifications_by_region(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Tickets needing notification per region and chat group."""
    return kpi.notifications_by_region(gold_tickets(spark, root, cfg))


def notification_reasons_by_region(spark: SparkSession, root: str,
                                   cfg: NocConfig = DEFAULT) -> DataFrame:
    """Overlapping counts of why tickets need notification, per region."""
    return kpi.notification_reasons_by_region(gold_tickets(spark, root, cfg),
                                              cfg.notify_min_customers)


def top_sectors(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT, k: int = 10) -> DataFrame:
    """The ten sectors with the most faults."""
    return kpi.top_sectors(gold_tickets(spark, root, cfg), k)


def impact_distribution(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Tickets per impact level, most severe first."""
    return kpi.impact_distribution(gold_tickets(spark, root, cfg))


def urgency_distribution(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Tickets per urgency level, most urgent first."""
    return kpi.urgency_distribution(gold_tickets(spark, root, cfg))


def battery_risk_by_region(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Tickets on backup battery, nodes on battery and customers at risk per region."""
    return kpi.battery_risk_by_region(gold_tickets(spark, root, cfg))


def executive_summary(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """One row of headline numbers over gold."""
    return kpi.executive_summary(gold_tickets(spark, root, cfg))


def executive_summary_long(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """The headline numbers as five labelled text rows for display."""
    return kpi.executive_summary_long(gold_tickets(spark, root, cfg))


def daily_fault_trend(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Tickets per outage day and technology with a 7-day rolling mean."""
    return kpi.daily_fault_trend(silver_tickets(spark, root, cfg))


#: Dashboard panels and the columns that identify a row of each.
PANELS = {
    "action_distribution": (kpi.action_distribution, ["accion_recomendada"]),
    "actions_by_region": (kpi.actions_by_region, ["region", "accion_recomendada"]),
    "actions_by_technology": (kpi.actions_by_technology, ["tecnologia", "accion_recomendada"]),
    "recovery_by_region": (kpi.recovery_by_region, ["region"]),
    "resolution_by_action": (kpi.resolution_by_action, ["accion_recomendada"]),
    "resolution_by_technology": (kpi.resolution_by_technology, ["tecnologia"]),
    "customers_by_region": (kpi.customers_by_region, ["region"]),
    "notifications_by_region": (kpi.notifications_by_region, ["region"]),
    "notification_reasons_by_region": (kpi.notification_reasons_by_region, ["region"]),
    "top_sectors": (kpi.top_sectors, ["cable_padre"]),
    "impact_distribution": (kpi.impact_distribution, ["impacto"]),
    "urgency_distribution": (kpi.urgency_distribution, ["urgencia"]),
    "battery_risk_by_region": (kpi.battery_risk_by_region, ["region"]),
    "executive_summary": (kpi.executive_summary, []),
}


def _measures(panel: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """A panel's numbers as rows; approximate medians are left out."""
    numbers = [f.name for f in panel.schema if isinstance(f.dataType, NumericType)
               and f.name not in keys and f.name != "tiempo_mediana_min"]
    key = [F.col(c) for c in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
    return panel.select(
        F.lit(name).alias("panel"), key[0].alias("clave_1"), key[1].alias("clave_2"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("medida"), F.col(c).cast("double").alias("valor"))
                           for c in numbers])))


def refresh_dashboard(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Write every dashboard panel as a table from stored gold and return all its numbers.

    Landing is read only when no gold table has been stored from ``root`` yet.
    """
    gold = stored_gold(spark, root, cfg)
    ensure_layers(spark, cfg)
    parts = []
    for name, (panel, keys) in PANELS.items():
        table = f"{cfg.namespace(cfg.gold_db)}.panel_{name}"
        rows = (panel(gold, cfg.notify_min_customers) if name == "notification_reasons_by_region"
                else panel(gold))
        write_layer(rows, table, f"Dashboard panel. Upstream: {cfg.qualified('gold')}", cfg)
        parts.append(_measures(spark.table(table), name, keys))
    return reduce(DataFrame.unionByName, parts)
