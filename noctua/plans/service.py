"""Service report jobs over the layers built from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noctua.config import DEFAULT, NocConfig
from noctua.operators import drift, outages, service, similar
from noctua.operators.notify import notification_rows
from noctua.plans.medallion import (bronze_tickets, ended_bronze, gold_tickets, open_bronze,
                                     silver_tickets)
from noctua.plans.notifications import given_audit


def recommendation_outcomes(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Dispatches saved, needless dispatches and wrong waits per region."""
    return service.recommendation_outcomes(gold_tickets(spark, root, cfg))


def layer_freshness(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Latest outage start and end per layer and region."""
    return service.layer_freshness(bronze_tickets(spark, root, cfg))


def notification_delivery(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Queued tickets sent, failed or never tried per chat group, with send delays."""
    queue = notification_rows(gold_tickets(spark, root, cfg), cfg.notify_min_customers)
    return service.notification_delivery(queue, silver_tickets(spark, root, cfg),
                                         given_audit(spark, root))


def ticket_trace(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Every ticket's rows from landing to its sends, with the quality rules it broke."""
    return service.ticket_trace(bronze_tickets(spark, root, cfg), given_audit(spark, root),
                                cfg.battery_max_volts)


def sector_availability(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Monthly availability per sector, overlapping outages counted once."""
    return outages.sector_availability(silver_tickets(spark, root, cfg))


def external_power_events(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Power cuts behind the battery outages of each sector, with the crews they cost."""
    return outages.external_power_events(silver_tickets(spark, root, cfg))


def crew_demand(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Crews needed at once per region and day, with and without following the advice to wait."""
    return outages.crew_demand(silver_tickets(spark, root, cfg), cfg)


def input_drift(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Drift of every model input since the first month, to see when to train again."""
    return drift.input_drift(silver_tickets(spark, root, cfg))


def sector_battery_nodes(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Sector nodes on battery when each outage began, and the action they recommend."""
    return service.sector_battery_nodes(silver_tickets(spark, root, cfg), cfg)


def brief_open_tickets(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Briefing for every ticket without an end on any line of the export."""
    return service.brief_open_tickets(open_bronze(spark, root, cfg), silver_tickets(spark, root, cfg), cfg)


def similar_incidents(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """The three closed tickets most like each open one, with the fixes applied to them."""
    return similar.similar_incidents(ended_bronze(spark, root, cfg), "_closed")
