"""Jobs over the coded outage reports and the geography dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noctua.config import DEFAULT, NocConfig
from noctua.operators import reports
from noctua.operators.medallion import build_gold, build_silver
from noctua.sources.landing import read_table


def _reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outage_reports")


def _geography(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "geography")


def index_geography(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Zero-based index of each geography row by region, then city."""
    return reports.index_geography(_geography(spark, root))


def attach_geography(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Coded outage reports joined to the indexed geography on their index."""
    joined = reports.attach_geography(_reports(spark, root),
                                      reports.index_geography(_geography(spark, root)))
    return joined.select("report_id", "geo_idx", "region", "departamento", "ciudad")


def decode_report_labels(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Text labels of the coded fields of outage reports."""
    return reports.decode_report_labels(_reports(spark, root))


def format_report_identifiers(spark: SparkSession, root: str,
                              cfg: NocConfig = DEFAULT) -> DataFrame:
    """Ticket, sector, equipment, interface and group identifiers of coded reports."""
    joined = reports.attach_geography(_reports(spark, root),
                                      reports.index_geography(_geography(spark, root)))
    return reports.format_report_identifiers(joined)


def restoration_time(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Outage end of each coded report: start plus duration."""
    return reports.restoration_time(_reports(spark, root))


def resolution_outcome(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Action, resolution form and self-recovery flag of each coded report."""
    return reports.resolution_outcome(_reports(spark, root))


def tickets_from_reports(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Bronze tickets assembled from the coded reports, run through silver and
    gold; returns the gold rows."""
    bronze = reports.tickets_from_reports(_reports(spark, root), _geography(spark, root),
                                          cfg.notify_min_customers)
    return build_gold(build_silver(bronze, cfg), cfg)
