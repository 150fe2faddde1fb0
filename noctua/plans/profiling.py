"""Profiling and history jobs over the layers built from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noctua.config import DEFAULT, NocConfig
from noctua.operators import history, profile, reports
from noctua.plans.medallion import bronze_tickets, gold_tickets, silver_tickets


def null_profile(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """NULL count per gold column and in total."""
    return profile.null_profile(gold_tickets(spark, root, cfg))


def duplicate_count(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Gold rows that repeat a ticket, and exact repeated rows."""
    return profile.duplicate_count(gold_tickets(spark, root, cfg))


def layer_profile(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Rows, columns, distinct/repeated tickets and NULL cells of each layer."""
    return profile.layer_profile(bronze_tickets(spark, root, cfg), cfg)


def consistency_checks(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Bronze rows breaking each quality or consistency rule."""
    return profile.consistency_checks(bronze_tickets(spark, root, cfg), cfg.battery_max_volts)


def class_imbalance(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Most and least frequent recommended action and the ratio of their counts."""
    return profile.class_imbalance(gold_tickets(spark, root, cfg))


def numeric_summary(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Count, mean, stddev, min, approximate quartiles and max of the numeric columns."""
    return profile.numeric_summary(gold_tickets(spark, root, cfg))


def histogram(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Thirty equal-width bins per numeric gold column, empty bins kept."""
    return profile.histogram(gold_tickets(spark, root, cfg))


def value_counts(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Frequency of each stored value of the categorical columns and the action."""
    return profile.value_counts(gold_tickets(spark, root, cfg))


def flag_rates(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Percentage of gold tickets with each boolean flag true."""
    return profile.flag_rates(gold_tickets(spark, root, cfg))


def action_crosstab(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Action counts and row percentages by technology and by region, zero-filled."""
    return profile.action_crosstab(gold_tickets(spark, root, cfg))


def driver_breakdown(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Action percentages for each value of the three decision-rule flags."""
    return profile.driver_breakdown(gold_tickets(spark, root, cfg))


def boxplot_stats(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Quartiles, whiskers and outlier counts of customers and minutes per action."""
    return profile.boxplot_stats(gold_tickets(spark, root, cfg))


def rule_confidence(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """How often the decision rule's conditions lead to their action."""
    return profile.rule_confidence(gold_tickets(spark, root, cfg))


def correlation_matrix(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Pairwise-complete Pearson correlation of the numeric and flag columns of gold."""
    return profile.correlation_matrix(gold_tickets(spark, root, cfg))


def element_history(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Faults, self-recovery share and last outage per CMTS or OLT."""
    return profile.element_history(silver_tickets(spark, root, cfg))


def notification_flag(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Recomputed notification flag against the one the source reported."""
    return reports.notification_flag(gold_tickets(spark, root, cfg), cfg.notify_min_customers)


def preview_layer(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                  n: int = 20) -> DataFrame:
    """The first ``n`` gold rows in ticket order (all columns break ties)."""
    gold = gold_tickets(spark, root, cfg)
    return gold.orderBy(*[gold[c].asc_nulls_first() for c in gold.columns]).limit(n)


def prior_solutions(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                    k: int = 3) -> DataFrame:
    """The latest k earlier fixes in each ticket's sector before its outage."""
    return history.prior_solutions(silver_tickets(spark, root, cfg), k)


def prior_sector_history(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Per silver ticket: sector tickets closed before its outage began and
    their self-recovery share, i.e. the sector history known at that moment."""
    silver = silver_tickets(spark, root, cfg)
    rows = silver.select("ticket", "cable_padre", "hora_caida")
    return history.prior_sector_history(rows, silver)


def sector_recurrence(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                      days: int = 7) -> DataFrame:
    """Share of tickets per region whose sector had another outage in the
    previous week."""
    return history.sector_recurrence(silver_tickets(spark, root, cfg), days)
