"""Batch medallion jobs: landing -> bronze -> silver -> gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.config import DEFAULT, NocConfig
from noctua.operators.medallion import build_gold, build_silver, cast_bronze
from noctua.plans.queue_view import publish_queue_view
from noctua.sources.landing import read_ticket_landing
from noctua.sources.tables import ensure_layers, latest_copy, read_layer, write_layer


def bronze_tickets(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Bronze plan over the landing table (not written)."""
    return cast_bronze(read_ticket_landing(spark, root), cfg.strict_bronze)


def ended_bronze(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Bronze rows with ``_closed``: whether the line of the export has an end.

    The landing text decides, as a closed ticket may have an end that can't be read.
    """
    landing = read_ticket_landing(spark, root)
    closed = F.coalesce(F.col("hora_restablecimiento") != "", F.lit(False))
    return cast_bronze(landing.withColumn("_closed", closed), cfg.strict_bronze, ("_closed",))


def open_bronze(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Bronze rows of open tickets: those without an end on any line of the export."""
    bronze = ended_bronze(spark, root, cfg)
    ended = bronze.where("_closed AND ticket IS NOT NULL").select("ticket").distinct()
    return bronze.where("NOT _closed AND ticket IS NOT NULL").join(ended, "ticket", "left_anti").drop("_closed")


def silver_tickets(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Silver plan over the landing table (not written)."""
    return build_silver(bronze_tickets(spark, root, cfg), cfg)


def gold_tickets(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Gold plan over the landing table (not written)."""
    return build_gold(silver_tickets(spark, root, cfg), cfg)


def build_bronze(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Type the landing rows and replace the bronze table; returns the table."""
    ensure_layers(spark, cfg)
    name = cfg.qualified("bronze")
    write_layer(bronze_tickets(spark, root, cfg), name, cfg.comment("bronze"), cfg)
    return spark.table(name)


def build_silver_table(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Clean bronze rows and replace the silver table; returns the table."""
    ensure_layers(spark, cfg)
    name = cfg.qualified("silver")
    write_layer(silver_tickets(spark, root, cfg), name, cfg.comment("silver"), cfg)
    return spark.table(name)


def build_gold_table(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Enrich silver rows with sector statistics and the recommended action,
    replacing the gold table; returns the table."""
    ensure_layers(spark, cfg)
    name = cfg.qualified("gold")
    write_layer(gold_tickets(spark, root, cfg), name, cfg.comment("gold"), cfg, source=root)
    return spark.table(name)


def stored_gold(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Gold as last stored from a landing folder, by any session; built first if there is none."""
    stored = latest_copy(spark, cfg.qualified("gold"), root, cfg)
    return build_gold_table(spark, root, cfg) if stored is None else stored


def layer_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """One (capa, filas, columnas) row per layer, as a UNION ALL of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("filas"))
             .select(F.lit(name).alias("capa"), "filas",
                     F.lit(len(df.columns)).alias("columnas"))
             for name, df in layers.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_medallion(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """The full batch job.

    Creates the namespaces and landing area first, then writes bronze from the
    landing export, silver from the bronze table and gold from the silver
    table, publishes the notification queue view over gold and returns row and
    column counts of the tables as written. Every write replaces data and
    schema, so a rerun over the same input leaves identical tables.
    """
    ensure_layers(spark, cfg)
    write_layer(bronze_tickets(spark, root, cfg), cfg.qualified("bronze"), cfg.comment("bronze"), cfg)
    write_layer(build_silver(read_layer(spark, "bronze", cfg), cfg), cfg.qualified("silver"),
                cfg.comment("silver"), cfg)
    write_layer(build_gold(read_layer(spark, "silver", cfg), cfg), cfg.qualified("gold"),
                cfg.comment("gold"), cfg, source=root)
    publish_queue_view(spark, cfg)
    return layer_counts({layer: read_layer(spark, layer, cfg) for layer in ("bronze", "silver", "gold")})
