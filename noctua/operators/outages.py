"""Outages as spans of time: which overlap, how many run at once, how long a sector is down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctua.config import DEFAULT, NocConfig
from noctua.operators.medallion import recommend_action
from noctua.operators.ordering import earlier_max, running_total, running_totals
from noctua.schema import WAIT

CREW = "CUADRILLA"


def chain_outages(outages: DataFrame, key: str = "cable_padre") -> DataFrame:
    """Number the chains of outages of a sector that share a moment, as ``cadena``.

    An outage starts a new chain if all that began before it have ended. Both steps
    work on ordered rows spread over tasks, so a hot sector needs no task of its own.
    """
    order = [F.asc("hora_caida"), F.asc("hora_restablecimiento")]
    seen = earlier_max(outages, [key], order, "hora_restablecimiento", "_fin_previo")
    fresh = F.coalesce(F.col("hora_caida") > F.col("_fin_previo"), F.lit(True))
    # The sum also orders by the flag: of equal outages, the one that starts the chain is first.
    marked = seen.withColumn("_nueva", fresh.cast("int"))
    return running_total(marked, [key], [*order, F.desc("_nueva")], F.col("_nueva"), "cadena").drop(
        "_fin_previo", "_nueva")


def external_power_events(silver: DataFrame, min_nodes: int = 2) -> DataFrame:
    """Battery outages of a sector that hang together, as one power cut each.

    A ticket counts once in an event, with its largest numbers of nodes and customers.
    """
    crew = F.coalesce(F.col("forma_resolucion") == CREW, F.lit(False))
    outages = (silver.where("flag_en_bateria AND cable_padre IS NOT NULL")
               .groupBy("cable_padre", "ticket", "hora_caida", "hora_restablecimiento")
               .agg(F.max("cantidad_nodos").alias("nodos"), F.max("clientes_afectados").alias("clientes"),
                    F.max(crew).alias("cuadrilla")))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    return (chain_outages(outages).groupBy("cable_padre", "cadena", "ticket")
            .agg(F.min("hora_caida").alias("inicio"), F.max("hora_restablecimiento").alias("fin"),
                 F.max("nodos").alias("nodos"), F.max("clientes").alias("clientes"),
                 F.max("cuadrilla").alias("cuadrilla"))
            .groupBy("cable_padre", "cadena")
            .agg(F.min("inicio").alias("inicio"), F.max("fin").alias("fin"), F.count("*").alias("n_tickets"),
                 total("nodos").alias("nodos"), total("clientes").alias("clientes_afectados"),
                 F.count_if("cuadrilla").alias("n_cuadrillas"))
            .where(F.col("nodos") >= min_nodes).drop("cadena"))


def crew_demand(silver: DataFrame, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Most outages in progress at once per region and day on which one begins.

    ``pico_total`` counts all outages, ``pico_recomendado`` those that aren't advised to
    recover by themselves. Starts and ends are summed per moment first; a running sum
    per region, spread over tasks, then tells the outages in progress. At one moment,
    starts come before ends, as an outage lasts to its end.
    """
    crew = F.max((recommend_action(cfg.wait_min_sector_nodes) != WAIT).cast("int"))
    outages = silver.groupBy("region", "ticket", "hora_caida", "hora_restablecimiento").agg(crew.alias("crew"))
    moment = lambda at, is_end, sign: F.struct(F.col(at).alias("at"), F.lit(is_end).alias("is_end"),
                                               F.lit(sign).alias("all"), (F.col("crew") * sign).alias("crew"))
    changes = (outages.select("region", F.inline(F.array(moment("hora_caida", 0, 1),
                                                         moment("hora_restablecimiento", 1, -1))))
               .groupBy("region", "at", "is_end").agg(F.sum("all").alias("all"), F.sum("crew").alias("crew")))
    counted = running_totals(changes, ["region"], [F.asc("at"), F.asc("is_end")],
                             {"n_all": F.col("all"), "n_crew": F.col("crew")})
    # Before its first change, a day has the outages left from the day before.
    peak = lambda after, change: F.max(F.greatest(after, F.col(after) - F.col(change))).cast("long")
    return (counted.groupBy("region", F.to_date("at").alias("dia"))
            .agg(peak("n_all", "all").alias("pico_total"), peak("n_crew", "crew").alias("pico_recomendado"),
                 F.min("is_end").alias("only_ends"))
            .where("only_ends = 0").drop("only_ends"))


def sector_availability(silver: DataFrame) -> DataFrame:
    """Seconds down and availability per sector and UTC month; overlaps count once.

    Overlapping outages are merged before they are cut by month, so a long outage has
    one row for each month.
    """
    start, end = F.col("hora_caida"), F.col("hora_restablecimiento")
    outages = (silver.where(F.col("cable_padre").isNotNull() & (end > start))
               .groupBy("cable_padre", "hora_caida").agg(F.max(end).alias("hora_restablecimiento")))
    down = chain_outages(outages).groupBy("cable_padre", "cadena").agg(
        F.min(start).alias("from"), F.max(end).alias("to"))
    month = lambda at: F.trunc(at, "month")
    cut = down.withColumn("mes", F.explode(F.sequence(month("from"), month("to"), F.expr("INTERVAL 1 MONTH"))))
    length = (F.unix_micros(F.least(F.col("to"), F.add_months("mes", 1).cast("timestamp")))
              - F.unix_micros(F.greatest(F.col("from"), F.col("mes").cast("timestamp"))))
    return (cut.select("cable_padre", "mes", length.alias("length")).where("length > 0")
            .groupBy("cable_padre", "mes").agg(F.sum("length").alias("down"))
            .select("cable_padre", "mes", F.expr("down div 1000000").alias("segundos_caida"))
            .withColumn("disponibilidad_pct", 100 * (1 - F.col("segundos_caida")
                                                     / (F.day(F.last_day("mes")) * 86400))))
