"""Dashboard KPIs over the gold table.

Each KPI is one grouped aggregate (partial aggregation before the shuffle);
shares of a total are taken with a window over the already-aggregated rows,
whose count is bounded by the number of groups, never by the ticket count.
Counts include repeated tickets, as the dashboard does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noctua.functions.rounding import round_ratio, thousandths
from noctua.schema import DISPATCH, URGENT, WAIT



def _rows() -> Column:
    return F.count(F.lit(1))


def _share_of(total_over: list[str], places: int = 2) -> Column:
    """100 x cantidad / the sum of cantidad over ``total_over`` groups."""
    w = Window.partitionBy(*total_over)
    return round_ratio(F.col("cantidad") * 100, F.sum("cantidad").over(w), places)


def action_distribution(gold: DataFrame) -> DataFrame:
    """Count and share of tickets per recommended action."""
    return (gold.groupBy("accion_recomendada").agg(_rows().alias("cantidad"))
            .withColumn("porcentaje", _share_of([]))
            .orderBy(F.desc("cantidad"), F.asc("accion_recomendada")))


def actions_drilldown(gold: DataFrame, region: str | None = "CAPITAL",
                      tecnologia: str | None = "HFC") -> DataFrame:
    """Action distribution after the dashboard's region/technology filters."""
    if region is not None:
        gold = gold.filter(F.col("region") == region)
    if tecnologia is not None:
        gold = gold.filter(F.col("tecnologia") == tecnologia)
    return action_distribution(gold)


def _actions_within(gold: DataFrame, dim: str, pct_name: str) -> DataFrame:
    return (gold.groupBy(dim, "accion_recomendada").agg(_rows().alias("cantidad"))
            .withColumn(pct_name, _share_of([dim]))
            .orderBy(F.asc(dim), F.desc("cantidad"), F.asc("accion_recomendada")))


def actions_by_region(gold: DataFrame) -> DataFrame:
    """Action counts and shares within each region (exact region text)."""
    return _actions_within(gold, "region", "pct_dentro_region")


def actions_by_technology(gold: DataFrame) -> DataFrame:
    """Action counts and shares within each technology."""
    return _actions_within(gold, "tecnologia", "pct_dentro_tecnologia")


def _mean_share_pct(share: str = "pct_autorrestablecimiento_sector") -> Column:
    """100 x mean of 3-decimal shares, rounded to 2 places, exactly."""
    return round_ratio(F.sum(thousandths(F.col(share))), F.count(share) * 10, 2)


def recovery_by_region(gold: DataFrame) -> DataFrame:
    """Mean sector self-recovery rate, tickets and wait advice per region."""
    return (gold.groupBy("region")
            .agg(_mean_share_pct().alias("pct_autorres_promedio"),
                 _rows().alias("total_tickets"),
                 F.count_if(F.col("accion_recomendada") == WAIT).alias("tickets_esperados"))
            .orderBy(F.desc_nulls_last("pct_autorres_promedio"), F.asc("region")))


def _mean(col: str, places: int) -> Column:
    return round_ratio(F.sum(col), F.count(col), places)


def _duration_stats(gold: DataFrame, dim: str, with_range: bool) -> DataFrame:
    minutes = F.col("tiempo_resolucion_min")
    aggs = [_mean("tiempo_resolucion_min", 1).alias("tiempo_prom_min"),
            F.percentile_approx(minutes, 0.5).cast("double").alias("tiempo_mediana_min")]
    if with_range:
        aggs += [F.min(minutes).alias("tiempo_min"), F.max(minutes).alias("tiempo_max")]
    aggs.append(_rows().alias("n_tickets"))
    return (gold.groupBy(dim).agg(*aggs)
            .orderBy(F.desc_nulls_last("tiempo_prom_min"), F.asc(dim)))


def resolution_by_action(gold: DataFrame) -> DataFrame:
    """Outage minutes per action: mean, approximate median, min, max, count."""
    return _duration_stats(gold, "accion_recomendada", with_range=True)


def resolution_by_technology(gold: DataFrame) -> DataFrame:
    """Outage minutes per technology: mean, approximate median, count."""
    return _duration_stats(gold, "tecnologia", with_range=False)


def customers_by_region(gold: DataFrame) -> DataFrame:
    """Affected customers per region and the region's share of all of them."""
    grand = F.sum("clientes_afectados_total").over(Window.partitionBy())
    return (gold.groupBy("region")
            .agg(F.sum("clientes_afectados").alias("clientes_afectados_total"),
                 _mean("clientes_afectados", 0).alias("clientes_afectados_promedio"),
                 F.max("clientes_afectados").alias("clientes_afectados_max"),
                 _rows().alias("n_tickets"))
            .withColumn("pct_del_total",
                        round_ratio(F.col("clientes_afectados_total").cast("decimal(20,0)") * 100, grand, 2))
            .orderBy(F.desc_nulls_last("clientes_afectados_total"), F.asc("region")))


def _flagged(gold: DataFrame) -> DataFrame:
    return gold.filter(F.col("requiere_notificacion"))


def notifications_by_region(gold: DataFrame) -> DataFrame:
    """Tickets that need notification per region and chat group."""
    return (_flagged(gold).groupBy("region")
            .agg(_rows().alias("n_notificaciones"),
                 F.sum("clientes_afectados").alias("clientes_afectados_total"),
                 F.count_if(F.col("impacto") == "Critico").alias("n_criticos"),
                 F.count_if(F.col("nodo_vip")).alias("n_vip"))
            .select(F.concat(F.lit("GRP_NOC_"), F.col("region")).alias("grupo_whatsapp"),
                    "region", "n_notificaciones", "clientes_afectados_total",
                    "n_criticos", "n_vip")
            .orderBy(F.desc("n_notificaciones"), F.asc("region")))


def notification_reasons_by_region(gold: DataFrame, min_customers: int = 2000) -> DataFrame:
    """Overlapping counts of why tickets need notification, per region."""
    return (_flagged(gold).groupBy("region")
            .agg(_rows().alias("total_notificaciones"),
                 F.count_if(F.col("nodo_vip")).alias("por_nodo_vip"),
                 F.count_if(F.col("clientes_afectados") > min_customers).alias("por_clientes_gt_2000"),
                 F.count_if(F.col("impacto").isin("Alto", "Critico")).alias("por_impacto_alto_critico"),
                 F.count_if(F.col("urgencia").isin("Alta", "Critica")).alias("por_urgencia_alta_critica"))
            .orderBy(F.desc("total_notificaciones"), F.asc("region")))


def top_sectors(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k sectors with the most faults (a distributed top-k, no full sort)."""
    return (gold.groupBy("cable_padre")
            .agg(F.max("n_fallas_sector").alias("max_fallas_sector"),
                 _rows().alias("n_tickets"),
                 F.sum("clientes_afectados").alias("clientes_afectados_total"),
                 _mean("tiempo_resolucion_min", 1).alias("tiempo_prom_resolucion_min"),
                 F.min("region").alias("region_principal"))
            .orderBy(F.desc("max_fallas_sector"), F.asc_nulls_last("cable_padre"))
            .limit(k))


def _level_distribution(gold: DataFrame, col: str, order: list[str]) -> DataFrame:
    rank = F.lit(len(order))
    for i, value in reversed(list(enumerate(order))):
        rank = F.when(F.col(col) == value, F.lit(i)).otherwise(rank)
    return (gold.groupBy(col).agg(_rows().alias("cantidad"))
            .withColumn("porcentaje", _share_of([]))
            .orderBy(rank, F.desc("cantidad"), F.asc(col)))


def impact_distribution(gold: DataFrame) -> DataFrame:
    """Tickets per impact level, most severe first."""
    return _level_distribution(gold, "impacto", ["Critico", "Alto", "Medio"])


def urgency_distribution(gold: DataFrame) -> DataFrame:
    """Tickets per urgency level, most urgent first."""
    return _level_distribution(gold, "urgencia", ["Critica", "Alta", "Media"])


def battery_risk_by_region(gold: DataFrame) -> DataFrame:
    """Battery exposure per region: tickets on battery and customers at risk."""
    on_battery = F.col("flag_en_bateria")
    return (gold.groupBy("region")
            .agg(_rows().alias("n_tickets"),
                 F.count_if(on_battery).alias("n_en_bateria"),
                 _mean("nodos_sector_en_bateria", 1).alias("prom_nodos_en_bateria"),
                 F.coalesce(F.sum(F.when(on_battery, F.col("clientes_afectados"))),
                            F.lit(0).cast("long")).alias("clientes_en_riesgo_bateria"))
            .orderBy(F.desc("n_en_bateria"), F.asc("region")))


def executive_summary(gold: DataFrame) -> DataFrame:
    """One row of headline numbers, computed in a single pass over gold."""
    action = F.col("accion_recomendada")
    return gold.agg(
        _rows().alias("total_tickets"),
        F.count_if(F.col("requiere_notificacion")).alias("total_con_notificacion"),
        F.sum("clientes_afectados").alias("total_clientes_afectados"),
        _mean("tiempo_resolucion_min", 1).alias("tiempo_resolucion_prom_min"),
        F.count_if(action == URGENT).alias("total_tecnico_urgente"),
        F.count_if(action == DISPATCH).alias("total_despachar"),
        F.count_if(action == WAIT).alias("total_esperar"),
        F.count_if(F.col("nodo_vip")).alias("total_nodos_vip"),
        _mean_share_pct().alias("pct_autorres_global"))


def executive_summary_long(gold: DataFrame) -> DataFrame:
    """The executive summary as five (KPI, Valor) text rows, from one job."""
    s = executive_summary(gold)
    labelled = [
        ("Total tickets", F.col("total_tickets").cast("string")),
        ("Tickets con notificacion requerida", F.col("total_con_notificacion").cast("string")),
        ("Total clientes afectados", F.col("total_clientes_afectados").cast("string")),
        ("Tiempo resolucion promedio (min)",
         F.when(F.col("tiempo_resolucion_prom_min").isNotNull(),
                F.format_string("%.1f", F.col("tiempo_resolucion_prom_min")))),
        ("Tickets TECNICO_URGENTE", F.col("total_tecnico_urgente").cast("string")),
    ]
    rows = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(k).alias("KPI"), v.alias("Valor"))
                     for i, (k, v) in enumerate(labelled)])
    return (s.select(F.inline(rows)).orderBy("pos").select("KPI", "Valor"))


def daily_fault_trend(silver: DataFrame, window_days: int = 7) -> DataFrame:
    """Tickets per outage day and technology, with the mean of the last
    ``window_days`` calendar days (days without tickets count as 0).

    The rolling mean runs over the per-day counts, one row per day and
    technology, so the window never sees individual tickets.
    """
    per_day = (silver.groupBy(F.to_date("hora_caida").alias("dia"), "tecnologia")
               .agg(F.count(F.lit(1)).alias("n_tickets")))
    frame = (Window.partitionBy("tecnologia").orderBy(F.unix_date("dia"))
             .rangeBetween(-(window_days - 1), 0))
    return (per_day.withColumn("media_movil",
                               round_ratio(F.sum("n_tickets").over(frame), F.lit(window_days), 2))
            .orderBy("dia", "tecnologia"))
