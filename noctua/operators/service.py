"""Service reports on fault tickets: outcomes, deliveries, availability, audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noctua.config import DEFAULT, NocConfig
from noctua.functions.parsing import parse_timestamp
from noctua.operators.history import earlier_fixes
from noctua.operators.medallion import fit_for_analysis, recommend_action, silver_columns
from noctua.operators.model import rule_conditions
from noctua.operators.notify import REASON_SEPARATOR, SENT_STATUSES, notification_priority
from noctua.operators.ordering import asof_sums
from noctua.operators.profile import broken_rules
from noctua.schema import WAIT
from noctua.sources.tables import materialize

SELF_RECOVERED = "AUTORRESTABLECIMIENTO"
OUTCOMES = [SELF_RECOVERED, "CUADRILLA", "TECNICO_URGENTE"]
#: Rules that keep a ticket out of silver, in the order an audit lists them.
QUALITY_RULES = ["tecnologia_invalida", "fin_antes_de_inicio", "voltaje_invalido",
                 "amperaje_invalido"]


def recommendation_outcomes(gold: DataFrame) -> DataFrame:
    """Recommended waits and dispatches against how outages ended, per region.

    Only tickets with a known outcome count.
    """
    waited = F.coalesce(F.col("accion_recomendada") == WAIT, F.lit(False))
    recovered = F.col("forma_resolucion") == SELF_RECOVERED
    wrong_wait = waited & ~recovered
    customers = F.sum(F.when(wrong_wait, F.col("clientes_afectados")))
    return (gold.where(F.col("forma_resolucion").isin(*OUTCOMES)).groupBy("region")
            .agg(F.count(F.lit(1)).alias("n_tickets"),
                 F.count_if(waited & recovered).alias("despachos_evitados"),
                 F.count_if(~waited & recovered).alias("falsos_despachos"),
                 F.count_if(wrong_wait).alias("falsas_esperas"),
                 F.coalesce(customers, F.lit(0)).cast("long").alias("clientes_falsas_esperas")))


def layer_freshness(bronze: DataFrame) -> DataFrame:
    """Latest outage start and end per layer and region.

    Silver keeps the bronze rows that are fit for analysis and gold keeps all of
    silver, so one read of bronze tells all three.
    """
    fit = fit_for_analysis()
    latest = lambda rows: F.struct(F.max(F.when(rows, F.col("hora_caida"))).alias("caida"),
                                   F.max(F.when(rows, F.col("hora_restablecimiento"))).alias("fin"))
    regions = bronze.groupBy("region").agg(latest(F.lit(True)).alias("all"),
                                           latest(fit).alias("fit"), F.count_if(fit).alias("n"))
    entry = lambda name, times: F.struct(F.lit(name).alias("capa"),
                                         F.col(f"{times}.caida").alias("ultima_caida"),
                                         F.col(f"{times}.fin").alias("ultimo_restablecimiento"))
    layers = F.when(F.col("n") > 0, F.array(entry("bronze", "all"), entry("silver", "fit"),
                                            entry("gold", "fit"))
                    ).otherwise(F.array(entry("bronze", "all")))
    return regions.select("region", F.inline(layers)).select(
        "capa", "region", "ultima_caida", "ultimo_restablecimiento")


def _sent() -> Column:
    return F.col("status_envio").isin(*SENT_STATUSES)


def notification_delivery(queue: DataFrame, silver: DataFrame, audit: DataFrame) -> DataFrame:
    """Queued tickets sent, failed or never tried per chat group, and the minutes
    from outage start to first successful send.

    A ticket counts once, in the least chat group of its queue rows.
    """
    sent_at = parse_timestamp(F.regexp_replace("ts_envio_utc", r"\+00:00$", ""))
    sends = audit.groupBy("ticket").agg(F.count_if(_sent()).alias("ok"),
                                        F.min(F.when(_sent(), sent_at)).alias("first"))
    starts = silver.groupBy("ticket").agg(F.min("hora_caida").alias("start"))
    tickets = queue.groupBy("ticket").agg(F.min("grupo_whatsapp").alias("grupo_whatsapp"))
    delay = F.when(F.col("ok") > 0, F.unix_micros("first") - F.unix_micros("start"))
    return (tickets.join(starts, "ticket", "left").join(sends, "ticket", "left")
            .groupBy("grupo_whatsapp")
            .agg(F.count(F.lit(1)).alias("n_tickets"),
                 F.count_if(F.col("ok") > 0).alias("n_enviados"),
                 F.count_if(F.col("ok") == 0).alias("n_fallidos"),
                 F.count_if(F.col("ok").isNull()).alias("n_sin_intento"),
                 (F.avg(delay) / 60e6).alias("demora_prom_min"),
                 (F.max(delay) / 60e6).alias("demora_max_min")))


def ticket_trace(bronze: DataFrame, audit: DataFrame, max_volts: float = 50.0) -> DataFrame:
    """Rows of every ticket in each layer, the queue and the send log, and the
    quality rules that its bronze rows broke.

    Whether a row goes on to silver, gold and the queue shows in the bronze row
    itself, so one count per ticket traces all layers.
    """
    fit, rules = fit_for_analysis(), broken_rules(max_volts)
    queued = fit & F.coalesce("requiere_notificacion", F.lit(False))
    broken = F.concat_ws(REASON_SEPARATOR, *[
        F.when(F.count_if(rules[name]) > 0, F.lit(name)) for name in QUALITY_RULES])
    rows = bronze.where("ticket IS NOT NULL").groupBy("ticket").agg(
        F.count(F.lit(1)).alias("filas_bronze"), F.count_if(fit).alias("filas_silver"),
        F.count_if(fit).alias("filas_gold"), F.count_if(queued).alias("filas_cola"),
        broken.alias("reglas_incumplidas"))
    sends = audit.where("ticket IS NOT NULL").groupBy("ticket").agg(
        F.count_if(_sent()).alias("envios_ok"),
        (F.count(F.lit(1)) - F.count_if(_sent())).alias("envios_fallidos"))
    counts = ["filas_bronze", "filas_silver", "filas_gold", "filas_cola", "envios_ok",
              "envios_fallidos"]
    return (rows.join(sends, "ticket", "full").fillna(0, counts)
            .fillna("", ["reglas_incumplidas"]).select("ticket", *counts, "reglas_incumplidas"))


def sector_battery_nodes(silver: DataFrame, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Nodes of each ticket's sector on battery when its outage began, and the
    action that this count recommends.

    Each battery outage adds its nodes at its start and takes them off after its
    end. A running sum per sector gives the count at any moment.
    """
    outages = silver.where("flag_en_bateria AND cable_padre IS NOT NULL").select(
        "ticket", "cable_padre", "hora_caida", "hora_restablecimiento", "cantidad_nodos").distinct()
    nodes = F.coalesce("cantidad_nodos", F.lit(0)).cast("long")
    # The sum takes changes strictly before a moment; a start counts at once.
    at_once = F.col("hora_caida") - F.expr("INTERVAL 0.000001 SECOND")
    changes = outages.select("cable_padre", F.inline(F.array(
        F.struct(at_once.alias("at"), nodes.alias("change")),
        F.struct(F.col("hora_restablecimiento").alias("at"), (-nodes).alias("change")))))
    tickets = silver.select("ticket", "cable_padre", "hora_caida", "nodos_sector_en_bateria",
                            "falla_simultanea_nodo_arpon", "flag_en_bateria",
                            "correlacion_grafica_monitoreo")
    counted = asof_sums(tickets, changes, ["cable_padre"], "hora_caida", "at",
                        {"nodos_calculados": F.col("change")})
    counted = counted.withColumn("nodos_calculados", F.when(F.col("cable_padre").isNotNull(),
                                                            F.col("nodos_calculados")))
    action = (counted.withColumnRenamed("nodos_sector_en_bateria", "reported")
              .withColumn("nodos_sector_en_bateria", F.col("nodos_calculados"))
              .withColumn("accion_calculada", recommend_action(cfg.wait_min_sector_nodes)))
    return action.select("ticket", "cable_padre", "hora_caida",
                         F.col("reported").alias("nodos_sector_en_bateria"), "nodos_calculados",
                         "accion_calculada")


def brief_open_tickets(open_rows: DataFrame, silver: DataFrame, cfg: NocConfig = DEFAULT,
                       k: int = 3) -> DataFrame:
    """Briefing for open tickets: action, reasons, priority and the sector's last fixes.

    ``open_rows`` are bronze rows. Rows that would repeat a briefing are left out.
    """
    columns = silver_columns(cfg)
    derived = {c: columns[c] for c in ("impacto", "urgencia", "flag_en_bateria")}
    rows = materialize(
        open_rows.withColumns(derived)
            .withColumn("accion_recomendada", recommend_action(cfg.wait_min_sector_nodes))
            .select("ticket", "region", "cable_padre", "hora_caida", "accion_recomendada",
                    rule_conditions(cfg.wait_min_sector_nodes).alias("justificacion"),
                    "requiere_notificacion", notification_priority().alias("prioridad")).distinct())
    key = ["ticket", "cable_padre", "hora_caida"]
    fixes = earlier_fixes(rows, silver, k).groupBy(*key).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("rango", "previo_solucion"))),
        lambda fix: fix["previo_solucion"]).alias("soluciones_previas"))
    return rows.join(fixes, key, "left").withColumn(
        "soluciones_previas", F.coalesce("soluciones_previas", F.array().cast("array<string>"))
    ).select("ticket", "region", "cable_padre", "hora_caida", "accion_recomendada",
             "justificacion", "requiere_notificacion", "prioridad", "soluciones_previas")
