"""Coded outage reports from the monitoring system, turned into tickets.

Reports carry zero-based codes and bare numbers; these operators decode the
labels, join the geography dimension, format the identifiers the ticketing
systems use and derive the outcome fields, so reports can enter the same
bronze -> silver -> gold flow as exported tickets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noctua.schema import BRONZE_COLUMNS, DISPATCH, LANDING_NAMES, URGENT, WAIT

# Label lists, indexed by the zero-based codes of the reports.
IMPACT_LABELS = ["Bajo", "Medio", "Alto", "Critico"]
URGENCY_LABELS = ["Baja", "Media", "Alta", "Critica"]
TERRITORY_LABELS = ["Urbano", "Rural", "Periurbano"]
TECHNOLOGY_LABELS = ["HFC", "GPON"]
MONITORING_LABELS = ["CACTI", "ZABBIX"]

def decode(code: Column, labels: list[str]) -> Column:
    """Label at a zero-based code; NULL when the code is NULL or out of range."""
    arr = F.array(*[F.lit(x) for x in labels])
    return F.when((code >= 0) & (code < len(labels)), F.element_at(arr, code.cast("int") + 1))


def padded(number: Column, width: int) -> Column:
    """Decimal digits left-padded with zeros to ``width``, never truncated."""
    text = number.cast("string")
    return F.lpad(text, F.greatest(F.lit(width), F.length(text)), "0")


def index_geography(geo: DataFrame) -> DataFrame:
    """Zero-based index of each geography row ordered by region, then city.

    A single-partition window: fine for a dimension of a few dozen rows, and
    the index is the join key the coded reports carry.
    """
    w = Window.orderBy(F.asc("region"), F.asc("ciudad"), F.asc("departamento"))
    return geo.select((F.row_number().over(w) - 1).cast("int").alias("geo_idx"),
                      "region", "departamento", "ciudad")


def attach_geography(reports: DataFrame, geo_indexed: DataFrame) -> DataFrame:
    """Inner join of reports to the indexed geography on ``geo_idx``.

    The planner broadcasts the dimension when its size estimate is below the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    return reports.join(geo_indexed, "geo_idx", "inner")


def decode_report_labels(reports: DataFrame) -> DataFrame:
    return reports.select(
        "report_id",
        decode(F.col("impacto_cod"), IMPACT_LABELS).alias("impacto"),
        decode(F.col("urgencia_cod"), URGENCY_LABELS).alias("urgencia"),
        decode(F.col("territorio_cod"), TERRITORY_LABELS).alias("territorialidad"),
        decode(F.col("tecnologia_cod"), TECHNOLOGY_LABELS).alias("tecnologia"))


def report_identifiers() -> dict[str, Column]:
    """Identifier columns of a report joined to its geography."""
    p3 = F.substring(F.col("region"), 1, 3)
    tech = F.col("tecnologia_cod")
    return {
        "ticket": F.concat(F.lit("TKT-"), padded(F.col("report_id"), 6)),
        "cable_padre": F.concat(F.lit("CP_"), p3, F.lit("_"), padded(F.col("sector_no"), 3)),
        "cmts": F.when(tech == 0, F.concat(F.lit("CMTS_"), p3, F.lit("_"),
                                           padded(F.col("equipo_no"), 2))),
        "olt": F.when(tech == 1, F.concat(F.lit("OLT_"), p3, F.lit("_"),
                                          padded(F.col("equipo_no"), 2))),
        "interfaz": F.concat(F.lit("GE0/"), F.col("if_slot").cast("string"), F.lit("/"),
                             F.col("if_puerto").cast("string")),
        "cable_hijo": F.concat(F.lit("CH_"), padded(F.col("hijo_no"), 3)),
        "tecnico_asignado": F.concat(F.lit("TEC_"), padded(F.col("tecnico_no"), 3)),
        "itsm_servicenow": F.concat(F.lit("INC"), F.col("itsm_no").cast("string")),
        "workorder_salesforce": F.concat(F.lit("WO-"), F.col("wo_no").cast("string")),
        "fuente_monitoreo": decode(tech, MONITORING_LABELS),
        "grupo_whatsapp": F.concat(F.lit("GRP_NOC_"), F.col("region")),
    }


def format_report_identifiers(joined: DataFrame) -> DataFrame:
    ids = report_identifiers()
    return joined.select("report_id", *[v.alias(k) for k, v in ids.items()])


def restoration_time(reports: DataFrame) -> DataFrame:
    """Outage end: start plus the reported duration in minutes."""
    return reports.select(
        "report_id", "hora_caida", "duracion_min",
        F.timestamp_add("MINUTE", F.col("duracion_min"), F.col("hora_caida"))
        .alias("hora_restablecimiento"))


def report_outcome() -> dict[str, Column]:
    """Action, resolution form and self-recovery flag from the report flags."""
    battery = (F.col("tecnologia_cod") == 0) & F.col("corte_electrico")
    waits = battery & (F.col("nodos_bateria") >= 2) & F.col("correlacion")
    severe = F.col("falla_simultanea")
    return {
        "accion_recomendada": F.when(severe, F.lit(URGENT)).when(waits, F.lit(WAIT))
        .otherwise(F.lit(DISPATCH)),
        "forma_resolucion": F.when(severe, F.lit("TECNICO_URGENTE"))
        .when(waits, F.lit("AUTORRESTABLECIMIENTO")).otherwise(F.lit("CUADRILLA")),
        "restablecio_autonomo": F.when(severe, F.lit(False)).when(waits, F.lit(True))
        .otherwise(F.lit(False)),
    }


def resolution_outcome(reports: DataFrame) -> DataFrame:
    out = report_outcome()
    return reports.select("report_id", *[v.alias(k) for k, v in out.items()])


def notification_rule(min_customers: int = 2000) -> Column:
    """Whether a ticket needs notification: VIP node, many customers, high
    impact or high urgency. Three-valued: NULL when nothing holds but some
    condition is unknown."""
    return (F.col("nodo_vip") | (F.col("clientes_afectados") > min_customers)
            | F.col("impacto").isin("Alto", "Critico")
            | F.col("urgencia").isin("Alta", "Critica"))


def notification_flag(gold: DataFrame, min_customers: int = 2000) -> DataFrame:
    """Recomputed notification flag next to the reported one."""
    return gold.select(
        "ticket", "requiere_notificacion",
        notification_rule(min_customers).alias("requiere_calculada")
    ).withColumn("difiere", ~F.col("requiere_notificacion").eqNullSafe(F.col("requiere_calculada")))


def coded_label(prefix: str, code: Column, labels: list[str] | None) -> Column:
    """Label of a code from a site's own list, or the code itself after ``prefix``."""
    if labels is not None:
        return decode(code, labels)
    return F.when(code >= 0, F.concat(F.lit(f"{prefix} "), code.cast("string")))


def tickets_from_reports(reports: DataFrame, geo: DataFrame, min_customers: int = 2000,
                         descriptions: list[str] | None = None,
                         solutions: list[str] | None = None) -> DataFrame:
    """Typed 42-column bronze tickets assembled from coded reports.

    Reports whose geography index matches no geography row are dropped, as
    the geography join is an inner join. ``descriptions`` and ``solutions`` are
    the site's labels by code. Without them the codes are spelt out, so every
    code has a text whatever the outcome.
    """
    joined = attach_geography(reports, index_geography(geo))
    ids = report_identifiers()
    out = report_outcome()
    tech = decode(F.col("tecnologia_cod"), TECHNOLOGY_LABELS)
    desc = coded_label("Falla", F.col("descripcion_cod"), descriptions)
    form = out["forma_resolucion"]
    solution = F.when(form.isNotNull(), coded_label("Solucion", F.col("solucion_cod"), solutions))
    staged = joined.select(
        "*", tech.alias("_tec"), desc.alias("_desc"),
        decode(F.col("impacto_cod"), IMPACT_LABELS).alias("_imp"),
        decode(F.col("urgencia_cod"), URGENCY_LABELS).alias("_urg"))
    fields = {
        **ids,
        "region": F.col("region"), "departamento": F.col("departamento"),
        "ciudad": F.col("ciudad"),
        "territorialidad": decode(F.col("territorio_cod"), TERRITORY_LABELS),
        "clientes_afectados": F.col("clientes"),
        "tecnologia": F.col("_tec"),
        "cantidad_nodos": F.when(F.col("tecnologia_cod") == 0, F.col("n_elementos"))
        .when(F.col("tecnologia_cod") == 1, F.lit(0)),
        "cantidad_arpones": F.when(F.col("tecnologia_cod") == 1, F.col("n_elementos"))
        .when(F.col("tecnologia_cod") == 0, F.lit(0)),
        "nodo_vip": F.col("nodo_vip"),
        "impacto": F.col("_imp"), "urgencia": F.col("_urg"),
        "descripcion": F.col("_desc"),
        "resumen": F.concat(F.col("_desc"), F.lit(" ("), F.col("_tec"), F.lit(") en "),
                            F.col("ciudad")),
        "avances": F.lit(None).cast("string"),
        "adjuntos": F.col("adjuntos"),
        "existe_en_cacti": F.col("en_cacti"),
        "fuente_voltaje": F.col("voltaje"), "fuente_amperaje": F.col("amperaje"),
        "flag_en_bateria": (F.col("tecnologia_cod") == 0) & F.col("corte_electrico"),
        "nodos_sector_en_bateria": F.col("nodos_bateria"),
        "forma_resolucion": form,
        "restablecio_autonomo": out["restablecio_autonomo"],
        "hora_caida": F.col("hora_caida"),
        "hora_restablecimiento": F.timestamp_add("MINUTE", F.col("duracion_min"),
                                                 F.col("hora_caida")),
        "correlacion_grafica_monitoreo": F.col("correlacion"),
        "delta_correlacion_min": F.col("delta_min"),
        "falla_simultanea_nodo_arpon": F.col("falla_simultanea"),
        "solucion_aplicada": solution,
        "tiempo_resolucion_min": F.col("duracion_min"),
        "accion_recomendada": out["accion_recomendada"],
    }
    typed = staged.select(
        *[fields[c].alias(c) for c in LANDING_NAMES if c != "requiere_notificacion"])
    flagged = typed.withColumn("requiere_notificacion", notification_rule(min_customers))
    return flagged.select(*[F.col(c).cast(k).alias(c) for c, k in BRONZE_COLUMNS])
