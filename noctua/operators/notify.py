"""The notification queue: which tickets to announce, why, how urgently and
with which one-line message, plus the send log that keeps sends idempotent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noctua.functions.rounding import round_ratio
from noctua.operators.ordering import ordered_positions
from noctua.sources.tables import materialize
from noctua.schema import AUDIT_NAMES, QUEUE_NAMES, URGENT

# Audit statuses that mean a message already went out.
SENT_STATUSES = ["simulado", "enviado"]
REASON_SEPARATOR = " | "


def queue_rules(min_customers: int = 2000) -> dict[str, str]:
    """SQL expressions of the queue's derived columns, each after those it uses.

    The DataFrame operators and the published view both read them here. An
    unknown condition counts as unmet; a message is NULL when a part is unknown.
    """
    reasons = {
        "nodo_vip": "'NODO_VIP'",
        f"clientes_afectados > {min_customers}":
            f"'MAS_{min_customers}_CLIENTES(' || clientes_afectados || ')'",
        "impacto IN ('Alto', 'Critico')": "'IMPACTO_' || upper(impacto)",
        "urgencia IN ('Alta', 'Critica')": "'URGENCIA_' || upper(urgencia)",
    }
    held = ", ".join(f"if({condition}, {text}, NULL)" for condition, text in reasons.items())
    first = f"accion_recomendada = '{URGENT}' OR impacto = 'Critico' OR urgencia = 'Critica'"
    second = "impacto = 'Alto' OR urgencia = 'Alta' OR nodo_vip"
    parts = {"Tec": "tecnologia", "Accion": "accion_recomendada",
             "Clientes afectados": "clientes_afectados", "Impacto": "impacto",
             "Urgencia": "urgencia", "Motivo": "motivo_notificacion"}
    labelled = " || ".join(f"' | {label}: ' || {column}" for label, column in parts.items())
    return {
        "grupo_whatsapp": "'GRP_NOC_' || region",
        "motivo_notificacion": f"concat_ws('{REASON_SEPARATOR}', {held})",
        "prioridad": f"if({first}, 'P1', if({second}, 'P2', 'P3'))",
        "mensaje": "'[NOC-' || prioridad || '] Ticket: ' || ticket || ' | Ciudad: ' || ciudad"
                   f" || ' (' || region || ')' || {labelled}",
    }


def chat_group() -> Column:
    """Regional NOC chat group; NULL when the region is unknown."""
    return F.expr(queue_rules()["grupo_whatsapp"])


def notification_priority() -> Column:
    """P1 for urgent or critical tickets, P2 for high or VIP ones, else P3."""
    return F.expr(queue_rules()["prioridad"])


def priority_rank() -> Column:
    return (F.when(F.col("prioridad") == "P1", 1)
            .when(F.col("prioridad") == "P2", 2)
            .when(F.col("prioridad") == "P3", 3).otherwise(4))


def queue_order() -> list[Column]:
    """Queue order: priority, most customers first, then ticket and message."""
    return [priority_rank().asc(), F.desc_nulls_last("clientes_afectados"),
            F.asc("ticket"), F.asc("mensaje")]


def notification_rows(gold: DataFrame, min_customers: int = 2000) -> DataFrame:
    """Flagged gold tickets with group, reason, priority and message (unsorted)."""
    queue = gold.filter(F.col("requiere_notificacion"))
    for name, rule in queue_rules(min_customers).items():
        queue = queue.withColumn(name, F.expr(rule))
    return queue.select(*QUEUE_NAMES)


def notification_queue(gold: DataFrame, min_customers: int = 2000) -> DataFrame:
    """The prioritised queue, as a distributed (range-partitioned) sort."""
    return notification_rows(gold, min_customers).orderBy(*queue_order())


def queue_by_group(queue: DataFrame) -> DataFrame:
    """Messages, customers, per-priority counts and VIPs per chat group."""
    p = F.col("prioridad")
    return (queue.groupBy("grupo_whatsapp")
            .agg(F.count(F.lit(1)).alias("n_notificaciones"),
                 F.sum("clientes_afectados").alias("clientes_total"),
                 F.count_if(p == "P1").alias("n_p1"),
                 F.count_if(p == "P2").alias("n_p2"),
                 F.count_if(p == "P3").alias("n_p3"),
                 F.count_if(F.col("nodo_vip")).alias("n_vip"))
            .orderBy(F.desc("n_notificaciones"), F.asc("grupo_whatsapp")))


def queue_by_priority(queue: DataFrame) -> DataFrame:
    """Tickets, customers, VIPs and an example message per priority.

    The example is the message of the smallest ticket (smallest non-NULL
    message among its rows), found with a mergeable ``min`` over a struct.
    """
    pick = F.min(F.struct(F.col("ticket"), F.col("mensaje").isNull().alias("_null"),
                          F.col("mensaje")))
    return (queue.groupBy("prioridad")
            .agg(F.count(F.lit(1)).alias("n_tickets"),
                 round_mean("clientes_afectados", 0).alias("clientes_prom"),
                 F.sum("clientes_afectados").alias("clientes_total"),
                 F.count_if(F.col("nodo_vip")).alias("n_vip"),
                 pick.alias("_pick"))
            .select("prioridad", "n_tickets", "clientes_prom", "clientes_total", "n_vip",
                    F.col("_pick.mensaje").alias("ejemplo_mensaje"))
            .orderBy("prioridad"))


def round_mean(col: str, places: int) -> Column:
    return round_ratio(F.sum(col), F.count(col), places)


def top_notifications(queue: DataFrame, k: int = 10, priority: str | None = "P1") -> DataFrame:
    """Head of the queue: the k messages to send first (distributed top-k)."""
    if priority is not None:
        queue = queue.filter(F.col("prioridad") == priority)
    return (queue.orderBy(F.desc_nulls_last("clientes_afectados"), F.asc("ticket"),
                          F.asc("mensaje"))
            .limit(k).select(*QUEUE_NAMES))


def message_preview(length: int = 80) -> Column:
    """First ``length`` characters (not bytes) of the message."""
    return F.substring(F.col("mensaje"), 1, length)


def dispatch_outbox(queue: DataFrame) -> DataFrame:
    """One simulated outbox record per queue row; nothing leaves the cluster."""
    return queue.select("ticket", "grupo_whatsapp", "prioridad",
                        F.lit("simulado").alias("status_envio"),
                        message_preview().alias("preview"))


def sent_tickets(audit: DataFrame) -> DataFrame:
    """Tickets the log records as sent successfully, once each."""
    return (audit.filter(F.col("status_envio").isin(*SENT_STATUSES))
            .select("ticket").distinct())


def unsent_notifications(queue: DataFrame, audit: DataFrame) -> DataFrame:
    """Queue rows whose ticket has no successful send; failed sends retry."""
    return queue.join(sent_tickets(audit), "ticket", "left_anti")


def first_in_queue(queue: DataFrame) -> DataFrame:
    """Each ticket's first row in queue order, chosen by a mergeable ``min``
    over a struct of the order key, so repeats of one ticket never meet in a
    single task."""
    key = F.struct(
        priority_rank().alias("r"),
        F.col("clientes_afectados").isNull().alias("cn"),
        (-F.col("clientes_afectados").cast("long")).alias("c"),
        F.col("mensaje").isNull().alias("mn"),
        F.col("mensaje").alias("m"),
        F.col("grupo_whatsapp").isNull().alias("gn"),
        F.col("grupo_whatsapp").alias("g"),
        F.col("prioridad").alias("p"),
        F.col("clientes_afectados").alias("ca"))
    return (queue.groupBy("ticket").agg(F.min(key).alias("_k"))
            .select("ticket", F.col("_k.g").alias("grupo_whatsapp"),
                    F.col("_k.p").alias("prioridad"),
                    F.col("_k.ca").alias("clientes_afectados"),
                    F.col("_k.m").alias("mensaje")))


def outbox_records(unsent: DataFrame) -> DataFrame:
    """One outbox record per distinct unsent ticket, from its first queue row."""
    return dispatch_outbox(first_in_queue(unsent))


def audit_records(rows: DataFrame, sent_at_utc: str) -> DataFrame:
    """One successful-send record per distinct ticket of ``rows``.

    ``rows`` needs ticket, grupo_whatsapp and prioridad; the smallest group and
    priority of a ticket's rows are logged.
    """
    return (rows.groupBy("ticket")
            .agg(F.min("grupo_whatsapp").alias("grupo"), F.min("prioridad").alias("prioridad"))
            .select("ticket", "grupo", "prioridad",
                    F.lit("simulado").alias("status_envio"), F.lit("").alias("error_msg"),
                    F.lit(sent_at_utc).alias("ts_envio_utc"))
            .select(*AUDIT_NAMES))


def rate_limit_batches(unsent: DataFrame, per_slot: int = 20) -> DataFrame:
    """Number send slots per chat group so no slot exceeds ``per_slot`` rows.

    Positions come from :func:`ordered_positions`, so a group that holds most
    of the queue is still numbered by many tasks. That reads the rows twice, to find
    ranges of like size first, so the few columns it needs are written before.
    """
    order = [priority_rank().asc(), F.desc_nulls_last("clientes_afectados"),
             F.asc_nulls_first("ticket"), F.asc_nulls_first("mensaje")]
    rows = materialize(unsent.select("ticket", "grupo_whatsapp", "prioridad", "clientes_afectados", "mensaje"))
    positioned = ordered_positions(rows, ["grupo_whatsapp"], order, name="_pos")
    return positioned.select(
        "ticket", "grupo_whatsapp", "prioridad", "clientes_afectados",
        F.floor((F.col("_pos") - 1) / per_slot).cast("long").alias("slot"))
