"""Reference SQL (DuckDB dialect) for the notification queue and its consumers."""

from noctua.operators.kpi_sql import rr
from noctua.operators.medallion_sql import GOLD_CTE

QUEUE_CTE = GOLD_CTE + """, q1 AS (
  SELECT *, 'GRP_NOC_' || region AS grupo_whatsapp,
    concat_ws(' | ',
      CASE WHEN nodo_vip THEN 'NODO_VIP' END,
      CASE WHEN clientes_afectados > 2000
           THEN 'MAS_2000_CLIENTES(' || CAST(clientes_afectados AS VARCHAR) || ')' END,
      CASE WHEN impacto IN ('Alto', 'Critico') THEN 'IMPACTO_' || upper(impacto) END,
      CASE WHEN urgencia IN ('Alta', 'Critica') THEN 'URGENCIA_' || upper(urgencia) END
    ) AS motivo_notificacion,
    CASE WHEN accion_recomendada = 'TECNICO_URGENTE' OR impacto = 'Critico' OR urgencia = 'Critica' THEN 'P1'
         WHEN impacto = 'Alto' OR urgencia = 'Alta' OR nodo_vip THEN 'P2'
         ELSE 'P3' END AS prioridad
  FROM gold WHERE requiere_notificacion
), queue AS (
  SELECT ticket, grupo_whatsapp, prioridad, accion_recomendada, region, ciudad, tecnologia,
    clientes_afectados, impacto, urgencia, nodo_vip, flag_en_bateria, n_fallas_sector,
    tiempo_resolucion_min, motivo_notificacion,
    '[NOC-' || prioridad || '] Ticket: ' || ticket || ' | Ciudad: ' || ciudad || ' (' || region
    || ') | Tec: ' || tecnologia || ' | Accion: ' || accion_recomendada
    || ' | Clientes afectados: ' || CAST(clientes_afectados AS VARCHAR)
    || ' | Impacto: ' || impacto || ' | Urgencia: ' || urgencia
    || ' | Motivo: ' || motivo_notificacion AS mensaje
  FROM q1
), sent AS (
  SELECT DISTINCT ticket FROM send_audit WHERE status_envio IN ('simulado', 'enviado')
), unsent AS (
  SELECT * FROM queue WHERE ticket NOT IN (SELECT ticket FROM sent)
)
"""

NOTIFICATION_QUEUE_SQL = QUEUE_CTE + """
SELECT * FROM queue
ORDER BY prioridad, clientes_afectados DESC NULLS LAST, ticket, mensaje NULLS FIRST
"""

QUEUE_BY_GROUP_SQL = QUEUE_CTE + """
SELECT grupo_whatsapp, count(*) AS n_notificaciones,
  CAST(sum(clientes_afectados) AS BIGINT) AS clientes_total,
  count(*) FILTER (WHERE prioridad = 'P1') AS n_p1,
  count(*) FILTER (WHERE prioridad = 'P2') AS n_p2,
  count(*) FILTER (WHERE prioridad = 'P3') AS n_p3,
  count(*) FILTER (WHERE nodo_vip) AS n_vip
FROM queue GROUP BY grupo_whatsapp
ORDER BY n_notificaciones DESC, grupo_whatsapp NULLS FIRST
"""

QUEUE_BY_PRIORITY_SQL = QUEUE_CTE + f"""
SELECT prioridad, count(*) AS n_tickets,
  {rr('sum(clientes_afectados)', 'count(clientes_afectados)', 0)} AS clientes_prom,
  CAST(sum(clientes_afectados) AS BIGINT) AS clientes_total,
  count(*) FILTER (WHERE nodo_vip) AS n_vip,
  (SELECT min(q2.mensaje) FROM queue q2 WHERE q2.prioridad = queue.prioridad
     AND q2.ticket = (SELECT min(ticket COLLATE "binary") FROM queue q3
                      WHERE q3.prioridad = queue.prioridad)) AS ejemplo_mensaje
FROM queue GROUP BY prioridad ORDER BY prioridad
"""

TOP_NOTIFICATIONS_SQL = QUEUE_CTE + """
SELECT * FROM queue WHERE prioridad = 'P1'
ORDER BY clientes_afectados DESC NULLS LAST, ticket, mensaje NULLS FIRST
LIMIT 10
"""

DISPATCH_OUTBOX_SQL = QUEUE_CTE + """
SELECT ticket, grupo_whatsapp, prioridad, 'simulado' AS status_envio, substr(mensaje, 1, 80) AS preview
FROM queue
"""

UNSENT_NOTIFICATIONS_SQL = QUEUE_CTE + "SELECT * FROM unsent"

SEND_UNSENT_NOTIFICATIONS_SQL = QUEUE_CTE + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket ORDER BY prioridad,
      clientes_afectados DESC NULLS LAST, mensaje NULLS LAST, grupo_whatsapp NULLS LAST) AS rn
  FROM unsent)
SELECT ticket, grupo_whatsapp, prioridad, 'simulado' AS status_envio, substr(mensaje, 1, 80) AS preview
FROM ranked WHERE rn = 1
"""

RATE_LIMIT_BATCHES_SQL = QUEUE_CTE + """
SELECT ticket, grupo_whatsapp, prioridad, clientes_afectados,
  CAST((row_number() OVER (PARTITION BY grupo_whatsapp ORDER BY prioridad,
        clientes_afectados DESC NULLS LAST, ticket NULLS FIRST, mensaje NULLS FIRST) - 1) // 20
       AS BIGINT) AS slot
FROM unsent
"""
