"""Reference SQL (DuckDB dialect) for the dashboard KPIs, over ``ticket_landing``.

Each statement states what the matching function in :mod:`noctua.operators.kpi`
returns, written independently as plain SQL with window functions.
"""

from noctua.operators.medallion_sql import GOLD_CTE


def rr(num: str, den: str, places: int) -> str:
    """num / den rounded half away from zero, in integer arithmetic."""
    scale = 10 ** places
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * CAST((abs(CAST({num} AS BIGINT)) * {2 * scale}"
            f" + ({den})) // (2 * ({den})) AS DOUBLE) / {scale} END)")


ACTION_DISTRIBUTION_SQL = GOLD_CTE + f"""
SELECT accion_recomendada, cantidad, {rr('100 * cantidad', 'sum(cantidad) OVER ()', 2)} AS porcentaje
FROM (SELECT accion_recomendada, count(*) AS cantidad FROM gold GROUP BY 1)
ORDER BY cantidad DESC, accion_recomendada
"""

ACTIONS_DRILLDOWN_SQL = GOLD_CTE + f"""
SELECT accion_recomendada, cantidad, {rr('100 * cantidad', 'sum(cantidad) OVER ()', 2)} AS porcentaje
FROM (SELECT accion_recomendada, count(*) AS cantidad FROM gold
      WHERE region = 'CAPITAL' AND tecnologia = 'HFC' GROUP BY 1)
ORDER BY cantidad DESC, accion_recomendada
"""

ACTIONS_BY_REGION_SQL = GOLD_CTE + f"""
SELECT region, accion_recomendada, cantidad,
  {rr('100 * cantidad', 'sum(cantidad) OVER (PARTITION BY region)', 2)} AS pct_dentro_region
FROM (SELECT region, accion_recomendada, count(*) AS cantidad FROM gold GROUP BY 1, 2)
ORDER BY region NULLS FIRST, cantidad DESC, accion_recomendada
"""

ACTIONS_BY_TECHNOLOGY_SQL = GOLD_CTE + f"""
SELECT tecnologia, accion_recomendada, cantidad,
  {rr('100 * cantidad', 'sum(cantidad) OVER (PARTITION BY tecnologia)', 2)} AS pct_dentro_tecnologia
FROM (SELECT tecnologia, accion_recomendada, count(*) AS cantidad FROM gold GROUP BY 1, 2)
ORDER BY tecnologia NULLS FIRST, cantidad DESC, accion_recomendada
"""

RECOVERY_BY_REGION_SQL = GOLD_CTE + f"""
SELECT region,
  {rr('sum(CAST(round(pct_autorrestablecimiento_sector * 1000) AS BIGINT))', '10 * count(pct_autorrestablecimiento_sector)', 2)} AS pct_autorres_promedio,
  count(*) AS total_tickets,
  count(*) FILTER (WHERE accion_recomendada = 'ESPERAR_AUTORRESTABLECIMIENTO') AS tickets_esperados
FROM gold GROUP BY region
ORDER BY pct_autorres_promedio DESC NULLS LAST, region NULLS FIRST
"""

RESOLUTION_BY_ACTION_SQL = GOLD_CTE + f"""
SELECT accion_recomendada,
  {rr('sum(tiempo_resolucion_min)', 'count(tiempo_resolucion_min)', 1)} AS tiempo_prom_min,
  CAST(quantile_disc(tiempo_resolucion_min, 0.5) AS DOUBLE) AS tiempo_mediana_min,
  min(tiempo_resolucion_min) AS tiempo_min, max(tiempo_resolucion_min) AS tiempo_max,
  count(*) AS n_tickets
FROM gold GROUP BY accion_recomendada
ORDER BY tiempo_prom_min DESC NULLS LAST, accion_recomendada
"""

RESOLUTION_BY_TECHNOLOGY_SQL = GOLD_CTE + f"""
SELECT tecnologia,
  {rr('sum(tiempo_resolucion_min)', 'count(tiempo_resolucion_min)', 1)} AS tiempo_prom_min,
  CAST(quantile_disc(tiempo_resolucion_min, 0.5) AS DOUBLE) AS tiempo_mediana_min,
  count(*) AS n_tickets
FROM gold GROUP BY tecnologia
ORDER BY tiempo_prom_min DESC NULLS LAST, tecnologia
"""

CUSTOMERS_BY_REGION_SQL = GOLD_CTE + f"""
SELECT region, clientes_afectados_total, clientes_afectados_promedio, clientes_afectados_max,
  n_tickets, {rr('100 * clientes_afectados_total', 'sum(clientes_afectados_total) OVER ()', 2)} AS pct_del_total
FROM (SELECT region, CAST(sum(clientes_afectados) AS BIGINT) AS clientes_afectados_total,
        {rr('sum(clientes_afectados)', 'count(clientes_afectados)', 0)} AS clientes_afectados_promedio,
        max(clientes_afectados) AS clientes_afectados_max, count(*) AS n_tickets
      FROM gold GROUP BY region)
ORDER BY clientes_afectados_total DESC NULLS LAST, region NULLS FIRST
"""

NOTIFICATIONS_BY_REGION_SQL = GOLD_CTE + """
SELECT 'GRP_NOC_' || region AS grupo_whatsapp, region, count(*) AS n_notificaciones,
  CAST(sum(clientes_afectados) AS BIGINT) AS clientes_afectados_total,
  count(*) FILTER (WHERE impacto = 'Critico') AS n_criticos,
  count(*) FILTER (WHERE nodo_vip) AS n_vip
FROM gold WHERE requiere_notificacion GROUP BY region
ORDER BY n_notificaciones DESC, region NULLS FIRST
"""

NOTIFICATION_REASONS_BY_REGION_SQL = GOLD_CTE + """
SELECT region, count(*) AS total_notificaciones,
  count(*) FILTER (WHERE nodo_vip) AS por_nodo_vip,
  count(*) FILTER (WHERE clientes_afectados > 2000) AS por_clientes_gt_2000,
  count(*) FILTER (WHERE impacto IN ('Alto', 'Critico')) AS por_impacto_alto_critico,
  count(*) FILTER (WHERE urgencia IN ('Alta', 'Critica')) AS por_urgencia_alta_critica
FROM gold WHERE requiere_notificacion GROUP BY region
ORDER BY total_notificaciones DESC, region NULLS FIRST
"""

TOP_SECTORS_SQL = GOLD_CTE + f"""
SELECT cable_padre, max(n_fallas_sector) AS max_fallas_sector, count(*) AS n_tickets,
  CAST(sum(clientes_afectados) AS BIGINT) AS clientes_afectados_total,
  {rr('sum(tiempo_resolucion_min)', 'count(tiempo_resolucion_min)', 1)} AS tiempo_prom_resolucion_min,
  min(region COLLATE "binary") AS region_principal
FROM gold GROUP BY cable_padre
ORDER BY max_fallas_sector DESC, cable_padre NULLS LAST
LIMIT 10
"""


def _levels(col: str, order: list[str]) -> str:
    cases = " ".join(f"WHEN '{v}' THEN {i}" for i, v in enumerate(order))
    return GOLD_CTE + f"""
SELECT {col}, cantidad, {rr('100 * cantidad', 'sum(cantidad) OVER ()', 2)} AS porcentaje
FROM (SELECT {col}, count(*) AS cantidad FROM gold GROUP BY 1)
ORDER BY CASE {col} {cases} ELSE {len(order)} END, cantidad DESC, {col} NULLS FIRST
"""


IMPACT_DISTRIBUTION_SQL = _levels("impacto", ["Critico", "Alto", "Medio"])
URGENCY_DISTRIBUTION_SQL = _levels("urgencia", ["Critica", "Alta", "Media"])

BATTERY_RISK_BY_REGION_SQL = GOLD_CTE + f"""
SELECT region, count(*) AS n_tickets,
  count(*) FILTER (WHERE flag_en_bateria) AS n_en_bateria,
  {rr('sum(nodos_sector_en_bateria)', 'count(nodos_sector_en_bateria)', 1)} AS prom_nodos_en_bateria,
  CAST(coalesce(sum(clientes_afectados) FILTER (WHERE flag_en_bateria), 0) AS BIGINT) AS clientes_en_riesgo_bateria
FROM gold GROUP BY region
ORDER BY n_en_bateria DESC, region NULLS FIRST
"""

EXECUTIVE_SUMMARY_SQL = GOLD_CTE + f"""
SELECT count(*) AS total_tickets,
  count(*) FILTER (WHERE requiere_notificacion) AS total_con_notificacion,
  CAST(sum(clientes_afectados) AS BIGINT) AS total_clientes_afectados,
  {rr('sum(tiempo_resolucion_min)', 'count(tiempo_resolucion_min)', 1)} AS tiempo_resolucion_prom_min,
  count(*) FILTER (WHERE accion_recomendada = 'TECNICO_URGENTE') AS total_tecnico_urgente,
  count(*) FILTER (WHERE accion_recomendada = 'DESPACHAR_CUADRILLA') AS total_despachar,
  count(*) FILTER (WHERE accion_recomendada = 'ESPERAR_AUTORRESTABLECIMIENTO') AS total_esperar,
  count(*) FILTER (WHERE nodo_vip) AS total_nodos_vip,
  {rr('sum(CAST(round(pct_autorrestablecimiento_sector * 1000) AS BIGINT))', '10 * count(pct_autorrestablecimiento_sector)', 2)} AS pct_autorres_global
FROM gold
"""

EXECUTIVE_SUMMARY_LONG_SQL = GOLD_CTE + f""", s AS (
  SELECT count(*) AS t, count(*) FILTER (WHERE requiere_notificacion) AS n,
    CAST(sum(clientes_afectados) AS BIGINT) AS c,
    {rr('sum(tiempo_resolucion_min)', 'count(tiempo_resolucion_min)', 1)} AS m,
    count(*) FILTER (WHERE accion_recomendada = 'TECNICO_URGENTE') AS u
  FROM gold)
SELECT KPI, Valor FROM (
  SELECT 1 AS pos, 'Total tickets' AS KPI, CAST(t AS VARCHAR) AS Valor FROM s
  UNION ALL SELECT 2, 'Tickets con notificacion requerida', CAST(n AS VARCHAR) FROM s
  UNION ALL SELECT 3, 'Total clientes afectados', CAST(c AS VARCHAR) FROM s
  UNION ALL SELECT 4, 'Tiempo resolucion promedio (min)', printf('%.1f', m) FROM s
  UNION ALL SELECT 5, 'Tickets TECNICO_URGENTE', CAST(u AS VARCHAR) FROM s)
ORDER BY pos
"""

DAILY_FAULT_TREND_SQL = GOLD_CTE + f""", d AS (
  SELECT CAST(hora_caida AS DATE) AS dia, tecnologia, count(*) AS n_tickets
  FROM silver GROUP BY 1, 2
)
SELECT a.dia, a.tecnologia, a.n_tickets,
  {rr('(SELECT sum(b.n_tickets) FROM d b WHERE b.tecnologia = a.tecnologia AND b.dia BETWEEN a.dia - 6 AND a.dia)', '7', 2)} AS media_movil
FROM d a ORDER BY a.dia, a.tecnologia
"""
