"""Reference SQL (DuckDB) of the service reports, over the landing and send log tables."""

from noctua.operators.medallion_sql import BRONZE_SQL, GOLD_CTE
from noctua.operators.notify_sql import QUEUE_CTE

RECOMMENDATION_OUTCOMES_SQL = GOLD_CTE + """
SELECT region, count(*) AS n_tickets,
  count(*) FILTER (WHERE w AND o = 'AUTORRESTABLECIMIENTO') AS despachos_evitados,
  count(*) FILTER (WHERE NOT w AND o = 'AUTORRESTABLECIMIENTO') AS falsos_despachos,
  count(*) FILTER (WHERE w AND o <> 'AUTORRESTABLECIMIENTO') AS falsas_esperas,
  CAST(coalesce(sum(clientes_afectados) FILTER (WHERE w AND o <> 'AUTORRESTABLECIMIENTO'), 0) AS BIGINT)
    AS clientes_falsas_esperas
FROM (SELECT *, accion_recomendada = 'ESPERAR_AUTORRESTABLECIMIENTO' AS w, forma_resolucion AS o FROM gold)
WHERE o IN ('AUTORRESTABLECIMIENTO', 'CUADRILLA', 'TECNICO_URGENTE') GROUP BY region
"""

LAYER_FRESHNESS_SQL = GOLD_CTE + """, layers AS (
  SELECT 'bronze' AS capa, region, hora_caida, hora_restablecimiento FROM bronze
  UNION ALL SELECT 'silver', region, hora_caida, hora_restablecimiento FROM silver
  UNION ALL SELECT 'gold', region, hora_caida, hora_restablecimiento FROM silver)
SELECT capa, region, max(hora_caida), max(hora_restablecimiento) FROM layers GROUP BY capa, region
"""

NOTIFICATION_DELIVERY_SQL = QUEUE_CTE + """, tickets AS (
  SELECT ticket, min(grupo_whatsapp) AS grupo_whatsapp FROM queue GROUP BY ticket
), sends AS (
  SELECT ticket, count(*) FILTER (WHERE status_envio IN ('simulado', 'enviado')) AS ok,
    min(try_cast(replace(ts_envio_utc, '+00:00', '') AS TIMESTAMP))
      FILTER (WHERE status_envio IN ('simulado', 'enviado')) AS first_sent
  FROM send_audit GROUP BY ticket
), starts AS (SELECT ticket, min(CAST(hora_caida AS TIMESTAMP)) AS start FROM silver GROUP BY ticket
), delays AS (
  SELECT *, (epoch_us(first_sent) - epoch_us(start)) / 60e6 AS delay
  FROM tickets LEFT JOIN sends USING (ticket) LEFT JOIN starts USING (ticket))
SELECT grupo_whatsapp, count(*), count(*) FILTER (WHERE ok > 0), count(*) FILTER (WHERE ok = 0),
  count(*) FILTER (WHERE ok IS NULL), avg(delay), max(delay)
FROM delays GROUP BY grupo_whatsapp
"""

TICKET_TRACE_SQL = QUEUE_CTE + """, rules AS (
  SELECT ticket, count(*) AS n, concat_ws(' | ',
    CASE WHEN bool_or(tecnologia IS NULL OR tecnologia NOT IN ('HFC', 'GPON')) THEN 'tecnologia_invalida' END,
    CASE WHEN bool_or(coalesce(hora_restablecimiento < hora_caida, true)) THEN 'fin_antes_de_inicio' END,
    CASE WHEN bool_or(coalesce(fuente_voltaje < 0, true)) THEN 'voltaje_invalido' END,
    CASE WHEN bool_or(coalesce(fuente_amperaje < 0, true)) THEN 'amperaje_invalido' END) AS broken
  FROM bronze WHERE ticket IS NOT NULL GROUP BY ticket
), s AS (SELECT ticket, count(*) AS n FROM silver GROUP BY ticket
), g AS (SELECT ticket, count(*) AS n FROM gold GROUP BY ticket
), q AS (SELECT ticket, count(*) AS n FROM queue GROUP BY ticket
), a AS (SELECT ticket, count(*) FILTER (WHERE status_envio IN ('simulado', 'enviado')) AS ok, count(*) AS n
  FROM send_audit WHERE ticket IS NOT NULL GROUP BY ticket)
SELECT ticket, coalesce(rules.n, 0), coalesce(s.n, 0), coalesce(g.n, 0), coalesce(q.n, 0),
  coalesce(a.ok, 0), coalesce(a.n - a.ok, 0), coalesce(broken, '')
FROM rules FULL JOIN a USING (ticket) LEFT JOIN s USING (ticket) LEFT JOIN g USING (ticket)
  LEFT JOIN q USING (ticket)
"""

SECTOR_AVAILABILITY_SQL = GOLD_CTE + """, spans AS (
  SELECT DISTINCT cable_padre, epoch_us(hora_caida) AS a, epoch_us(hora_restablecimiento) AS b
  FROM silver WHERE cable_padre IS NOT NULL
), marked AS (
  SELECT *, a > coalesce(max(b) OVER (PARTITION BY cable_padre ORDER BY a, b
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), a - 1) AS fresh FROM spans
), numbered AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY cable_padre ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS outage
  FROM marked
), outages AS (SELECT cable_padre, min(a) AS a, max(b) AS b FROM numbered GROUP BY cable_padre, outage
), months AS (
  SELECT m::DATE AS mes, epoch_us(m) AS m0, epoch_us(m + INTERVAL 1 MONTH) AS m1
  FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2027-12-01', INTERVAL 1 MONTH) AS t(m)
), down AS (
  SELECT cable_padre, mes, m0, m1, sum(least(b, m1) - greatest(a, m0)) AS us
  FROM outages JOIN months ON a < m1 AND b > m0 AND b > a GROUP BY ALL)
SELECT cable_padre, mes, CAST(us // 1000000 AS BIGINT), 100 * (1 - (us // 1000000) / ((m1 - m0) / 1e6))
FROM down
"""

SECTOR_BATTERY_NODES_SQL = GOLD_CTE + """, t AS (SELECT row_number() OVER () AS rid, * FROM silver
), o AS (SELECT DISTINCT ticket, cable_padre, hora_caida AS a, hora_restablecimiento AS b, cantidad_nodos
  FROM silver WHERE flag_en_bateria
), n AS (
  SELECT rid, sum(o.cantidad_nodos) AS nodes FROM t JOIN o ON o.cable_padre = t.cable_padre
    AND t.hora_caida BETWEEN a AND b GROUP BY rid
), counted AS (
  SELECT t.*, CASE WHEN cable_padre IS NOT NULL THEN CAST(coalesce(nodes, 0) AS BIGINT) END AS nodes
  FROM t LEFT JOIN n USING (rid))
SELECT ticket, cable_padre, hora_caida, nodos_sector_en_bateria, nodes,
  CASE WHEN falla_simultanea_nodo_arpon THEN 'TECNICO_URGENTE'
    WHEN flag_en_bateria AND nodes >= 2 AND correlacion_grafica_monitoreo
      THEN 'ESPERAR_AUTORRESTABLECIMIENTO' ELSE 'DESPACHAR_CUADRILLA' END
FROM counted
"""

SIMILAR_INCIDENTS_SQL = f"""WITH bronze AS ({BRONZE_SQL}), tickets AS (
  SELECT ticket, ticket IN (SELECT ticket FROM ticket_landing
      WHERE ticket IS NOT NULL AND hora_restablecimiento <> '') AS ended, max(hora_restablecimiento) AS cierre,
    list_sort(coalesce(list(DISTINCT solucion_aplicada) FILTER (WHERE solucion_aplicada IS NOT NULL), []))
      AS soluciones,
    list_distinct(flatten(list(regexp_extract_all(lower(concat_ws(' ', tecnologia, descripcion, avances)),
      '\\p{{L}}+')))) AS words
  FROM bronze WHERE ticket IS NOT NULL GROUP BY ticket
), pairs AS (
  SELECT o.ticket, c.ticket AS similar_ticket, c.cierre, c.soluciones,
    len(list_intersect(o.words, c.words)) AS shared, len(o.words) + len(c.words) AS both_sizes
  FROM tickets o, tickets c WHERE NOT o.ended AND c.ended AND len(c.soluciones) > 0
)
SELECT ticket, CAST(row_number() OVER (PARTITION BY ticket ORDER BY shared / (both_sizes - shared) DESC,
    cierre DESC NULLS LAST, similar_ticket) AS INTEGER) AS rango,
  similar_ticket, shared / (both_sizes - shared) AS similitud, cierre, soluciones
FROM pairs WHERE shared > 0 QUALIFY rango <= 3
"""
