"""Reference SQL (DuckDB dialect) for the profiling jobs, over ``ticket_landing``.

Each statement independently states what the matching function of
:mod:`noctua.operators.profile` (or of the history and flag operators) returns.
"""

from noctua.operators.kpi_sql import rr
from noctua.operators.medallion_sql import GOLD_CTE
from noctua.schema import FLAG_FEATURES, GOLD_NAMES, PROFILE_NUMERIC, SILVER_NAMES

_NULLS = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in GOLD_NAMES)
NULL_PROFILE_SQL = GOLD_CTE + f""", c AS (SELECT {_NULLS} FROM gold),
long AS (UNPIVOT c ON COLUMNS(*) INTO NAME columna VALUE nulos)
SELECT columna, CAST(nulos AS BIGINT) AS nulos FROM long
UNION ALL SELECT 'TOTAL', CAST(sum(nulos) AS BIGINT) FROM long
"""

DUPLICATE_COUNT_SQL = GOLD_CTE + """
SELECT count(*) AS filas,
  (SELECT count(*) FROM (SELECT DISTINCT ticket FROM gold)) AS tickets_distintos,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT ticket FROM gold)) AS duplicados,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gold)) AS filas_repetidas
FROM gold
"""


def _layer(name: str, cols: list[str]) -> str:
    nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols)
    return (f"SELECT '{name}' AS capa, count(*) AS filas, {len(cols)} AS columnas, "
            f"(SELECT count(*) FROM (SELECT DISTINCT ticket FROM {name})) AS tickets_distintos, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT ticket FROM {name})) AS duplicados, "
            f"CAST({nulls} AS BIGINT) AS celdas_nulas FROM {name}")


_BRONZE_NAMES = [
    "ticket", "region", "departamento", "ciudad", "territorialidad", "itsm_servicenow",
    "workorder_salesforce", "clientes_afectados", "tecnologia", "cantidad_nodos",
    "cantidad_arpones", "cmts", "olt", "interfaz", "cable_padre", "cable_hijo", "nodo_vip",
    "impacto", "urgencia", "grupo_whatsapp", "descripcion", "resumen", "tecnico_asignado",
    "avances", "adjuntos", "existe_en_cacti", "fuente_voltaje", "fuente_amperaje",
    "flag_en_bateria", "nodos_sector_en_bateria", "forma_resolucion", "restablecio_autonomo",
    "hora_caida", "hora_restablecimiento", "fuente_monitoreo",
    "correlacion_grafica_monitoreo", "delta_correlacion_min",
    "falla_simultanea_nodo_arpon", "solucion_aplicada", "tiempo_resolucion_min",
    "requiere_notificacion", "accion_recomendada",
]

LAYER_PROFILE_SQL = GOLD_CTE + "\nUNION ALL ".join([
    _layer("bronze", _BRONZE_NAMES), _layer("silver", SILVER_NAMES), _layer("gold", GOLD_NAMES)])

CONSISTENCY_CHECKS_SQL = GOLD_CTE + """, r AS (SELECT
  count(*) FILTER (WHERE ticket IS NULL) AS ticket_nulo,
  count(*) FILTER (WHERE tecnologia IS NULL OR tecnologia NOT IN ('HFC', 'GPON')) AS tecnologia_invalida,
  count(*) FILTER (WHERE hora_caida IS NULL OR hora_restablecimiento IS NULL
                   OR hora_restablecimiento < hora_caida) AS fin_antes_de_inicio,
  count(*) FILTER (WHERE fuente_voltaje IS NULL OR fuente_voltaje < 0) AS voltaje_invalido,
  count(*) FILTER (WHERE fuente_amperaje IS NULL OR fuente_amperaje < 0) AS amperaje_invalido,
  count(*) FILTER (WHERE tecnologia = 'HFC' AND (cantidad_arpones > 0 OR olt IS NOT NULL)) AS hfc_con_fibra,
  count(*) FILTER (WHERE tecnologia = 'GPON' AND (cantidad_nodos > 0 OR cmts IS NOT NULL)) AS gpon_con_cable,
  count(*) FILTER (WHERE flag_en_bateria IS DISTINCT FROM
      (tecnologia = 'HFC' AND fuente_voltaje > 0 AND fuente_voltaje < 50)) AS bateria_difiere,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT ticket FROM bronze)) AS ticket_repetido
FROM bronze)
SELECT regla, CAST(filas AS BIGINT) AS filas
FROM (UNPIVOT r ON COLUMNS(*) INTO NAME regla VALUE filas)
"""

CLASS_IMBALANCE_SQL = GOLD_CTE + f""", c AS (
  SELECT accion_recomendada AS a, count(*) AS n FROM gold GROUP BY 1)
SELECT hi.a AS clase_mayor, hi.n AS n_mayor, lo.a AS clase_menor, lo.n AS n_menor,
  {rr('hi.n', 'lo.n', 1)} AS ratio
FROM (SELECT * FROM c ORDER BY n DESC, a LIMIT 1) hi,
     (SELECT * FROM c ORDER BY n, a LIMIT 1) lo
"""

_VC = ["region", "tecnologia", "impacto", "urgencia", "fuente_monitoreo", "accion_recomendada"]
VALUE_COUNTS_SQL = GOLD_CTE + "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS columna, CAST({c} AS VARCHAR) AS valor, count(*) AS cantidad "
    f"FROM gold GROUP BY {c}" for c in _VC) + ") ORDER BY columna, cantidad DESC, valor NULLS FIRST"

FLAG_RATES_SQL = GOLD_CTE + "SELECT " + ", ".join(
    f"{rr(f'100 * count(*) FILTER (WHERE {c})', f'count({c})', 2)} AS {c}"
    for c in FLAG_FEATURES) + " FROM gold"

_ACTIONS = ["DESPACHAR_CUADRILLA", "ESPERAR_AUTORRESTABLECIMIENTO", "TECNICO_URGENTE"]
_ACTIONS_VALUES = ", ".join(f"('{a}')" for a in _ACTIONS)


def _crosstab(dim_label: str, dim_expr: str, value_name: str, pct_name: str) -> str:
    return f"""
SELECT '{dim_label}' AS {value_name}, v.valor, a.accion_recomendada,
  CAST(coalesce(c.cantidad, 0) AS BIGINT) AS cantidad,
  {rr('100 * coalesce(c.cantidad, 0)', 't.total', 2)} AS {pct_name}
FROM (SELECT DISTINCT {dim_expr} AS valor FROM gold) v
CROSS JOIN (VALUES {_ACTIONS_VALUES}) a(accion_recomendada)
LEFT JOIN (SELECT {dim_expr} AS valor, accion_recomendada, count(*) AS cantidad
           FROM gold GROUP BY 1, 2) c
  ON c.valor IS NOT DISTINCT FROM v.valor AND c.accion_recomendada = a.accion_recomendada
JOIN (SELECT {dim_expr} AS valor, count(*) AS total FROM gold GROUP BY 1) t
  ON t.valor IS NOT DISTINCT FROM v.valor"""


ACTION_CROSSTAB_SQL = GOLD_CTE + "SELECT * FROM (" + " UNION ALL ".join(
    _crosstab(d, f"CAST({d} AS VARCHAR)", "dimension", "pct_fila")
    for d in ["tecnologia", "region"]) + ") ORDER BY dimension, valor NULLS FIRST, accion_recomendada"

DRIVER_BREAKDOWN_SQL = GOLD_CTE + "SELECT * FROM (" + " UNION ALL ".join(
    _crosstab(f, f, "bandera", "porcentaje")
    for f in ["falla_simultanea_nodo_arpon", "flag_en_bateria", "correlacion_grafica_monitoreo"]
) + ") ORDER BY bandera, valor NULLS FIRST, accion_recomendada"

BOXPLOT_STATS_SQL = GOLD_CTE + """, long AS (
  SELECT accion_recomendada, 'clientes_afectados' AS columna, CAST(clientes_afectados AS DOUBLE) AS v
  FROM gold WHERE clientes_afectados IS NOT NULL
  UNION ALL
  SELECT accion_recomendada, 'tiempo_resolucion_min', CAST(tiempo_resolucion_min AS DOUBLE)
  FROM gold WHERE tiempo_resolucion_min IS NOT NULL
), q AS (
  SELECT accion_recomendada, columna, quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS mediana, quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY 1, 2
)
SELECT q.accion_recomendada, q.columna, q1, mediana, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS bigote_inf,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS bigote_sup,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_atipicos
FROM q JOIN long USING (accion_recomendada, columna)
GROUP BY q.accion_recomendada, q.columna, q1, mediana, q3
ORDER BY 1, 2
"""

RULE_CONFIDENCE_SQL = GOLD_CTE + """
SELECT count(*) FILTER (WHERE falla_simultanea_nodo_arpon) AS n_falla,
  CAST(count(*) FILTER (WHERE falla_simultanea_nodo_arpon AND accion_recomendada = 'TECNICO_URGENTE') AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE falla_simultanea_nodo_arpon), 0) AS p_urgente_dado_falla,
  count(*) FILTER (WHERE flag_en_bateria AND nodos_sector_en_bateria >= 2
                   AND correlacion_grafica_monitoreo AND falla_simultanea_nodo_arpon = FALSE) AS n_regla,
  CAST(count(*) FILTER (WHERE flag_en_bateria AND nodos_sector_en_bateria >= 2
                   AND correlacion_grafica_monitoreo AND falla_simultanea_nodo_arpon = FALSE
                   AND accion_recomendada = 'ESPERAR_AUTORRESTABLECIMIENTO') AS DOUBLE)
    / NULLIF(count(*) FILTER (WHERE flag_en_bateria AND nodos_sector_en_bateria >= 2
                   AND correlacion_grafica_monitoreo AND falla_simultanea_nodo_arpon = FALSE), 0)
    AS p_espera_dada_regla
FROM gold
"""

_CORR_VARS = PROFILE_NUMERIC + FLAG_FEATURES
_CORR_LONG = " UNION ALL ".join(
    f"SELECT {i} AS i, '{c}' AS name FROM (SELECT 1)" for i, c in enumerate(_CORR_VARS))


def _val(c: str) -> str:
    return f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"


CORRELATION_MATRIX_SQL = GOLD_CTE + ", v AS (SELECT " + ", ".join(
    f"{_val(c)} AS {c}" for c in _CORR_VARS) + " FROM gold)\nSELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, "
    + (f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
       if a == b else
       f"CASE WHEN stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
       f"AND stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
       f"THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END")
    + " AS r FROM v" for a in _CORR_VARS for b in _CORR_VARS) + ")"

ELEMENT_HISTORY_SQL = GOLD_CTE + f"""
SELECT tecnologia, CASE tecnologia WHEN 'HFC' THEN cmts WHEN 'GPON' THEN olt END AS elemento,
  count(*) AS n_fallas,
  {rr('count(*) FILTER (WHERE restablecio_autonomo)', 'count(*)', 3)} AS pct_autorrestablecimiento,
  max(hora_caida) AS ultima_caida
FROM silver GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""

NOTIFICATION_FLAG_SQL = GOLD_CTE + """
SELECT ticket, requiere_notificacion,
  (nodo_vip OR clientes_afectados > 2000 OR impacto IN ('Alto', 'Critico')
   OR urgencia IN ('Alta', 'Critica')) AS requiere_calculada,
  requiere_notificacion IS DISTINCT FROM
  (nodo_vip OR clientes_afectados > 2000 OR impacto IN ('Alto', 'Critico')
   OR urgencia IN ('Alta', 'Critica')) AS difiere
FROM gold
"""

_HIST = ["clientes_afectados", "elementos_afectados", "tiempo_resolucion_min",
         "delta_correlacion_min", "fuente_voltaje", "nodos_sector_en_bateria",
         "pct_autorrestablecimiento_sector", "n_fallas_sector"]
HISTOGRAM_SQL = GOLD_CTE + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS columna, CAST({c} AS DOUBLE) AS x FROM gold "
    f"WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in _HIST) + """),
e AS (SELECT columna, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
        CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM long GROUP BY columna),
b AS (SELECT long.columna, CASE WHEN x = hi THEN 29
        ELSE least(29, greatest(0, CAST(floor((x - lo) / ((hi - lo) / 30)) AS INTEGER))) END AS bin
      FROM long JOIN e USING (columna)),
c AS (SELECT columna, bin, count(*) AS cantidad FROM b GROUP BY 1, 2)
SELECT e.columna, g.bin, e.lo + g.bin * ((e.hi - e.lo) / 30) AS desde,
  e.lo + (g.bin + 1) * ((e.hi - e.lo) / 30) AS hasta, CAST(coalesce(c.cantidad, 0) AS BIGINT) AS cantidad
FROM e CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(30)) g
LEFT JOIN c ON c.columna = e.columna AND c.bin = g.bin
"""

PREVIEW_LAYER_SQL = GOLD_CTE + "SELECT * FROM gold ORDER BY " + ", ".join(
    f"{c} NULLS FIRST" for c in GOLD_NAMES) + " LIMIT 20"

PRIOR_SOLUTIONS_SQL = GOLD_CTE + """, t AS (
  SELECT DISTINCT ticket, cable_padre, hora_caida FROM silver WHERE cable_padre IS NOT NULL
), c AS (
  SELECT DISTINCT cable_padre, ticket AS previo_ticket, hora_restablecimiento AS previo_cierre,
    solucion_aplicada AS previo_solucion
  FROM silver WHERE cable_padre IS NOT NULL AND hora_restablecimiento IS NOT NULL
), ranked AS (
  SELECT t.ticket, t.hora_caida, c.previo_ticket, c.previo_solucion, c.previo_cierre,
    row_number() OVER (PARTITION BY t.ticket, t.cable_padre, t.hora_caida
      ORDER BY c.previo_cierre DESC, c.previo_ticket NULLS FIRST, c.previo_solucion NULLS FIRST) AS rango
  FROM t JOIN c ON c.cable_padre = t.cable_padre AND c.previo_ticket <> t.ticket
    AND c.previo_cierre < t.hora_caida
)
SELECT ticket, hora_caida, previo_ticket, previo_solucion, previo_cierre, CAST(rango AS INTEGER) AS rango
FROM ranked WHERE rango <= 3
"""

PRIOR_SECTOR_HISTORY_SQL = GOLD_CTE + f""", t AS (
  SELECT row_number() OVER () AS rid, ticket, cable_padre, hora_caida FROM silver
)
SELECT t.ticket, t.cable_padre, t.hora_caida,
  count(h.ticket) AS n_previas_sector,
  {rr('count(h.ticket) FILTER (WHERE h.restablecio_autonomo)', 'count(h.ticket)', 3)} AS pct_autorres_previo
FROM t LEFT JOIN silver h
  ON h.cable_padre IS NOT DISTINCT FROM t.cable_padre
 AND h.hora_restablecimiento < t.hora_caida
GROUP BY t.rid, t.ticket, t.cable_padre, t.hora_caida
"""

SECTOR_RECURRENCE_SQL = GOLD_CTE + f""", t AS (
  SELECT row_number() OVER () AS rid, ticket, cable_padre, region, hora_caida
  FROM silver WHERE cable_padre IS NOT NULL
), flags AS (
  SELECT t.rid, t.region,
    count(o.hora_caida) FILTER (WHERE o.hora_caida < t.hora_caida
                                  AND o.hora_caida >= t.hora_caida - INTERVAL 7 DAY) AS n
  FROM t LEFT JOIN silver o ON o.cable_padre = t.cable_padre
  GROUP BY t.rid, t.region
)
SELECT region, count(*) AS n_tickets, count(*) FILTER (WHERE n > 0) AS n_recurrentes,
  {rr('100 * count(*) FILTER (WHERE n > 0)', 'count(*)', 2)} AS pct_recurrentes
FROM flags GROUP BY region
ORDER BY pct_recurrentes DESC, region NULLS FIRST
"""
