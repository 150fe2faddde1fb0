"""Reference SQL (DuckDB dialect) for bronze, silver and gold over the
``ticket_landing`` table, used to cross-check the Spark plans.

``GOLD_CTE`` is a WITH-clause prefix defining ``bronze``, ``silver`` and
``gold``; statements that start from gold append their own SELECT to it.
"""

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _txt(c: str) -> str:
    return f"NULLIF({c}, '')"


def _int(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _dbl(c: str) -> str:
    t = _TRIM.format(c=c)
    return (f"CASE WHEN lower({t}) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) "
            f"WHEN lower({t}) IN ('infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE) "
            f"WHEN lower({t}) = '-infinity' THEN CAST('-Infinity' AS DOUBLE) "
            f"WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _bool(c: str) -> str:
    t = f"lower({_TRIM.format(c=c)})"
    return (f"CASE WHEN {t} IN ('true', 't', 'yes', 'y', '1') THEN TRUE "
            f"WHEN {t} IN ('false', 'f', 'no', 'n', '0') THEN FALSE END")


def _ts(c: str) -> str:
    t = _TRIM.format(c=c)
    return (f"CASE WHEN regexp_full_match({t}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,9}})?)?') "
            f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END")


_KINDS = {"string": _txt, "int": _int, "double": _dbl, "boolean": _bool, "timestamp": _ts}

_BRONZE_TYPES = [
    ("ticket", "string"), ("region", "string"), ("departamento", "string"),
    ("ciudad", "string"), ("territorialidad", "string"), ("itsm_servicenow", "string"),
    ("workorder_salesforce", "string"), ("clientes_afectados", "int"),
    ("tecnologia", "string"), ("cantidad_nodos", "int"), ("cantidad_arpones", "int"),
    ("cmts", "string"), ("olt", "string"), ("interfaz", "string"),
    ("cable_padre", "string"), ("cable_hijo", "string"), ("nodo_vip", "boolean"),
    ("impacto", "string"), ("urgencia", "string"), ("grupo_whatsapp", "string"),
    ("descripcion", "string"), ("resumen", "string"), ("tecnico_asignado", "string"),
    ("avances", "string"), ("adjuntos", "int"), ("existe_en_cacti", "boolean"),
    ("fuente_voltaje", "double"), ("fuente_amperaje", "double"),
    ("flag_en_bateria", "boolean"), ("nodos_sector_en_bateria", "int"),
    ("forma_resolucion", "string"), ("restablecio_autonomo", "boolean"),
    ("hora_caida", "timestamp"), ("hora_restablecimiento", "timestamp"),
    ("fuente_monitoreo", "string"), ("correlacion_grafica_monitoreo", "boolean"),
    ("delta_correlacion_min", "int"), ("falla_simultanea_nodo_arpon", "boolean"),
    ("solucion_aplicada", "string"), ("tiempo_resolucion_min", "int"),
    ("requiere_notificacion", "boolean"), ("accion_recomendada", "string"),
]

# First letter of each space-separated word upper-cased, the rest lower-cased.
_INITCAP = ("array_to_string(list_transform(string_split(lower({c}), ' '), "
            "lambda w: upper(w[1:1]) || w[2:]), ' ')")

BRONZE_SQL = "SELECT " + ",\n  ".join(
    f"{_KINDS[k](n)} AS {n}" for n, k in _BRONZE_TYPES) + "\nFROM ticket_landing"

SILVER_SQL = f"""
SELECT ticket, region, departamento, ciudad, territorialidad, tecnologia,
  cantidad_nodos, cantidad_arpones,
  TRY_CAST(CAST(cantidad_nodos AS BIGINT) + cantidad_arpones AS INTEGER) AS elementos_afectados,
  cmts, olt, interfaz, cable_padre, cable_hijo, nodo_vip,
  {_INITCAP.format(c='impacto')} AS impacto,
  {_INITCAP.format(c='urgencia')} AS urgencia,
  clientes_afectados, existe_en_cacti, fuente_monitoreo, fuente_voltaje, fuente_amperaje,
  (tecnologia = 'HFC' AND fuente_voltaje > 0 AND fuente_voltaje < 50) AS flag_en_bateria,
  nodos_sector_en_bateria, correlacion_grafica_monitoreo, delta_correlacion_min,
  falla_simultanea_nodo_arpon, restablecio_autonomo, forma_resolucion, solucion_aplicada,
  hora_caida, hora_restablecimiento,
  CAST((epoch_us(hora_restablecimiento) // 1000000 - epoch_us(hora_caida) // 1000000) // 60
       AS INTEGER) AS tiempo_resolucion_min,
  requiere_notificacion, grupo_whatsapp
FROM bronze
WHERE ticket IS NOT NULL AND tecnologia IN ('HFC', 'GPON')
  AND hora_restablecimiento >= hora_caida
  AND fuente_voltaje >= 0 AND fuente_amperaje >= 0
"""

GOLD_SQL = """
SELECT ticket, region, ciudad, tecnologia, elementos_afectados, cantidad_nodos,
  cantidad_arpones, nodo_vip, impacto, urgencia, clientes_afectados, existe_en_cacti,
  fuente_monitoreo, fuente_voltaje, fuente_amperaje, flag_en_bateria,
  nodos_sector_en_bateria, correlacion_grafica_monitoreo, delta_correlacion_min,
  falla_simultanea_nodo_arpon, tiempo_resolucion_min, requiere_notificacion, cable_padre,
  CAST((2000 * count(*) FILTER (WHERE restablecio_autonomo) OVER s + count(*) OVER s)
       // (2 * count(*) OVER s) AS DOUBLE) / 1000 AS pct_autorrestablecimiento_sector,
  CAST(count(*) OVER s AS INTEGER) AS n_fallas_sector,
  forma_resolucion,
  CASE WHEN falla_simultanea_nodo_arpon THEN 'TECNICO_URGENTE'
       WHEN flag_en_bateria AND nodos_sector_en_bateria >= 2
            AND correlacion_grafica_monitoreo THEN 'ESPERAR_AUTORRESTABLECIMIENTO'
       ELSE 'DESPACHAR_CUADRILLA' END AS accion_recomendada
FROM silver
WINDOW s AS (PARTITION BY cable_padre)
"""

GOLD_CTE = (f"WITH bronze AS ({BRONZE_SQL}),\nsilver AS ({SILVER_SQL}),\n"
            f"gold AS ({GOLD_SQL})\n")

BUILD_BRONZE_SQL = f"WITH bronze AS ({BRONZE_SQL}) SELECT * FROM bronze"
BUILD_SILVER_SQL = GOLD_CTE + "SELECT * FROM silver"
BUILD_GOLD_SQL = GOLD_CTE + "SELECT * FROM gold"
