"""Reference SQL (DuckDB dialect) for the outage-report jobs."""

GEO_INDEX_SQL = """
SELECT CAST(row_number() OVER (ORDER BY region COLLATE "binary", ciudad COLLATE "binary",
       departamento COLLATE "binary") - 1 AS INTEGER) AS geo_idx, region, departamento, ciudad
FROM geography
"""

INDEX_GEOGRAPHY_SQL = GEO_INDEX_SQL

ATTACH_GEOGRAPHY_SQL = f"""
SELECT r.report_id, r.geo_idx, g.region, g.departamento, g.ciudad
FROM outage_reports r JOIN ({GEO_INDEX_SQL}) g ON g.geo_idx = r.geo_idx
"""


def _label(code: str, labels: list[str]) -> str:
    arr = ", ".join(f"'{x}'" for x in labels)
    return f"CASE WHEN {code} >= 0 AND {code} < {len(labels)} THEN [{arr}][{code} + 1] END"


DECODE_REPORT_LABELS_SQL = f"""
SELECT report_id,
  {_label('impacto_cod', ['Bajo', 'Medio', 'Alto', 'Critico'])} AS impacto,
  {_label('urgencia_cod', ['Baja', 'Media', 'Alta', 'Critica'])} AS urgencia,
  {_label('territorio_cod', ['Urbano', 'Rural', 'Periurbano'])} AS territorialidad,
  {_label('tecnologia_cod', ['HFC', 'GPON'])} AS tecnologia
FROM outage_reports
"""


def _pad(expr: str, width: int) -> str:
    return f"lpad(CAST({expr} AS VARCHAR), CAST(greatest({width}, length(CAST({expr} AS VARCHAR))) AS INTEGER), '0')"


FORMAT_REPORT_IDENTIFIERS_SQL = f"""
SELECT r.report_id,
  'TKT-' || {_pad('r.report_id', 6)} AS ticket,
  'CP_' || substr(g.region, 1, 3) || '_' || {_pad('r.sector_no', 3)} AS cable_padre,
  CASE WHEN r.tecnologia_cod = 0 THEN 'CMTS_' || substr(g.region, 1, 3) || '_' || {_pad('r.equipo_no', 2)} END AS cmts,
  CASE WHEN r.tecnologia_cod = 1 THEN 'OLT_' || substr(g.region, 1, 3) || '_' || {_pad('r.equipo_no', 2)} END AS olt,
  'GE0/' || CAST(r.if_slot AS VARCHAR) || '/' || CAST(r.if_puerto AS VARCHAR) AS interfaz,
  'CH_' || {_pad('r.hijo_no', 3)} AS cable_hijo,
  'TEC_' || {_pad('r.tecnico_no', 3)} AS tecnico_asignado,
  'INC' || CAST(r.itsm_no AS VARCHAR) AS itsm_servicenow,
  'WO-' || CAST(r.wo_no AS VARCHAR) AS workorder_salesforce,
  CASE r.tecnologia_cod WHEN 0 THEN 'CACTI' WHEN 1 THEN 'ZABBIX' END AS fuente_monitoreo,
  'GRP_NOC_' || g.region AS grupo_whatsapp
FROM outage_reports r JOIN ({GEO_INDEX_SQL}) g ON g.geo_idx = r.geo_idx
"""

RESTORATION_TIME_SQL = """
SELECT report_id, hora_caida, duracion_min,
  hora_caida + to_minutes(CAST(duracion_min AS BIGINT)) AS hora_restablecimiento
FROM outage_reports
"""

RESOLUTION_OUTCOME_SQL = """
SELECT report_id,
  CASE WHEN falla_simultanea THEN 'TECNICO_URGENTE'
       WHEN tecnologia_cod = 0 AND corte_electrico AND nodos_bateria >= 2 AND correlacion
       THEN 'ESPERAR_AUTORRESTABLECIMIENTO' ELSE 'DESPACHAR_CUADRILLA' END AS accion_recomendada,
  CASE WHEN falla_simultanea THEN 'TECNICO_URGENTE'
       WHEN tecnologia_cod = 0 AND corte_electrico AND nodos_bateria >= 2 AND correlacion
       THEN 'AUTORRESTABLECIMIENTO' ELSE 'CUADRILLA' END AS forma_resolucion,
  CASE WHEN falla_simultanea THEN FALSE
       WHEN tecnologia_cod = 0 AND corte_electrico AND nodos_bateria >= 2 AND correlacion
       THEN TRUE ELSE FALSE END AS restablecio_autonomo
FROM outage_reports
"""
