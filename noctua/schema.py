"""Column contracts of the landing export and of the three medallion layers.

Names and label values stay in Spanish because they are the data contract that
upstream exports and downstream dashboards share.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landing/bronze columns in export order with their bronze types.
BRONZE_COLUMNS: list[tuple[str, str]] = [
    ("ticket", "string"),
    ("region", "string"),
    ("departamento", "string"),
    ("ciudad", "string"),
    ("territorialidad", "string"),
    ("itsm_servicenow", "string"),
    ("workorder_salesforce", "string"),
    ("clientes_afectados", "int"),
    ("tecnologia", "string"),
    ("cantidad_nodos", "int"),
    ("cantidad_arpones", "int"),
    ("cmts", "string"),
    ("olt", "string"),
    ("interfaz", "string"),
    ("cable_padre", "string"),
    ("cable_hijo", "string"),
    ("nodo_vip", "boolean"),
    ("impacto", "string"),
    ("urgencia", "string"),
    ("grupo_whatsapp", "string"),
    ("descripcion", "string"),
    ("resumen", "string"),
    ("tecnico_asignado", "string"),
    ("avances", "string"),
    ("adjuntos", "int"),
    ("existe_en_cacti", "boolean"),
    ("fuente_voltaje", "double"),
    ("fuente_amperaje", "double"),
    ("flag_en_bateria", "boolean"),
    ("nodos_sector_en_bateria", "int"),
    ("forma_resolucion", "string"),
    ("restablecio_autonomo", "boolean"),
    ("hora_caida", "timestamp"),
    ("hora_restablecimiento", "timestamp"),
    ("fuente_monitoreo", "string"),
    ("correlacion_grafica_monitoreo", "boolean"),
    ("delta_correlacion_min", "int"),
    ("falla_simultanea_nodo_arpon", "boolean"),
    ("solucion_aplicada", "string"),
    ("tiempo_resolucion_min", "int"),
    ("requiere_notificacion", "boolean"),
    ("accion_recomendada", "string"),
]

LANDING_NAMES: list[str] = [name for name, _ in BRONZE_COLUMNS]

# Every landing column arrives as text; no schema inference.
LANDING_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in LANDING_NAMES])

SILVER_NAMES: list[str] = [
    "ticket", "region", "departamento", "ciudad", "territorialidad",
    "tecnologia", "cantidad_nodos", "cantidad_arpones", "elementos_afectados",
    "cmts", "olt", "interfaz", "cable_padre", "cable_hijo", "nodo_vip",
    "impacto", "urgencia", "clientes_afectados", "existe_en_cacti",
    "fuente_monitoreo", "fuente_voltaje", "fuente_amperaje", "flag_en_bateria",
    "nodos_sector_en_bateria", "correlacion_grafica_monitoreo",
    "delta_correlacion_min", "falla_simultanea_nodo_arpon",
    "restablecio_autonomo", "forma_resolucion", "solucion_aplicada",
    "hora_caida", "hora_restablecimiento", "tiempo_resolucion_min",
    "requiere_notificacion", "grupo_whatsapp",
]

GOLD_NAMES: list[str] = [
    "ticket", "region", "ciudad", "tecnologia", "elementos_afectados",
    "cantidad_nodos", "cantidad_arpones", "nodo_vip", "impacto", "urgencia",
    "clientes_afectados", "existe_en_cacti", "fuente_monitoreo",
    "fuente_voltaje", "fuente_amperaje", "flag_en_bateria",
    "nodos_sector_en_bateria", "correlacion_grafica_monitoreo",
    "delta_correlacion_min", "falla_simultanea_nodo_arpon",
    "tiempo_resolucion_min", "requiere_notificacion", "cable_padre",
    "pct_autorrestablecimiento_sector", "n_fallas_sector", "forma_resolucion",
    "accion_recomendada",
]

QUEUE_NAMES: list[str] = [
    "ticket", "grupo_whatsapp", "prioridad", "accion_recomendada", "region",
    "ciudad", "tecnologia", "clientes_afectados", "impacto", "urgencia",
    "nodo_vip", "flag_en_bateria", "n_fallas_sector", "tiempo_resolucion_min",
    "motivo_notificacion", "mensaje",
]

AUDIT_NAMES: list[str] = [
    "ticket", "grupo", "prioridad", "status_envio", "error_msg", "ts_envio_utc",
]
AUDIT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in AUDIT_NAMES])

# Recommended actions, resolution forms and label vocabularies.
DISPATCH = "DESPACHAR_CUADRILLA"
WAIT = "ESPERAR_AUTORRESTABLECIMIENTO"
URGENT = "TECNICO_URGENTE"
ACTIONS: list[str] = [DISPATCH, WAIT, URGENT]

# Gold inputs grouped as the profiling and model code uses them.
NUMERIC_FEATURES: list[str] = [
    "elementos_afectados", "cantidad_nodos", "cantidad_arpones",
    "clientes_afectados", "fuente_voltaje", "fuente_amperaje",
    "nodos_sector_en_bateria", "delta_correlacion_min", "tiempo_resolucion_min",
    "pct_autorrestablecimiento_sector", "n_fallas_sector",
]
FLAG_FEATURES: list[str] = [
    "nodo_vip", "existe_en_cacti", "flag_en_bateria",
    "correlacion_grafica_monitoreo", "falla_simultanea_nodo_arpon",
    "requiere_notificacion",
]
CATEGORICAL_FEATURES: list[str] = [
    "region", "tecnologia", "impacto", "urgencia", "fuente_monitoreo",
]
# Profiling order of the numeric columns (customers first, as dashboards show them).
PROFILE_NUMERIC: list[str] = [
    "clientes_afectados", "elementos_afectados", "cantidad_nodos",
    "cantidad_arpones", "fuente_voltaje", "fuente_amperaje",
    "nodos_sector_en_bateria", "delta_correlacion_min", "tiempo_resolucion_min",
    "pct_autorrestablecimiento_sector", "n_fallas_sector",
]
