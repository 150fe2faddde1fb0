"""Bronze typing, silver cleaning and gold decisions: boundary rows built in
the test, layer oracles over the data folder, and the batch job's laws."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from noctua.config import NocConfig
from noctua.operators import medallion_sql
from noctua.operators.medallion import build_gold, build_silver, cast_bronze
from noctua.plans import medallion
from noctua.schema import GOLD_NAMES, LANDING_NAMES, SILVER_NAMES
from noctua.sources.tables import table_comment
from tests.conftest import assert_same_rows

BASE = {
    "ticket": "TKT-000001", "region": "CAPITAL", "departamento": "Distrito Central",
    "ciudad": "Ventisca", "territorialidad": "Urbano", "clientes_afectados": "500",
    "tecnologia": "HFC", "cantidad_nodos": "3", "cantidad_arpones": "0",
    "cmts": "CMTS_CAP_01", "cable_padre": "CP_CAP_001", "nodo_vip": "False",
    "impacto": "Bajo", "urgencia": "Baja", "existe_en_cacti": "True",
    "fuente_voltaje": "54.0", "fuente_amperaje": "5.0", "flag_en_bateria": "False",
    "nodos_sector_en_bateria": "0", "forma_resolucion": "CUADRILLA",
    "restablecio_autonomo": "False", "hora_caida": "2026-01-01 10:00:00",
    "hora_restablecimiento": "2026-01-01 12:00:00", "fuente_monitoreo": "CACTI",
    "correlacion_grafica_monitoreo": "False", "delta_correlacion_min": "30",
    "falla_simultanea_nodo_arpon": "False", "tiempo_resolucion_min": "120",
    "requiere_notificacion": "False",
}


def landing(spark, *changes):
    rows = []
    for i, change in enumerate(changes):
        row = {c: None for c in LANDING_NAMES}
        row.update(BASE)
        row["ticket"] = f"TKT-{i + 1:06d}"
        row.update(change)
        rows.append(tuple(row[c] for c in LANDING_NAMES))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LANDING_NAMES))


def test_lenient_typing(spark):
    df = cast_bronze(landing(spark,
                             {"nodo_vip": " yes ", "clientes_afectados": " +12 ",
                              "fuente_voltaje": "nan", "hora_caida": "2026-01-02T03:04:05"},
                             {"nodo_vip": "si", "clientes_afectados": "N/A",
                              "fuente_voltaje": "-Infinity", "hora_caida": "31/02/2026 25:61"},
                             {"nodo_vip": "0", "clientes_afectados": "99999999999",
                              "fuente_voltaje": "1e3", "hora_caida": "2026-02-30 10:00:00"},
                             {"ticket": "", "cantidad_nodos": "1.5", "fuente_voltaje": "1.5d",
                              "hora_caida": "2026-01-01"}))
    assert len(df.columns) == 42
    rows = df.collect()
    first, second, third, fourth = rows
    assert (first["nodo_vip"], first["clientes_afectados"]) == (True, 12)
    assert first["fuente_voltaje"] != first["fuente_voltaje"]
    assert first["hora_caida"] == datetime(2026, 1, 2, 3, 4, 5)
    assert (second["nodo_vip"], second["clientes_afectados"]) == (None, None)
    assert second["fuente_voltaje"] == float("-inf") and second["hora_caida"] is None
    assert (third["nodo_vip"], third["clientes_afectados"]) == (False, None)
    assert third["fuente_voltaje"] == 1000.0 and third["hora_caida"] is None
    assert fourth["ticket"] is None and fourth["cantidad_nodos"] is None
    assert fourth["fuente_voltaje"] is None and fourth["hora_caida"] is None


def test_strict_typing_fails_on_bad_text(spark):
    df = cast_bronze(landing(spark, {"clientes_afectados": "N/A"}), strict=True)
    with pytest.raises(Exception):
        df.collect()
    ok = cast_bronze(landing(spark, {"clientes_afectados": ""}), strict=True).collect()
    assert ok[0]["clientes_afectados"] is None


def test_quality_filter_boundaries(spark):
    dropped = [{"ticket": None}, {"tecnologia": "hfc"}, {"tecnologia": "Gpon "},
               {"hora_restablecimiento": None}, {"hora_restablecimiento": "2026-01-01 09:59:00"},
               {"fuente_voltaje": None}, {"fuente_voltaje": "-1"}, {"fuente_amperaje": "-0.5"}]
    kept = [{"hora_restablecimiento": "2026-01-01 10:00:00"}, {"fuente_voltaje": "0"},
            {"ticket": "TKT-REPEAT"}, {"ticket": "TKT-REPEAT"}, {"fuente_voltaje": "NaN"}]
    silver = build_silver(cast_bronze(landing(spark, *dropped, *kept)))
    assert silver.count() == len(kept)
    assert silver.columns == SILVER_NAMES


def test_silver_derivations(spark):
    silver = build_silver(cast_bronze(landing(
        spark,
        {"impacto": "cRITICO", "fuente_voltaje": "0"},
        {"impacto": "Crítico ", "fuente_voltaje": "0.01"},
        {"urgencia": "ALTA media", "fuente_voltaje": "49.99"},
        {"fuente_voltaje": "50", "hora_restablecimiento": "2026-01-01 10:00:59"},
        {"tecnologia": "GPON", "fuente_voltaje": "45", "cantidad_arpones": "4",
         "hora_restablecimiento": "2026-01-01 10:01:59"},
        {"fuente_voltaje": "NaN", "cantidad_arpones": None}))).orderBy("ticket").collect()
    assert [r["flag_en_bateria"] for r in silver] == [False, True, True, False, False, False]
    assert silver[0]["impacto"] == "Critico"
    assert silver[1]["impacto"] == "Crítico "
    assert silver[2]["urgencia"] == "Alta Media"
    assert silver[3]["tiempo_resolucion_min"] == 0
    assert silver[4]["tiempo_resolucion_min"] == 1
    assert silver[4]["elementos_afectados"] == 7
    assert silver[5]["elementos_afectados"] is None


def test_gold_sector_statistics_and_rule(spark):
    sixteen = [{"cable_padre": "CP_X", "restablecio_autonomo": "True" if i == 0 else "False"}
               for i in range(16)]
    pair = [{"cable_padre": "CP_Y", "restablecio_autonomo": "True"},
            {"cable_padre": "CP_Y", "restablecio_autonomo": None}]
    null_sector = [{"cable_padre": None}, {"cable_padre": None}]
    rules = [
        {"cable_padre": "CP_R", "falla_simultanea_nodo_arpon": "True", "fuente_voltaje": "45",
         "nodos_sector_en_bateria": "3", "correlacion_grafica_monitoreo": "True"},
        {"cable_padre": "CP_R", "fuente_voltaje": "45", "nodos_sector_en_bateria": "1",
         "correlacion_grafica_monitoreo": "True"},
        {"cable_padre": "CP_R", "fuente_voltaje": "45", "nodos_sector_en_bateria": "2",
         "correlacion_grafica_monitoreo": "True"},
        {"cable_padre": "CP_R", "falla_simultanea_nodo_arpon": None,
         "nodos_sector_en_bateria": None, "correlacion_grafica_monitoreo": None},
    ]
    gold = build_gold(build_silver(cast_bronze(landing(spark, *sixteen, *pair, *null_sector,
                                                        *rules))))
    assert gold.columns == GOLD_NAMES
    by_sector = {r["cable_padre"]: r for r in gold.collect()}
    assert by_sector["CP_X"]["pct_autorrestablecimiento_sector"] == 0.063
    assert by_sector["CP_X"]["n_fallas_sector"] == 16
    assert by_sector["CP_Y"]["pct_autorrestablecimiento_sector"] == 0.5
    assert by_sector[None]["n_fallas_sector"] == 2
    actions = [r["accion_recomendada"] for r in gold.filter(F.col("cable_padre") == "CP_R")
               .orderBy("ticket").collect()]
    assert actions == ["TECNICO_URGENTE", "DESPACHAR_CUADRILLA",
                       "ESPERAR_AUTORRESTABLECIMIENTO", "DESPACHAR_CUADRILLA"]


@pytest.mark.parametrize("job,sql", [
    (medallion.bronze_tickets, medallion_sql.BUILD_BRONZE_SQL),
    (medallion.silver_tickets, medallion_sql.BUILD_SILVER_SQL),
    (medallion.gold_tickets, medallion_sql.BUILD_GOLD_SQL),
], ids=["bronze", "silver", "gold"])
def test_layers_match_reference_sql(spark, mid_root, job, sql):
    assert_same_rows(job(spark, mid_root), sql, mid_root)


def test_layers_on_odd_rows(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(medallion.gold_tickets(spark, odd), medallion_sql.BUILD_GOLD_SQL, odd)


def test_run_medallion_is_repeatable(spark, small_root):
    cfg = NocConfig(bronze_db="b_run", silver_db="s_run", gold_db="g_run")
    first = {r["capa"]: (r["filas"], r["columnas"]) for r in
             medallion.run_medallion(spark, small_root, cfg).collect()}
    gold_once = spark.table(cfg.qualified("gold")).collect()
    second = {r["capa"]: (r["filas"], r["columnas"]) for r in
              medallion.run_medallion(spark, small_root, cfg).collect()}
    assert first == second
    assert first["bronze"][1] == 42 and first["silver"][1] == 35 and first["gold"][1] == 27
    assert first["gold"][0] == first["silver"][0] <= first["bronze"][0]
    assert sorted(map(tuple, gold_once)) == sorted(map(tuple, spark.table(cfg.qualified("gold")).collect()))
    assert cfg.qualified("bronze") in table_comment(spark, cfg.qualified("silver"))
    assert cfg.qualified("silver") in table_comment(spark, cfg.qualified("gold"))
    assert spark.catalog.tableExists(cfg.qualified("queue"))
