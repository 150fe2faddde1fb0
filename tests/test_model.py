"""Classifier jobs: split proportions, preprocessing laws, acceptance floors
on held-out rows, versioned save and reload."""

import math

import pytest
from pyspark.sql import functions as F

from noctua.config import NocConfig
from noctua.operators import model as ml
from noctua.plans import model
from noctua.plans.medallion import gold_tickets


TREES = 40


@pytest.fixture(scope="module")
def cfg(scratch):
    import os
    return NocConfig(gold_db="model_tests", model_root=os.path.join(scratch, "models"))


def test_stratified_split_quotas(spark, small_root):
    split = model.stratified_split(spark, small_root).cache()
    n = split.count()
    test_rows = split.filter(F.col("conjunto") == "test").count()
    assert test_rows == math.ceil(0.25 * n)
    per = {r["accion_recomendada"]: (r["n"], r["t"]) for r in split.groupBy("accion_recomendada")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("conjunto") == "test").alias("t"))
           .collect()}
    for total, tests in per.values():
        assert math.floor(0.25 * total) - 1 <= tests <= math.ceil(0.25 * total) + 1
    again = model.stratified_split(spark, small_root)
    assert sorted(split.collect()) == sorted(again.collect())


def test_standardize_law(spark, small_root):
    z = model.standardize_features(spark, small_root).filter(F.col("conjunto") == "train")
    stats = z.agg(F.avg("z_clientes_afectados").alias("m"),
                  F.stddev_pop("z_clientes_afectados").alias("s")).first()
    assert abs(stats["m"]) < 1e-9 and abs(stats["s"] - 1) < 1e-9


def test_one_hot_unseen_has_no_index(spark):
    df = spark.createDataFrame(
        [("T1", "train", "CAPITAL"), ("T2", "train", "LLANOS"), ("T3", "test", "ORIENTE"),
         ("T4", "test", None)], "ticket string, conjunto string, region string")
    rows = {r["ticket"]: r for r in ml.one_hot_categories(df, ["region"]).collect()}
    assert rows["T1"]["indice"] == 0 and rows["T2"]["indice"] == 1
    assert rows["T3"]["indice"] is None and rows["T4"]["indice"] is None
    assert {r["n_categorias"] for r in rows.values()} == {2}


def test_class_weights_law(spark, small_root):
    w = model.class_weights(spark, small_root).collect()
    total = sum(r["n_clase"] for r in w)
    assert abs(sum(r["n_clase"] * r["peso"] for r in w) - total) < 1e-6


def test_train_score_and_roundtrip(spark, small_root, cfg):
    metrics = model.train_action_model(spark, small_root, cfg, num_trees=TREES).first()
    n_gold = gold_tickets(spark, small_root, cfg).count()
    assert metrics["n_train"] + metrics["n_test"] == n_gold
    assert metrics["recall_despachar"] >= 0.95 and metrics["f1_macro"] >= 0.95
    scored = model.score_tickets(spark, small_root, cfg)
    joined = scored.join(gold_tickets(spark, small_root, cfg).select("ticket", "accion_recomendada")
                         .dropDuplicates(["ticket"]), "ticket")
    agree = joined.agg(F.avg((F.col("accion_predicha") == F.col("accion_recomendada")).cast("double"))).first()[0]
    assert agree >= 0.95
    trip = model.model_roundtrip(spark, small_root, cfg).first()
    assert trip["version_cargada"] == trip["version_guardada"] == metrics["version"] + 1
    assert trip["n_iguales"] == trip["n_filas"] == n_gold
    top = model.feature_importance(spark, small_root, cfg).collect()
    assert len(top) == 20 and [r["rango"] for r in top] == list(range(1, 21))
    assert [r["importancia"] for r in top] == sorted((r["importancia"] for r in top), reverse=True)
    guarded = model.guard_wait(spark, small_root, cfg)
    assert guarded.filter((F.col("accion_final") == "ESPERAR_AUTORRESTABLECIMIENTO")
                          & (F.col("probabilidad") < 0.9)).count() == 0


def test_load_without_versions_fails(spark, scratch):
    import os
    with pytest.raises(FileNotFoundError):
        model.load_model(spark, os.path.join(scratch, "no-models-here"))


def test_open_ticket_model_holds_out_well_and_scores_open_rows(spark, small_root, cfg):
    _, metrics, _ = model.fit_open_ticket_model(spark, small_root, cfg, TREES)
    m = metrics.first()
    assert m["recall_despachar"] >= 0.95 and m["f1_macro"] >= 0.9
    scored = model.score_open_tickets(spark, small_root, cfg, TREES)
    open_rows = model.open_tickets(spark, small_root, cfg)
    assert scored.count() == open_rows.count() > 0
    assert scored.filter(~F.col("accion_predicha").isin(
        "DESPACHAR_CUADRILLA", "ESPERAR_AUTORRESTABLECIMIENTO", "TECNICO_URGENTE")).count() == 0
    assert scored.filter((F.col("probabilidad") < 0) | (F.col("probabilidad") > 1)).count() == 0


def test_importance_names_the_input_that_decides(spark, small_root, scratch):
    # Made up for the test: the action follows from one input alone.
    gold = gold_tickets(spark, small_root).withColumn("accion_recomendada", F.when(
        F.col("region") == "LLANOS", "ESPERAR_AUTORRESTABLECIMIENTO").otherwise("DESPACHAR_CUADRILLA"))
    fitted = ml.action_pipeline(num_trees=10, max_depth=4).fit(ml.model_inputs(ml.with_class_weight(gold)))
    cfg = NocConfig(model_root=f"{scratch}/importance")
    model.save_model(spark, fitted, model.model_dir(spark, cfg))
    assert model.feature_importance(spark, small_root, cfg).first()["feature"] == "region_LLANOS"


def test_feature_values(spark, small_root):
    gold = gold_tickets(spark, small_root).limit(3).collect()
    row = gold[0].asDict() | {"ticket": "T", "cantidad_nodos": None, "clientes_afectados": 7, "nodo_vip": None,
                              "existe_en_cacti": False, "flag_en_bateria": True, "region": None,
                              "fuente_voltaje": float("nan"), "n_fallas_sector": 3}
    kinds = gold_tickets(spark, small_root).schema
    got = ml.feature_matrix(spark.createDataFrame([tuple(row[f.name] for f in kinds)], kinds)).first()
    assert [got[c] for c in ("ticket", "cantidad_nodos", "clientes_afectados", "nodo_vip", "existe_en_cacti",
                             "flag_en_bateria", "region", "n_fallas_sector")] == ["T", None, 7.0, None, 0, 1, None, 3.0]
    assert math.isnan(got["fuente_voltaje"]) and isinstance(got["n_fallas_sector"], float)


def test_justification_lists_the_conditions_that_hold(spark):
    rows = [("a", True, True, 2, True), ("b", False, False, 1, False), ("c", None, None, None, None),
            ("d", False, True, 1, None), ("e", None, False, 5, True)]
    scored = spark.createDataFrame(rows, "ticket string, falla_simultanea_nodo_arpon boolean, flag_en_bateria boolean, "
                                         "nodos_sector_en_bateria int, correlacion_grafica_monitoreo boolean").select(
        "*", F.lit("x").alias("accion_predicha"), F.lit(0.5).alias("probabilidad"))
    assert {r["ticket"]: r["justificacion"] for r in ml.explain_recommendation(scored).collect()} == {
        "a": "FALLA_SIMULTANEA | EN_BATERIA | NODOS_SECTOR_EN_BATERIA>=2 | CORRELACION_MONITOREO",
        "b": "", "c": "", "d": "EN_BATERIA", "e": "NODOS_SECTOR_EN_BATERIA>=2 | CORRELACION_MONITOREO"}


def test_only_unsure_waits_need_review(spark):
    wait, crew = "ESPERAR_AUTORRESTABLECIMIENTO", "DESPACHAR_CUADRILLA"
    scored = spark.createDataFrame([("a", wait, 0.8999), ("b", wait, 0.9), ("c", crew, 0.4)],
                                   "ticket string, accion_predicha string, probabilidad double")
    assert {r["ticket"]: (r["accion_final"], r["revision_humana"]) for r in ml.guard_wait(scored).collect()} == {
        "a": (crew, True), "b": (wait, False), "c": (crew, False)}


def test_backtest_ignores_later_outages(spark, small_root, scratch, cfg):
    landing = spark.read.parquet(f"{small_root}/ticket_landing.parquet")
    landing.where("hora_caida < '2026-03-25'").write.parquet(f"{scratch}/early/ticket_landing.parquet")
    months = lambda root: {r["mes"].month: r for r in model.backtest_action_model(
        spark, root, cfg, num_trees=10, max_depth=6).collect()}
    early, whole = months(f"{scratch}/early"), months(small_root)
    assert sorted(whole) == [2, 3, 4, 5] and sorted(early) == [2, 3]
    assert early[2] == whole[2] and whole[5]["recall_despachar"] > 0.9
    assert whole[5]["n_entrenamiento"] > whole[3]["n_entrenamiento"] > 0


def test_evaluation_predicts_each_row_once(spark):
    asked = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def guess(real):
        asked.add(1)
        return real

    rows = spark.range(50).select(F.when(F.col("id") < 20, "a").otherwise("b").alias(ml.LABEL))
    found = ml.model_metrics(rows.withColumn("accion_predicha", guess(ml.LABEL))).first()
    assert (found["n"], found["accuracy"], asked.value) == (50, 1.0, 50)


def test_training_reads_its_rows_once(spark, small_root):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(ticket):
        read.add(1)
        return ticket

    gold = ml.feature_matrix(gold_tickets(spark, small_root))
    model._fit(gold.withColumn("ticket", seen("ticket")), 2, 2, 42)
    assert read.value == gold.count()
