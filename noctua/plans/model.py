"""Classifier jobs: training with versioned saves, scoring and explanations.

Model versions live under ``<model root>/action_model/v<N>``; loading without
a version picks the numerically highest one and fails when there is none.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.config import DEFAULT, NocConfig
from noctua.functions.rounding import round_ratio
from noctua.operators import model as ml
from noctua.operators.history import prior_sector_history
from noctua.operators.medallion import build_silver, recommend_action, sector_statistics
from noctua.plans.medallion import gold_tickets, open_bronze, silver_tickets
from noctua.schema import CATEGORICAL_FEATURES, DISPATCH, FLAG_FEATURES, NUMERIC_FEATURES, URGENT, WAIT
from noctua.sources.tables import append_table, ensure_layers, materialize, storage_root

_VERSION = re.compile(r"^v(\d+)$")
#: The action that would have fitted the way an outage was resolved.
ACTION_OF_OUTCOME = {"CUADRILLA": DISPATCH, "AUTORRESTABLECIMIENTO": WAIT, "TECNICO_URGENTE": URGENT}


def _train_partitions(rows: int) -> int:
    """Partitions of a training set: up to 24 of 4,000 rows, then of 200,000 rows.

    Each partition sums up every tree node anew, so many small ones cost more than they save.
    """
    return max(min(rows // 4000, 23), rows // 200_000) + 1


def _dealt(train: DataFrame) -> DataFrame:
    """Training rows stored in an order of their own, spread over tasks.

    The forest draws its samples by partition and place, which must only depend on these rows.
    """
    train = materialize(train)
    return materialize(train.repartition(_train_partitions(train.count()), F.xxhash64(*train.columns))
                       .sortWithinPartitions(*train.columns))


def model_dir(spark: SparkSession, cfg: NocConfig = DEFAULT, name: str = "action_model") -> str:
    return f"{storage_root(spark, cfg)}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def saved_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers stored under ``root`` (empty when there is none)."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        match = _VERSION.match(status.getPath().getName())
        if match and status.isDirectory():
            found.append(int(match.group(1)))
    return sorted(found)


def save_model(spark: SparkSession, model: PipelineModel, root: str) -> int:
    """Store ``model`` as the next version under ``root``; returns the version.

    The model is written under a staging name and renamed to ``v<N>`` only
    when complete, so a job lost halfway never leaves a half-written version
    for :func:`load_model` to pick up.
    """
    versions = saved_versions(spark, root)
    version = (max(versions) if versions else 0) + 1
    staging = f"{root}/_staging_v{version}_{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    model.write().save(staging)
    fs, source = _fs(spark, staging)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/v{version}")
    if not fs.rename(source, target):
        raise RuntimeError(f"could not publish model version {version} under {root}")
    return version


def load_model(spark: SparkSession, root: str, version: int | None = None) -> tuple[int, PipelineModel]:
    """Load a version (default: the highest); fails when none is stored."""
    versions = saved_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no saved model version under {root}")
    chosen = max(versions) if version is None else version
    return chosen, PipelineModel.load(f"{root}/v{chosen}")


def _fit(rows: DataFrame, num_trees: int, max_depth: int, seed: int,
         numeric: list[str] | None = None) -> tuple[PipelineModel, DataFrame]:
    """A model fitted on the training side of ``rows``, and the stored split."""
    split = materialize(ml.stratified_split(materialize(rows), seed=seed))
    train = _dealt(ml.with_class_weight(split.filter(F.col("conjunto") == "train")))
    pipeline = ml.action_pipeline(numeric=numeric, num_trees=num_trees, max_depth=max_depth,
                                  seed=seed)
    return pipeline.fit(ml.model_inputs(train, numeric)), split


def train_action_model(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                       num_trees: int = 300, max_depth: int = 12, seed: int = 42) -> DataFrame:
    """Fit on the training split, evaluate on the test split, save a new
    version and append its metrics to the metrics table."""
    gold = gold_tickets(spark, root, cfg)
    model, split = _fit(ml.feature_matrix(gold), num_trees, max_depth, seed)
    test = split.filter(F.col("conjunto") == "test")
    scored = ml.predict(model, test)
    metrics = ml.model_metrics(scored).first()
    sizes = split.groupBy("conjunto").count().collect()
    n = {r["conjunto"]: r["count"] for r in sizes}
    version = save_model(spark, model, model_dir(spark, cfg))
    row = [(version, n.get("train", 0), n.get("test", 0), metrics["accuracy"],
            metrics["recall_despachar"], metrics["f1_macro"])]
    result = spark.createDataFrame(
        row, "version int, n_train bigint, n_test bigint, accuracy double, "
             "recall_despachar double, f1_macro double")
    ensure_layers(spark, cfg)
    append_table(result.withColumn("ts_utc", F.lit(_now())), cfg.qualified("metrics"), cfg)
    return result


def _now() -> str:
    return datetime.now(timezone.utc).isoformat(timespec="seconds")


def latest_model(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> tuple[int, PipelineModel]:
    """The highest saved version, training one first when none exists."""
    store = model_dir(spark, cfg)
    if not saved_versions(spark, store):
        train_action_model(spark, root, cfg)
    return load_model(spark, store)


def score_tickets(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Predicted action and its probability for every gold ticket."""
    _, model = latest_model(spark, root, cfg)
    scored = ml.predict(model, gold_tickets(spark, root, cfg))
    return scored.select("ticket", "accion_predicha", "probabilidad")


def explain_recommendation(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Predicted action, its probability and the rule conditions that held."""
    _, model = latest_model(spark, root, cfg)
    scored = ml.predict(model, gold_tickets(spark, root, cfg))
    return ml.explain_recommendation(scored, cfg.wait_min_sector_nodes)


def guard_wait(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
               threshold: float = 0.9) -> DataFrame:
    """Predicted actions with low-confidence waits turned into crew dispatch for review."""
    return ml.guard_wait(score_tickets(spark, root, cfg), threshold)


def feature_importance(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                       k: int = 20) -> DataFrame:
    """The k most important inputs of the latest model (impurity importance)."""
    _, model = latest_model(spark, root, cfg)
    names = ml.feature_names(model, gold_tickets(spark, root, cfg))
    weights = model.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(names, weights), key=lambda p: (-p[1], p[0]))[:k]
    rows = [(i + 1, name, float(w)) for i, (name, w) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rango int, feature string, importancia double")


def model_roundtrip(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Save the latest model as a new version, reload the highest version and
    count the gold rows where both predict the same action."""
    store = model_dir(spark, cfg)
    _, model = latest_model(spark, root, cfg)
    saved = save_model(spark, model, store)
    loaded, reloaded = load_model(spark, store)
    gold = gold_tickets(spark, root, cfg)
    first = ml.predict(model, gold).withColumnRenamed("accion_predicha", "_p1") \
        .drop("probabilidad")
    both = ml.predict(reloaded, first)
    counts = both.agg(F.count(F.lit(1)).alias("n_filas"),
                      F.count_if(F.col("_p1") == F.col("accion_predicha")).alias("n_iguales"))
    return counts.select(F.lit(saved).alias("version_guardada"),
                         F.lit(loaded).alias("version_cargada"), "n_filas", "n_iguales")


def open_tickets(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Tickets without an end on any line of the export that pass the other quality
    rules, with the silver derivations applied (the end time stays NULL)."""
    pending = open_bronze(spark, root, cfg).filter(F.col("hora_caida").isNotNull())
    # Clean as silver does, with the start standing in for the missing end.
    cleaned = build_silver(pending.withColumn("hora_restablecimiento", F.col("hora_caida")), cfg)
    return cleaned.withColumn("hora_restablecimiento", F.lit(None).cast("timestamp")) \
        .withColumn("tiempo_resolucion_min", F.lit(None).cast("int"))


def _pre_closure_rows(rows: DataFrame, history: DataFrame, cfg: NocConfig) -> DataFrame:
    """Rows with the inputs known when the outage began, including the sector
    history of tickets closed before it, and the rule's action as label."""
    with_history = prior_sector_history(rows, history)
    return with_history.withColumn("accion_recomendada",
                                   recommend_action(cfg.wait_min_sector_nodes))


def fit_open_ticket_model(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                          num_trees: int = 300, max_depth: int = 12,
                          seed: int = 42) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit the pre-closure model on closed tickets.

    Returns the model, the held-out metrics row and the silver rows it used.
    """
    numeric = ml.PRE_CLOSURE_NUMERIC
    silver = materialize(silver_tickets(spark, root, cfg))
    closed = _pre_closure_rows(silver, silver, cfg)
    model, split = _fit(closed.select("ticket", *numeric, *FLAG_FEATURES, *CATEGORICAL_FEATURES,
                                      "accion_recomendada"), num_trees, max_depth, seed, numeric)
    held_out = ml.predict(model, split.filter(F.col("conjunto") == "test"), numeric=numeric)
    return model, ml.model_metrics(held_out), silver


def open_ticket_model(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                      num_trees: int = 300, max_depth: int = 12, seed: int = 42) -> PipelineModel:
    """The latest saved model for open tickets; trained and saved first if there is none."""
    store = model_dir(spark, cfg, "open_ticket_model")
    if not saved_versions(spark, store):
        save_model(spark, fit_open_ticket_model(spark, root, cfg, num_trees, max_depth, seed)[0], store)
    return load_model(spark, store)[1]


def score_open_tickets(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                       num_trees: int = 300, max_depth: int = 12, seed: int = 42) -> DataFrame:
    """Recommend an action for open tickets with a model that only sees inputs
    known before closure: no duration and, instead of gold's whole-sector
    statistics, the sector history of tickets closed before each outage."""
    numeric = ml.PRE_CLOSURE_NUMERIC
    model = open_ticket_model(spark, root, cfg, num_trees, max_depth, seed)
    pending = _pre_closure_rows(open_tickets(spark, root, cfg), silver_tickets(spark, root, cfg), cfg).select(
        "ticket", "hora_caida", "cable_padre", *numeric, *FLAG_FEATURES, *CATEGORICAL_FEATURES)
    scored = ml.predict(model, pending, numeric=numeric)
    return scored.select("ticket", "hora_caida", "cable_padre", "n_previas_sector",
                         "accion_predicha", "probabilidad")


def _month_metrics(rows: DataFrame, month: date, num_trees: int, max_depth: int, seed: int) -> DataFrame | None:
    """Metrics of a model that knows only outages closed before ``month``; None
    without such outages or without any that begin in the month."""
    known = rows.where(F.col("hora_restablecimiento") < F.lit(month).cast("timestamp"))
    asked = rows.where(F.trunc("hora_caida", "month") == F.lit(month))
    n_train, n_test, labels = known.count(), asked.count(), known.select(ml.LABEL).distinct().count()
    if not n_train or not n_test:
        return None
    stats = sector_statistics(known)
    numeric = [c for c in NUMERIC_FEATURES if c != "tiempo_resolucion_min"]
    inputs = lambda part: (
        part.join(stats, part["cable_padre"].eqNullSafe(stats["_sector"]), "left")
        .withColumn("pct_autorrestablecimiento_sector", round_ratio(F.col("_n_auto"), F.col("_n"), 3))
        .withColumn("n_fallas_sector", F.col("_n"))
        .select(*numeric, *FLAG_FEATURES, *CATEGORICAL_FEATURES, ml.LABEL))
    if labels == 1:
        only = known.select(F.first(ml.LABEL)).first()[0]
        scored = asked.withColumn("accion_predicha", F.lit(only))
    else:
        train = _dealt(ml.with_class_weight(inputs(known)))
        model = ml.action_pipeline(numeric=numeric, num_trees=num_trees, max_depth=max_depth,
                                   seed=seed).fit(ml.model_inputs(train, numeric))
        # A month's rows may lie in one or two files, and a forest takes long for each row.
        scored = ml.predict(model, inputs(asked).repartition(_train_partitions(n_test)), numeric=numeric)
    return ml.model_metrics(scored).select(
        F.lit(month).alias("mes"), F.lit(n_train).cast("long").alias("n_entrenamiento"),
        F.lit(n_test).cast("long").alias("n_prueba"), "accuracy", "recall_despachar", "f1_macro")


def backtest_action_model(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT, num_trees: int = 300,
                          max_depth: int = 12, seed: int = 42) -> DataFrame:
    """How well a model trained each month would have predicted that month's outages.

    The truth is how outages were really resolved. Months without earlier closed
    outages are left out. The rows are also appended to a metrics table.
    """
    action = F.create_map(*[F.lit(x) for pair in ACTION_OF_OUTCOME.items() for x in pair])
    rows = materialize(silver_tickets(spark, root, cfg)
                       .where(F.col("forma_resolucion").isin(*ACTION_OF_OUTCOME))
                       .withColumn(ml.LABEL, action[F.col("forma_resolucion")]))
    months = [r[0] for r in rows.select(F.trunc("hora_caida", "month")).distinct().collect()]
    found = [_month_metrics(rows, month, num_trees, max_depth, seed) for month in sorted(months)]
    schema = ("mes date, n_entrenamiento long, n_prueba long, accuracy double, recall_despachar double, "
              "f1_macro double")
    result = spark.createDataFrame([tuple(m.first()) for m in found if m is not None], schema)
    ensure_layers(spark, cfg)
    append_table(result.withColumn("ts_utc", F.lit(_now())), f"{cfg.qualified('metrics')}_mensuales", cfg)
    return result


def feature_matrix(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """The classifier's 22 inputs and its label, flags as 0/1."""
    return ml.feature_matrix(gold_tickets(spark, root, cfg))


def stratified_split(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                     test: float = 0.25, seed: int = 42) -> DataFrame:
    """Reproducible 75/25 train/test assignment keeping each action's share."""
    split = ml.stratified_split(ml.feature_matrix(gold_tickets(spark, root, cfg)), test, seed)
    return split.select("ticket", "accion_recomendada", "conjunto")


def standardize_features(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Z-scores of the numeric inputs from the training rows' statistics."""
    split = ml.stratified_split(ml.feature_matrix(gold_tickets(spark, root, cfg)))
    return ml.standardize(split)


def one_hot_categories(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Index of each categorical value among the training categories."""
    split = ml.stratified_split(ml.feature_matrix(gold_tickets(spark, root, cfg)))
    return ml.one_hot_categories(split)


def class_weights(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Balanced class weight of each recommended action."""
    return ml.class_weights(gold_tickets(spark, root, cfg))
