"""The action classifier on ``pyspark.ml``: features, split, preprocessing,
class weights, the forest pipeline and its evaluation tables.

Nothing is collected to one machine except fitted model parameters and
one-row statistics, which is how Spark ML estimators work anyway.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (Imputer, IndexToString, OneHotEncoder, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noctua.operators.ordering import ordered_positions
from noctua.schema import CATEGORICAL_FEATURES, DISPATCH, FLAG_FEATURES, NUMERIC_FEATURES, WAIT
from noctua.sources.tables import materialize

LABEL = "accion_recomendada"
#: Most categories of all columns together that are sent to every worker.
BROADCAST_CATEGORIES = 100_000
# Inputs of the model for tickets that are still open: nothing that is only
# known after the outage ends (duration, outcome-based sector shares, counts
# that include later tickets).
PRE_CLOSURE_NUMERIC = [
    "elementos_afectados", "cantidad_nodos", "cantidad_arpones", "clientes_afectados",
    "fuente_voltaje", "fuente_amperaje", "nodos_sector_en_bateria", "delta_correlacion_min",
    "n_previas_sector", "pct_autorres_previo",
]


def feature_matrix(gold: DataFrame) -> DataFrame:
    """Ticket, 11 numeric inputs as doubles, 6 flags as 0/1, 5 categories, label."""
    return gold.select(
        "ticket",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[F.col(c).cast("int").alias(c) for c in FLAG_FEATURES],
        *CATEGORICAL_FEATURES, LABEL)


def stratified_split(df: DataFrame, test: float = 0.25, seed: int = 42,
                     label: str = LABEL, key: str = "ticket") -> DataFrame:
    """Assign every row to 'train' or 'test', keeping each class's share.

    Each class gets a test quota within one row of ``test`` x its size, the
    quotas summing to ceil(``test`` x all rows). Rows are ranked inside their
    class by a seeded hash of the key, using distributed positions so the
    majority class is not ranked by a single task.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    everyone = Window.partitionBy()
    quotas = (counts
              .withColumn("_base", F.floor(F.col("_n") * test).cast("long"))
              .withColumn("_rem", F.col("_n") * test - F.col("_base"))
              .withColumn("_target", F.ceil(F.sum("_n").over(everyone) * test).cast("long"))
              .withColumn("_deficit", F.col("_target") - F.sum("_base").over(everyone))
              .withColumn("_rank", F.row_number().over(
                  Window.orderBy(F.desc("_rem"), F.asc_nulls_first(label))))
              .select(label, (F.col("_base") + F.when(F.col("_rank") <= F.col("_deficit"), 1)
                              .otherwise(0)).alias("_quota")))
    order = [F.asc(F.xxhash64(F.lit(seed), F.col(key))), F.asc_nulls_first(key),
             F.asc(F.xxhash64(*[F.col(c) for c in df.columns]))]
    positioned = ordered_positions(df, [label], order, name="_pos")
    # One quota row per class: a table bounded by the number of classes.
    with_quota = positioned.join(F.broadcast(quotas), positioned[label].eqNullSafe(quotas[label]))
    return with_quota.select(
        *[positioned[c] for c in df.columns],
        F.when(F.col("_pos") <= F.col("_quota"), F.lit("test")).otherwise(F.lit("train"))
        .alias("conjunto"))


def standardize(df: DataFrame, cols: list[str] | None = None,
                split_col: str = "conjunto") -> DataFrame:
    """Z-scores from the training rows' mean and population stddev.

    The per-column statistics are one aggregate row, bound into the plan as
    literals; NULL or NaN inputs give NULL, a constant column gives 0.
    """
    cols = cols or NUMERIC_FEATURES

    def clean(c: str) -> Column:
        x = F.col(c).cast("double")
        return F.when(~F.isnan(x), x)

    train = df.filter(F.col(split_col) == "train")
    stats = train.agg(*[F.avg(clean(c)).alias(f"m_{c}") for c in cols],
                      *[F.stddev_pop(clean(c)).alias(f"s_{c}") for c in cols]).first()

    def z(c: str) -> Column:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        x = clean(c)
        if m is None or s is None:
            return F.lit(None).cast("double")
        if s == 0:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(m)) / F.lit(s)

    return df.select("ticket", split_col, *[z(c).alias(f"z_{c}") for c in cols])


def one_hot_categories(df: DataFrame, cols: list[str] | None = None,
                       split_col: str = "conjunto") -> DataFrame:
    """Index of each categorical value among the categories seen in training.

    Unseen or NULL values get a NULL index, i.e. all indicators 0. Tickets aren't
    shuffled by category, as some hold most of them: the table of categories goes to
    every worker, unless it has more than ``BROADCAST_CATEGORIES`` rows.
    """
    cols = cols or CATEGORICAL_FEATURES
    long = df.select("ticket", split_col, *[F.col(c).cast("string").alias(c) for c in cols]) \
        .unpivot(["ticket", split_col], cols, "columna", "valor")
    cats = materialize(long.filter((F.col(split_col) == "train") & F.col("valor").isNotNull())
                       .select("columna", "valor").distinct()
                       .withColumn("indice", (F.row_number().over(
                           Window.partitionBy("columna").orderBy("valor")) - 1).cast("int")))
    sizes = cats.groupBy("columna").agg(F.count(F.lit(1)).cast("int").alias("n_categorias"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "columna string")
    sizes = names.join(sizes, "columna", "left").select(
        "columna", F.coalesce("n_categorias", F.lit(0)).alias("n_categorias"))
    known = F.broadcast(cats) if cats.count() <= BROADCAST_CATEGORIES else cats
    return (long.join(known, ["columna", "valor"], "left")
            .join(F.broadcast(sizes), "columna")
            .select("ticket", split_col, "columna", "valor", "indice", "n_categorias"))


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weight per class: N / (K x class count)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_clase"))
    everyone = Window.partitionBy()
    return counts.select(
        label, "n_clase",
        (F.sum("n_clase").over(everyone)
         / (F.count(F.lit(1)).over(everyone) * F.col("n_clase"))).alias("peso"))


def with_class_weight(df: DataFrame, label: str = LABEL, weight_col: str = "peso") -> DataFrame:
    """Attach the balanced weight of each row's class (classes are few)."""
    weights = class_weights(df, label).select(label, weight_col)
    return df.join(F.broadcast(weights), label)


def action_pipeline(numeric: list[str] | None = None, flags: list[str] | None = None,
                    categories: list[str] | None = None, num_trees: int = 300,
                    max_depth: int = 12, seed: int = 42) -> Pipeline:
    """Impute numbers and flags, one-hot the categories (unseen -> all zeros),
    assemble and fit a class-weighted random forest on the indexed label."""
    numeric = NUMERIC_FEATURES if numeric is None else numeric
    flags = FLAG_FEATURES if flags is None else flags
    categories = CATEGORICAL_FEATURES if categories is None else categories
    dense = numeric + flags
    imputer = Imputer(inputCols=[f"{c}__num" for c in dense],
                      outputCols=[f"{c}__imp" for c in dense], strategy="mean")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in categories]
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in categories],
                            outputCols=[f"{c}__oh" for c in categories], dropLast=True)
    assembler = VectorAssembler(
        inputCols=[f"{c}__imp" for c in dense] + [f"{c}__oh" for c in categories],
        outputCol="features")
    label_indexer = StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="alphabetAsc")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label",
                                    weightCol="peso", numTrees=num_trees, maxDepth=max_depth,
                                    seed=seed)
    return Pipeline(stages=[imputer, *indexers, encoder, assembler, label_indexer, forest])


def model_inputs(df: DataFrame, numeric: list[str] | None = None,
                 flags: list[str] | None = None) -> DataFrame:
    """Numeric and flag inputs as doubles (NULL and NaN are imputed later)."""
    numeric = NUMERIC_FEATURES if numeric is None else numeric
    flags = FLAG_FEATURES if flags is None else flags
    extra = [F.col(c).cast("double").alias(f"{c}__num") for c in numeric + flags]
    return df.select("*", *extra)


def predict(model: PipelineModel, df: DataFrame, numeric: list[str] | None = None,
            flags: list[str] | None = None) -> DataFrame:
    """Original columns plus accion_predicha and its probability."""
    labels = label_values(model)
    scored = model.transform(model_inputs(df, numeric, flags))
    to_label = IndexToString(inputCol="prediction", outputCol="accion_predicha", labels=labels)
    return to_label.transform(scored).select(
        *df.columns, "accion_predicha",
        F.array_max(vector_to_array("probability")).alias("probabilidad"))


def label_values(model: PipelineModel) -> list[str]:
    indexer = [s for s in model.stages if getattr(s, "getOutputCol", lambda: "")() == "label"][0]
    return list(indexer.labels)


def feature_names(model: PipelineModel, sample: DataFrame) -> list[str]:
    """Input names in vector order; a category indicator is '<column>_<value>'."""
    assembled = model.transform(model_inputs(sample.limit(0)))
    meta = assembled.schema["features"].metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for group in meta.values() for a in group)
    out = []
    for _, name in slots:
        if "__imp" in name:
            out.append(name.split("__imp")[0])
        elif "__oh_" in name:
            col, value = name.split("__oh_", 1)
            out.append(f"{col}_{value}")
        else:
            out.append(name)
    return out


def confusion_counts(pred: DataFrame, real: str = LABEL,
                     predicted: str = "accion_predicha") -> DataFrame:
    """(real, predicha, cantidad) for every label pair, zero-filled.

    The label set is the sorted union of both columns' values: a handful of
    classes, gathered with ``collect_set`` on the already-aggregated pairs.
    """
    # Stored, as they are read twice and the predictions behind them are costly.
    pairs = materialize(pred.groupBy(F.col(real).alias("real"), F.col(predicted).alias("predicha"))
                        .agg(F.count(F.lit(1)).alias("cantidad")))
    labels = pairs.select(F.array_sort(F.array_union(
        F.collect_set("real"), F.collect_set("predicha"))).alias("_labels"))
    grid = (labels.select(F.explode("_labels").alias("real"), "_labels")
            .select("real", F.explode("_labels").alias("predicha")))
    return (grid.join(pairs, ["real", "predicha"], "left")
            .select("real", "predicha", F.coalesce("cantidad", F.lit(0)).cast("long")
                    .alias("cantidad"))
            .orderBy("real", "predicha"))


def _per_class(cm: DataFrame) -> DataFrame:
    """True positives, support, precision, recall and F1 per class."""
    per_class = (cm.groupBy(F.col("real").alias("clase"))
                 .agg(F.sum(F.when(F.col("real") == F.col("predicha"), F.col("cantidad"))
                            .otherwise(0)).alias("tp"),
                      F.sum("cantidad").alias("soporte")))
    predicted_totals = cm.groupBy(F.col("predicha").alias("clase")).agg(
        F.sum("cantidad").alias("pred_total"))
    stats = per_class.join(predicted_totals, "clase")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("pred_total")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("soporte")), F.lit(0.0))
    stats = stats.select("clase", "tp", precision.alias("precision"), recall.alias("recall"),
                         F.col("soporte").cast("long").alias("soporte"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return stats.withColumn("f1", f1)


def classification_report(pred: DataFrame, real: str = LABEL,
                          predicted: str = "accion_predicha") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted
    averages; a metric with an empty denominator is 0."""
    stats = _per_class(confusion_counts(pred, real, predicted))
    total = F.sum("soporte")
    macro = stats.agg(F.lit("macro avg").alias("clase"), F.avg("precision").alias("precision"),
                      F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                      total.cast("long").alias("soporte"))
    weighted = stats.agg(
        F.lit("weighted avg").alias("clase"),
        F.try_divide(F.sum(F.col("precision") * F.col("soporte")), total).alias("precision"),
        F.try_divide(F.sum(F.col("recall") * F.col("soporte")), total).alias("recall"),
        F.try_divide(F.sum(F.col("f1") * F.col("soporte")), total).alias("f1"),
        total.cast("long").alias("soporte"))
    rows = stats.select("clase", "precision", "recall", "f1", "soporte")
    return rows.unionByName(macro).unionByName(weighted)


def model_metrics(pred: DataFrame, real: str = LABEL, predicted: str = "accion_predicha",
                  priority_class: str = DISPATCH) -> DataFrame:
    """n, accuracy, recall of the priority class and macro F1 in one row."""
    stats = _per_class(confusion_counts(pred, real, predicted))
    return stats.agg(
        F.coalesce(F.sum("soporte"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.try_divide(F.sum("tp"), F.sum("soporte")), F.lit(0.0)).alias("accuracy"),
        F.coalesce(F.max(F.when(F.col("clase") == priority_class, F.col("recall"))),
                   F.lit(0.0)).alias("recall_despachar"),
        F.coalesce(F.avg("f1"), F.lit(0.0)).alias("f1_macro"))


def rule_conditions(min_nodes: int = 2) -> Column:
    """The conditions of the decision rule that hold for a ticket, as one text."""
    return F.concat_ws(
        " | ",
        F.when(F.col("falla_simultanea_nodo_arpon"), F.lit("FALLA_SIMULTANEA")),
        F.when(F.col("flag_en_bateria"), F.lit("EN_BATERIA")),
        F.when(F.col("nodos_sector_en_bateria") >= min_nodes,
               F.lit(f"NODOS_SECTOR_EN_BATERIA>={min_nodes}")),
        F.when(F.col("correlacion_grafica_monitoreo"), F.lit("CORRELACION_MONITOREO")))


def explain_recommendation(scored: DataFrame, min_nodes: int = 2) -> DataFrame:
    """Prediction with a justification listing the rule conditions that held."""
    return scored.select("ticket", "accion_predicha", "probabilidad",
                         rule_conditions(min_nodes).alias("justificacion"))


def guard_wait(scored: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Accept a predicted wait only above ``threshold``; otherwise dispatch a
    crew and ask for human review."""
    weak_wait = (F.col("accion_predicha") == WAIT) & (F.col("probabilidad") < threshold)
    return scored.select(
        "ticket", "accion_predicha", "probabilidad",
        F.when(weak_wait, F.lit(DISPATCH)).otherwise(F.col("accion_predicha")).alias("accion_final"),
        F.coalesce(weak_wait, F.lit(False)).alias("revision_humana"))
