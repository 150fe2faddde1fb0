"""Data profiling of the medallion layers, computed on the cluster.

Every statistic is an aggregate that combines partially before its shuffle;
wide profiles are one ``agg`` pass followed by an ``unpivot`` instead of one
job per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noctua.config import DEFAULT, NocConfig
from noctua.functions.rounding import round_ratio
from noctua.operators.medallion import fit_for_analysis, silver_columns
from noctua.sources.tables import materialize
from noctua.schema import (ACTIONS, FLAG_FEATURES, GOLD_NAMES, PROFILE_NUMERIC, SILVER_NAMES, URGENT,
                           WAIT)

HISTOGRAM_COLUMNS = [
    "clientes_afectados", "elementos_afectados", "tiempo_resolucion_min",
    "delta_correlacion_min", "fuente_voltaje", "nodos_sector_en_bateria",
    "pct_autorrestablecimiento_sector", "n_fallas_sector",
]
VALUE_COUNT_COLUMNS = ["region", "tecnologia", "impacto", "urgencia", "fuente_monitoreo",
                       "accion_recomendada"]
RULE_FLAGS = ["falla_simultanea_nodo_arpon", "flag_en_bateria", "correlacion_grafica_monitoreo"]
CORRELATION_COLUMNS = PROFILE_NUMERIC + FLAG_FEATURES


def _rows() -> Column:
    return F.count(F.lit(1))


def _present(col: str) -> Column:
    """Value as double, with NaN treated as missing."""
    x = F.col(col).cast("double")
    return F.when(~F.isnan(x), x)


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column plus a TOTAL row, from a single pass."""
    counts = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    total = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in df.columns])
    wide = df.agg(*counts, total.alias("TOTAL"))
    return wide.unpivot([], [*df.columns, "TOTAL"], "columna", "nulos")


def _fingerprint(df: DataFrame) -> Column:
    """SHA-256 of a whole row, equal for rows that a grouping by all columns puts together."""
    plain = {c: F.col(c) + F.lit(0).cast(kind) if kind in ("double", "float") else F.col(c)  # -0.0 is 0.0
             for c, kind in df.dtypes}
    return F.unhex(F.sha2(F.to_json(F.array(*[v.cast("string") for v in plain.values()])), 256))


def _ticket_groups(df: DataFrame) -> DataFrame:
    """Rows per ticket (NULL is one ticket) after collapsing exact repeats.

    Whole rows are told apart by their fingerprints, so tasks need not hold the rows.
    """
    whole = df.groupBy("ticket", _fingerprint(df).alias("_row")).agg(_rows().alias("_n"))
    return whole.groupBy("ticket").agg(F.sum("_n").alias("_rows"),
                                       _rows().alias("_distinct_rows"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct tickets, rows repeating a ticket, exact repeated rows."""
    return (_ticket_groups(df)
            .agg(F.sum("_rows").alias("filas"), _rows().alias("tickets_distintos"),
                 F.sum("_distinct_rows").alias("_d"))
            .select(F.coalesce("filas", F.lit(0)).cast("long").alias("filas"),
                    "tickets_distintos",
                    (F.coalesce("filas", F.lit(0)) - F.col("tickets_distintos"))
                    .cast("long").alias("duplicados"),
                    (F.coalesce("filas", F.lit(0)) - F.coalesce("_d", F.lit(0)))
                    .cast("long").alias("filas_repetidas")))


def layer_profile(bronze: DataFrame, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Rows, columns, distinct and repeated tickets and NULL cells per layer.

    One read of bronze serves all layers. Silver keeps the bronze rows that are fit
    for analysis, and gold keeps every silver row; the columns that gold adds are
    never NULL. Rows are first combined per ticket, then per layer.
    """
    silver = silver_columns(cfg)
    cells = {"bronze": [F.col(c) for c in bronze.columns], "silver": list(silver.values()),
             "gold": [silver[c] for c in GOLD_NAMES if c in silver]}
    widths = {"bronze": len(bronze.columns), "silver": len(SILVER_NAMES), "gold": len(GOLD_NAMES)}
    fit = {"bronze": F.lit(True), "silver": F.col("_fit"), "gold": F.col("_fit")}
    nulls = {name: reduce(lambda a, b: a + b, [c.isNull().cast("long") for c in columns])
             for name, columns in cells.items()}
    rows = bronze.select("ticket", fit_for_analysis().alias("_fit"),
                         *[n.alias(f"_{name}") for name, n in nulls.items()])
    per_ticket = rows.groupBy("ticket").agg(*[
        F.struct(F.count_if(fit[name]).alias("n"),
                 F.sum(F.when(fit[name], F.col(f"_{name}"))).alias("nulls")).alias(name)
        for name in cells])
    totals = per_ticket.agg(*[
        F.struct(F.lit(name).alias("capa"),
                 F.coalesce(F.sum(f"{name}.n"), F.lit(0)).cast("long").alias("filas"),
                 F.lit(widths[name]).alias("columnas"),
                 F.count_if(F.col(f"{name}.n") > 0).alias("tickets_distintos"),
                 F.sum(f"{name}.nulls").cast("long").alias("celdas_nulas")).alias(name)
        for name in cells])
    return (totals.select(F.inline(F.array(*cells))).where("filas > 0")
            .select("capa", "filas", "columnas", "tickets_distintos",
                    (F.col("filas") - F.col("tickets_distintos")).alias("duplicados"),
                    "celdas_nulas"))


def class_imbalance(df: DataFrame, label: str = "accion_recomendada") -> DataFrame:
    """Most and least frequent class and the ratio of their counts."""
    counts = df.groupBy(label).agg(_rows().alias("n"))
    picked = counts.agg(
        F.min(F.struct((-F.col("n")).alias("k"), F.col(label).alias("c"), F.col("n"))).alias("hi"),
        F.min(F.struct(F.col("n").alias("k"), F.col(label).alias("c"), F.col("n"))).alias("lo"))
    return picked.select(
        F.col("hi.c").alias("clase_mayor"), F.col("hi.n").alias("n_mayor"),
        F.col("lo.c").alias("clase_menor"), F.col("lo.n").alias("n_menor"),
        round_ratio(F.col("hi.n"), F.col("lo.n"), 1).alias("ratio"))


def numeric_summary(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min, approximate quartiles and max per column.

    One aggregation pass computes every column's statistics side by side (no
    row is duplicated per column); quartiles come from mergeable quantile
    sketches. NaN ranks above every number: sketches cannot order NaN, so it
    is ranked as +Infinity there and restored when the quantile's rank falls
    among the NaN values.
    """
    cols = cols or PROFILE_NUMERIC
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        ranked = F.when(F.isnan(v), F.lit(float("inf"))).otherwise(v)
        aggs.append(F.struct(
            F.count(v).alias("n"), F.avg(v).alias("media"), F.stddev_samp(v).alias("desv"),
            F.min(v).alias("minimo"), F.max(v).alias("maximo"),
            F.count_if(F.isnan(v)).alias("nan"),
            F.percentile_approx(ranked, [0.25, 0.5, 0.75], 10000).alias("q")).alias(f"c{i}"))
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("columna"), F.col(f"c{i}").alias("s"))
        for i, c in enumerate(cols)])).alias("r")).select("r.pos", "r.columna", "r.s.*")

    def quartile(i: int, p: float) -> Column:
        q = F.col("q")[i]
        among_nan = (F.col("nan") > 0) & (F.lit(p) * F.col("n") > F.col("n") - F.col("nan"))
        return F.when(among_nan & (q == float("inf")), F.lit(float("nan"))).otherwise(q)

    return long.select(
        "columna", "n", "media", "desv", "minimo", quartile(0, 0.25).alias("q1"),
        quartile(1, 0.5).alias("mediana"), quartile(2, 0.75).alias("q3"), "maximo",
        "pos").orderBy("pos").drop("pos")


def histogram(df: DataFrame, cols: list[str] | None = None, bins: int = 30) -> DataFrame:
    """Equal-width bins between each column's min and max, empty bins kept.

    The columns are stored side by side. One aggregate row gives all edges, and
    a second pass counts the bins within each task before the shuffle.
    """
    cols = cols or HISTOGRAM_COLUMNS
    values = materialize(df.select(*[_present(c).alias(c) for c in cols]))
    ends = values.agg(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c)
                        for c in cols]).first()
    edges = {}
    for c in cols:
        lo, hi = ends[c]
        if lo is not None:
            edges[c] = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(i, c, b, lo + b * ((hi - lo) / bins), lo + (b + 1) * ((hi - lo) / bins))
         for i, (c, (lo, hi)) in enumerate(edges.items()) for b in range(bins)],
        "pos int, columna string, bin int, desde double, hasta double")

    def bin_of(c: str) -> Column:
        lo, hi = edges[c]
        at = F.floor((F.col(c) - lo) / ((hi - lo) / bins))
        inside = F.least(F.greatest(at, F.lit(0)), F.lit(bins - 1)).cast("int")
        return F.when(F.col(c) == hi, F.lit(bins - 1)).when(F.col(c).isNotNull(), inside)

    if not edges:
        return grid.withColumn("cantidad", F.lit(0).cast("long")).drop("pos")
    counts = (values.select(F.inline(F.array(*[F.struct(F.lit(c).alias("columna"), bin_of(c).alias("bin"))
                                               for c in edges])))
              .where("bin IS NOT NULL").groupBy("columna", "bin").agg(_rows().alias("cantidad")))
    return (grid.join(F.broadcast(counts), ["columna", "bin"], "left").orderBy("pos", "bin")
            .select("columna", "bin", "desde", "hasta", F.coalesce("cantidad", F.lit(0)).alias("cantidad")))


def value_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Frequency of every stored value (NULL included) of each column."""
    cols = cols or VALUE_COUNT_COLUMNS
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "columna", "valor")
    return (long.groupBy("columna", "valor").agg(_rows().alias("cantidad"))
            .orderBy("columna", F.desc("cantidad"), F.asc("valor")))


def flag_rates(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Percentage of rows with each flag true, among rows where it is known."""
    cols = cols or FLAG_FEATURES
    return df.agg(*[round_ratio(F.count_if(F.col(c)) * 100, F.count(c), 2).alias(c)
                    for c in cols])


def _action_counts(df: DataFrame, by: Column) -> DataFrame:
    """Per value of ``by``: one count column per action plus the total."""
    action = F.col("accion_recomendada")
    return df.groupBy(by.alias("valor")).agg(
        *[F.count_if(action == a).alias(a) for a in ACTIONS], _rows().alias("_total"))


def _action_rows(counts: DataFrame, pct_name: str) -> DataFrame:
    long = counts.unpivot(["valor", "_total"], ACTIONS, "accion_recomendada", "cantidad")
    return long.select("valor", "accion_recomendada", F.col("cantidad").cast("long"),
                       round_ratio(F.col("cantidad") * 100, F.col("_total"), 2).alias(pct_name))


def action_crosstab(df: DataFrame, dims: tuple[str, ...] = ("tecnologia", "region")) -> DataFrame:
    """Action counts and row percentages per value of each dimension, zero-filled."""
    parts = [
        _action_rows(_action_counts(df, F.col(d).cast("string")), "pct_fila")
        .select(F.lit(d).alias("dimension"), "valor", "accion_recomendada",
                "cantidad", "pct_fila")
        for d in dims]
    return reduce(DataFrame.unionByName, parts).orderBy(
        "dimension", "valor", "accion_recomendada")


def driver_breakdown(df: DataFrame, flags: list[str] | None = None) -> DataFrame:
    """Action percentages for each value (true, false, NULL) of the rule flags."""
    flags = flags or RULE_FLAGS
    parts = [
        _action_rows(_action_counts(df, F.col(f)), "porcentaje")
        .select(F.lit(f).alias("bandera"), "valor", "accion_recomendada",
                "cantidad", "porcentaje")
        for f in flags]
    return reduce(DataFrame.unionByName, parts).orderBy(
        "bandera", "valor", "accion_recomendada")


def boxplot_stats(df: DataFrame, cols: tuple[str, ...] = ("clientes_afectados",
                                                          "tiempo_resolucion_min"),
                  by: str = "accion_recomendada") -> DataFrame:
    """Interpolated quartiles, whiskers and outlier counts per group and column.

    All numbers come from one table with a row for each distinct value, counted
    within each task before the shuffle. The fences (one row per group and column)
    are broadcast back for the whisker pass.
    """
    long = materialize(
        df.select(by, F.inline(F.array(*[
            F.struct(F.lit(c).alias("columna"), F.col(c).cast("double").alias("valor")) for c in cols])))
        .where("valor IS NOT NULL").groupBy(by, "columna", "valor").agg(_rows().alias("n")))
    quart = (long.groupBy(by, "columna")
             .agg(F.percentile("valor", [0.25, 0.5, 0.75], F.col("n")).alias("_q"))
             .select(by, "columna", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("mediana"),
                     F.col("_q")[2].alias("q3")))
    fences = quart.select(
        "*", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    v = F.col("valor")
    whiskers = (long.join(F.broadcast(fences.select(by, "columna", "_lo", "_hi")),
                          [by, "columna"])
                .groupBy(by, "columna")
                .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("bigote_inf"),
                     F.max(F.when(v <= F.col("_hi"), v)).alias("bigote_sup"),
                     F.coalesce(F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("n"))),
                                F.lit(0)).alias("n_atipicos")))
    return (quart.join(whiskers, [by, "columna"])
            .select(by, "columna", "q1", "mediana", "q3", "bigote_inf", "bigote_sup",
                    "n_atipicos")
            .orderBy(by, "columna"))


def rule_confidence(df: DataFrame) -> DataFrame:
    """How often the decision rule's conditions lead to their action."""
    action = F.col("accion_recomendada")
    severe = F.col("falla_simultanea_nodo_arpon")
    battery_rule = (F.col("flag_en_bateria") & (F.col("nodos_sector_en_bateria") >= 2)
                    & F.col("correlacion_grafica_monitoreo") & (severe == F.lit(False)))
    return df.agg(
        F.count_if(severe).alias("n_falla"),
        F.try_divide(F.count_if(severe & (action == URGENT)), F.count_if(severe))
        .alias("p_urgente_dado_falla"),
        F.count_if(battery_rule).alias("n_regla"),
        F.try_divide(F.count_if(battery_rule & (action == WAIT)), F.count_if(battery_rule))
        .alias("p_espera_dada_regla"))


_MOMENT_SCHEMA = ("i int, j int, n long, sa double, sb double, saa double, sbb double, "
                  "sab double")


def _pair_moments(width: int, shifts: list[float]):
    """Per Arrow batch: pairwise-complete sums of shifted values, as long rows.

    With P the presence matrix and X the shifted values (0 where missing),
    n = P'P, sum of a over rows where b is present = X'P, sums of squares =
    (X*X)'P and cross products = X'X; four small matrix products per batch.
    """
    import numpy as np
    import pandas as pd

    ii, jj = np.meshgrid(np.arange(width), np.arange(width), indexing="ij")
    shift = np.asarray(shifts, dtype="float64")

    def run(batches):
        for pdf in batches:
            values = pdf.to_numpy(dtype="float64", na_value=np.nan)
            present = ~np.isnan(values)
            x = np.where(present, values - shift, 0.0)
            p = present.astype("float64")
            n = p.T @ p
            sa = x.T @ p
            saa = (x * x).T @ p
            sab = x.T @ x
            yield pd.DataFrame({
                "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
                "n": n.ravel().astype("int64"), "sa": sa.ravel(), "sb": sa.T.ravel(),
                "saa": saa.ravel(), "sbb": saa.T.ravel(), "sab": sab.ravel()})
    return run


def correlation_matrix(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both values exist.

    The numeric projection is written once (it is read twice). A first pass
    takes each variable's mean, used as a shift that keeps the sums of
    products numerically stable; a second pass computes, per Arrow batch, the
    pairwise-complete sums of every pair with a few small matrix products in
    numpy, and Spark adds the batches up per pair. A constant variable or
    fewer than two complete rows give NULL.
    """
    cols = cols or CORRELATION_COLUMNS
    names = [f"v{i}" for i in range(len(cols))]
    narrow = materialize(df.select(*[_present(c).alias(v) for c, v in zip(cols, names)]))
    means = narrow.agg(*[F.avg(v).alias(v) for v in names]).first()
    shifts = [means[v] if means[v] is not None else 0.0 for v in names]
    partial = narrow.mapInPandas(_pair_moments(len(cols), shifts), _MOMENT_SCHEMA)
    moments = partial.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in
                                              ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n").cast("double")
    var_a = F.col("saa") - F.col("sa") * F.col("sa") / n
    var_b = F.col("sbb") - F.col("sb") * F.col("sb") / n
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    # Variances at rounding-noise level mean the variable is constant.
    tiny_a = var_a <= F.lit(1e-12) * (F.col("saa") + F.lit(1e-300))
    tiny_b = var_b <= F.lit(1e-12) * (F.col("sbb") + F.lit(1e-300))
    r = F.when((F.col("n") < 2) | tiny_a | tiny_b, F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(cov / F.sqrt(var_a * var_b), F.lit(-1.0)), F.lit(1.0)))
    r = F.when(F.col("i") == F.col("j"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    labels = F.array(*[F.lit(c) for c in cols])
    return (moments.select(F.element_at(labels, F.col("i") + 1).alias("a"),
                           F.element_at(labels, F.col("j") + 1).alias("b"), r.alias("r"),
                           "i", "j")
            .orderBy("i", "j").drop("i", "j"))


def element_history(silver: DataFrame) -> DataFrame:
    """Fault count, self-recovery share and last outage per network element
    (CMTS for cable, OLT for fibre)."""
    element = (F.when(F.col("tecnologia") == "HFC", F.col("cmts"))
               .when(F.col("tecnologia") == "GPON", F.col("olt")))
    return (silver.groupBy("tecnologia", element.alias("elemento"))
            .agg(_rows().alias("n_fallas"),
                 round_ratio(F.count_if(F.col("restablecio_autonomo")), _rows(), 3)
                 .alias("pct_autorrestablecimiento"),
                 F.max("hora_caida").alias("ultima_caida"))
            .orderBy("tecnologia", "elemento"))


def broken_rules(max_volts: float = 50.0) -> dict[str, Column]:
    """For each quality or consistency rule, whether a bronze row breaks it."""
    tech = F.col("tecnologia")
    start, end = F.col("hora_caida"), F.col("hora_restablecimiento")
    volts, amps = F.col("fuente_voltaje"), F.col("fuente_amperaje")
    expected_battery = (tech == "HFC") & (volts > 0) & (volts < max_volts)
    flag = F.col("flag_en_bateria")
    differs = ~flag.eqNullSafe(expected_battery)
    return {
        "ticket_nulo": F.col("ticket").isNull(),
        "tecnologia_invalida": tech.isNull() | ~tech.isin("HFC", "GPON"),
        "fin_antes_de_inicio": start.isNull() | end.isNull() | (end < start),
        "voltaje_invalido": volts.isNull() | (volts < 0),
        "amperaje_invalido": amps.isNull() | (amps < 0),
        "hfc_con_fibra": (tech == "HFC") & ((F.col("cantidad_arpones") > 0)
                                            | F.col("olt").isNotNull()),
        "gpon_con_cable": (tech == "GPON") & ((F.col("cantidad_nodos") > 0)
                                              | F.col("cmts").isNotNull()),
        "bateria_difiere": differs,
    }


def consistency_checks(bronze: DataFrame, max_volts: float = 50.0) -> DataFrame:
    """Rows breaking each quality or consistency rule (rules may overlap)."""
    rules = broken_rules(max_volts)
    per_ticket = (bronze.groupBy("ticket")
                  .agg(_rows().alias("_n"),
                       *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                         for name, cond in rules.items()]))
    totals = per_ticket.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in rules],
        (F.coalesce(F.sum("_n"), F.lit(0)) - _rows()).cast("long").alias("ticket_repetido"))
    names = [*rules, "ticket_repetido"]
    return totals.unpivot([], names, "regla", "filas")
