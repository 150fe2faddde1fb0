"""Bronze, silver and gold transformations of fault tickets.

* bronze: the landing text typed column by column, every row kept;
* silver: rows that pass the quality rules, with severity text normalised and
  the battery flag, outage minutes and affected elements recomputed;
* gold: per-sector self-recovery share and fault count on every ticket, and
  the recommended action.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noctua.config import DEFAULT, NocConfig
from noctua.functions.parsing import typed
from noctua.functions.rounding import round_ratio
from noctua.schema import (
    BRONZE_COLUMNS, DISPATCH, GOLD_NAMES, SILVER_NAMES, URGENT, WAIT)


def cast_bronze(landing: DataFrame, strict: bool = False,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the 42 landing text columns by name (one projection, no inference).

    ``keep`` names extra columns passed through unchanged, such as a row's
    position in a stream.
    """
    return landing.select(*[typed(name, kind, strict) for name, kind in BRONZE_COLUMNS], *keep)


def fit_for_analysis() -> Column:
    """Whether a bronze row has a ticket id, a known technology, an end not before
    its start, and non-negative power readings. A NULL in any tested column fails
    the row; NaN compares above every number, as Spark orders it."""
    return F.coalesce(
        F.col("ticket").isNotNull()
        & F.col("tecnologia").isin("HFC", "GPON")
        & (F.col("hora_restablecimiento") >= F.col("hora_caida"))
        & (F.col("fuente_voltaje") >= 0)
        & (F.col("fuente_amperaje") >= 0), F.lit(False))


def quality_filter(bronze: DataFrame) -> DataFrame:
    """The bronze rows that are fit for analysis."""
    return bronze.filter(fit_for_analysis())


def affected_elements() -> Column:
    """Nodes plus splitters; NULL when either count is missing."""
    return F.try_add(F.col("cantidad_nodos"), F.col("cantidad_arpones"))


def normalize_severity(col: str) -> Column:
    """Severity text title-cased word by word ('cRITICO' -> 'Critico'); spaces
    and accents are kept, so 'Crítico ' stays a value of its own."""
    # initcap starts a word after spaces only, so each white-space character ends a piece.
    return F.array_join(F.transform(F.split(F.col(col), r"(?<=\s)"), F.initcap), "")


def battery_flag(max_volts: float = 50.0) -> Column:
    """A cable node runs on battery when its supply reads between 0 and the
    mains threshold (exclusive); NaN readings are not on battery."""
    v = F.col("fuente_voltaje")
    return ((F.col("tecnologia") == "HFC") & (v > 0) & (v < F.lit(max_volts))
            & ~F.isnan(v))


def resolution_minutes() -> Column:
    """Whole minutes between outage start and end, truncated."""
    seconds = (F.unix_timestamp("hora_restablecimiento")
               - F.unix_timestamp("hora_caida"))
    return (seconds - F.pmod(seconds, F.lit(60))) / 60


def silver_columns(cfg: NocConfig = DEFAULT) -> dict[str, Column]:
    """The silver columns by name, as expressions over a bronze row."""
    derived = {
        "elementos_afectados": affected_elements(),
        "impacto": normalize_severity("impacto"),
        "urgencia": normalize_severity("urgencia"),
        "flag_en_bateria": battery_flag(cfg.battery_max_volts),
        "tiempo_resolucion_min": resolution_minutes().cast("int"),
    }
    return {c: derived.get(c, F.col(c)) for c in SILVER_NAMES}


def build_silver(bronze: DataFrame, cfg: NocConfig = DEFAULT,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean bronze tickets into the 35 silver columns; repeats are kept.

    ``keep`` names extra columns passed through unchanged.
    """
    columns = silver_columns(cfg)
    return quality_filter(bronze).select(*[columns[c].alias(c) for c in SILVER_NAMES], *keep)


def recommend_action(min_nodes: int = 2) -> Column:
    """Decision rule, first match wins: a simultaneous node and splitter fault
    needs an urgent technician; a battery outage that monitoring correlates
    across at least ``min_nodes`` sector nodes will recover by itself; anything
    else, including unknown conditions, gets a crew."""
    return (F.when(F.col("falla_simultanea_nodo_arpon"), F.lit(URGENT))
            .when(F.col("flag_en_bateria")
                  & (F.col("nodos_sector_en_bateria") >= min_nodes)
                  & F.col("correlacion_grafica_monitoreo"), F.lit(WAIT))
            .otherwise(F.lit(DISPATCH)))


def sector_statistics(silver: DataFrame, key: str = "cable_padre") -> DataFrame:
    """Fault count and self-recovery share per sector (NULL sectors form one).

    A grouped aggregate combines partially on the map side, so a sector that
    holds a large share of all tickets costs one row per task in the shuffle
    rather than a whole window partition.
    """
    return (silver.groupBy(F.col(key).alias("_sector"))
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.count_if(F.col("restablecio_autonomo")).alias("_n_auto")))


def build_gold(silver: DataFrame, cfg: NocConfig = DEFAULT) -> DataFrame:
    """Attach sector statistics to every silver ticket and recommend an action.

    The statistics are joined back on a null-safe key; with adaptive execution
    the join is broadcast when the statistics are small and a hot sector's
    partition is split across tasks when they are not.
    """
    stats = sector_statistics(silver)
    joined = silver.join(stats, silver["cable_padre"].eqNullSafe(stats["_sector"]))
    derived = {
        "pct_autorrestablecimiento_sector": round_ratio(F.col("_n_auto"), F.col("_n"), 3),
        "n_fallas_sector": F.col("_n").cast("int"),
        "accion_recomendada": recommend_action(cfg.wait_min_sector_nodes),
    }
    return joined.select(
        *[derived[c].alias(c) if c in derived else silver[c] for c in GOLD_NAMES])


def medallion(landing: DataFrame, cfg: NocConfig = DEFAULT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bronze, silver and gold plans over one landing DataFrame."""
    bronze = cast_bronze(landing, cfg.strict_bronze)
    silver = build_silver(bronze, cfg)
    return bronze, silver, build_gold(silver, cfg)
