"""How far the model's inputs have moved since the first month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noctua.schema import CATEGORICAL_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES
from noctua.sources.tables import materialize

#: Inputs that describe a ticket's sector rather than the ticket.
SECTOR_INPUTS = ["pct_autorrestablecimiento_sector", "n_fallas_sector"]
#: Least share of a class, which keeps its logarithm finite.
LEAST_SHARE = 0.0001


def input_drift(silver: DataFrame) -> DataFrame:
    """Population stability index of every input and month against the first month.

    One pass counts each value of each input per month, combined within tasks before
    the shuffle. All else is computed from these counts. Numbers are classed by the
    first month's deciles, text and flags by value; NULL is a class of its own.
    """
    numbers = [c for c in NUMERIC_FEATURES if c not in SECTOR_INPUTS]
    none = F.lit(None)
    cell = lambda c, number, text: F.struct(F.lit(c).alias("columna"), number.cast("double").alias("number"),
                                            text.cast("string").alias("text"))
    counts = materialize(
        silver.select(F.trunc("hora_caida", "month").alias("mes"), F.inline(F.array(
            *[cell(c, F.col(c), none) for c in numbers],
            *[cell(c, none, F.col(c)) for c in FLAG_FEATURES + CATEGORICAL_FEATURES])))
        .groupBy("columna", "mes", "number", "text").agg(F.count("*").alias("n")))
    months = (counts.groupBy("columna", "mes").agg(F.sum("n").alias("n"))
              .withColumn("first", F.min("mes").over(Window.partitionBy("columna"))))
    base = counts.join(months.select("columna", F.col("first").alias("mes")).distinct(), ["columna", "mes"])
    upto = Window.partitionBy("columna").orderBy("number")
    everything = upto.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    reached = (base.where("number IS NOT NULL")
               .select("columna", "number", F.sum("n").over(upto).alias("upto"),
                       F.sum("n").over(everything).alias("total")))
    deciles = reached.groupBy("columna").agg(F.array(*[
        F.min(F.when(F.col("upto") * 10 >= F.col("total") * k, F.col("number"))) for k in range(1, 10)])
        .alias("deciles"))
    # Spark orders NaN after every number.
    below = F.size(F.filter("deciles", lambda d: d < F.col("number")))
    is_number = F.col("columna").isin(numbers)
    value = F.when(is_number & F.col("deciles").isNull(), F.when(F.col("number").isNotNull(), "new")) \
        .when(is_number, F.when(F.col("number").isNotNull(), below.cast("string"))).otherwise(F.col("text"))
    classed = materialize(counts.join(F.broadcast(deciles), "columna", "left")  # a row for each input
                          .groupBy("columna", "mes", F.coalesce(F.concat(F.lit("="), value), F.lit("NULL"))
                                   .alias("clase")).agg(F.sum("n").alias("in_class")))
    first = (classed.join(months.where("mes = first"), ["columna", "mes"])
             .select("columna", "clase", F.col("in_class").alias("base_in_class")))
    sizes = months.join(months.where("mes = first").select("columna", F.col("n").alias("base_n")), "columna")
    pairs = (sizes.select("columna", "mes").join(first, "columna")
             .join(classed, ["columna", "mes", "clase"], "full").join(sizes, ["columna", "mes"]))
    share = lambda part, whole: F.greatest(F.coalesce(part, F.lit(0)) / F.col(whole), F.lit(LEAST_SHARE))
    p, q = share("in_class", "n"), share("base_in_class", "base_n")
    return pairs.groupBy("columna", "mes", "n").agg(F.sum((p - q) * F.log(p / q)).alias("psi"))
