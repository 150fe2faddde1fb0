"""Positions and running totals within ordered groups, without funnelling a
group into one task.

``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group inside a
single task, so one group holding a third of all rows becomes one huge task.
Here rows are range-partitioned on the full (group, order) key instead: a hot
group is spread over many partitions, each partition computes its own running
totals, and a small table of per-partition totals (one row per partition and
group) supplies the offset of every partition.

The range bounds come from sampling the input, so two evaluations of the same
plan may split it differently. The numbered rows are therefore checkpointed
(to the session's ``spark.checkpoint.dir``) before they are read twice: once
for the per-partition totals and once for the final join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noctua.sources.tables import checkpoint_root, materialize


def running_totals(df: DataFrame, group_cols: list[str], order: list[Column],
                   values: dict[str, Column], num_partitions: int | None = None) -> DataFrame:
    """Add one column per entry of ``values``: the sum of that value over the
    rows of the same group up to and including this one under ``order``. Rows
    tied on the whole key are summed in an arbitrary order among themselves.

    ``order`` holds sort expressions (``F.asc(...)``, ``F.desc_nulls_last(...)``).
    """
    group_keys = [F.asc_nulls_first(c) for c in group_cols]
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = list(values)
    vals = {name: f"_val{i}" for i, name in enumerate(names)}
    ranged = df.repartitionByRange(n, *group_keys, *order).select(
        "*", F.spark_partition_id().alias("_pid"),
        *[values[name].cast("long").alias(vals[name]) for name in names])
    local_w = Window.partitionBy("_pid", *group_cols).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    checkpoint_root(spark)
    local = ranged.select(
        "*", *[F.sum(vals[name]).over(local_w).alias(f"_local{i}")
               for i, name in enumerate(names)]).checkpoint(eager=True)
    keys = [f"_g{i}" for i in range(len(group_cols))]
    totals = (local.groupBy(F.col("_pid").alias("_opid"),
                            *[F.col(c).alias(k) for c, k in zip(group_cols, keys)])
              .agg(*[F.sum(vals[name]).alias(f"_sum{i}") for i, name in enumerate(names)]))
    before = Window.partitionBy(*keys).orderBy("_opid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select(
        "_opid", *keys,
        *[(F.sum(f"_sum{i}").over(before) - F.col(f"_sum{i}")).alias(f"_offset{i}")
          for i in range(len(names))])
    cond = [F.col("_pid") == F.col("_opid")] + [
        F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group_cols, keys)]
    joined = local.join(offsets, cond)
    return joined.select(
        *df.columns,
        *[(F.col(f"_offset{i}") + F.col(f"_local{i}")).cast("long").alias(name)
          for i, name in enumerate(names)])


def running_total(df: DataFrame, group_cols: list[str], order: list[Column], value: Column,
                  name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the running sum of ``value`` within each ordered group."""
    return running_totals(df, group_cols, order, {name: value}, num_partitions)


def ordered_positions(df: DataFrame, group_cols: list[str], order: list[Column],
                      name: str = "posicion", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group under
    ``order``; rows tied on the whole key get consecutive positions in an
    arbitrary order among themselves."""
    return running_total(df, group_cols, order, F.lit(1), name, num_partitions)


def asof_sums(targets: DataFrame, candidates: DataFrame, keys: list[str], target_time: str,
              candidate_time: str, values: dict[str, Column]) -> DataFrame:
    """Add one column per entry of ``values`` to ``targets``: the sum of that
    candidate value over candidates that share the keys (NULL matching NULL)
    and have a time strictly before the target's time.

    Targets and candidates are merged into one ordered stream per key, targets
    sorting before candidates at equal times, and distributed running sums of
    the candidate values are read off at each target.
    """
    names = list(values)
    tagged_targets = targets.select(
        *[F.col(k) for k in keys], F.col(target_time).alias("_t"), F.lit(0).alias("_is_cand"),
        *[F.lit(0).cast("long").alias(f"_v{i}") for i in range(len(names))],
        F.struct(*[F.col(c) for c in targets.columns]).alias("_row"))
    tagged_cands = candidates.select(
        *[F.col(k) for k in keys], F.col(candidate_time).alias("_t"), F.lit(1).alias("_is_cand"),
        *[values[name].cast("long").alias(f"_v{i}") for i, name in enumerate(names)],
        F.lit(None).cast(tagged_targets.schema["_row"].dataType).alias("_row"))
    merged = tagged_targets.unionByName(tagged_cands)
    counted = running_totals(merged, keys, [F.asc("_t"), F.asc("_is_cand")],
                             {name: F.col(f"_v{i}") for i, name in enumerate(names)})
    return counted.filter(F.col("_is_cand") == 0).select("_row.*", *names)


def asof_count(targets: DataFrame, candidates: DataFrame, keys: list[str], target_time: str,
               candidate_time: str, name: str) -> DataFrame:
    """Add ``name`` to ``targets``: how many candidates share the keys (NULL
    matching NULL) and have a time strictly before the target's time."""
    return asof_sums(targets, candidates, keys, target_time, candidate_time, {name: F.lit(1)})


def earlier_max(df: DataFrame, group_cols: list[str], order: list[Column], value: str,
                name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among the earlier rows of the group under
    ``order``; NULL for the first. Groups are spread over tasks as in
    :func:`running_totals`. Rows tied on the whole key come in an arbitrary order."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.asc_nulls_first(c) for c in group_cols], *order)
    earlier = (Window.partitionBy("_pid", *group_cols).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = materialize(ranged.withColumn("_pid", F.spark_partition_id())
                        .withColumn("_here", F.max(value).over(earlier)))
    keys = [f"_g{i}" for i in range(len(group_cols))]
    before = Window.partitionBy(*keys).orderBy("_opid").rowsBetween(Window.unboundedPreceding, -1)
    tops = (local.groupBy(F.col("_pid").alias("_opid"), *[F.col(c).alias(k) for c, k in zip(group_cols, keys)])
            .agg(F.max(value).alias("_top")).withColumn("_before", F.max("_top").over(before)))
    cond = [F.col("_pid") == F.col("_opid")] + [
        F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group_cols, keys)]
    return local.join(tops, cond).select(*df.columns, F.greatest("_here", "_before").alias(name))
