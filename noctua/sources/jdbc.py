"""Relational source of production tickets, read in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.config import DEFAULT, NocConfig
from noctua.operators.medallion import cast_bronze
from noctua.schema import LANDING_NAMES


def read_jdbc_tickets(spark: SparkSession, url: str, table: str,
                      partition_column: str, lower: int, upper: int,
                      num_partitions: int, properties: dict | None = None,
                      cfg: NocConfig = DEFAULT) -> DataFrame:
    """Read a ticket table over JDBC and type it as bronze.

    The read is split into ``num_partitions`` range queries on a numeric
    ``partition_column`` so executors fetch in parallel. Columns are read as
    they are and turned into text here, so the same bronze typing applies as for
    CSV exports and long texts stay whole.
    """
    query = f"(SELECT {partition_column} AS _part_key, {', '.join(LANDING_NAMES)} FROM {table}) src"
    raw = spark.read.jdbc(
        url=url, table=query, column="_part_key", lowerBound=lower,
        upperBound=upper, numPartitions=num_partitions,
        properties=dict(properties or {}))
    return cast_bronze(raw.select(*[F.col(c).cast("string") for c in LANDING_NAMES]), cfg.strict_bronze)
