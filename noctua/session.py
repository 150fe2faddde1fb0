"""Session settings suited to these jobs, for command-line and local runs.

On a cluster the session comes from the platform; these settings are the ones
the jobs rely on: adaptive execution (runtime broadcast of small sides, skew
join splitting, partition coalescing), UTC as the session time zone and
Arrow for pandas exchange.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of lineage cuts once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(app: str = "noctua", cores: int | str = "*", shuffle_partitions: int = 8,
                  warehouse: str | None = None, extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings (tests, benchmarks, CLI)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in {**RECOMMENDED, **(extra or {})}.items():
        builder = builder.config(key, value)
    if warehouse:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
