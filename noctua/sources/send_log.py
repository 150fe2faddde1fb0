"""The send log: audit records of notification sends, shared by batch and stream.

A log is a folder with one partition for each run or stream batch. A run writes only
its own partition, so a repeated run or replayed batch replaces its records instead
of adding them again. A view of the catalog shows the whole log.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.config import DEFAULT, NocConfig
from noctua.schema import AUDIT_NAMES
from noctua.sources.tables import ensure_layers, path_exists, table_folder

RUN = "envio"
GIVEN = "anteriores"


def open_log(spark: SparkSession, root: str, given: DataFrame, cfg: NocConfig = DEFAULT,
             log: str = "envios") -> str:
    """Folder of the log over one data folder. When new, it starts with the ``given`` records."""
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    folder = f"{table_folder(spark, cfg.qualified('audit'))}/{log}_{key}"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        write_run(given, folder, GIVEN)
    ensure_layers(spark, cfg)
    spark.sql(f"CREATE OR REPLACE VIEW {cfg.qualified('audit')}_{log}_{key} AS "
              f"SELECT {', '.join(AUDIT_NAMES)}, {RUN} FROM parquet.`{folder}`")
    return folder


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a log with the run that wrote each."""
    schema = ", ".join(f"{name} string" for name in [*AUDIT_NAMES, RUN])
    return spark.read.schema(schema).parquet(folder)


def write_run(records: DataFrame, folder: str, run: str) -> DataFrame:
    """Write the records of one run, in place of any it has written before."""
    (records.select(*AUDIT_NAMES, F.lit(run).alias(RUN)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(folder))
    return read_log(records.sparkSession, folder).where(F.col(RUN) == run).select(*AUDIT_NAMES)
