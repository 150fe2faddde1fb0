"""Landing-area input: ticket exports as Parquet or header CSV, all text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.schema import LANDING_NAMES, LANDING_SCHEMA

#: Most rows of one exported CSV file.
ROWS_PER_FILE = 100_000


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named table of the data folder.

    Outage times are UTC instants and zone-less text is read as UTC, so the
    session presents timestamps in UTC as well.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(root, name))


def read_ticket_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landing export held as a Parquet table of 42 text columns."""
    landing = read_table(spark, root, "ticket_landing")
    return landing.select(*[F.col(c).cast("string") for c in LANDING_NAMES])


def _csv_options() -> dict:
    # Quotes are doubled inside quoted fields and values may span lines, as
    # spreadsheet exports write them.
    # Surrounding spaces are data ('Gpon ' is not 'GPON'), so they are kept.
    return {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
            "encoding": "UTF-8", "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV file or folder with every column as text.

    The schema is fixed, so nothing is inferred and a column that drifts in
    type cannot change the bronze contract.
    """
    return (spark.read.options(**_csv_options()).schema(LANDING_SCHEMA)
            .option("enforceSchema", "false").csv(path))


def write_landing_csv(df: DataFrame, path: str) -> None:
    """Export ticket rows as a header CSV folder, replacing earlier contents.

    Values may span lines, so one task must read a whole file. Files therefore
    hold at most ``ROWS_PER_FILE`` rows each.
    """
    (df.select(*LANDING_NAMES).write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
     .options(**_csv_options()).csv(path))
