"""Landing-area jobs: export ticket rows as CSV and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noctua.config import DEFAULT, NocConfig
from noctua.sources.landing import read_landing_csv, read_ticket_landing, write_landing_csv
from noctua.sources.tables import ensure_layers


def export_landing_csv(spark: SparkSession, root: str, cfg: NocConfig = DEFAULT,
                       folder: str = "tickets_noc_csv") -> DataFrame:
    """Write the landing rows as a header CSV folder in the landing area,
    replacing what was there, and return the rows read back as text."""
    landing = ensure_layers(spark, cfg)
    target = f"{landing}/{folder}"
    write_landing_csv(read_ticket_landing(spark, root), target)
    return read_landing_csv(spark, target)
