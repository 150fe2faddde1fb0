"""Bronze tickets assembled from coded outage reports: invariants against the
report-level operators and a brute-force count of the rows that survive."""

import os

import duckdb
from pyspark.sql import functions as F

from noctua.operators import reports as rep
from noctua.plans import reports
from noctua.schema import BRONZE_COLUMNS
from noctua.sources.landing import read_table


def test_assembled_bronze_has_the_contract_types(spark, small_root):
    bronze = rep.tickets_from_reports(read_table(spark, small_root, "outage_reports"),
                                      read_table(spark, small_root, "geography"))
    assert [(f.name, f.dataType.simpleString()) for f in bronze.schema.fields] == BRONZE_COLUMNS


def test_gold_from_reports_keeps_valid_reports_and_their_outcome(spark, small_root):
    gold = reports.tickets_from_reports(spark, small_root)
    path = os.path.join(small_root, "outage_reports.parquet")
    geo = os.path.join(small_root, "geography.parquet")
    # A report survives when its geography index matches, its technology code is
    # known, it has a duration that is not negative and non-negative power readings.
    want = duckdb.sql(f"""
        SELECT count(*) FROM read_parquet('{path}') r
        WHERE geo_idx >= 0 AND geo_idx < (SELECT count(*) FROM read_parquet('{geo}'))
          AND tecnologia_cod IN (0, 1) AND duracion_min >= 0
          AND voltaje >= 0 AND amperaje >= 0""").fetchall()[0][0]
    assert gold.count() == want
    outcome = reports.resolution_outcome(spark, small_root).select(
        F.concat(F.lit("TKT-"), F.lpad(F.col("report_id").cast("string"), 6, "0")).alias("ticket"),
        (F.col("accion_recomendada") == "TECNICO_URGENTE").alias("urgent")).distinct()
    # The severe-fault flag passes through unchanged, so urgent advice must agree.
    mismatched = gold.join(outcome, "ticket").filter(
        (F.col("accion_recomendada") == "TECNICO_URGENTE") != F.col("urgent"))
    assert mismatched.count() == 0
    assert gold.filter(~F.col("ticket").startswith("TKT-")).count() == 0
