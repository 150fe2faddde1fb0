"""Stored tables outlive the catalog of the session that wrote them."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from noctua.config import NocConfig
from noctua.functions.rounding import round_ratio
from noctua.operators.medallion import normalize_severity
from noctua.plans import medallion
from noctua.sources.tables import append_table, drop_old_copies, latest_copy, table_folder, write_layer


def test_layers_are_rewritten_without_a_catalog_entry(spark, small_root):
    cfg = NocConfig(bronze_db="again_b", silver_db="again_s", gold_db="again_g")
    first = medallion.run_medallion(spark, small_root, cfg).collect()
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"DROP TABLE {cfg.qualified(layer)}")
    assert medallion.run_medallion(spark, small_root, cfg).collect() == first


def test_appended_table_is_found_again(spark):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS again_a")
    append_table(spark.range(3), "again_a.log")
    spark.sql("DROP TABLE again_a.log")
    append_table(spark.range(2), "again_a.log")
    assert spark.table("again_a.log").count() == 5


def test_share_of_a_very_large_total(spark):
    total = F.lit(600_000_000_000_000).cast("decimal(20,0)")
    assert spark.range(1).select(round_ratio(total * 100, F.lit(800_000_000_000_000), 2)).first()[0] == 75.0


def test_severity_words_start_after_any_white_space(spark):
    got = spark.createDataFrame([("muy\tALTO",), ("cRITICO ",), (None,)], "s string")
    assert [r[0] for r in got.select(normalize_severity("s")).collect()] == ["Muy\tAlto", "Critico ", None]


def test_old_copies_go_and_the_table_still_reads(spark):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS copies_a")
    for n in range(10):
        write_layer(spark.range(n), "copies_a.t", source="here")
        drop_old_copies(spark, "copies_a.t", keep=2)
    folder = table_folder(spark, "copies_a.t").removeprefix("file:")
    assert len(glob.glob(f"{folder}/*/*")) == 2
    assert spark.table("copies_a.t").count() == 9
    spark.sql("DROP TABLE copies_a.t")  # as for a new session, whose catalog starts empty
    assert latest_copy(spark, "copies_a.t", "here/").count() == 9
    assert latest_copy(spark, "copies_a.t", "elsewhere") is None
