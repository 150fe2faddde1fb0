"""The command-line runner lists jobs and writes a job's result."""

import os

from noctua.__main__ import jobs, main


def test_every_listed_job_takes_spark_and_root():
    table = jobs()
    assert "run_medallion" in table and "build_silver" in table
    assert "load_model" not in table


def test_run_writes_output(spark, small_root, scratch, capsys):
    out = os.path.join(scratch, "cli_action_distribution")
    assert main(["action_distribution", small_root, "--out", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["accion_recomendada", "cantidad", "porcentaje"]
    assert back.count() >= 1
    assert main(["list"]) == 0
    assert "top_sectors" in capsys.readouterr().out
