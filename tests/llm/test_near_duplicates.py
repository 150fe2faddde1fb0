"""Near-duplicate pairs of sets on both sides of the size that has short hashes."""

from __future__ import annotations

import pytest

from noctua.llm import near_duplicates


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sets_without_short_hashes_are_compared(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        pair = spark.sql("SELECT 3L AS m, array(1S, 2S, 3S) AS a, 4L AS n, CAST(NULL AS array<smallint>) AS b")
        assert pair.where(near_duplicates._may_link("m", "a", "n", "b", 85)).count() == 1
        assert pair.where(near_duplicates._may_link("n", "b", "m", "a", 85)).count() == 1
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
