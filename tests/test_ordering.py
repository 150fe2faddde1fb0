"""Distributed positions, running totals and as-of counts against brute force
on small rows built here, with ties, NULL keys and one hot group."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from noctua.operators.ordering import asof_count, ordered_positions, running_total

GROUPS = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
ROWS = st.lists(st.tuples(GROUPS, st.integers(0, 6), st.integers(-3, 3)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS)
def test_positions_and_totals_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = running_total(df, ["g"], [F.asc("k"), F.asc("v")], F.col("v"), "total",
                        num_partitions=4).collect()
    # Identical rows tie on the whole key; as a multiset their totals are the
    # running sums over the sorted group.
    want = Counter()
    for g in {g for g, _, _ in rows}:
        acc = 0
        for _, k, v in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])):
            acc += v
            want[(g, k, v, acc)] += 1
    assert Counter((r["g"], r["k"], r["v"], r["total"]) for r in got) == want
    pos = ordered_positions(df, ["g"], [F.asc("k")], num_partitions=4).collect()
    by_group = {}
    for r in pos:
        by_group.setdefault(r["g"], []).append((r["posicion"], r["k"]))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert [k for _, k in items] == sorted(k for _, k in items)
    assert Counter((g, k) for g, k, _ in rows) == Counter((r["g"], r["k"]) for r in pos)


@SETTINGS
@given(targets=st.lists(st.tuples(GROUPS, st.integers(0, 6)), min_size=1, max_size=25),
       cands=st.lists(st.tuples(GROUPS, st.integers(0, 6)), max_size=40))
def test_asof_count_matches_brute_force(spark, targets, cands):
    t = spark.createDataFrame([(i, g, k) for i, (g, k) in enumerate(targets)],
                              "id int, g string, t int")
    c = spark.createDataFrame(cands or [(None, None)], "g string, t int")
    if not cands:
        c = c.limit(0)
    got = {r["id"]: r["n"] for r in asof_count(t, c, ["g"], "t", "t", "n").collect()}
    for i, (g, k) in enumerate(targets):
        assert got[i] == sum(1 for cg, ck in cands if cg == g and ck < k)
