"""Relational helpers: top-k per group, arg-max, smallest distinct keys, global ranks and sums."""

from __future__ import annotations

from pyspark.sql import functions as F

from orchard.operators import relational as rel


def test_top_k_per_group_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(1, 3, 0.5), (1, 2, 0.5), (1, 1, 0.1), (2, 9, 1.0)], "g long, id long, s double")
    top = rel.top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("id").asc()], 2)
    assert sorted((r["g"], r["id"], r["rank"]) for r in top.collect()) == [(1, 2, 1), (1, 3, 2), (2, 9, 1)]


def test_latest_by_takes_largest_tuple(spark):
    df = spark.createDataFrame([(1, 1, 5, "a"), (1, 2, 1, "b"), (1, 2, 3, "c"), (2, 0, 0, "d")], "k long, t int, r int, p string")
    got = {r["k"]: (r["t"], r["r"], r["p"]) for r in rel.latest_by(df, ["k"], ["t", "r"], ["p"]).collect()}
    assert got == {1: (2, 3, "c"), 2: (0, 0, "d")}


def test_smallest_distinct_with_many_copies(spark):
    # made-up table where the smallest key has many identical copies
    rows = [(1, "x")] * 50 + [(k, "y") for k in range(2, 30)] + [(None, "z")]
    df = spark.createDataFrame(rows, "k long, v string")
    got = [(r["k"], r["v"]) for r in rel.smallest_distinct(df, "k", 5).collect()]
    assert got == [(1, "x"), (2, "y"), (3, "y"), (4, "y"), (5, "y")]
    assert rel.smallest_distinct(df.where("k > 100"), "k", 5).count() == 0


def test_global_row_number_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b"))
    ranked = rel.global_row_number(df, [F.col("a").desc(), F.col("b").asc()], num_partitions=7).collect()
    want = sorted(((r["a"], r["b"]) for r in ranked), key=lambda t: (-t[0], t[1]))
    assert [(r["a"], r["b"]) for r in sorted(ranked, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in ranked) == list(range(1, 1001))


def test_global_running_sums(spark):
    df = spark.range(1, 101).select(F.col("id").alias("k"), (F.col("id") % 3).alias("v"))
    out = {r["k"]: r["cum_v"] for r in rel.global_running_sums(df, [F.col("k").asc()], ["v"], num_partitions=5).collect()}
    running = 0
    for k in range(1, 101):
        running += k % 3
        assert out[k] == running
