"""DataFrame helpers: generator-based filters and checked joins keep exact row semantics."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.functions.frames import explode_items, keep_where, semi_join_checked


def test_keep_where_keeps_only_true(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None), (4, True)], "id int, ok boolean")
    assert sorted(r.id for r in keep_where(df, "ok").collect()) == [1, 4]
    assert keep_where(df, "ok").columns == ["id", "ok"]


def test_explode_items_drops_null_and_empty_arrays(spark):
    df = spark.createDataFrame([(1, [10, 20]), (2, []), (3, None), (4, [30])], "id int, xs array<int>")
    got = sorted((r.id, r.pos, r.item) for r in explode_items(df, "xs", ["id"]).collect())
    assert got == [(1, 0, 10), (1, 1, 20), (4, 0, 30)]


def test_semi_join_checked_matches_plain_join(spark):
    big = spark.range(0, 10_000).withColumn("k", F.col("id") % 97)
    small = spark.createDataFrame([(3,), (5,), (500,)], "k long")
    got = sorted(r.id for r in semi_join_checked(big, small, "k").collect())
    want = sorted(r.id for r in big.join(small, "k", "left_semi").collect())
    assert got == want
    anti = sorted(r.id for r in semi_join_checked(big, small, "k", "left_anti").collect())
    assert len(anti) + len(got) == 10_000
