"""Bounded-error summaries against exact answers; models against held-out data."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerloom.functions.timecols import local_date
from ledgerloom.operators import forecast as FC
from ledgerloom.operators import refund_model as RM
from ledgerloom.operators.reports import completed, completed_lines
from ledgerloom.plans import exports, models, reports
from ledgerloom.sources.tables import Tables, once


def test_approx_top_products_within_bounds(spark, sf001):
    exact = {r.name: r.total_revenue for r in reports.top_products(spark, sf001, k=10_000).collect()}
    got = exports.approx_top_products(spark, sf001).collect()
    kth = sorted(exact.values(), reverse=True)[9]
    names = {r.name for r in got}
    assert len(got) <= 10
    for r in got:
        assert math.isclose(r.total_revenue, exact[r.name], rel_tol=0.01)
    assert all(n in names for n, v in exact.items() if v >= 1.02 * kth)


def test_quantiles_within_rank_error(spark, sf001):
    sales = Tables(spark, sf001).pos_transactions
    s = once(completed(sales).filter(F.col("created_at").isNotNull()), "id", "created_at", "total_amount")
    per_day = {}
    for r in s.select(local_date(F.col("created_at"), "UTC").alias("d"), F.col("total_amount").cast("double").alias("t")).collect():
        per_day.setdefault(r.d, []).append(r.t)
    got = exports.approx_sale_total_quantiles(spark, sf001).collect()
    assert {r.sale_date for r in got} == set(per_day)
    for r in got:
        values = sorted(per_day[r.sale_date])
        n = len(values)
        assert r.sale_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.sale_date, q, v)
            allowed = max(1.0, 0.01 * n)
            assert min(abs(k - q * n) for k in ranks) <= allowed + 1, (r.sale_date, q, v)


def test_distinct_products_within_error(spark, sf001):
    t = Tables(spark, sf001)
    days = once(completed(t.pos_transactions), "id", "created_at").select(
        F.col("id").alias("sale_id"), local_date(F.col("created_at"), "UTC").alias("d")
    )
    ln = completed_lines(t.transaction_lines, t.pos_transactions, "product_id").filter(F.col("product_id").isNotNull())
    exact = {
        r.d: r.n
        for r in ln.join(days, F.col("transaction_id") == F.col("sale_id")).groupBy("d").agg(F.countDistinct("product_id").alias("n")).collect()
    }
    got = {r.sale_date: r.distinct_products for r in exports.approx_distinct_products_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_forecast_horizon_totals_on_held_out_weeks(spark, sf001):
    """Restocking needs each product's total over the horizon: held-out totals must beat
    the zero forecast and a flat mean of the whole history, and match the overall scale."""
    t = Tables(spark, sf001)
    daily = FC.daily_quantity(t.transaction_lines, t.pos_transactions)
    last = daily.agg(F.max("sale_date")).first()[0]
    cutoff = last - dt.timedelta(days=14)
    train = daily.filter(F.col("sale_date") <= F.lit(cutoff))
    fc = FC.forecast_demand(train, t.products, F.lit(dt.datetime.combine(cutoff, dt.time())).cast("timestamp"))
    held = daily.filter((F.col("sale_date") > F.lit(cutoff)) & (F.col("sale_date") <= F.lit(cutoff + dt.timedelta(days=14))))
    span = train.agg(F.countDistinct("sale_date")).first()[0]
    flat = train.groupBy("product_id").agg((F.sum("quantity") * 14.0 / span).alias("flat"))
    totals = (
        fc.groupBy("product_id").agg(F.sum("forecast_quantity").alias("model"))
        .join(held.groupBy("product_id").agg(F.sum("quantity").alias("actual")), "product_id", "full")
        .join(flat, "product_id", "full")
        .fillna(0.0, ["model", "actual", "flat"])
    )
    err = totals.agg(
        F.sum(F.abs(F.col("model") - F.col("actual"))).alias("model"),
        F.sum(F.abs(F.col("flat") - F.col("actual"))).alias("flat"),
        F.sum("actual").alias("zero"),
        F.sum("model").alias("msum"),
    ).first()
    assert err.model < err.zero
    assert err.model < err.flat
    assert 0.5 * err.zero <= err.msum <= 2.0 * err.zero


def test_refund_model_scores_every_sale_and_ranks_held_out_sales(spark, sf001):
    t = Tables(spark, sf001)
    feats = RM.sale_features(t.pos_transactions, t.transaction_lines, t.users)
    known = feats.filter(F.col("refund_status").isin("completed", "refunded"))
    train = known.filter(F.abs(F.xxhash64("transaction_id")) % 5 != 0)
    test = known.filter(F.abs(F.xxhash64("transaction_id")) % 5 == 0)
    model = RM.train(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc >= 0.45
    all_scores = RM.score(model, feats)
    assert all_scores.count() == feats.count()
    assert all_scores.filter((F.col("refund_probability") < 0) | (F.col("refund_probability") > 1)).count() == 0


def test_forecast_levels_ignore_bulk_sales_and_the_window_itself(spark):
    day = lambda age: dt.date(2025, 12, 31) - dt.timedelta(days=age)
    steady = [(1, day(age), 2.0) for age in range(0, 400)]
    bulk = [(2, day(age), 1.0) for age in range(0, 400)] + [(2, day(40), 5000.0)]
    rows = [*steady, *bulk, (3, day(3), 7.0), (4, day(60), 4.0), (5, day(50), 1.0)]
    products = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id bigint")
    test = lambda rows: {r.product_id: r for r in FC.backtest(spark.createDataFrame(rows, "product_id bigint, sale_date date, quantity double"), products).collect()}
    got = test(rows)
    assert sorted(got) == [1, 2, 4]  # 3 is new in the window, 5 is unknown
    assert (got[1].actual, got[1].naive) == (56.0, 56.0) and got[1].forecast == pytest.approx(56)
    assert (got[2].actual, got[2].naive) == (28.0, 5028.0) and got[2].forecast == pytest.approx(28)
    assert (got[4].actual, got[4].naive) == (0.0, 0.0)
    changed = test([(p, d, q * 9 if d > day(28) else q) for p, d, q in rows])
    assert changed[1].actual == 504 and all((changed[p].naive, changed[p].forecast) == (got[p].naive, got[p].forecast) for p in got)


def test_backtest_beats_the_trailing_mean(spark, sf001):
    rows = models.forecast_product_demand_backtest(spark, sf001).collect()
    assert rows and sum(abs(r.forecast - r.actual) for r in rows) <= sum(abs(r.naive - r.actual) for r in rows)


def test_ranking_quality_counts_pairs(spark):
    rows = [("a", True, 0.9), ("a", True, 0.4), ("a", False, 0.4), ("a", False, 0.1), ("b", False, 0.2)]
    got = {r.source: r.rightly_ordered for r in RM.ranking_quality(spark.createDataFrame(rows, "source string, refunded boolean, score double")).collect()}
    assert got == {"a": 3.5 / 4, "b": None}
