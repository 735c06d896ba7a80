"""Reports over many rows use more tasks, not larger ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import forecast, reports
from ledgerloom.plans import ledger as ledger_plans
from ledgerloom.plans import models
from ledgerloom.sources import tables

SALES, LINES = 1000, 3000


@pytest.fixture(scope="module")
def ledger(spark):
    day = dt.datetime(2025, 1, 1)
    sales = [(i, day + dt.timedelta(days=i % 50), "completed") for i in range(SALES)]
    sales = spark.createDataFrame(sales, "id bigint, created_at timestamp, refund_status string")
    money = [F.lit(1).cast("decimal(10,2)").alias(c) for c in ("subtotal", "discount_amount", "tax_amount", "total_amount")]
    lines = spark.range(LINES).select(
        "id", (F.col("id") % SALES).alias("transaction_id"), (F.col("id") % 61).alias("product_id"),
        F.lit(2).cast("decimal(10,3)").alias("quantity"), F.lit(1).cast("decimal(10,2)").alias("line_total"),
    )
    return lines, sales.select("*", *money)


@pytest.fixture()
def no_broadcast(spark):
    """Joins as between large tables, though the test's are small."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("report", "rows"),
    [
        (lambda lines, sales: reports.completed_lines(lines, sales, "product_id"), LINES),
        (lambda lines, sales: reports.reconcile_stored_totals(sales, lines), SALES),
        (reports.stock_movements_daily, LINES),
        (forecast.daily_quantity, LINES),
    ],
    ids=["lines", "totals", "movements", "quantities"],
)
def test_tasks_do_not_grow_with_the_table(spark, ledger, monkeypatch, report, rows):
    whole = sorted(map(str, report(*ledger).collect()))
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 50)
    got = report(*ledger)
    assert sorted(map(str, got.collect())) == whole
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 3 * 50 * len(whole) / rows
    assert len(sizes) > 8  # the session's own number of shuffle partitions


def test_forecast_sums_sale_lines_once(spark, sf001):
    assert not any("transaction_lines" in f for f in models.forecast_product_demand(spark, sf001).inputFiles())


def test_checkouts_are_priced_once(spark, sf001):
    """What stock is lowered by comes from written prices, not from parsing the request log again."""
    assert not any("api_requests" in f for f in ledger_plans.deduct_stock(spark, sf001).inputFiles())
