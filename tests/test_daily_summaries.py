"""Reports merged from daily summaries against sales read in full, and the renewal of changed days only."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F
from ledgerloom.plans.daily_summaries import merge_daily_reports, stored_summaries
from ledgerloom.session import finished_runs
from ledgerloom.sources.schemas import POS_TRANSACTIONS, SALE_CHANGES, TRANSACTION_LINES
from ledgerloom.streaming.sales_replica import current_sales


def check_against_sales(rows, sales, lines):
    """`sales` are (id, created_at, total) of completed sales, `lines` (sale, product)."""
    products = defaultdict(set)
    for sale, product in lines:
        products[sale].add(product)
    want = defaultdict(lambda: ([], set()))
    for i, at, total in sales:
        day = at.date()
        for key in (("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1)), ("year", day.replace(month=1, day=1))):
            want[key][0].append(total)
            want[key][1].update(products[i] - {None})
    assert {(r.period, r.period_start) for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        totals, sold = want[r.period, r.period_start]
        totals.sort()
        n = len(totals)
        assert (r.sale_count, r.revenue) == (n, sum(totals))
        assert abs(r.distinct_products - len(sold)) <= 0.02 * len(sold)
        for value, rank in ((r.p50, 0.5), (r.p90, 0.9)):
            slack = max(1, 0.01 * n)
            assert value in totals and bisect_left(totals, value) + 1 - slack <= rank * n <= bisect_right(totals, value) + slack


def test_reports_match_the_current_sales(spark, sf001, out_dir):
    rows = merge_daily_reports(spark, sf001, out_dir).collect()
    sales = current_sales(spark, sf001, out_dir).filter("refund_status = 'completed' and created_at is not null")
    lines = spark.read.parquet(f"{sf001}/transaction_lines.parquet").select("transaction_id", "product_id").distinct()
    spark_zone = F.from_utc_timestamp(F.to_utc_timestamp("created_at", spark.conf.get("spark.sql.session.timeZone")), "UTC")
    check_against_sales(rows, list(map(tuple, sales.select("id", spark_zone, "total_amount").collect())), map(tuple, lines.collect()))


def test_only_days_with_changed_sales_are_renewed(spark, out_dir):
    day = lambda n: dt.datetime(2025, 3, n, 12, tzinfo=dt.timezone.utc)
    sale = lambda i, at, total, status="completed": (i, 1, D(0), D(0), D(total), "cash", at, None, None, status)
    feed = f"{out_dir}/tables/sale_changes.parquet"
    write = lambda rows, schema, path: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    write([sale(i, day(i), i) for i in range(1, 6)], POS_TRANSACTIONS, f"{out_dir}/tables/pos_transactions.parquet")
    write([(i, i, i, D(1), D(1), D(1)) for i in range(1, 6)], TRANSACTION_LINES, f"{out_dir}/tables/transaction_lines.parquet")
    change = lambda n, op, row: (n, day(20), op, row[0], *row[1:])
    write([change(1, "update", sale(2, day(2), 2, "refunded")), change(2, "update", sale(3, day(4), 30))], SALE_CHANGES, feed)
    run = lambda: {(r.period, r.period_start.day): (r.sale_count, r.revenue) for r in merge_daily_reports(spark, f"{out_dir}/tables", f"{out_dir}/out").collect()}
    assert run()["month", 1] == (4, D(40))
    renewed = lambda: {r.sale_date.day: r.sale_count for r in spark.read.parquet(f"{out_dir}/out/summaries/{finished_runs(spark, f'{out_dir}/out/summaries')[-1]}").collect()}
    assert renewed() == {2: 0, 3: 0, 4: 2}
    write([(3, day(21), "delete", 3, *[None] * 9), change(4, "insert", sale(9, day(9), 9))], SALE_CHANGES, feed)
    assert run()["month", 1] == (4, D(19))
    assert renewed() == {3: 0, 4: 1, 9: 1}
    assert run()["year", 1] == (4, D(19)) and renewed() == {3: 0, 4: 1, 9: 1}
    assert {r.sale_date.day: r.sale_count for r in stored_summaries(spark, f"{out_dir}/out").collect()} == {1: 1, 2: 0, 3: 0, 4: 1, 5: 1, 9: 1}
