"""Exports read back exactly: CSV through Python's csv module, JSON lines through json."""

from __future__ import annotations

import csv
import glob
import io
import json

from ledgerloom.plans import exports, reports


def test_csv_round_trip(spark, sf001, out_dir):
    returned = exports.export_transactions_csv(spark, sf001, out_dir).orderBy("position").collect()
    parts = sorted(glob.glob(f"{out_dir}/transactions_csv/part-*"))
    text = "".join(open(p, encoding="utf-8", newline="").read() for p in parts)
    assert "\r\n" in text and "\n" not in text.replace("\r\n", "")
    rows = []
    for p in parts:
        rows.extend(list(csv.reader(io.StringIO(open(p, encoding="utf-8", newline="").read())))[1:])
    header = next(csv.reader(io.StringIO(open(parts[0], encoding="utf-8", newline="").read())))
    assert header == list(exports.CSV_HEADER)
    assert [r.position for r in returned] == list(range(1, len(returned) + 1))
    expect = [[getattr(r, f) for f in exports.CSV_FIELDS] for r in returned]
    assert rows == expect
    history = [r.transaction_id for r in reports.transaction_history(spark, sf001).collect()]
    assert [int(r[0]) for r in rows] == history


def test_json_lines_round_trip(spark, sf001, out_dir):
    returned = {r.transaction_id: r.line for r in exports.export_rows_json(spark, sf001, out_dir).collect()}
    history = {r.transaction_id: r.asDict() for r in reports.transaction_history(spark, sf001).collect()}
    written = [json.loads(line) for p in glob.glob(f"{out_dir}/transaction_history_json/part-*") for line in open(p)]
    assert len(written) == len(history) == len(returned)
    for obj in written:
        row = history[obj["transaction_id"]]
        assert set(obj) == set(row)
        assert obj == row
        assert json.loads(returned[obj["transaction_id"]]) == obj


def test_dashboard_counts_match_reports(spark, sf001, out_dir):
    got = {r.report: r.row_count for r in exports.refresh_manager_dashboard(spark, sf001, out_dir).collect()}
    assert got == {
        "summary": 1,
        "daily_sales": reports.daily_sales(spark, sf001).count(),
        "hourly_trend": reports.hourly_trend(spark, sf001).count(),
        "top_products": reports.top_products(spark, sf001).count(),
        "payment_methods": reports.payment_method_mix(spark, sf001).count(),
        "transaction_history": reports.transaction_history(spark, sf001).count(),
    }
    first = json.loads(open(glob.glob(f"{out_dir}/daily_sales/part-*.json")[0]).readline())
    assert len(first["sale_date"]) == 10


def test_csv_single_file_keeps_order(spark, sf001, out_dir):
    exports.export_transactions_csv(spark, sf001, out_dir, single_file=True)
    parts = glob.glob(f"{out_dir}/transactions_csv/part-*")
    assert len(parts) == 1
    rows = list(csv.reader(io.StringIO(open(parts[0], encoding="utf-8", newline="").read())))[1:]
    history = [r.transaction_id for r in reports.transaction_history(spark, sf001).collect()]
    assert [int(r[0]) for r in rows] == history
