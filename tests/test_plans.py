"""Physical-plan checks: no Python evaluation in batch jobs, no single-task window over a fact table,
and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from ledgerloom.plans import carts, catalog, exports, pricing, reports

# Jobs whose plans are checked; writers and streams are covered by their own tests.
JOBS = {
    "sales_summary": reports.sales_summary,
    "daily_sales": reports.daily_sales,
    "hourly_trend": reports.hourly_trend,
    "payment_method_mix": reports.payment_method_mix,
    "top_products": reports.top_products,
    "rank_top_products": reports.rank_top_products,
    "transaction_history": reports.transaction_history,
    "transaction_detail": reports.transaction_detail,
    "paginate_history": reports.paginate_history,
    "page_info": reports.page_info,
    "cashier_sales_summary": reports.cashier_sales_summary,
    "sales_by_category": reports.sales_by_category,
    "stock_movements_daily": reports.stock_movements_daily,
    "reconcile_stored_totals": reports.reconcile_stored_totals,
    "request_log_health_daily": reports.request_log_health_daily,
    "weekday_hour_sales": reports.weekday_hour_sales,
    "stock_cover": reports.stock_cover,
    "active_catalog": catalog.active_catalog,
    "catalog_category_names": catalog.catalog_category_names,
    "checkout_totals": pricing.checkout_totals,
    "price_lines": pricing.price_lines,
    "quote_till_totals": pricing.quote_till_totals,
    "replay_cart_events": carts.replay_cart_events,
    "carts_to_checkouts": carts.carts_to_checkouts,
    "build_carts_from_scans": carts.build_carts_from_scans,
    "format_history_labels": exports.format_history_labels,
    "format_receipts": exports.format_receipts,
    "chart_series": exports.chart_series,
    "approx_sale_total_quantiles": exports.approx_sale_total_quantiles,
    "approx_distinct_products_daily": exports.approx_distinct_products_daily,
}

# Jobs whose windows run in one task on purpose, with the bound on their input.
SINGLE_TASK_WINDOWS = {
    "rank_top_products": "the k top rows",
    "paginate_history": "one page of rows",
    "catalog_category_names": "one row per category name",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line and name not in SINGLE_TASK_WINDOWS:
            below = "\n".join(lines[i + 1 : i + 4])
            assert "SinglePartition" not in below, (name, line)


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(reports.top_products(spark, sf001))
    assert "ReadSchema: struct<id:bigint,refund_status:string>" in plan
    assert "EqualTo(refund_status,completed)" in plan
    assert "ReadSchema: struct<id:bigint,transaction_id:bigint,product_id:bigint,quantity:decimal(10,3)," in plan
    assert "unit_price" not in plan


@pytest.mark.parametrize("job", [reports.reconcile_stored_totals, reports.stock_movements_daily])
def test_lines_and_sales_are_shuffled_once_before_they_meet(spark, sf001, job):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    final_grouping = job is reports.stock_movements_daily
    assert plan.count("Exchange hashpartitioning") == 2 + final_grouping
