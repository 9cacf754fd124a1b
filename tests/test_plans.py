"""Physical plans: no Python evaluation in reports, filters in the scans, only used columns read."""

import pytest

from salesops.plans import catalog, customers, geography, markets, orders


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [orders.order_line_detail, orders.order_summary, orders.order_share_of_buyer_spend,
           orders.monthly_sales_by_country, orders.top_lines_per_product, catalog.buyer_purchases_filtered,
           catalog.provider_directory_by_country, customers.buyer_order_extremes, geography.geography_order_nodes,
           markets.product_revenue_rank_by_country]


@pytest.mark.parametrize("fn", REPORTS, ids=lambda f: f.__name__)
def test_reports_stay_in_the_jvm(spark, sf001, fn):
    plan = plan_of(fn(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "SinglePartition" not in plan


def test_price_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(catalog.products_in_price_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(unit_price), GreaterThanOrEqual(unit_price,10.00)" in plan


def test_only_used_columns_are_read(spark, sf001):
    plan = plan_of(orders.order_line_limit_check(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,order_id:bigint,product_id:bigint>" in plan
    assert "unit_price" not in plan
