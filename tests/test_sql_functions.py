"""SQL functions return the same rows as the DataFrame jobs."""

from salesops.plans import customers, orders
from salesops.plans.catalog import products_in_price_range
from salesops.plans.sql_functions import register


def test_sql_functions_match_jobs(spark, sf001):
    assert register(spark, sf001) == ["products_in_price_range", "orders_in_month_tokens", "orders_matching_month_text",
                                      "buyer_total", "within_line_limit"]
    pairs = [
        ("SELECT * FROM products_in_price_range(10.00, 20.00)", products_in_price_range(spark, sf001)),
        ("SELECT * FROM orders_in_month_tokens('June;July;August;September')", orders.orders_in_month_tokens(spark, sf001)),
        ("SELECT * FROM orders_matching_month_text('June; july')",
         orders.orders_matching_month_text(spark, sf001, "June; july")),
        ("SELECT buyer_id, buyer_total(buyer_id) AS total FROM buyers", customers.buyer_total_amount(spark, sf001)),
        ("SELECT order_id, within_line_limit(order_id) AS within_limit FROM purchase_orders",
         orders.order_line_limit_check(spark, sf001).select("order_id", "within_limit")),
    ]
    for sql, df in pairs:
        assert sorted(tuple(r) for r in spark.sql(sql).collect()) == sorted(tuple(r) for r in df.collect()), sql
