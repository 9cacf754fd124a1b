"""SQL access: the raw tables as temporary views and the parameterised lookups as SQL functions.

After ``register(spark, data_dir)`` a SQL user can write, for example,
``SELECT * FROM orders_in_month_tokens('June;July')`` or
``SELECT buyer_id, buyer_total(buyer_id) FROM buyers``. The functions are
SQL-bodied, so Catalyst inlines them into the calling query: filters reach the
scans and a per-row scalar function is decorrelated into an aggregate and a join.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from salesops.model import RAW_TABLES
from salesops.sources.tables import load_tables

ORDER_TABLE = ("order_id BIGINT, order_date TIMESTAMP_NTZ, order_number STRING, buyer_id BIGINT, "
               "total_amount DECIMAL(12,2)")

FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION products_in_price_range(lo DECIMAL(12,2), hi DECIMAL(12,2))
       RETURNS TABLE (product_id BIGINT, product_name STRING, provider_id BIGINT, unit_price DECIMAL(12,2),
                      package STRING, is_discontinued BOOLEAN)
       RETURN SELECT * FROM goods WHERE unit_price BETWEEN lo AND hi""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION orders_in_month_tokens(months STRING) RETURNS TABLE ({ORDER_TABLE})
       RETURN SELECT * FROM purchase_orders WHERE array_contains(split(months, ';', -1), date_format(order_date, 'MMMM'))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION orders_matching_month_text(txt STRING)
       RETURNS TABLE (order_id BIGINT, order_date DATE, order_number STRING, buyer_id BIGINT, total_amount DECIMAL(12,2))
       RETURN SELECT order_id, to_date(order_date), order_number, buyer_id, total_amount FROM purchase_orders
              WHERE contains(lower(txt), lower(date_format(order_date, 'MMMM')))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION buyer_total(id BIGINT) RETURNS DECIMAL(22,2)
       RETURN SELECT CAST(SUM(total_amount) AS DECIMAL(22,2)) FROM purchase_orders WHERE buyer_id = id""",
    """CREATE OR REPLACE TEMPORARY FUNCTION within_line_limit(id BIGINT) RETURNS BOOLEAN
       RETURN SELECT COUNT(DISTINCT CASE WHEN product_id IS NOT NULL THEN line_id END) <= 5
              FROM order_lines WHERE order_id = id""",
]


def register(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the raw tables (schema-checked) as temporary views and create the SQL functions."""
    for name, df in load_tables(spark, data_dir, RAW_TABLES).items():
        df.createOrReplaceTempView(name)
    for statement in FUNCTIONS:
        spark.sql(statement)
    return [s.split("FUNCTION", 1)[1].split("(", 1)[0].strip() for s in FUNCTIONS]
