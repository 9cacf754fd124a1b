"""Declared schemas of the raw tables of the trading business.

Money is ``decimal(12,2)``, times are ``timestamp_ntz`` (stored without time zone),
ids are ``bigint``. A raw file must match these schemas before any
report or change job reads it.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SCHEMAS_DDL: dict[str, str] = {
    "providers": "provider_id bigint, company_name string, contact_name string, city string, "
                 "country string, phone string, fax string",
    "goods": "product_id bigint, product_name string, provider_id bigint, unit_price decimal(12,2), "
             "package string, is_discontinued boolean",
    "buyers": "buyer_id bigint, first_name string, last_name string, city string, country string, phone string",
    "purchase_orders": "order_id bigint, order_date timestamp_ntz, order_number string, buyer_id bigint, "
                       "total_amount decimal(12,2)",
    "order_lines": "line_id bigint, order_id bigint, product_id bigint, unit_price decimal(12,2), quantity int",
    "phone_changes": "change_id bigint, provider_id bigint, new_phone string, changed_at timestamp_ntz",
    "line_requests": "request_id bigint, order_id bigint, product_id bigint, unit_price decimal(12,2), "
                     "quantity int, requested_at timestamp_ntz",
    "line_changes": "change_id bigint, line_id bigint, order_id bigint, product_id bigint, unit_price decimal(12,2), "
                    "quantity int, is_deleted boolean, changed_at timestamp_ntz",
    "product_requests": "request_id bigint, product_name string, provider_id bigint, unit_price decimal(12,2), "
                        "package string, is_discontinued boolean, requested_at timestamp_ntz",
    "buyer_requests": "request_id bigint, first_name string, last_name string, city string, country string, "
                      "phone string, requested_at timestamp_ntz",
    "price_changes": "change_id bigint, product_id bigint, new_price decimal(12,2), changed_at timestamp_ntz",
    "delete_requests": "request_id bigint, buyer_id bigint, order_id bigint, line_id bigint, "
                       "requested_at timestamp_ntz",
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS_DDL)

# First column of each table: the id a row is known by.
KEYS: dict[str, str] = {name: ddl.split(" ", 1)[0] for name, ddl in SCHEMAS_DDL.items()}

# The buyer that orders of deleted buyers fall back to, and whose orders are protected.
HOUSE_BUYER_ID = 1

# Largest number of product lines an order may hold.
LINE_LIMIT = 5


def schema(name: str) -> StructType:
    """The declared ``StructType`` of a raw table."""
    return StructType.fromDDL(SCHEMAS_DDL[name])
