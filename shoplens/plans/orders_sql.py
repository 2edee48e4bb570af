"""Order models as standalone DuckDB SQL (used by the tests)."""

from __future__ import annotations

from shoplens.plans.ledger_sql import month_sql

ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.order_time, o.shop_id, o.customer_id, o.order_amount,
       c.customer_name, c.customer_age, c.customer_birthday, c.customer_gender, c.customer_location
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id"""

MONTHLY_ORDER_SALES_SQL = f"""
SELECT {month_sql('order_time')} AS month, sum(order_amount) AS sales, count(*) AS orders
FROM shop_orders GROUP BY 1"""

MONTHLY_SALES_BY_LOCATION_SQL = f"""
SELECT {month_sql('o.order_time')} AS month, trim(c.customer_location, ' ') AS location,
       sum(o.order_amount) AS sales, count(*) AS orders
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id GROUP BY 1, 2"""

SHOP_MONTHLY_ORDERS_SQL = f"""
SELECT shop_id, {month_sql('order_time')} AS month, count(*) AS orders, sum(order_amount) AS quantity,
       count(DISTINCT customer_id) AS customers
FROM shop_orders GROUP BY 1, 2"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT o.customer_id, count(*) AS orders, sum(o.order_amount) AS quantity,
       min(o.order_time) AS first_order_at, max(o.order_time) AS last_order_at,
       bool_or(c.customer_id IS NOT NULL) AS known
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.customer_id IS NOT NULL GROUP BY 1"""
