"""DuckDB statements of the gold dimensions and fact (independent checks)."""

from starmart.plans.silver_sql import (
    SILVER_CATEGORIES_SQL, SILVER_CUSTOMERS_SQL, SILVER_DEMOGRAPHICS_SQL, SILVER_LOCATIONS_SQL,
    SILVER_PRODUCTS_SQL, SILVER_SALES_SQL,
)
from starmart.plans.sql_text import integer_text

_CUSTOMER_ORDER = ", ".join(f"{c} NULLS FIRST" for c in (
    "customer_id", "customer_number", "first_name", "last_name", "country", "marital_status",
    "gender", "birthdate", "create_date"))
_PRODUCT_ORDER = ", ".join(f"{c} NULLS FIRST" for c in (
    "start_date", "product_number", "product_id", "product_name", "category_id", "category",
    "subcategory", "maintenance_flag", "product_line"))

DIM_CUSTOMER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_CUSTOMER_ORDER}) AS BIGINT) AS customer_key, *
FROM (
  SELECT c.customer_id, c.customer_key AS customer_number, c.first_name, c.last_name, l.country,
         c.marital_status,
         COALESCE(NULLIF(c.gender, 'n/a'), NULLIF(d.gender, 'n/a'), 'n/a') AS gender,
         d.birth_date AS birthdate, c.create_date
  FROM ({SILVER_CUSTOMERS_SQL}) c
  JOIN ({SILVER_DEMOGRAPHICS_SQL}) d ON c.customer_key = d.customer_number
  JOIN ({SILVER_LOCATIONS_SQL}) l ON c.customer_key = l.customer_number
) m
"""

DIM_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_PRODUCT_ORDER}) AS BIGINT) AS product_key, *
FROM (
  SELECT p.product_id, p.product_number, p.product_name, p.category_id, k.category,
         k.subcategory, k.maintenance_flag, p.product_line, p.start_date
  FROM ({SILVER_PRODUCTS_SQL}) p
  LEFT JOIN ({SILVER_CATEGORIES_SQL}) k ON p.category_id = k.category_id
) m
"""

FACT_SALES_SQL = f"""
SELECT s.order_number, p.product_key, c.customer_id, s.order_date, s.ship_date, s.due_date,
       s.sales_amount, s.quantity, s.price
FROM ({SILVER_SALES_SQL}) s
LEFT JOIN ({DIM_PRODUCTS_SQL}) p ON s.product_number = p.product_number
LEFT JOIN ({DIM_CUSTOMER_SQL}) c ON s.customer_id = {integer_text('c.customer_id')}
"""

PREVIEW_SQL = f"""
SELECT * FROM ({FACT_SALES_SQL}) f
ORDER BY order_number NULLS FIRST, product_key NULLS FIRST, customer_id NULLS FIRST,
         order_date NULLS FIRST, ship_date NULLS FIRST, due_date NULLS FIRST,
         sales_amount NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST
LIMIT 10
"""

PARTITIONED_FACT_EXPORT_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS order_year, CAST(month(d) AS INTEGER) AS order_month,
       count(*) AS row_count
FROM (SELECT CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) AS d FROM ({FACT_SALES_SQL}) f) t
GROUP BY 1, 2
"""
