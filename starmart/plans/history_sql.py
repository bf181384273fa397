"""DuckDB statements of the histories and as-of lookups (independent checks)."""

from starmart.plans.gold_sql import DIM_PRODUCTS_SQL
from starmart.plans.silver_sql import (
    SILVER_CATEGORIES_SQL, SILVER_CUSTOMERS_SQL, SILVER_PRODUCTS_SQL, SILVER_SALES_SQL,
)
from starmart.plans.sql_text import integer_text, read_day_first

_VERSIONS = f"""
SELECT *, {read_day_first('start_date')} AS valid_from,
       {integer_text('product_id', 'HUGEINT')} AS id_value
FROM ({SILVER_PRODUCTS_SQL}) p WHERE {read_day_first('start_date')} IS NOT NULL
"""

PRODUCT_HISTORY_SCD2_SQL = f"""
SELECT product_number, product_id, product_cost, product_line, valid_from,
       CAST(lead(valid_from) OVER w - 1 AS DATE) AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM ({_VERSIONS}) v
WINDOW w AS (PARTITION BY product_number ORDER BY valid_from, id_value NULLS FIRST, product_id)
"""

CUSTOMER_HISTORY_SCD2_SQL = f"""
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_key, first_name,
       last_name, marital_status, gender, create_date AS valid_from,
       CAST(lead(create_date) OVER w - 1 AS DATE) AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY customer_id) AS is_current
FROM (SELECT DISTINCT * FROM ({SILVER_CUSTOMERS_SQL}) c WHERE customer_id IS NOT NULL) d
WINDOW w AS (PARTITION BY customer_id ORDER BY create_date NULLS FIRST, customer_key NULLS FIRST,
             first_name NULLS FIRST, last_name NULLS FIRST, marital_status NULLS FIRST,
             gender NULLS FIRST)
"""

_AS_OF = f"""
SELECT s.order_number, s.product_number, s.customer_id, {read_day_first('s.order_date')} AS order_date,
       s.sales_amount, s.quantity, v.product_id, v.product_cost, v.category_id
FROM (SELECT *, row_number() OVER () AS line_id FROM ({SILVER_SALES_SQL}) x) s
LEFT JOIN LATERAL (
  SELECT product_id, product_cost, category_id FROM ({_VERSIONS}) v
  WHERE v.product_number = s.product_number
    AND v.valid_from <= {read_day_first('s.order_date')}
  ORDER BY v.valid_from DESC, v.id_value DESC NULLS LAST, v.product_id DESC
  LIMIT 1) v ON TRUE
"""

SALES_PRODUCT_AS_OF_SQL = _AS_OF

SALES_MARGIN_AS_OF_SQL = f"""
SELECT COALESCE(k.category, 'n/a') AS category, CAST(year(a.order_date) AS INTEGER) AS order_year,
       count(*) AS lines, CAST(sum(a.sales_amount) AS BIGINT) AS revenue,
       CAST(sum(a.quantity * a.product_cost) AS BIGINT) AS cost,
       CAST(sum(a.sales_amount) - sum(a.quantity * a.product_cost) AS BIGINT) AS margin
FROM ({_AS_OF}) a
LEFT JOIN (SELECT category_id, min(category) AS category FROM ({SILVER_CATEGORIES_SQL}) c
           GROUP BY 1) k ON a.category_id = k.category_id
WHERE a.product_id IS NOT NULL AND a.sales_amount IS NOT NULL AND a.quantity IS NOT NULL
  AND a.product_cost IS NOT NULL
GROUP BY 1, 2
"""

_EARLY_DIM_PRODUCTS = DIM_PRODUCTS_SQL.replace(
    "FROM crm_prd_info",
    "FROM (SELECT * FROM crm_prd_info WHERE prd_start_dt < '2022-01-01') early")

STABLE_SURROGATE_KEYS_SQL = f"""
WITH old AS (SELECT product_id, product_key FROM ({_EARLY_DIM_PRODUCTS}) d),
known AS (SELECT product_id, min(product_key) AS product_key FROM old GROUP BY product_id),
ids AS (SELECT product_id, min({read_day_first('start_date')}) AS s
        FROM ({SILVER_PRODUCTS_SQL}) p GROUP BY product_id),
top AS (SELECT COALESCE(max(product_key), 0) AS m FROM old)
SELECT i.product_id, k.product_key, false AS is_new FROM ids i JOIN known k USING (product_id)
UNION ALL
SELECT product_id,
       CAST((SELECT m FROM top) + row_number() OVER (ORDER BY s NULLS FIRST, product_id) AS BIGINT),
       true
FROM ids WHERE product_id NOT IN (SELECT product_id FROM known)
"""

PRODUCT_VERSION_CHANGES_SQL = f"""
SELECT product_number, product_id, valid_from, previous_product_id, previous_cost, product_cost,
       product_cost - previous_cost AS cost_change,
       CAST(product_cost - previous_cost AS DOUBLE) / NULLIF(previous_cost, 0) AS cost_change_ratio,
       CASE WHEN previous_product_id IS NOT NULL THEN product_line IS DISTINCT FROM previous_line END
         AS line_changed,
       CASE WHEN previous_product_id IS NOT NULL THEN product_name IS DISTINCT FROM previous_name END
         AS name_changed
FROM (SELECT *, lag(product_id) OVER w AS previous_product_id, lag(product_cost) OVER w AS previous_cost,
             lag(product_line) OVER w AS previous_line, lag(product_name) OVER w AS previous_name
      FROM ({_VERSIONS}) v
      WINDOW w AS (PARTITION BY product_number ORDER BY valid_from, id_value NULLS FIRST, product_id)) t
"""

HISTORICAL_SALES_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS line_id, *, {read_day_first('order_date')} AS d FROM ({SILVER_SALES_SQL}) x),
c AS (SELECT *, {integer_text('customer_id')} AS id, row_number() OVER (
        PARTITION BY {integer_text('customer_id')} ORDER BY valid_from NULLS FIRST, customer_id, version) AS place
      FROM ({CUSTOMER_HISTORY_SCD2_SQL}) h),
taken AS (SELECT line_id, COALESCE(max(place) FILTER (valid_from IS NULL OR valid_from <= d), min(place)) AS place
          FROM s JOIN c ON s.customer_id = c.id WHERE d IS NOT NULL GROUP BY line_id),
a AS ({_AS_OF})
SELECT s.order_number, s.product_number, s.customer_id, s.d AS order_date, s.sales_amount, s.quantity, s.price,
       (SELECT max(product_id) FROM a WHERE a.product_number = s.product_number AND a.order_date = s.d) AS product_id,
       c.customer_id AS profile_id, c.version AS customer_version
FROM s LEFT JOIN taken USING (line_id) LEFT JOIN c ON c.id = s.customer_id AND c.place = taken.place
"""
