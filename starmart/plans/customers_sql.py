"""DuckDB statements of the customer analytics (independent checks)."""

from starmart.plans.silver_sql import SILVER_SALES_SQL
from starmart.plans.sql_text import read_day_first
from starmart.plans.star_sql import CURRENT_STAR_SALES_SQL, CUSTOMER_DIMENSION_DEDUP_SQL

_ORDERS = f"""
SELECT customer_id, order_number, min(order_dt) AS order_date,
       CAST(COALESCE(sum(sales_amount), 0) AS BIGINT) AS order_revenue
FROM (SELECT *, {read_day_first('order_date')} AS order_dt FROM ({SILVER_SALES_SQL}) s) t
WHERE order_dt IS NOT NULL GROUP BY customer_id, order_number
"""

CUSTOMER_ORDER_GAPS_SQL = f"""
SELECT customer_id, order_number, order_date,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       CAST(order_date - lag(order_date) OVER w AS INTEGER) AS gap_days
FROM ({_ORDERS}) o
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_number)
"""

CUSTOMER_RUNNING_REVENUE_SQL = f"""
SELECT customer_id, order_number, order_date, order_revenue,
       CAST(sum(order_revenue) OVER (PARTITION BY customer_id ORDER BY order_date, order_number
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_revenue
FROM ({_ORDERS}) o
"""

RFM_SCORES_SQL = f"""
WITH o AS ({_ORDERS}),
c AS (SELECT customer_id,
             CAST((SELECT max(order_date) FROM o) + 1 - max(order_date) AS INTEGER) AS recency_days,
             count(*) AS frequency, CAST(sum(order_revenue) AS BIGINT) AS monetary
      FROM o GROUP BY customer_id)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM c
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', d) AS DATE) AS month
           FROM (SELECT customer_id, {read_day_first('order_date')} AS d
                 FROM ({SILVER_SALES_SQL}) s) t WHERE d IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
k AS (SELECT c.cohort_month,
             CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
             count(*) AS customers
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT k.cohort_month, k.month_offset, k.customers, z.cohort_size,
       k.customers / z.cohort_size AS retention
FROM k JOIN z USING (cohort_month)
"""

REVENUE_BY_AGE_BAND_SQL = f"""
WITH s AS (SELECT * FROM ({CURRENT_STAR_SALES_SQL}) x WHERE order_date IS NOT NULL),
c AS (SELECT customer_id, {read_day_first('birthdate')} AS born FROM ({CUSTOMER_DIMENSION_DEDUP_SQL}) y),
j AS (SELECT s.*, year(s.order_date) - year(c.born)
             - CASE WHEN month(s.order_date) < month(c.born)
                      OR (month(s.order_date) = month(c.born) AND day(s.order_date) < day(c.born))
                    THEN 1 ELSE 0 END AS age
      FROM s LEFT JOIN c ON s.customer_id = c.customer_id)
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 25 THEN 'under 25'
            WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
            WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       count(*) AS lines, CAST(COALESCE(sum(sales_amount), 0) AS BIGINT) AS revenue
FROM j GROUP BY 1
"""

REPEAT_PURCHASE_RATE_SQL = f"""
SELECT category, count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE orders >= 2)) / count(*) AS repeat_rate
FROM (SELECT category, customer_id, count(DISTINCT order_number) AS orders
      FROM ({CURRENT_STAR_SALES_SQL}) s GROUP BY 1, 2) t
GROUP BY category
"""

DISTINCT_PRODUCTS_PER_CUSTOMER_SQL = f"""
SELECT customer_id, count(DISTINCT product_number) AS products,
       count(DISTINCT order_number) AS orders, count(*) AS lines
FROM ({SILVER_SALES_SQL}) s GROUP BY customer_id
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT basket_size, count(*) AS orders
FROM (SELECT order_number, count(*) AS basket_size FROM ({SILVER_SALES_SQL}) s GROUP BY 1) t
GROUP BY basket_size
"""

PRODUCT_PAIR_COOCCURRENCE_SQL = f"""
WITH i AS (SELECT DISTINCT order_number, product_number FROM ({SILVER_SALES_SQL}) s)
SELECT a.product_number AS product_a, b.product_number AS product_b, count(*) AS orders
FROM i a JOIN i b ON a.order_number = b.order_number AND a.product_number < b.product_number
GROUP BY 1, 2 HAVING count(*) >= 5
"""

FREQUENT_ITEMSETS_SQL = f"""
WITH i AS (SELECT DISTINCT order_number, product_number FROM ({SILVER_SALES_SQL}) s),
n AS (SELECT ceil(count(DISTINCT order_number) * 0.001) AS m FROM i),
one AS (SELECT [product_number] AS items, 1 AS size, count(*) AS orders FROM i GROUP BY product_number
        HAVING count(*) >= (SELECT m FROM n)),
f AS (SELECT i.* FROM i WHERE product_number IN (SELECT items[1] FROM one)),
two AS (SELECT [a.product_number, b.product_number] AS items, 2 AS size, count(*) AS orders
        FROM f a JOIN f b ON a.order_number = b.order_number AND a.product_number < b.product_number
        GROUP BY a.product_number, b.product_number HAVING count(*) >= (SELECT m FROM n)),
three AS (SELECT [a.product_number, b.product_number, c.product_number] AS items, 3 AS size,
                 count(*) AS orders
          FROM f a JOIN f b ON a.order_number = b.order_number AND a.product_number < b.product_number
                   JOIN f c ON b.order_number = c.order_number AND b.product_number < c.product_number
          GROUP BY a.product_number, b.product_number, c.product_number
          HAVING count(*) >= (SELECT m FROM n))
SELECT items, CAST(size AS INTEGER) AS size, orders FROM one
UNION ALL SELECT items, CAST(size AS INTEGER), orders FROM two
UNION ALL SELECT items, CAST(size AS INTEGER), orders FROM three
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT customer_id, first_order, last_order, tenure_days, orders, revenue,
       revenue / orders AS avg_order_value,
       orders * 365.25 / tenure_days AS orders_per_year,
       (revenue / orders) * (orders * 365.25 / tenure_days) AS projected_annual_value
FROM (SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
             CAST(max(order_date) - min(order_date) + 1 AS INTEGER) AS tenure_days,
             count(*) AS orders, CAST(sum(order_revenue) AS BIGINT) AS revenue
      FROM ({_ORDERS}) o GROUP BY customer_id) c
"""
