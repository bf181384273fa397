"""DuckDB statements of the de-duplicated star and the analytics on it."""

from starmart.plans.gold_sql import DIM_CUSTOMER_SQL, DIM_PRODUCTS_SQL
from starmart.plans.silver_sql import SILVER_SALES_SQL
from starmart.plans.sql_text import integer_text, read_day_first

CURRENT_PRODUCT_DIMENSION_SQL = f"""
SELECT product_number, product_key, product_id, product_name, category_id, category, subcategory,
       maintenance_flag, product_line, start_date
FROM ({DIM_PRODUCTS_SQL}) d
QUALIFY row_number() OVER (
  PARTITION BY product_number
  ORDER BY {read_day_first('start_date')} DESC NULLS LAST,
           {integer_text('product_id', 'HUGEINT')} DESC NULLS LAST, product_key DESC) = 1
"""

CUSTOMER_DIMENSION_DEDUP_SQL = f"""
SELECT {integer_text('customer_id')} AS customer_id, customer_key, customer_number, first_name,
       last_name, country, marital_status, gender, birthdate, create_date
FROM ({DIM_CUSTOMER_SQL}) d
WHERE {integer_text('customer_id')} IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY {integer_text('customer_id')}
  ORDER BY create_date DESC NULLS LAST, customer_key ASC) = 1
"""

CURRENT_STAR_SALES_SQL = f"""
SELECT s.order_number, s.product_number, s.customer_id,
       {read_day_first('s.order_date')} AS order_date,
       s.sales_amount, s.quantity, s.price,
       COALESCE(p.category, 'n/a') AS category,
       COALESCE(p.product_line, 'n/a') AS product_line,
       COALESCE(c.country, 'n/a') AS country
FROM ({SILVER_SALES_SQL}) s
LEFT JOIN ({CURRENT_PRODUCT_DIMENSION_SQL}) p ON s.product_number = p.product_number
LEFT JOIN ({CUSTOMER_DIMENSION_DEDUP_SQL}) c ON s.customer_id = c.customer_id
"""

PRODUCT_COUNT_BY_CATEGORY_LINE_SQL = f"""
SELECT category, product_line, count(*) AS product_count
FROM ({DIM_PRODUCTS_SQL}) d GROUP BY category, product_line
"""

SALES_BY_COUNTRY_CATEGORY_SQL = f"""
SELECT country, category, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units
FROM ({CURRENT_STAR_SALES_SQL}) s GROUP BY country, category
"""

_DATED_SALES = f"""
SELECT *, {read_day_first('order_date')} AS order_dt, {read_day_first('ship_date')} AS ship_dt,
       {read_day_first('due_date')} AS due_dt
FROM ({SILVER_SALES_SQL}) s
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', order_dt) AS DATE) AS month, count(*) AS lines,
       count(DISTINCT order_number) AS orders, CAST(sum(sales_amount) AS BIGINT) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units
FROM ({_DATED_SALES}) s WHERE order_dt IS NOT NULL GROUP BY 1
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_number) AS INTEGER) AS rank,
       product_number, revenue, lines
FROM (SELECT product_number, CAST(COALESCE(sum(sales_amount), 0) AS BIGINT) AS revenue,
             count(*) AS lines
      FROM ({SILVER_SALES_SQL}) s GROUP BY product_number) t
ORDER BY rank LIMIT 10
"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = f"""
SELECT country, CAST(rank AS INTEGER) AS rank, customer_id, revenue FROM (
  SELECT country, customer_id, revenue,
         row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id) AS rank
  FROM (SELECT country, customer_id, CAST(COALESCE(sum(sales_amount), 0) AS BIGINT) AS revenue
        FROM ({CURRENT_STAR_SALES_SQL}) s GROUP BY country, customer_id) t) r
WHERE rank <= 5
"""

REVENUE_SHARE_BY_CATEGORY_SQL = f"""
SELECT category, revenue, revenue / NULLIF(sum(revenue) OVER (), 0) AS share
FROM (SELECT category, CAST(sum(COALESCE(sales_amount, 0)) AS BIGINT) AS revenue
      FROM ({CURRENT_STAR_SALES_SQL}) s GROUP BY category) t
"""

_YEARLY = f"""
SELECT category, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(COALESCE(sales_amount, 0)) AS BIGINT) AS revenue
FROM ({CURRENT_STAR_SALES_SQL}) s WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

YOY_GROWTH_BY_CATEGORY_SQL = f"""
SELECT c.category, c.order_year, c.revenue, p.revenue AS prev_revenue,
       (c.revenue - p.revenue) / NULLIF(p.revenue, 0) AS growth
FROM ({_YEARLY}) c LEFT JOIN ({_YEARLY}) p
  ON c.category = p.category AND c.order_year - 1 = p.order_year
"""

MOVING_AVG_MONTHLY_REVENUE_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE)
               AS month FROM m)
SELECT cal.month, CAST(COALESCE(m.revenue, 0) AS BIGINT) AS revenue,
       avg(COALESCE(m.revenue, 0)) OVER (ORDER BY cal.month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS moving_avg
FROM cal LEFT JOIN m ON cal.month = m.month
"""

REVENUE_ROLLUP_COUNTRY_CATEGORY_YEAR_SQL = f"""
SELECT country, category, order_year,
       CAST(grouping(country) + grouping(category) + grouping(order_year) AS INTEGER) AS level,
       CAST(sum(COALESCE(sales_amount, 0)) AS BIGINT) AS revenue, count(*) AS lines
FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year
      FROM ({CURRENT_STAR_SALES_SQL}) s WHERE order_date IS NOT NULL) t
GROUP BY ROLLUP (country, category, order_year)
"""

QUANTITY_PIVOT_LINE_YEAR_SQL = f"""
SELECT product_line,
""" + ",\n".join(
    f"  CAST(sum(quantity) FILTER (WHERE y = {y}) AS BIGINT) AS qty_{y}" for y in range(2018, 2026)
) + f"""
FROM (SELECT product_line, quantity, year(order_date) AS y FROM ({CURRENT_STAR_SALES_SQL}) s) t
WHERE y BETWEEN 2018 AND 2025 GROUP BY product_line
"""

SHIPPING_LEAD_TIME_STATS_SQL = f"""
SELECT COALESCE(p.product_line, 'n/a') AS product_line, count(*) AS lines,
       avg(s.ship_dt - s.order_dt) AS avg_lead_days,
       CAST(max(s.ship_dt - s.order_dt) AS INTEGER) AS max_lead_days,
       CAST(count(*) FILTER (WHERE s.due_dt IS NOT NULL AND s.due_dt < s.ship_dt) AS BIGINT)
         AS late_lines
FROM ({_DATED_SALES}) s
LEFT JOIN ({CURRENT_PRODUCT_DIMENSION_SQL}) p ON s.product_number = p.product_number
WHERE s.order_dt IS NOT NULL AND s.ship_dt IS NOT NULL
GROUP BY 1
"""

LATE_SHIPMENTS_SQL = f"""
SELECT order_number, product_number, customer_id, order_dt AS order_date, ship_dt AS ship_date,
       due_dt AS due_date, CAST(ship_dt - due_dt AS INTEGER) AS days_late
FROM ({_DATED_SALES}) s WHERE ship_dt > due_dt
"""

HEAVY_HITTER_PRODUCTS_SQL = f"""
SELECT product_number, count(*) AS lines_estimate
FROM ({SILVER_SALES_SQL}) s GROUP BY product_number
HAVING count(*) >= 0.01 * (SELECT count(*) FROM crm_sales_details)
"""

PRICE_OUTLIERS_SQL = f"""
WITH p AS (SELECT * FROM ({SILVER_SALES_SQL}) s WHERE price IS NOT NULL AND price > 0),
st AS (SELECT product_number, count(*) AS n, avg(price) AS mean_price, stddev_pop(price) AS sd
       FROM p GROUP BY product_number HAVING count(*) >= 5 AND stddev_pop(price) > 0)
SELECT p.order_number, p.product_number, p.price, st.mean_price,
       (p.price - st.mean_price) / st.sd AS z_score
FROM p JOIN st USING (product_number)
WHERE abs(p.price - st.mean_price) > 3 * st.sd
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH p AS (
  SELECT product_number, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
  FROM ({SILVER_SALES_SQL}) s GROUP BY product_number
), r AS (
  SELECT *, row_number() OVER w AS rank, sum(greatest(revenue, 0)) OVER w AS held,
         sum(greatest(revenue, 0)) OVER () AS total
  FROM p WINDOW w AS (ORDER BY revenue DESC, product_number ROWS UNBOUNDED PRECEDING)
)
SELECT product_number, rank, revenue, CAST(held AS DOUBLE) / nullif(total, 0) AS cumulative_share,
       CASE WHEN revenue > 0 AND (held - revenue) * 100 < total * 80 THEN 'A'
            WHEN revenue > 0 AND (held - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""
