"""DuckDB statements of waiting times, the revenue bridge and purchase sequences (independent checks)."""

from starmart.plans.customers_sql import CUSTOMER_ORDER_GAPS_SQL
from starmart.plans.silver_sql import SILVER_SALES_SQL
from starmart.plans.sql_text import read_day_first
from starmart.plans.star_sql import CURRENT_STAR_SALES_SQL

REPURCHASE_WAITING_TIME_SQL = f"""
WITH o AS ({CUSTOMER_ORDER_GAPS_SQL}),
w AS (SELECT a.order_seq = 1 AS first_order, b.gap_days IS NOT NULL AS ended,
             COALESCE(b.gap_days, CAST((SELECT max(order_date) FROM o) - a.order_date AS INTEGER)) AS days
      FROM o a LEFT JOIN o b ON a.customer_id = b.customer_id AND b.order_seq = a.order_seq + 1),
d AS (SELECT first_order, days, count(*) FILTER (ended) AS reordered,
             (SELECT count(*) FROM w x WHERE x.first_order = w.first_order AND x.days >= w.days) AS at_risk
      FROM w GROUP BY first_order, days HAVING count(*) FILTER (ended) > 0)
SELECT first_order, days, at_risk, reordered,
       (SELECT product(1 - x.reordered / x.at_risk) FROM d x
        WHERE x.first_order = d.first_order AND x.days <= d.days) AS share_waiting
FROM d
"""

REVENUE_BRIDGE_SQL = f"""
WITH star AS (SELECT country, customer_id, year(order_date) AS y, sales_amount
              FROM ({CURRENT_STAR_SALES_SQL}) s WHERE order_date IS NOT NULL),
spend AS (SELECT country, customer_id, y, COALESCE(sum(sales_amount), 0) AS amount FROM star GROUP BY ALL),
years AS (SELECT unnest(range(min(y), max(y) + 1)) AS y FROM star),
people AS (SELECT country, customer_id, min(y) AS since FROM spend GROUP BY ALL),
moves AS (SELECT p.country, years.y, p.since, a.amount AS now, b.amount AS before
          FROM people p CROSS JOIN years
          LEFT JOIN spend a ON a.country = p.country AND a.customer_id = p.customer_id AND a.y = years.y
          LEFT JOIN spend b ON b.country = p.country AND b.customer_id = p.customer_id AND b.y = years.y - 1)
SELECT country, CAST(y AS INTEGER) AS order_year, CAST(COALESCE(sum(before), 0) AS BIGINT) AS opening,
       CAST(COALESCE(sum(now) FILTER (before IS NULL AND since = y), 0) AS BIGINT) AS won,
       CAST(COALESCE(sum(now) FILTER (before IS NULL AND since < y), 0) AS BIGINT) AS won_back,
       CAST(COALESCE(-sum(before) FILTER (now IS NULL), 0) AS BIGINT) AS lost,
       CAST(COALESCE(sum(now - before) FILTER (now > before), 0) AS BIGINT) AS more,
       CAST(COALESCE(sum(now - before) FILTER (now < before), 0) AS BIGINT) AS less,
       CAST(COALESCE(sum(now), 0) AS BIGINT) AS closing
FROM moves GROUP BY country, y
"""

PURCHASE_SEQUENCES_SQL = f"""
WITH s AS (SELECT customer_id AS c, product_number AS p, min(d) AS first, max(d) AS last, list(DISTINCT d) AS dates
           FROM (SELECT *, {read_day_first('order_date')} AS d FROM ({SILVER_SALES_SQL}) x)
           WHERE d IS NOT NULL GROUP BY ALL),
least AS (SELECT count(DISTINCT c) / 20 AS n FROM s),
f AS (SELECT * FROM s WHERE p IN (SELECT p FROM s GROUP BY p HAVING count(*) >= (SELECT n FROM least))),
two AS (SELECT a.p AS p, b.p AS q, count(*) AS customers FROM f a JOIN f b ON a.c = b.c AND a.first < b.last
        GROUP BY ALL HAVING count(*) >= (SELECT n FROM least)),
three AS (SELECT a.p AS p, b.p AS q, e.p AS r, count(*) AS customers
          FROM f a JOIN f e ON a.c = e.c AND a.first < e.last JOIN f b ON a.c = b.c AND a.first < b.last AND b.first < e.last
          WHERE b.first > a.first OR b.last < e.last
             OR len(list_filter(b.dates, lambda d: d > a.first AND d < e.last)) > 0
          GROUP BY ALL HAVING count(*) >= (SELECT n FROM least))
SELECT [p, q] AS sequence, customers FROM two UNION ALL SELECT [p, q, r], customers FROM three
"""
