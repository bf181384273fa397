"""DuckDB statements of the data quality audits (independent checks)."""

from starmart.plans.gold_sql import DIM_CUSTOMER_SQL, DIM_PRODUCTS_SQL, FACT_SALES_SQL
from starmart.plans.silver_sql import (
    SILVER_CATEGORIES_SQL, SILVER_CUSTOMERS_SQL, SILVER_DEMOGRAPHICS_SQL, SILVER_LOCATIONS_SQL,
    SILVER_PRODUCTS_SQL, SILVER_SALES_SQL,
)
from starmart.plans.sql_text import compact_date, integer_text, iso_date, trim

_SILVER = {
    "crm_cust_info": SILVER_CUSTOMERS_SQL, "crm_prd_info": SILVER_PRODUCTS_SQL,
    "crm_sales_details": SILVER_SALES_SQL, "erp_cust_az12": SILVER_DEMOGRAPHICS_SQL,
    "erp_loc_a101": SILVER_LOCATIONS_SQL, "erp_px_cat_g1v2": SILVER_CATEGORIES_SQL,
}

BRONZE_SILVER_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS bronze_rows, "
    f"(SELECT count(*) FROM ({q}) s) AS silver_rows, "
    f"(SELECT count(*) FROM {t}) = (SELECT count(*) FROM ({q}) s) AS equal"
    for t, q in _SILVER.items())

# Source table -> (text columns, number columns).
_PROFILE_COLUMNS = {
    "crm_cust_info": (["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                       "cst_marital_status", "cst_gndr", "cst_create_date"], []),
    "crm_prd_info": (["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt",
                      "prd_end_dt"], []),
    "crm_sales_details": (["sls_ord_num", "sls_prd_key"],
                          ["sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales",
                           "sls_quantity", "sls_price"]),
    "erp_cust_az12": (["cid", "bdate", "gen"], []),
    "erp_loc_a101": (["cid", "cntry"], []),
    "erp_px_cat_g1v2": (["id", "cat", "subcat", "maintenance"], []),
}


def _profile(table: str, column: str, text: bool) -> str:
    blank = f"count(*) FILTER (WHERE {trim(column)} = '')" if text else "0"
    padded = (f"count(*) FILTER (WHERE starts_with({column}, ' ') OR ends_with({column}, ' '))"
              if text else "0")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({column}) AS null_count, CAST({blank} AS BIGINT) AS blank_count, "
            f"CAST({padded} AS BIGINT) AS padded_count, count(DISTINCT {column}) AS distinct_count "
            f"FROM {table}")


DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile(t, c, c in text) for t, (text, nums) in _PROFILE_COLUMNS.items() for c in text + nums)


def _date_status(c: str) -> str:
    t = f"CAST({c} AS VARCHAR)"
    return (f"SELECT '{c}' AS column_name, CASE WHEN {c} IS NULL THEN 'null' WHEN {c} = 0 THEN 'zero' "
            f"WHEN NOT regexp_full_match({t}, '[0-9]{{8}}') THEN 'wrong_length' "
            f"WHEN {compact_date(c)} IS NULL THEN 'impossible' ELSE 'valid' END AS status "
            f"FROM crm_sales_details")


SALES_DATE_VALIDATION_SQL = ("SELECT column_name, status, count(*) AS row_count FROM (\n"
                             + "\nUNION ALL\n".join(_date_status(c) for c in
                                                     ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
                             + "\n) t GROUP BY 1, 2")

PRICE_REPAIR_AUDIT_SQL = """
SELECT CASE WHEN sls_price > 0 THEN 'kept'
            WHEN CAST(sls_sales AS DOUBLE) / NULLIF(sls_quantity, 0) IS NOT NULL THEN 'repaired'
            ELSE 'unresolved' END AS outcome,
       CASE WHEN sls_price IS NULL THEN 'null' WHEN sls_price > 0 THEN 'positive'
            WHEN sls_price = 0 THEN 'zero' ELSE 'negative' END AS price_state,
       count(*) AS row_count
FROM crm_sales_details GROUP BY 1, 2
"""

SALES_AMOUNT_MISMATCH_SQL = f"""
SELECT order_number, product_number, customer_id, sales_amount, quantity, price,
       quantity * price AS expected_amount
FROM ({SILVER_SALES_SQL}) s
WHERE sales_amount IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
  AND abs(sales_amount - quantity * price) > 0.005
"""

ORPHAN_SALES_PRODUCTS_SQL = f"""
SELECT product_number, count(*) AS line_count FROM ({SILVER_SALES_SQL}) s
WHERE product_number NOT IN (SELECT product_number FROM ({SILVER_PRODUCTS_SQL}) p)
GROUP BY product_number
"""

ORPHAN_SALES_CUSTOMERS_SQL = f"""
SELECT CAST(sls_cust_id AS BIGINT) AS customer_id, count(*) AS line_count FROM crm_sales_details
WHERE sls_cust_id NOT IN (SELECT {integer_text(trim('cst_id'))} FROM crm_cust_info
                          WHERE {integer_text(trim('cst_id'))} IS NOT NULL)
GROUP BY 1
"""

CUSTOMERS_MISSING_ERP_SQL = f"""
SELECT customer_key, in_demographics, in_locations FROM (
  SELECT k.customer_key,
         k.customer_key IN (SELECT customer_number FROM ({SILVER_DEMOGRAPHICS_SQL}) d
                            WHERE customer_number IS NOT NULL) AS in_demographics,
         k.customer_key IN (SELECT customer_number FROM ({SILVER_LOCATIONS_SQL}) l
                            WHERE customer_number IS NOT NULL) AS in_locations
  FROM (SELECT DISTINCT customer_key FROM ({SILVER_CUSTOMERS_SQL}) c
        WHERE customer_key IS NOT NULL) k) t
WHERE NOT (in_demographics AND in_locations)
"""

DUPLICATE_CUSTOMER_IDS_SQL = f"""
SELECT {trim('cst_id')} AS customer_id, count(*) AS row_count,
       count(DISTINCT struct_pack(a := cst_id, b := cst_key, c := cst_firstname, d := cst_lastname,
                                  e := cst_marital_status, f := cst_gndr, g := cst_create_date))
         AS distinct_rows
FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

GENDER_CONFLICTS_SQL = f"""
SELECT DISTINCT c.customer_key, c.gender AS crm_gender, d.gender AS erp_gender
FROM ({SILVER_CUSTOMERS_SQL}) c JOIN ({SILVER_DEMOGRAPHICS_SQL}) d ON c.customer_key = d.customer_number
WHERE c.gender IN ('Male', 'Female') AND d.gender IN ('Male', 'Female') AND c.gender <> d.gender
"""

BIRTHDATE_ISSUES_SQL = f"""
SELECT CASE WHEN starts_with({trim('cid')}, 'NAS') THEN substr({trim('cid')}, 4)
            ELSE {trim('cid')} END AS customer_number, bdate,
       CASE WHEN {iso_date(trim('bdate'))} IS NULL THEN 'unreadable' ELSE 'future' END AS issue
FROM erp_cust_az12
WHERE bdate IS NOT NULL
  AND ({iso_date(trim('bdate'))} IS NULL OR {iso_date(trim('bdate'))} > DATE '2026-01-01')
"""

INVERTED_PRODUCT_DATES_SQL = f"""
SELECT {trim('prd_id')} AS product_id, substr({trim('prd_key')}, 7) AS product_number,
       {iso_date(trim('prd_start_dt'))} AS start_date, {iso_date(trim('prd_end_dt'))} AS end_date,
       CAST({iso_date(trim('prd_start_dt'))} - {iso_date(trim('prd_end_dt'))} AS INTEGER)
         AS days_inverted
FROM crm_prd_info WHERE {iso_date(trim('prd_end_dt'))} < {iso_date(trim('prd_start_dt'))}
"""

UNKNOWN_CATEGORY_PRODUCTS_SQL = f"""
SELECT category_id, count(*) AS version_count, count(DISTINCT product_number) AS product_count
FROM ({SILVER_PRODUCTS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM ({SILVER_CATEGORIES_SQL}) k WHERE k.category_id = p.category_id)
GROUP BY category_id
"""

DISTINCT_VALUES_SQL = f"""
SELECT 'gen' AS column_name, gen AS raw_value,
       CASE WHEN upper({trim('gen')}) IN ('M', 'MALE') THEN 'Male'
            WHEN upper({trim('gen')}) IN ('F', 'FEMALE') THEN 'Female' ELSE 'n/a' END AS clean_value,
       count(*) AS row_count
FROM erp_cust_az12 GROUP BY gen
UNION ALL
SELECT 'cntry', cntry,
       CASE WHEN cntry IS NULL OR {trim('cntry')} = '' THEN 'n/a'
            WHEN {trim('cntry')} = 'DE' THEN 'Germany'
            WHEN {trim('cntry')} IN ('US', 'USA') THEN 'United States' ELSE {trim('cntry')} END,
       count(*)
FROM erp_loc_a101 GROUP BY cntry
"""

FACT_MULTIPLICITY_CHECK_SQL = f"""
WITH s AS ({SILVER_SALES_SQL}),
pv AS (SELECT product_number, count(*) AS n FROM ({DIM_PRODUCTS_SQL}) p GROUP BY 1),
cm AS (SELECT {integer_text('customer_id')} AS id, count(*) AS n FROM ({DIM_CUSTOMER_SQL}) c
       WHERE {integer_text('customer_id')} IS NOT NULL GROUP BY 1),
x AS (SELECT greatest(COALESCE(pv.n, 0), 1) AS p, greatest(COALESCE(cm.n, 0), 1) AS c
      FROM s LEFT JOIN pv ON s.product_number = pv.product_number
             LEFT JOIN cm ON s.customer_id = cm.id)
SELECT count(*) AS sales_lines, (SELECT count(*) FROM ({FACT_SALES_SQL}) f) AS fact_rows,
       CAST(sum(p * c) AS BIGINT) AS expected_rows, count(*) FILTER (WHERE p > 1) AS multiplied_lines
FROM x
"""

SALES_QUALITY_GATE_SQL = f"""
SELECT s.*, CASE
         WHEN order_date IS NULL THEN 'no_order_date'
         WHEN product_number IN (SELECT product_number FROM ({ORPHAN_SALES_PRODUCTS_SQL}) o) THEN 'unknown_product'
         WHEN customer_id IN (SELECT customer_id FROM ({ORPHAN_SALES_CUSTOMERS_SQL}) o) THEN 'unknown_customer'
         WHEN sales_amount IS NULL THEN 'no_amount'
         WHEN abs(sales_amount - quantity * price) > 0.005 THEN 'amount_mismatch'
         ELSE 'accepted' END AS verdict
FROM ({SILVER_SALES_SQL}) s
"""
