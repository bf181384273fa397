"""DuckDB statements of the silver cleansing rules (independent checks)."""

from starmart.plans.sql_text import compact_date, day_first, integer_text, iso_date, trim

SILVER_CUSTOMERS_SQL = f"""
SELECT {trim('cst_id')} AS customer_id,
       {trim('cst_key')} AS customer_key,
       {trim('cst_firstname')} AS first_name,
       {trim('cst_lastname')} AS last_name,
       CASE {trim('cst_marital_status')} WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
         AS marital_status,
       CASE {trim('cst_gndr')} WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS gender,
       {iso_date(trim('cst_create_date'))} AS create_date
FROM crm_cust_info
"""

SILVER_PRODUCTS_SQL = f"""
SELECT {trim('prd_id')} AS product_id,
       substr({trim('prd_key')}, 7) AS product_number,
       {trim('prd_nm')} AS product_name,
       CASE WHEN prd_cost IS NULL THEN 0
            ELSE {integer_text(trim('prd_cost'), 'BIGINT', '-?')} END AS product_cost,
       CASE upper({trim('prd_line')}) WHEN 'R' THEN 'Road' WHEN 'M' THEN 'Mountain'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS product_line,
       {day_first(iso_date(trim('prd_start_dt')))} AS start_date,
       {day_first(iso_date(trim('prd_end_dt')))} AS end_date,
       replace(substr({trim('prd_key')}, 1, 5), '-', '_') AS category_id
FROM crm_prd_info
"""

SILVER_SALES_SQL = f"""
SELECT {trim('sls_ord_num')} AS order_number,
       {trim('sls_prd_key')} AS product_number,
       CAST(sls_cust_id AS BIGINT) AS customer_id,
       {day_first(compact_date('sls_order_dt'))} AS order_date,
       {day_first(compact_date('sls_ship_dt'))} AS ship_date,
       {day_first(compact_date('sls_due_dt'))} AS due_date,
       CAST(sls_sales AS INTEGER) AS sales_amount,
       CAST(sls_quantity AS INTEGER) AS quantity,
       CASE WHEN sls_price > 0 THEN CAST(sls_price AS DOUBLE)
            ELSE CAST(sls_sales AS DOUBLE) / NULLIF(sls_quantity, 0) END AS price
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN starts_with({trim('cid')}, 'NAS') THEN substr({trim('cid')}, 4)
            ELSE {trim('cid')} END AS customer_number,
       {day_first(iso_date(trim('bdate')))} AS birth_date,
       CASE WHEN upper({trim('gen')}) IN ('M', 'MALE') THEN 'Male'
            WHEN upper({trim('gen')}) IN ('F', 'FEMALE') THEN 'Female' ELSE 'n/a' END AS gender
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace({trim('cid')}, '-', '') AS customer_number,
       CASE WHEN cntry IS NULL OR {trim('cntry')} = '' THEN 'n/a'
            WHEN {trim('cntry')} = 'DE' THEN 'Germany'
            WHEN {trim('cntry')} IN ('US', 'USA') THEN 'United States'
            ELSE {trim('cntry')} END AS country
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT {trim('id')} AS category_id,
       {trim('cat')} AS category,
       {trim('subcat')} AS subcategory,
       CASE upper({trim('maintenance')}) WHEN 'YES' THEN 'True' WHEN 'NO' THEN 'False'
            ELSE 'None' END AS maintenance_flag
FROM erp_px_cat_g1v2
"""
