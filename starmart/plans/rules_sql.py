"""DuckDB statements of the rule audits (independent checks)."""

from starmart.plans.gold_sql import DIM_CUSTOMER_SQL, DIM_PRODUCTS_SQL
from starmart.plans.silver_sql import SILVER_CUSTOMERS_SQL, SILVER_DEMOGRAPHICS_SQL, SILVER_SALES_SQL
from starmart.plans.sql_text import compact_date, day_first, integer_text, iso_date, trim


def _outcomes(table: str, column: str, rule: str) -> str:
    expr = rule.replace("{c}", "v")
    return (f"SELECT v AS input_value, CAST({expr} AS VARCHAR) AS output_value, row_count "
            f"FROM (SELECT {column} AS v, count(*) AS row_count FROM {table} GROUP BY {column}) t")


TRIMMED_CUSTOMERS_SQL = "SELECT " + ", ".join(
    f"{trim(c)} AS {c}" for c in ("cst_id", "cst_key", "cst_firstname", "cst_lastname",
                                  "cst_marital_status", "cst_gndr", "cst_create_date")
) + " FROM crm_cust_info"

RENAMED_CUSTOMERS_SQL = """
SELECT cst_id AS customer_id, cst_key AS customer_key, cst_firstname AS first_name,
       cst_lastname AS last_name, cst_marital_status AS marital_status, cst_gndr AS gender,
       cst_create_date AS create_date
FROM crm_cust_info
"""

CRM_GENDER_OUTCOMES_SQL = _outcomes(
    "crm_cust_info", "cst_gndr",
    "CASE trim({c}, ' ') WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END")
PRODUCT_LINE_OUTCOMES_SQL = _outcomes(
    "crm_prd_info", "prd_line",
    "CASE upper(trim({c}, ' ')) WHEN 'R' THEN 'Road' WHEN 'M' THEN 'Mountain' "
    "WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END")
ERP_GENDER_OUTCOMES_SQL = _outcomes(
    "erp_cust_az12", "gen",
    "CASE WHEN upper(trim({c}, ' ')) IN ('M', 'MALE') THEN 'Male' "
    "WHEN upper(trim({c}, ' ')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'n/a' END")
COUNTRY_OUTCOMES_SQL = _outcomes(
    "erp_loc_a101", "cntry",
    "CASE WHEN {c} IS NULL OR trim({c}, ' ') = '' THEN 'n/a' WHEN trim({c}, ' ') = 'DE' THEN 'Germany' "
    "WHEN trim({c}, ' ') IN ('US', 'USA') THEN 'United States' ELSE trim({c}, ' ') END")
MAINTENANCE_FLAG_OUTCOMES_SQL = _outcomes(
    "erp_px_cat_g1v2", "maintenance",
    "CASE upper(trim({c}, ' ')) WHEN 'YES' THEN 'True' WHEN 'NO' THEN 'False' ELSE 'None' END")
PRODUCT_COST_OUTCOMES_SQL = _outcomes(
    "crm_prd_info", "prd_cost",
    "CASE WHEN {c} IS NULL THEN 0 ELSE " + integer_text("trim({c}, ' ')", "BIGINT", "-?") + " END")
CATEGORY_ID_OUTCOMES_SQL = _outcomes(
    "crm_prd_info", "prd_key", "replace(substr(trim({c}, ' '), 1, 5), '-', '_')")
PRODUCT_NUMBER_OUTCOMES_SQL = _outcomes("crm_prd_info", "prd_key", "substr(trim({c}, ' '), 7)")
DEMOGRAPHICS_ID_OUTCOMES_SQL = _outcomes(
    "erp_cust_az12", "cid",
    "CASE WHEN starts_with(trim({c}, ' '), 'NAS') THEN substr(trim({c}, ' '), 4) "
    "ELSE trim({c}, ' ') END")
LOCATION_ID_OUTCOMES_SQL = _outcomes("erp_loc_a101", "cid", "replace(trim({c}, ' '), '-', '')")
CREATE_DATE_OUTCOMES_SQL = _outcomes("crm_cust_info", "cst_create_date",
                                     iso_date("trim({c}, ' ')"))
START_DATE_OUTCOMES_SQL = _outcomes("crm_prd_info", "prd_start_dt",
                                    day_first(iso_date("trim({c}, ' ')")))
ORDER_DATE_OUTCOMES_SQL = _outcomes("crm_sales_details", "sls_order_dt", compact_date("{c}"))

UNIT_PRICE_OUTCOMES_SQL = """
SELECT sls_price, sls_sales, sls_quantity,
       CASE WHEN sls_price > 0 THEN CAST(sls_price AS DOUBLE)
            ELSE CAST(sls_sales AS DOUBLE) / NULLIF(sls_quantity, 0) END AS price,
       row_count
FROM (SELECT sls_price, sls_sales, sls_quantity, count(*) AS row_count FROM crm_sales_details
      GROUP BY 1, 2, 3) t
"""

GENDER_PRECEDENCE_OUTCOMES_SQL = f"""
SELECT crm_gender, erp_gender,
       COALESCE(NULLIF(crm_gender, 'n/a'), NULLIF(erp_gender, 'n/a'), 'n/a') AS gender, row_count
FROM (SELECT c.gender AS crm_gender, d.gender AS erp_gender, count(*) AS row_count
      FROM ({SILVER_CUSTOMERS_SQL}) c JOIN ({SILVER_DEMOGRAPHICS_SQL}) d
        ON c.customer_key = d.customer_number
      GROUP BY 1, 2) t
"""

MERGED_CUSTOMERS_SQL = f"SELECT * EXCLUDE (customer_key) FROM ({DIM_CUSTOMER_SQL}) d"
CATEGORISED_PRODUCTS_SQL = f"SELECT * EXCLUDE (product_key) FROM ({DIM_PRODUCTS_SQL}) d"
CUSTOMER_KEYS_SQL = DIM_CUSTOMER_SQL
PRODUCT_KEYS_SQL = DIM_PRODUCTS_SQL

SALES_PRODUCT_KEYS_SQL = f"""
SELECT s.order_number, s.product_number, s.customer_id, p.product_key
FROM ({SILVER_SALES_SQL}) s LEFT JOIN ({DIM_PRODUCTS_SQL}) p ON s.product_number = p.product_number
"""

SALES_CUSTOMER_IDS_SQL = f"""
SELECT s.order_number, s.product_number, s.customer_id AS sales_customer_id, c.customer_id
FROM ({SILVER_SALES_SQL}) s
LEFT JOIN ({DIM_CUSTOMER_SQL}) c ON s.customer_id = {integer_text('c.customer_id')}
"""

PUBLISHED_CUSTOMERS_SQL = SILVER_CUSTOMERS_SQL

DELIVERY_OUTCOMES_SQL = f"""
SELECT CASE WHEN o IS NULL THEN 'undated' WHEN s < o THEN 'shipped before order'
            WHEN s - d > 7 THEN 'over a week late' WHEN s - d > 0 THEN 'late' WHEN s - d <= 0 THEN 'on time'
            WHEN s IS NOT NULL THEN 'no due date' ELSE 'not shipped' END AS outcome, count(*) AS row_count
FROM (SELECT {compact_date('sls_order_dt')} AS o, {compact_date('sls_ship_dt')} AS s,
             {compact_date('sls_due_dt')} AS d FROM crm_sales_details) t
GROUP BY outcome
"""
