"""Silver layer: cleanse each raw extract, one output row per input row.

Every rule is a projection (no shuffle): trim every text column, apply the
column rules, rename to business names.  Each ``clean_*`` function takes the
raw (bronze) DataFrame; each job function reads the source table, publishes
the silver table and returns it as read back from the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.codes import (
    COUNTRY_NAMES, CRM_GENDER, ERP_GENDER, MAINTENANCE_FLAG, MARITAL_STATUS, PRODUCT_LINE,
    recode,
)
from starmart.functions.dates import format_date, parse_compact_date, parse_date
from starmart.functions.keys import key_head, key_tail, strip_prefix, strip_separators
from starmart.functions.numbers import number_or, repair_unit_price
from starmart.operators.frames import rename_columns, trim_strings
from starmart.sources.catalog import Warehouse
from starmart.sources.tables import read_source

# Source column -> business column, per extract.
CUSTOMER_NAMES = {
    "cst_id": "customer_id", "cst_key": "customer_key", "cst_firstname": "first_name",
    "cst_lastname": "last_name", "cst_marital_status": "marital_status",
    "cst_gndr": "gender", "cst_create_date": "create_date",
}
PRODUCT_NAMES = {
    "prd_id": "product_id", "prd_key": "product_number", "prd_nm": "product_name",
    "prd_cost": "product_cost", "prd_line": "product_line",
    "prd_start_dt": "start_date", "prd_end_dt": "end_date",
}
SALES_NAMES = {
    "sls_ord_num": "order_number", "sls_prd_key": "product_number",
    "sls_cust_id": "customer_id", "sls_order_dt": "order_date", "sls_ship_dt": "ship_date",
    "sls_due_dt": "due_date", "sls_sales": "sales_amount", "sls_quantity": "quantity",
    "sls_price": "price",
}
DEMOGRAPHIC_NAMES = {"cid": "customer_number", "bdate": "birth_date", "gen": "gender"}
LOCATION_NAMES = {"cid": "customer_number", "cntry": "country"}
CATEGORY_NAMES = {"id": "category_id", "cat": "category", "subcat": "subcategory",
                  "maintenance": "maintenance_flag"}

# Silver table name per source extract.
SILVER_TABLES = {
    "crm_cust_info": "crm_customer",
    "crm_prd_info": "crm_products",
    "crm_sales_details": "crm_sales",
    "erp_cust_az12": "erp_customers",
    "erp_loc_a101": "erp_customer_location",
    "erp_px_cat_g1v2": "erp_product_category",
}


def clean_customers(raw: DataFrame) -> DataFrame:
    """CRM customers: decode marital status and gender (case-sensitive), read the date.

    Duplicate and NULL ids are kept.
    """
    df = trim_strings(raw).withColumns({
        "cst_marital_status": recode(F.col("cst_marital_status"), MARITAL_STATUS),
        "cst_gndr": recode(F.col("cst_gndr"), CRM_GENDER),
        "cst_create_date": parse_date(F.col("cst_create_date")),
    })
    return rename_columns(df, CUSTOMER_NAMES).select(*CUSTOMER_NAMES.values())


def clean_products(raw: DataFrame) -> DataFrame:
    """CRM product versions: fill cost, decode line, day-first dates, split the key.

    The category id is read from the key before the key is shortened to the
    product number.  End dates that precede their start are kept.
    """
    df = trim_strings(raw).withColumns({
        "category_id": key_head(F.col("prd_key")),
        "prd_key": key_tail(F.col("prd_key")),
        "prd_cost": number_or(F.col("prd_cost")),
        "prd_line": recode(F.col("prd_line"), PRODUCT_LINE, ignore_case=True),
        "prd_start_dt": format_date(parse_date(F.col("prd_start_dt"))),
        "prd_end_dt": format_date(parse_date(F.col("prd_end_dt"))),
    })
    return rename_columns(df, PRODUCT_NAMES).select(*PRODUCT_NAMES.values(), "category_id")


def clean_sales(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """CRM sales lines: validate and format three compact dates, repair the unit price.

    Amount and quantity are kept as delivered, negatives included.  Columns
    named in ``carry`` pass through after the silver columns.
    """
    df = trim_strings(raw).withColumns({
        "sls_cust_id": F.col("sls_cust_id").try_cast("bigint"),
        "sls_order_dt": format_date(parse_compact_date(F.col("sls_order_dt").try_cast("int"))),
        "sls_ship_dt": format_date(parse_compact_date(F.col("sls_ship_dt").try_cast("int"))),
        "sls_due_dt": format_date(parse_compact_date(F.col("sls_due_dt").try_cast("int"))),
        "sls_sales": F.col("sls_sales").try_cast("int"),
        "sls_quantity": F.col("sls_quantity").try_cast("int"),
        "sls_price": repair_unit_price(*(F.col(c).try_cast("int") for c in
                                          ("sls_price", "sls_sales", "sls_quantity"))),
    })
    return rename_columns(df, SALES_NAMES).select(*SALES_NAMES.values(), *carry)


SALES_DATES = {"order_dt": "sls_order_dt", "ship_dt": "sls_ship_dt", "due_dt": "sls_due_dt"}


def clean_sales_dated(raw: DataFrame) -> DataFrame:
    """Silver sales lines plus the three dates as DATE columns (order_dt, ship_dt, due_dt).

    The dates are computed once from the compact integers; the silver text
    columns are rendered from the same values.
    """
    dated = raw.withColumns({out: parse_compact_date(F.col(src).try_cast("int")) for out, src in SALES_DATES.items()})
    return clean_sales(dated, carry=tuple(SALES_DATES))


def clean_demographics(raw: DataFrame) -> DataFrame:
    """ERP demographics: strip one leading ``NAS``, day-first birth date, decode gender.

    Future birth dates are kept.
    """
    df = trim_strings(raw).withColumns({
        "cid": strip_prefix(F.col("cid"), "NAS"),
        "bdate": format_date(parse_date(F.col("bdate"))),
        "gen": recode(F.col("gen"), ERP_GENDER, ignore_case=True),
    })
    return rename_columns(df, DEMOGRAPHIC_NAMES).select(*DEMOGRAPHIC_NAMES.values())


def clean_locations(raw: DataFrame) -> DataFrame:
    """ERP locations: remove dashes from the id, standardise country codes.

    Codes are case-sensitive; unknown codes and names are kept as trimmed.
    """
    df = trim_strings(raw).withColumns({
        "cid": strip_separators(F.col("cid")),
        "cntry": recode(F.col("cntry"), COUNTRY_NAMES, default=F.col("cntry"), blank="n/a"),
    })
    return rename_columns(df, LOCATION_NAMES).select(*LOCATION_NAMES.values())


def clean_categories(raw: DataFrame) -> DataFrame:
    """ERP categories: normalise the maintenance flag to the text True, False or None."""
    df = trim_strings(raw).withColumns({
        "maintenance": recode(F.col("maintenance"), MAINTENANCE_FLAG, ignore_case=True,
                              default="None"),
    })
    return rename_columns(df, CATEGORY_NAMES).select(*CATEGORY_NAMES.values())


# Source extract -> cleansing rule.
CLEANERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}


def silver_frame(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    """The silver rows of one source table, computed lazily (nothing written)."""
    return CLEANERS[source](read_source(spark, source_dir, source))


def dated_sales_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines of a source table with DATE columns (nothing written)."""
    return clean_sales_dated(read_source(spark, source_dir, "crm_sales_details"))


def publish_silver(spark: SparkSession, source_dir: str, source: str,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Cleanse one source table, overwrite its silver table, return it as saved."""
    wh = warehouse or Warehouse.for_session(spark)
    wh.publish(silver_frame(spark, source_dir, source), "silver", SILVER_TABLES[source])
    return wh.read(spark, "silver", SILVER_TABLES[source])


def publish_silver_tables(spark: SparkSession, source_dir: str, sources, warehouse: Warehouse,
                          parallelism: int = 6) -> None:
    """Publish several silver tables with up to ``parallelism`` concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(sources)))) as pool:
        for future in [pool.submit(publish_silver, spark, source_dir, s, warehouse) for s in sources]:
            future.result()


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return silver ``crm_customer``."""
    return publish_silver(spark, source_dir, "crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return silver ``crm_products``."""
    return publish_silver(spark, source_dir, "crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return silver ``crm_sales``."""
    return publish_silver(spark, source_dir, "crm_sales_details")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return silver ``erp_customers``."""
    return publish_silver(spark, source_dir, "erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return silver ``erp_customer_location``."""
    return publish_silver(spark, source_dir, "erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return silver ``erp_product_category``."""
    return publish_silver(spark, source_dir, "erp_px_cat_g1v2")
