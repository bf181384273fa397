"""Rule audits: each job applies one cleansing, key or join rule to a whole source table.

A data team uses these to see what a single rule does to real data before
and after a change: each input value (or value combination) that occurs,
the rule's result, and how many rows carry it.  Grouping first means each
rule runs once per distinct input, and the counts come from a partial
aggregate before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.codes import (
    COUNTRY_NAMES, CRM_GENDER, ERP_GENDER, MAINTENANCE_FLAG, PRODUCT_LINE,
    first_known, recode,
)
from starmart.functions.dates import format_date, parse_compact_date, parse_date
from starmart.functions.keys import key_head, key_tail, strip_prefix, strip_separators
from starmart.functions.numbers import integer_value, number_or, repair_unit_price
from starmart.functions.text import trim_spaces
from starmart.operators.frames import rename_columns, trim_strings
from starmart.plans.gold import (
    CUSTOMER_KEY_ORDER, PRODUCT_KEY_ORDER, customer_attributes, product_attributes,
)
from starmart.operators.surrogate import with_dense_key
from starmart.plans.silver import CUSTOMER_NAMES, dated_sales_frame, silver_frame
from starmart.sources.tables import read_source

OUTCOME_COLUMNS = ("input_value", "output_value", "row_count")


def rule_outcomes(df: DataFrame, column: str, rule: Callable[[Column], Column]) -> DataFrame:
    """Each distinct value of ``column``, the rule's result for it, and its row count."""
    return (df.groupBy(F.col(column).alias("input_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("input_value", rule(F.col("input_value")).cast("string").alias("output_value"),
                    "row_count"))


def _outcomes(spark, source_dir, table, column, rule):
    return rule_outcomes(read_source(spark, source_dir, table), column, rule)


def trimmed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The CRM customer extract with every text column trimmed of U+0020."""
    return trim_strings(read_source(spark, source_dir, "crm_cust_info"))


def renamed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The CRM customer extract with business column names, values untouched."""
    return rename_columns(read_source(spark, source_dir, "crm_cust_info"), CUSTOMER_NAMES)


def crm_gender_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case-sensitive CRM gender decoding of the trimmed value."""
    return _outcomes(spark, source_dir, "crm_cust_info", "cst_gndr",
                     lambda c: recode(trim_spaces(c), CRM_GENDER))


def product_line_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case-insensitive product line decoding."""
    return _outcomes(spark, source_dir, "crm_prd_info", "prd_line",
                     lambda c: recode(trim_spaces(c), PRODUCT_LINE, ignore_case=True))


def erp_gender_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP gender spellings mapped to one label each."""
    return _outcomes(spark, source_dir, "erp_cust_az12", "gen",
                     lambda c: recode(trim_spaces(c), ERP_GENDER, ignore_case=True))


def country_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country codes standardised; unknown values pass through trimmed."""
    def rule(c):
        t = trim_spaces(c)
        return recode(t, COUNTRY_NAMES, default=t, blank="n/a")
    return _outcomes(spark, source_dir, "erp_loc_a101", "cntry", rule)


def maintenance_flag_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintenance flag normalised to the text True, False or None."""
    return _outcomes(spark, source_dir, "erp_px_cat_g1v2", "maintenance",
                     lambda c: recode(trim_spaces(c), MAINTENANCE_FLAG, ignore_case=True,
                                      default="None"))


def product_cost_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product cost text: NULL filled with 0, whole numbers read, anything else NULL."""
    return _outcomes(spark, source_dir, "crm_prd_info", "prd_cost",
                     lambda c: number_or(trim_spaces(c)))


def unit_price_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit price repair per (price, amount, quantity) combination that occurs."""
    raw = read_source(spark, source_dir, "crm_sales_details")
    return (raw.groupBy("sls_price", "sls_sales", "sls_quantity")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("sls_price", "sls_sales", "sls_quantity",
                    repair_unit_price(F.col("sls_price"), F.col("sls_sales"), F.col("sls_quantity"))
                    .alias("price"), "row_count"))


def gender_precedence_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged gender per (CRM gender, ERP gender) pair of matched customers."""
    c = silver_frame(spark, source_dir, "crm_cust_info").alias("c")
    d = silver_frame(spark, source_dir, "erp_cust_az12").alias("d")
    pairs = (c.join(d, F.col("c.customer_key") == F.col("d.customer_number"), "inner")
             .groupBy(F.col("c.gender").alias("crm_gender"), F.col("d.gender").alias("erp_gender"))
             .agg(F.count(F.lit(1)).alias("row_count")))
    return pairs.select("crm_gender", "erp_gender",
                        first_known(F.col("crm_gender"), F.col("erp_gender")).alias("gender"),
                        "row_count")


def category_id_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category id taken from the head of each trimmed product key."""
    return _outcomes(spark, source_dir, "crm_prd_info", "prd_key",
                     lambda c: key_head(trim_spaces(c)))


def product_number_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product number taken from the tail of each trimmed product key."""
    return _outcomes(spark, source_dir, "crm_prd_info", "prd_key",
                     lambda c: key_tail(trim_spaces(c)))


def demographics_id_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics id with one leading NAS removed."""
    return _outcomes(spark, source_dir, "erp_cust_az12", "cid",
                     lambda c: strip_prefix(trim_spaces(c), "NAS"))


def location_id_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP location id with every dash removed."""
    return _outcomes(spark, source_dir, "erp_loc_a101", "cid",
                     lambda c: strip_separators(trim_spaces(c)))


def create_date_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM creation date text read as an ISO date (NULL when not a real date)."""
    return _outcomes(spark, source_dir, "crm_cust_info", "cst_create_date",
                     lambda c: parse_date(trim_spaces(c)))


def start_date_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product start date text rendered day-first (NULL when not a real date)."""
    return _outcomes(spark, source_dir, "crm_prd_info", "prd_start_dt",
                     lambda c: format_date(parse_date(trim_spaces(c))))


def order_date_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact order dates read as dates (NULL for 0, wrong length or impossible days)."""
    return _outcomes(spark, source_dir, "crm_sales_details", "sls_order_dt", parse_compact_date)


def merged_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customers inner-joined to ERP demographics and locations (no key yet)."""
    return customer_attributes(silver_frame(spark, source_dir, "crm_cust_info"),
                               silver_frame(spark, source_dir, "erp_cust_az12"),
                               silver_frame(spark, source_dir, "erp_loc_a101"))


def categorised_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version left-joined to its category attributes (no key yet)."""
    return product_attributes(silver_frame(spark, source_dir, "crm_prd_info"),
                              silver_frame(spark, source_dir, "erp_px_cat_g1v2"))


def sales_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with the surrogate key of every version of its product."""
    dim = with_dense_key(categorised_products(spark, source_dir), "product_key", PRODUCT_KEY_ORDER)
    s = silver_frame(spark, source_dir, "crm_sales_details").alias("s")
    p = dim.select("product_number", "product_key").alias("p")
    return (s.join(p, F.col("s.product_number") == F.col("p.product_number"), "left")
            .select("s.order_number", "s.product_number", "s.customer_id", "p.product_key"))


def sales_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with the text id of every merged customer whose id reads as it."""
    c = merged_customers(spark, source_dir).select(
        "customer_id", integer_value(F.col("customer_id")).alias("customer_value")).alias("c")
    s = silver_frame(spark, source_dir, "crm_sales_details").alias("s")
    return (s.join(c, F.col("s.customer_id") == F.col("c.customer_value"), "left")
            .select("s.order_number", "s.product_number", F.col("s.customer_id").alias("sales_customer_id"),
                    F.col("c.customer_id").alias("customer_id")))


def customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense customer keys over the merged customers, by customer id as text."""
    attrs = merged_customers(spark, source_dir)
    return with_dense_key(attrs, "customer_key", CUSTOMER_KEY_ORDER).select(
        "customer_key", *CUSTOMER_KEY_ORDER)


def product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense product keys by day-first start date text, then product number."""
    attrs = categorised_products(spark, source_dir)
    return with_dense_key(attrs, "product_key", PRODUCT_KEY_ORDER).select(
        "product_key", *attrs.columns)


def delivery_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many sales lines each combination of delivery and lateness has.

    The first rule that holds decides.  A comparison with a missing date holds
    for no line, so such lines fall through to the rules below it.
    """
    sales = dated_sales_frame(spark, source_dir)
    late = F.datediff("ship_dt", "due_dt")
    outcome = (F.when(F.col("order_dt").isNull(), "undated")
               .when(F.col("ship_dt") < F.col("order_dt"), "shipped before order")
               .when(late > 0, F.when(late > 7, "over a week late").otherwise("late"))
               .when(late <= 0, "on time")
               .when(F.col("ship_dt").isNotNull(), "no due date").otherwise("not shipped"))
    return sales.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))
