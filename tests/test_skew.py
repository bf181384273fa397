"""Queries stay exact when one customer, one product and one copied row dominate.

The skewed tables are made up for the test from the smallest sample: a third of the sales lines
are re-assigned to one customer and one product, and one CRM customer row is repeated 300
times.  With few partitions, the hot customer spans several range slices.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import (
    analytics, baskets, customers, customers_sql, gold, gold_sql, history, history_sql, quality,
    quality_sql, star, star_sql,
)
from starmart.sources.tables import FEED_TABLE, SOURCE_TABLES, read_source
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    src = data_dir("sf0.001")
    out = str(tmp_path_factory.mktemp("skewed"))
    sales = read_source(spark, src, "crm_sales_details")
    hot = sales.where(F.abs(F.hash("sls_ord_num", "sls_prd_key")) % 3 == 0).select(
        F.concat(F.lit("SOX"), F.monotonically_increasing_id().cast("string")).alias("sls_ord_num"),
        F.lit("SH-0000000-M").alias("sls_prd_key"), F.lit(11000).cast("bigint").alias("sls_cust_id"),
        *[c for c in sales.columns if c not in ("sls_ord_num", "sls_prd_key", "sls_cust_id")])
    (sales.unionByName(hot).write.parquet(f"{out}/crm_sales_details.parquet"))
    crm = read_source(spark, src, "crm_cust_info")
    copies = crm.limit(1).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(300)))).drop("n")
    crm.unionByName(copies).write.parquet(f"{out}/crm_cust_info.parquet")
    for name in (*SOURCE_TABLES, FEED_TABLE):
        if name not in ("crm_sales_details", "crm_cust_info"):
            read_source(spark, src, name).write.parquet(f"{out}/{name}.parquet")
    return out


CASES = {
    "gold_dim_customer": (gold.gold_dim_customer, gold_sql.DIM_CUSTOMER_SQL),
    "current_star_sales": (star.current_star_sales, star_sql.CURRENT_STAR_SALES_SQL),
    "top_customers_per_country": (analytics.top_customers_per_country,
                                  star_sql.TOP_CUSTOMERS_PER_COUNTRY_SQL),
    "customer_order_gaps": (customers.customer_order_gaps, customers_sql.CUSTOMER_ORDER_GAPS_SQL),
    "customer_running_revenue": (customers.customer_running_revenue,
                                 customers_sql.CUSTOMER_RUNNING_REVENUE_SQL),
    "rfm_scores": (customers.rfm_scores, customers_sql.RFM_SCORES_SQL),
    "customer_history_scd2": (history.customer_history_scd2, history_sql.CUSTOMER_HISTORY_SCD2_SQL),
    "sales_product_as_of": (history.sales_product_as_of, history_sql.SALES_PRODUCT_AS_OF_SQL),
    "price_outliers": (analytics.price_outliers, star_sql.PRICE_OUTLIERS_SQL),
    "heavy_hitter_products": (analytics.heavy_hitter_products, star_sql.HEAVY_HITTER_PRODUCTS_SQL),
    "monthly_revenue": (analytics.monthly_revenue, star_sql.MONTHLY_REVENUE_SQL),
    "product_pair_cooccurrence": (baskets.product_pair_cooccurrence,
                                  customers_sql.PRODUCT_PAIR_COOCCURRENCE_SQL),
    "cohort_retention": (customers.cohort_retention, customers_sql.COHORT_RETENTION_SQL),
    "fact_multiplicity_check": (quality.fact_multiplicity_check,
                                quality_sql.FACT_MULTIPLICITY_CHECK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_exact_under_skew(spark, skewed, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, skewed), skewed, sql, rel=1e-6)


def test_hot_customer_and_copies_spread_over_several_partitions(spark, skewed):
    from starmart.operators.surrogate import range_partitioned, sort_order, with_copy_index

    orders = customers.customer_orders(spark, skewed)
    order = sort_order(["customer_id", "order_date", "order_number"])
    parts = (range_partitioned(orders, order, 4).withColumn("p", F.spark_partition_id())
             .where(F.col("customer_id") == 11000).select("p").distinct().count())
    assert parts >= 2

    crm = read_source(spark, skewed, "crm_cust_info")
    copied = with_copy_index(crm, chunk_rows=50, partitions=4)
    by_value = sort_order(list(crm.columns)) + [F.col("__copy")]
    spread = (range_partitioned(copied, by_value, 4).withColumn("p", F.spark_partition_id())
              .groupBy(*crm.columns).agg(F.count_distinct("p").alias("parts"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 100).select("parts").first())
    assert spread is not None and spread.parts >= 2
