"""Every query with an independent DuckDB statement matches it, on two table sets.

``sf0.01`` is the regular sample; ``odd`` adds NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from starmart.plans import (
    analytics, baskets, customers, customers_sql, exports, gold, gold_sql, history, history_sql,
    quality, quality_sql, rules, rules_sql, silver, silver_sql, star, star_sql,
)
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "silver_customers": (silver.silver_customers, silver_sql.SILVER_CUSTOMERS_SQL),
    "silver_products": (silver.silver_products, silver_sql.SILVER_PRODUCTS_SQL),
    "silver_sales": (silver.silver_sales, silver_sql.SILVER_SALES_SQL),
    "silver_demographics": (silver.silver_demographics, silver_sql.SILVER_DEMOGRAPHICS_SQL),
    "silver_locations": (silver.silver_locations, silver_sql.SILVER_LOCATIONS_SQL),
    "silver_categories": (silver.silver_categories, silver_sql.SILVER_CATEGORIES_SQL),
    "gold_dim_customer": (gold.gold_dim_customer, gold_sql.DIM_CUSTOMER_SQL),
    "gold_dim_products": (gold.gold_dim_products, gold_sql.DIM_PRODUCTS_SQL),
    "gold_fact_sales": (gold.gold_fact_sales, gold_sql.FACT_SALES_SQL),
    "current_product_dimension": (star.current_product_dimension,
                                  star_sql.CURRENT_PRODUCT_DIMENSION_SQL),
    "customer_dimension_dedup": (star.customer_dimension_dedup,
                                 star_sql.CUSTOMER_DIMENSION_DEDUP_SQL),
    "current_star_sales": (star.current_star_sales, star_sql.CURRENT_STAR_SALES_SQL),
    "product_count_by_category_line": (analytics.product_count_by_category_line,
                                       star_sql.PRODUCT_COUNT_BY_CATEGORY_LINE_SQL),
    "sales_by_country_category": (analytics.sales_by_country_category,
                                  star_sql.SALES_BY_COUNTRY_CATEGORY_SQL),
    "monthly_revenue": (analytics.monthly_revenue, star_sql.MONTHLY_REVENUE_SQL),
    "top_products_by_revenue": (analytics.top_products_by_revenue,
                                star_sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    "top_customers_per_country": (analytics.top_customers_per_country,
                                  star_sql.TOP_CUSTOMERS_PER_COUNTRY_SQL),
    "revenue_share_by_category": (analytics.revenue_share_by_category,
                                  star_sql.REVENUE_SHARE_BY_CATEGORY_SQL),
    "yoy_growth_by_category": (analytics.yoy_growth_by_category, star_sql.YOY_GROWTH_BY_CATEGORY_SQL),
    "moving_avg_monthly_revenue": (analytics.moving_avg_monthly_revenue,
                                   star_sql.MOVING_AVG_MONTHLY_REVENUE_SQL),
    "revenue_rollup_country_category_year": (
        analytics.revenue_rollup_country_category_year,
        star_sql.REVENUE_ROLLUP_COUNTRY_CATEGORY_YEAR_SQL),
    "quantity_pivot_line_year": (analytics.quantity_pivot_line_year,
                                 star_sql.QUANTITY_PIVOT_LINE_YEAR_SQL),
    "shipping_lead_time_stats": (analytics.shipping_lead_time_stats,
                                 star_sql.SHIPPING_LEAD_TIME_STATS_SQL),
    "product_abc_classes": (analytics.product_abc_classes, star_sql.PRODUCT_ABC_CLASSES_SQL),
    "sales_quality_gate": (quality.sales_quality_gate, quality_sql.SALES_QUALITY_GATE_SQL),
    "delivery_outcomes": (rules.delivery_outcomes, rules_sql.DELIVERY_OUTCOMES_SQL),
    "late_shipments": (analytics.late_shipments, star_sql.LATE_SHIPMENTS_SQL),
    "heavy_hitter_products": (analytics.heavy_hitter_products, star_sql.HEAVY_HITTER_PRODUCTS_SQL),
    "price_outliers": (analytics.price_outliers, star_sql.PRICE_OUTLIERS_SQL),
    "customer_order_gaps": (customers.customer_order_gaps, customers_sql.CUSTOMER_ORDER_GAPS_SQL),
    "customer_running_revenue": (customers.customer_running_revenue,
                                 customers_sql.CUSTOMER_RUNNING_REVENUE_SQL),
    "rfm_scores": (customers.rfm_scores, customers_sql.RFM_SCORES_SQL),
    "cohort_retention": (customers.cohort_retention, customers_sql.COHORT_RETENTION_SQL),
    "revenue_by_age_band": (customers.revenue_by_age_band, customers_sql.REVENUE_BY_AGE_BAND_SQL),
    "repeat_purchase_rate": (customers.repeat_purchase_rate, customers_sql.REPEAT_PURCHASE_RATE_SQL),
    "customer_lifetime_value": (customers.customer_lifetime_value,
                                customers_sql.CUSTOMER_LIFETIME_VALUE_SQL),
    "distinct_products_per_customer": (customers.distinct_products_per_customer,
                                       customers_sql.DISTINCT_PRODUCTS_PER_CUSTOMER_SQL),
    "basket_size_distribution": (baskets.basket_size_distribution,
                                 customers_sql.BASKET_SIZE_DISTRIBUTION_SQL),
    "product_pair_cooccurrence": (baskets.product_pair_cooccurrence,
                                  customers_sql.PRODUCT_PAIR_COOCCURRENCE_SQL),
    "frequent_itemsets": (baskets.frequent_itemsets, customers_sql.FREQUENT_ITEMSETS_SQL),
    "product_history_scd2": (history.product_history_scd2, history_sql.PRODUCT_HISTORY_SCD2_SQL),
    "customer_history_scd2": (history.customer_history_scd2, history_sql.CUSTOMER_HISTORY_SCD2_SQL),
    "sales_product_as_of": (history.sales_product_as_of, history_sql.SALES_PRODUCT_AS_OF_SQL),
    "stable_surrogate_keys": (history.stable_surrogate_keys, history_sql.STABLE_SURROGATE_KEYS_SQL),
    "product_version_changes": (history.product_version_changes,
                                history_sql.PRODUCT_VERSION_CHANGES_SQL),
    "sales_margin_as_of": (history.sales_margin_as_of, history_sql.SALES_MARGIN_AS_OF_SQL),
    "bronze_silver_reconciliation": (quality.bronze_silver_reconciliation,
                                     quality_sql.BRONZE_SILVER_RECONCILIATION_SQL),
    "data_quality_profile": (quality.data_quality_profile, quality_sql.DATA_QUALITY_PROFILE_SQL),
    "sales_date_validation": (quality.sales_date_validation, quality_sql.SALES_DATE_VALIDATION_SQL),
    "price_repair_audit": (quality.price_repair_audit, quality_sql.PRICE_REPAIR_AUDIT_SQL),
    "sales_amount_mismatch": (quality.sales_amount_mismatch, quality_sql.SALES_AMOUNT_MISMATCH_SQL),
    "orphan_sales_products": (quality.orphan_sales_products, quality_sql.ORPHAN_SALES_PRODUCTS_SQL),
    "orphan_sales_customers": (quality.orphan_sales_customers,
                               quality_sql.ORPHAN_SALES_CUSTOMERS_SQL),
    "customers_missing_erp": (quality.customers_missing_erp, quality_sql.CUSTOMERS_MISSING_ERP_SQL),
    "duplicate_customer_ids": (quality.duplicate_customer_ids,
                               quality_sql.DUPLICATE_CUSTOMER_IDS_SQL),
    "gender_conflicts": (quality.gender_conflicts, quality_sql.GENDER_CONFLICTS_SQL),
    "birthdate_issues": (quality.birthdate_issues, quality_sql.BIRTHDATE_ISSUES_SQL),
    "inverted_product_dates": (quality.inverted_product_dates,
                               quality_sql.INVERTED_PRODUCT_DATES_SQL),
    "unknown_category_products": (quality.unknown_category_products,
                                  quality_sql.UNKNOWN_CATEGORY_PRODUCTS_SQL),
    "distinct_values": (quality.distinct_values, quality_sql.DISTINCT_VALUES_SQL),
    "fact_multiplicity_check": (quality.fact_multiplicity_check,
                                quality_sql.FACT_MULTIPLICITY_CHECK_SQL),
    "sql_readback": (exports.sql_readback, gold_sql.DIM_PRODUCTS_SQL),
    "preview": (exports.preview, gold_sql.PREVIEW_SQL),
    "partitioned_fact_export": (exports.partitioned_fact_export,
                                gold_sql.PARTITIONED_FACT_EXPORT_SQL),
    "table_overwrite_format": (exports.table_overwrite_format, rules_sql.PUBLISHED_CUSTOMERS_SQL),
    "trimmed_customers": (rules.trimmed_customers, rules_sql.TRIMMED_CUSTOMERS_SQL),
    "renamed_customers": (rules.renamed_customers, rules_sql.RENAMED_CUSTOMERS_SQL),
    "crm_gender_outcomes": (rules.crm_gender_outcomes, rules_sql.CRM_GENDER_OUTCOMES_SQL),
    "product_line_outcomes": (rules.product_line_outcomes, rules_sql.PRODUCT_LINE_OUTCOMES_SQL),
    "erp_gender_outcomes": (rules.erp_gender_outcomes, rules_sql.ERP_GENDER_OUTCOMES_SQL),
    "country_outcomes": (rules.country_outcomes, rules_sql.COUNTRY_OUTCOMES_SQL),
    "maintenance_flag_outcomes": (rules.maintenance_flag_outcomes,
                                  rules_sql.MAINTENANCE_FLAG_OUTCOMES_SQL),
    "product_cost_outcomes": (rules.product_cost_outcomes, rules_sql.PRODUCT_COST_OUTCOMES_SQL),
    "unit_price_outcomes": (rules.unit_price_outcomes, rules_sql.UNIT_PRICE_OUTCOMES_SQL),
    "gender_precedence_outcomes": (rules.gender_precedence_outcomes,
                                   rules_sql.GENDER_PRECEDENCE_OUTCOMES_SQL),
    "category_id_outcomes": (rules.category_id_outcomes, rules_sql.CATEGORY_ID_OUTCOMES_SQL),
    "product_number_outcomes": (rules.product_number_outcomes,
                                rules_sql.PRODUCT_NUMBER_OUTCOMES_SQL),
    "demographics_id_outcomes": (rules.demographics_id_outcomes,
                                 rules_sql.DEMOGRAPHICS_ID_OUTCOMES_SQL),
    "location_id_outcomes": (rules.location_id_outcomes, rules_sql.LOCATION_ID_OUTCOMES_SQL),
    "create_date_outcomes": (rules.create_date_outcomes, rules_sql.CREATE_DATE_OUTCOMES_SQL),
    "start_date_outcomes": (rules.start_date_outcomes, rules_sql.START_DATE_OUTCOMES_SQL),
    "order_date_outcomes": (rules.order_date_outcomes, rules_sql.ORDER_DATE_OUTCOMES_SQL),
    "merged_customers": (rules.merged_customers, rules_sql.MERGED_CUSTOMERS_SQL),
    "categorised_products": (rules.categorised_products, rules_sql.CATEGORISED_PRODUCTS_SQL),
    "sales_product_keys": (rules.sales_product_keys, rules_sql.SALES_PRODUCT_KEYS_SQL),
    "sales_customer_ids": (rules.sales_customer_ids, rules_sql.SALES_CUSTOMER_IDS_SQL),
    "customer_keys": (rules.customer_keys, rules_sql.CUSTOMER_KEYS_SQL),
    "product_keys": (rules.product_keys, rules_sql.PRODUCT_KEYS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, tables):
    job, sql = CASES[name]
    source = data_dir(tables)
    assert_same_rows(job(spark, source), source, sql, rel=1e-6)
