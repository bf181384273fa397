"""Plan shape: what the optimizer must and must not produce."""

from __future__ import annotations

import pytest

from starmart.plans import analytics, gold, silver, star
from tests.conftest import data_dir


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("source", sorted(silver.CLEANERS))
def test_silver_rules_are_one_projection_without_shuffle_or_python(spark, source):
    plan = physical_plan(silver.silver_frame(spark, data_dir("sf0.001"), source))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scans_read_only_needed_columns_and_push_filters(spark):
    df = analytics.late_shipments(spark, data_dir("sf0.001"))
    scan = [line for line in physical_plan(df).split("\n") if "Scan parquet" in line]
    assert scan and all("sls_price" not in line and "sls_sales" not in line for line in scan)
    assert all("PushedFilters" in line for line in scan)


def test_dimensions_never_gather_rows_into_one_partition(spark):
    src = data_dir("sf0.001")
    dim = gold.product_dimension(silver.silver_frame(spark, src, "crm_prd_info"),
                                 silver.silver_frame(spark, src, "erp_px_cat_g1v2"))
    assert "SinglePartition" not in executed_plan(dim)


def test_star_has_no_python_and_no_single_partition(spark):
    plan = executed_plan(star.current_star_sales(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_top_k_per_group_limits_before_the_shuffle(spark):
    plan = executed_plan(analytics.top_customers_per_country(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_running_totals_move_the_orders_once_after_slicing(spark):
    from starmart.operators.segments import segmented_window

    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    rows = spark.range(1000).selectExpr("if(id % 7 = 0, null, id % 7) AS customer", "id AS day", "1 AS amount")
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        out = segmented_window(rows, ["customer"], ["day"], running_sums={"total": "amount"}, distinct_rows=True)
        assert out.groupBy("customer").agg({"total": "max"}).where("customer IS NULL").first()[1] == 143
        large = [line for line in physical_plan(out).split("\n") if "Exchange hashpartitioning" in line]
        assert len(large) <= 4  # the rows once; their summary for its sum, its carry and the join
    finally:
        for k in keys:
            spark.conf.unset(k)


def test_yearly_growth_and_moving_average_scan_sales_once(spark):
    for job in (analytics.yoy_growth_by_category, analytics.moving_avg_monthly_revenue):
        plan = physical_plan(job(spark, data_dir("sf0.001")))
        assert sum("Scan parquet" in line and "sls_sales" in line for line in plan.split("\n")) == 1
