"""Bronze ingestion, full refresh and resumed refresh over CSV extracts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import feed
from starmart.plans import warehouse as plan
from starmart.plans.gold import gold_fact_sales
from starmart.sources.catalog import Warehouse
from starmart.sources.extracts import SOURCES
from starmart.sources.tables import read_source
from tests.conftest import data_dir


def write_csv_extracts(spark, source_dir, root):
    for spec in SOURCES:
        (read_source(spark, source_dir, spec.table).coalesce(1).write.mode("overwrite")
         .option("header", True).option("nullValue", "").option("emptyValue", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(root, spec.path)))


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("extracts"))
    write_csv_extracts(spark, data_dir("sf0.001"), root)
    return root


def snapshot(spark, wh):
    names = ([("bronze", s.table) for s in SOURCES]
             + [("silver", t) for t in plan.SILVER_TABLES.values()]
             + [("gold", t) for t in plan.GOLD_TABLES])
    return {n: sorted(map(tuple, wh.read(spark, *n).collect()), key=repr) for n in names}


def test_ingest_keeps_rows_types_and_padding(spark, extracts, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"), namespace="ingest_test")
    counts = {r.table_name: r.row_count for r in plan.ingest(spark, extracts, wh).collect()}
    src = data_dir("sf0.001")
    assert counts == {s.table: read_source(spark, src, s.table).count() for s in SOURCES}
    sales = wh.read(spark, "bronze", "crm_sales_details")
    assert dict(sales.dtypes)["sls_cust_id"] == "bigint"
    assert dict(sales.dtypes)["sls_sales"] == "int"
    customers = wh.read(spark, "bronze", "crm_cust_info")
    assert set(dict(customers.dtypes).values()) == {"string"}
    padded = customers.where("cst_firstname LIKE ' %' OR cst_lastname LIKE '% '").count()
    assert padded > 0


def test_only_sales_types_follow_from_the_values(spark, tmp_path):
    """Made-up extracts with decimal prices, and product costs that are all numbers."""
    sales = [s for s in SOURCES if s.table in ("crm_sales_details", "crm_prd_info")]
    for spec, text in zip(sorted(sales, key=lambda s: s.table), (
            "prd_id,prd_cost\n1,10\n", "sls_ord_num,sls_cust_id,sls_price\nSO1,7,1.5\nSO1,,2\n"), strict=True):
        path = tmp_path / spec.path
        path.parent.mkdir(exist_ok=True)
        path.write_text(text)
    wh = Warehouse(str(tmp_path / "wh"), namespace="inferred_test")
    plan.ingest(spark, str(tmp_path), wh, sources=sales)
    assert wh.read(spark, "bronze", "crm_prd_info").dtypes == [("prd_id", "string"), ("prd_cost", "string")]
    found = wh.read(spark, "bronze", "crm_sales_details")
    assert found.dtypes == [("sls_ord_num", "string"), ("sls_cust_id", "bigint"), ("sls_price", "double")]
    assert sorted(r.sls_price for r in found.collect()) == [1.5, 2.0]


def test_refresh_equals_fact_job_and_repeats_identically(spark, extracts, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"), namespace="refresh_test")
    fact = sorted(map(tuple, plan.refresh(spark, extracts, wh).collect()), key=repr)
    direct = sorted(map(tuple, gold_fact_sales(spark, data_dir("sf0.001")).collect()), key=repr)
    assert fact == direct
    first = snapshot(spark, wh)
    plan.refresh(spark, extracts, wh)
    assert snapshot(spark, wh) == first


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_after", [0, 4, 9, 13, 14])
def test_resumed_refresh_matches_uninterrupted(spark, extracts, tmp_path, stop_after):
    clean = Warehouse(str(tmp_path / "clean"), namespace=f"clean_{stop_after}")
    plan.refresh(spark, extracts, clean)
    expected = snapshot(spark, clean)

    wh = Warehouse(str(tmp_path / "resumed"), namespace=f"resumed_{stop_after}")
    done = []

    def stop(layer, table):
        done.append(table)
        if len(done) >= stop_after:
            raise Stop()

    if stop_after:
        with pytest.raises(Stop):
            plan.run_refresh(spark, extracts, wh, after_write=stop, parallelism=1)
    steps = plan.refresh_steps(spark, extracts, wh)
    if stop_after < len(steps):
        step = steps[stop_after]
        # Leave the next table half-written: a version with a few rows and no marker.
        step.build().limit(2).write.parquet(os.path.join(wh.location(step.layer, step.table), "00000000-partial"))
    plan.refresh(spark, extracts, wh, resume=True)
    assert snapshot(spark, wh) == expected


def test_reports_over_the_saved_star_equal_the_direct_jobs(spark, extracts, tmp_path):
    from starmart.plans import analytics
    from starmart.plans.star import publish_sales_star

    wh = Warehouse(str(tmp_path / "wh"), namespace="star_test")
    plan.refresh(spark, extracts, wh)
    star = publish_sales_star(spark, wh)
    src = data_dir("sf0.001")
    for report, job in ((analytics.country_category_sales, analytics.sales_by_country_category),
                        (analytics.revenue_rollup, analytics.revenue_rollup_country_category_year),
                        (analytics.category_growth, analytics.yoy_growth_by_category)):
        saved = sorted(map(tuple, report(star).collect()), key=repr)
        direct = sorted(map(tuple, job(spark, src).collect()), key=repr)
        assert saved == direct


def test_bucketed_refresh_joins_sales_to_products_without_shuffling_sales(spark, extracts, tmp_path):
    from starmart.plans.gold import sales_fact

    wh = Warehouse(str(tmp_path / "wh"), namespace="bucket_test")
    fact = sorted(map(tuple, plan.refresh(spark, extracts, wh, product_buckets=4).collect()), key=repr)
    plain = Warehouse(str(tmp_path / "plain"), namespace="bucket_plain")
    assert fact == sorted(map(tuple, plan.refresh(spark, extracts, plain).collect()), key=repr)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        rebuilt = sales_fact(wh.read(spark, "silver", "crm_sales"), wh.read(spark, "gold", "dim_products"),
                             wh.read(spark, "gold", "dim_customer"))
        rebuilt.write.format("noop").mode("overwrite").save()
        plan_text = rebuilt._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan_text
        assert "hashpartitioning(product_number" not in plan_text
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_session_settings_choose_the_warehouse(spark, tmp_path):
    keys = ("starmart.warehouse.root", "starmart.warehouse.namespace")
    try:
        spark.conf.set(keys[0], str(tmp_path / "chosen"))
        spark.conf.set(keys[1], "chosen_ns")
        wh = Warehouse.for_session(spark)
        assert wh.root == str(tmp_path / "chosen") and wh.namespace == "chosen_ns"
        assert wh.format == "parquet"
    finally:
        for k in keys:
            spark.conf.unset(k)
    assert Warehouse.for_session(spark).namespace == "starmart"


def test_resume_repoints_names_left_by_another_warehouse(spark, extracts, tmp_path):
    first = Warehouse(str(tmp_path / "first"), namespace="shared_names")
    plan.refresh(spark, extracts, first)
    second = Warehouse(str(tmp_path / "second"), namespace="shared_names")
    plan.refresh(spark, extracts, second)
    # Same names, second root: a resume keeps the second warehouse's tables and reads them.
    plan.refresh(spark, extracts, second, resume=True)
    assert snapshot(spark, second) == snapshot(spark, first)
    location = spark.sql("DESCRIBE TABLE EXTENDED shared_names_gold.fact_sales").where(
        "col_name = 'Location'").first().data_type
    assert "second" in location


def test_earlier_results_stay_readable_and_a_table_can_be_rewritten_from_itself(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"), namespace="versions_test")
    wh.publish(spark.range(5), "silver", "numbers")
    first = wh.read(spark, "silver", "numbers")
    wh.publish(first.where("id > 2"), "silver", "numbers")
    assert wh.read(spark, "silver", "numbers").count() == 2
    assert first.count() == 5


def test_resume_after_a_merge_equals_a_clean_refresh(spark, extracts, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"), namespace="merged_test")
    plan.refresh(spark, extracts, wh)
    expected = snapshot(spark, wh)
    sales = wh.read(spark, "silver", "crm_sales")
    feed.upsert_silver_sales(spark, wh, sales.limit(1).withColumn("order_number", F.lit("NEW")))
    assert wh.read(spark, "silver", "crm_sales").count() == sales.count() + 1
    plan.refresh(spark, extracts, wh, resume=True)
    assert snapshot(spark, wh) == expected
