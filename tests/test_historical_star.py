"""The star with history: versions as of the order date, keys that exist and stay the same."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import historical_star, history_sql
from starmart.plans.history import customer_history_scd2, product_history_scd2
from starmart.sources.catalog import Warehouse
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_lines_point_to_the_versions_in_effect(spark, tables):
    fact = historical_star.historical_sales_star(spark, data_dir(tables))
    assert_same_rows(fact.drop("product_key", "customer_key"), data_dir(tables), history_sql.HISTORICAL_SALES_SQL)
    wh = Warehouse.for_session(spark)
    for table, key, history, own in (
            (historical_star.PRODUCTS, "product_key", product_history_scd2, ["product_id"]),
            (historical_star.CUSTOMERS, "customer_key", customer_history_scd2, ["profile_id", "customer_version"])):
        dimension = wh.read(spark, "gold", table)
        rows = dimension.count()
        assert rows == history(spark, data_dir(tables)).count() + 1
        assert dimension.agg(F.min(key), F.max(key), F.count_distinct(key)).first() == (0, rows - 1, rows)
        assert fact.join(dimension, key, "left_anti").isEmpty()
        assert fact.where((F.col(key) == 0) != F.col(own[0]).isNull()).isEmpty()
    again = historical_star.historical_sales_star(spark, data_dir(tables))
    assert fact.exceptAll(again).isEmpty() and again.exceptAll(fact).isEmpty()


def test_first_profile_counts_before_its_date(spark):
    """Made-up profiles of customer 7, two of them from the same day and one under a padded id."""
    day = dt.date
    profiles = [(1, "7", 1, day(2022, 5, 1)), (2, "7", 2, day(2022, 5, 1)), (3, "007", 1, day(2023, 1, 1)),
                (4, "8", 1, None), (5, "8", 2, day(2022, 1, 1)), (6, "x", 1, None)]
    customers = spark.createDataFrame(profiles, "customer_key long, customer_id string, version int, valid_from date")
    products = spark.createDataFrame([], "product_key long, product_number string, product_id string, valid_from date")
    wanted = {(7, day(2021, 1, 1)): 1, (7, day(2022, 5, 1)): 2, (7, day(2024, 1, 1)): 3, (8, day(2021, 1, 1)): 4,
              (8, day(2022, 1, 1)): 5, (9, day(2022, 1, 1)): 0, (7, None): 0}
    sales = spark.createDataFrame([(f"SO{k}", "P", c, d, 1, 1, 1.0) for k, (c, d) in enumerate(wanted)],
                                  "order_number string, product_number string, customer_id long, order_dt date, "
                                  "sales_amount int, quantity int, price double")
    found = historical_star.resolve_sales(sales, products, customers).collect()
    assert {(r.customer_id, r.order_date): r.customer_key for r in found} == wanted
