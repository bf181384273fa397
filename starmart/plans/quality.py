"""Data quality audits of the raw extracts and of the cleansing rules.

Audits never change data; they count, classify and list rows so that a data
team can see what the silver rules repaired, kept or could not resolve.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions.codes import ERP_GENDER, COUNTRY_NAMES, recode
from starmart.functions.dates import compact_date_status, parse_date
from starmart.functions.keys import key_tail, strip_prefix
from starmart.functions.numbers import integer_value, repair_unit_price
from starmart.functions.text import trim_spaces
from starmart.operators.frames import quoted
from starmart.plans.gold import customer_dimension, product_dimension, sales_fact
from starmart.plans.silver import CLEANERS, silver_frame
from starmart.session import checkpoint_root
from starmart.sources.catalog import Warehouse
from starmart.sources.tables import SOURCE_TABLES, read_source

COMPACT_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def _unpivot(df: DataFrame, ids: list[Column], pairs: list[tuple[str, Column]],
             name: str, value: str) -> DataFrame:
    """Turn each (label, column) pair into its own row (name, value)."""
    packed = F.explode(F.array(*[F.struct(F.lit(label).alias(name), col.alias(value))
                                 for label, col in pairs])).alias("__p")
    return df.select(*ids, packed).select(*ids, f"__p.{name}", f"__p.{value}")


def bronze_silver_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of each raw table and of its silver result (they must agree)."""
    out = None
    for name in SOURCE_TABLES:
        raw = read_source(spark, source_dir, name)
        tagged = (raw.select(F.lit(name).alias("table_name"), F.lit(1).alias("b"), F.lit(0).alias("s"))
                  .unionByName(CLEANERS[name](raw).select(F.lit(name).alias("table_name"),
                                                         F.lit(0).alias("b"), F.lit(1).alias("s"))))
        out = tagged if out is None else out.unionByName(tagged)
    return (out.groupBy("table_name")
            .agg(F.sum("b").cast("bigint").alias("bronze_rows"),
                 F.sum("s").cast("bigint").alias("silver_rows"))
            .withColumn("equal", F.col("bronze_rows") == F.col("silver_rows")))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, blanks, padded values and distinct values.

    The table is turned into narrow (column, value) rows and grouped once by
    both, pre-aggregated in each task; every count follows from the distinct
    values and how often they occur.
    """
    fields = df.schema.fields
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("place"), F.col(quoted(f.name)).cast("string").alias("value"))
        for i, f in enumerate(fields)])).alias("p")
    values = df.select(pairs).groupBy("p.place", "p.value").agg(F.count(F.lit(1)).alias("n"))
    text = F.col("place").isin([i for i, f in enumerate(fields) if isinstance(f.dataType, StringType)])
    value, n = F.col("value"), F.col("n")

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    stats = values.groupBy("place").agg(
        F.sum("n").alias("row_count"), rows(value.isNull()).alias("null_count"),
        rows(text & (trim_spaces(value) == "")).alias("blank_count"),
        rows(text & (value.startswith(" ") | value.endswith(" "))).alias("padded_count"),
        F.count("value").alias("distinct_count"))
    names = df.sparkSession.range(1).select(
        F.posexplode(F.array(*[F.lit(f.name) for f in fields])).alias("place", "column_name"))
    counts = ("row_count", "null_count", "blank_count", "padded_count", "distinct_count")
    return names.join(stats, "place", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts])


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the six source extracts."""
    out = None
    for name in SOURCE_TABLES:
        prof = profile_table(read_source(spark, source_dir, name), name)
        out = prof if out is None else out.unionByName(prof)
    return out


def sales_date_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status counts (null, zero, wrong_length, impossible, valid) of the compact dates."""
    raw = read_source(spark, source_dir, "crm_sales_details")
    long = _unpivot(raw, [], [(c, F.col(c)) for c in COMPACT_DATE_COLUMNS], "column_name", "v")
    return (long.groupBy("column_name", compact_date_status(F.col("v")).alias("status"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def price_repair_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines by how the unit price rule treated them."""
    raw = read_source(spark, source_dir, "crm_sales_details")
    state = (F.when(F.col("sls_price").isNull(), "null").when(F.col("sls_price") > 0, "positive")
             .when(F.col("sls_price") == 0, "zero").otherwise("negative"))
    price = repair_unit_price(F.col("sls_price"), F.col("sls_sales"), F.col("sls_quantity"))
    outcome = (F.when(F.col("sls_price") > 0, "kept")
               .when(price.isNotNull(), "repaired").otherwise("unresolved"))
    return (raw.groupBy(outcome.alias("outcome"), state.alias("price_state"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def sales_amount_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose amount differs from quantity x repaired price by more than 0.005."""
    s = silver_frame(spark, source_dir, "crm_sales_details")
    expected = F.col("quantity") * F.col("price")
    return (s.where(F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
                    & F.col("price").isNotNull())
            .withColumn("expected_amount", expected.cast("double"))
            .where(F.abs(F.col("sales_amount") - F.col("expected_amount")) > 0.005)
            .select("order_number", "product_number", "customer_id", "sales_amount", "quantity",
                    "price", "expected_amount"))


def orphan_sales_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers cited by sales lines that no product version carries."""
    sales = silver_frame(spark, source_dir, "crm_sales_details")
    known = silver_frame(spark, source_dir, "crm_prd_info").select("product_number")
    # Aggregate first, so the anti join sees one row per product number.
    cited = sales.groupBy("product_number").agg(F.count(F.lit(1)).alias("line_count"))
    return cited.join(known, "product_number", "left_anti")


def crm_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer values of the CRM customer ids (trimmed; sign and digits only)."""
    raw = read_source(spark, source_dir, "crm_cust_info")
    return raw.select(integer_value(trim_spaces(F.col("cst_id"))).alias("customer_id")) \
        .where(F.col("customer_id").isNotNull())


def orphan_sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids cited by sales lines that match no CRM customer."""
    sales = read_source(spark, source_dir, "crm_sales_details")
    cited = (sales.groupBy(F.col("sls_cust_id").cast("bigint").alias("customer_id"))
             .agg(F.count(F.lit(1)).alias("line_count")))
    return cited.join(crm_customer_ids(spark, source_dir), "customer_id", "left_anti")


def customers_missing_erp(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customer keys that lack a demographics row, a location row, or both."""
    keys = (silver_frame(spark, source_dir, "crm_cust_info").select("customer_key")
            .where(F.col("customer_key").isNotNull()).distinct())
    demo = (silver_frame(spark, source_dir, "erp_cust_az12")
            .select(F.col("customer_number").alias("customer_key")).distinct()
            .withColumn("in_demographics", F.lit(True)))
    loc = (silver_frame(spark, source_dir, "erp_loc_a101")
           .select(F.col("customer_number").alias("customer_key")).distinct()
           .withColumn("in_locations", F.lit(True)))
    flagged = (keys.join(demo, "customer_key", "left").join(loc, "customer_key", "left")
               .select("customer_key",
                       F.coalesce("in_demographics", F.lit(False)).alias("in_demographics"),
                       F.coalesce("in_locations", F.lit(False)).alias("in_locations")))
    return flagged.where(~(F.col("in_demographics") & F.col("in_locations")))


def duplicate_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM ids (trimmed, compared as text) on more than one row."""
    raw = read_source(spark, source_dir, "crm_cust_info")
    whole_row = F.struct(*[F.col(quoted(c)) for c in raw.columns])
    return (raw.withColumn("customer_id", trim_spaces(F.col("cst_id")))
            .where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(whole_row).alias("distinct_rows"))
            .where(F.col("row_count") >= 2))


def gender_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose CRM and ERP genders are both known and disagree."""
    c = silver_frame(spark, source_dir, "crm_cust_info").alias("c")
    d = silver_frame(spark, source_dir, "erp_cust_az12").alias("d")
    known = ["Male", "Female"]
    return (c.join(d, F.col("c.customer_key") == F.col("d.customer_number"), "inner")
            .where(F.col("c.gender").isin(*known) & F.col("d.gender").isin(*known)
                   & (F.col("c.gender") != F.col("d.gender")))
            .select(F.col("c.customer_key"), F.col("c.gender").alias("crm_gender"),
                    F.col("d.gender").alias("erp_gender"))
            .distinct())


def birthdate_issues(spark: SparkSession, source_dir: str,
                     as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """ERP birth dates that are unreadable or after ``as_of``."""
    raw = read_source(spark, source_dir, "erp_cust_az12").where(F.col("bdate").isNotNull())
    born = parse_date(trim_spaces(F.col("bdate")))
    issue = (F.when(born.isNull(), F.lit("unreadable"))
             .when(born > F.lit(as_of), F.lit("future")))
    return (raw.select(strip_prefix(trim_spaces(F.col("cid")), "NAS").alias("customer_number"),
                       F.col("bdate"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def inverted_product_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose end date precedes their start date."""
    raw = read_source(spark, source_dir, "crm_prd_info")
    start = parse_date(trim_spaces(F.col("prd_start_dt")))
    end = parse_date(trim_spaces(F.col("prd_end_dt")))
    return (raw.select(trim_spaces(F.col("prd_id")).alias("product_id"),
                       key_tail(trim_spaces(F.col("prd_key"))).alias("product_number"),
                       start.alias("start_date"), end.alias("end_date"))
            .where(F.col("end_date") < F.col("start_date"))
            .withColumn("days_inverted", F.datediff("start_date", "end_date")))


def unknown_category_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product category ids with no row in the category extract."""
    products = silver_frame(spark, source_dir, "crm_prd_info")
    known = silver_frame(spark, source_dir, "erp_px_cat_g1v2").select("category_id")
    return (products.join(known, "category_id", "left_anti").groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("version_count"),
                 F.count_distinct("product_number").alias("product_count")))


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw gender and country value, its cleansed value and frequency."""
    demo = read_source(spark, source_dir, "erp_cust_az12")
    loc = read_source(spark, source_dir, "erp_loc_a101")
    gen = (demo.groupBy(F.col("gen").alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
           .select(F.lit("gen").alias("column_name"), "raw_value",
                   recode(trim_spaces(F.col("raw_value")), ERP_GENDER, ignore_case=True)
                   .alias("clean_value"), "row_count"))
    trimmed = trim_spaces(F.col("raw_value"))
    cntry = (loc.groupBy(F.col("cntry").alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit("cntry").alias("column_name"), "raw_value",
                     recode(trimmed, COUNTRY_NAMES, default=trimmed, blank="n/a")
                     .alias("clean_value"), "row_count"))
    return gen.unionByName(cntry)


def fact_multiplicity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the fact's row count with the count its join semantics imply."""
    sales = silver_frame(spark, source_dir, "crm_sales_details")
    dim_p = product_dimension(silver_frame(spark, source_dir, "crm_prd_info"),
                              silver_frame(spark, source_dir, "erp_px_cat_g1v2"))
    dim_c = customer_dimension(silver_frame(spark, source_dir, "crm_cust_info"),
                               silver_frame(spark, source_dir, "erp_cust_az12"),
                               silver_frame(spark, source_dir, "erp_loc_a101"))
    fact_rows = sales_fact(sales, dim_p, dim_c).select(F.count(F.lit(1))).scalar()
    versions = dim_p.groupBy("product_number").agg(F.count(F.lit(1)).alias("pv"))
    matches = (dim_c.select(integer_value(F.col("customer_id")).alias("customer_id"))
               .where(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("cm")))
    lines = (sales.join(versions, "product_number", "left").join(matches, "customer_id", "left")
             .select(F.greatest(F.coalesce("pv", F.lit(0)), F.lit(1)).alias("pv"),
                     F.greatest(F.coalesce("cm", F.lit(0)), F.lit(1)).alias("cm")))
    return lines.agg(F.count(F.lit(1)).alias("sales_lines"),
                     F.sum(F.col("pv") * F.col("cm")).cast("bigint").alias("expected_rows"),
                     F.count_if(F.col("pv") > 1).alias("multiplied_lines")) \
        .select("sales_lines", fact_rows.cast("bigint").alias("fact_rows"), "expected_rows",
                "multiplied_lines")


def sales_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every cleansed sales line before it enters the fact.

    ``verdict`` names the first rule that a line breaks, or is ``accepted``.  A
    rule that compares a missing value does not apply.  Accepted lines are
    published as ``accepted_sales``, all others as ``rejected_sales``.
    """
    s = silver_frame(spark, source_dir, "crm_sales_details").alias("s")
    p = (silver_frame(spark, source_dir, "crm_prd_info").select("product_number").distinct()
         .withColumn("sold", F.lit(True)).alias("p"))
    c = crm_customer_ids(spark, source_dir).distinct().withColumn("known", F.lit(True)).alias("c")
    lines = (s.join(p, F.col("s.product_number") == F.col("p.product_number"), "left")
             .join(c, F.col("s.customer_id") == F.col("c.customer_id"), "left"))
    off = F.abs(F.col("sales_amount") - (F.col("quantity") * F.col("price")).cast("double")) > 0.005
    verdict = (F.when(F.col("order_date").isNull(), "no_order_date")
               .when(F.col("s.product_number").isNotNull() & F.col("sold").isNull(), "unknown_product")
               .when(F.col("s.customer_id").isNotNull() & F.col("known").isNull(), "unknown_customer")
               .when(F.col("sales_amount").isNull(), "no_amount")
               .when(off, "amount_mismatch").otherwise("accepted"))
    checkpoint_root(spark)
    judged = lines.select("s.*", verdict.alias("verdict")).checkpoint(eager=True)
    wh, passed = Warehouse.for_session(spark), F.col("verdict") == "accepted"
    wh.publish(judged.where(passed), "silver", "accepted_sales")
    wh.publish(judged.where(~passed), "silver", "rejected_sales")
    return wh.read(spark, "silver", "accepted_sales").unionByName(wh.read(spark, "silver", "rejected_sales"))
