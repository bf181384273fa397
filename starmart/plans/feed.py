"""The daily sales delta feed: raw delivered lines -> typed rows, quarantine, merge.

A delivery is all lines sharing ``file_name`` and ``received_at``; its line 1
is a header naming the nine sales columns in the file's own order.  Fields
are mapped by header name, so files with swapped columns parse correctly.
Every data line is classified once (blank, good, bad field count, bad
number); the parse, quarantine and validation jobs are views of that one
classification.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.lines import drop_leading_bom, drop_trailing_cr, split_plain, split_quoted
from starmart.plans.gold import gold_fact_sales, sales_fact
from starmart.plans.silver import clean_sales, publish_silver
from starmart.sources.catalog import Warehouse
from starmart.session import checkpoint_root
from starmart.sources.tables import FEED_TABLE, read_source

# The nine sales columns in the standard order, with their types.
SALES_FIELDS = ("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                "sls_due_dt", "sls_sales", "sls_quantity", "sls_price")
FIELD_TYPES = {"sls_ord_num": "string", "sls_prd_key": "string", "sls_cust_id": "bigint",
               "sls_order_dt": "int", "sls_ship_dt": "int", "sls_due_dt": "int",
               "sls_sales": "int", "sls_quantity": "int", "sls_price": "int"}
DELIVERY = ("file_name", "received_at")
WHOLE_NUMBER = r"^-?[0-9]+\z"
QUARANTINE_TABLE = "sales_extract_quarantine"
#: Bits of the largest bitmap of orders, 16 MB.
ORDER_BITS = 1 << 27


def _numeric_ok(value: Column, dtype: str) -> Column:
    """Empty, or minus-and-digits text that fits ``dtype``."""
    return value.isNull() | (value == "") | (value.rlike(WHOLE_NUMBER)
                                             & value.try_cast(dtype).isNotNull())


def delivery_headers(lines: DataFrame) -> DataFrame:
    """One row per delivery with its header split into column names."""
    header = drop_trailing_cr(drop_leading_bom(F.col("line")))
    return (lines.where(F.col("line_no") == 1)
            .select(*DELIVERY, split_plain(header).alias("header")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line (line_no > 1) with its status and typed fields.

    status is blank, good, field_count or bad_number.  Typed fields are set
    for good lines only.  The split fields are computed once per line: the
    classification is produced by a one-row generator, so later filters on
    the status cannot be pushed below it and re-evaluate the split.
    """
    text = drop_trailing_cr(F.col("line"))
    data = (lines.where(F.col("line_no") > 1)
            .select(*DELIVERY, "line_no", "line", text.alias("text")))
    joined = data.join(delivery_headers(lines), list(DELIVERY), "left")
    staged = joined.withColumn("fields", split_quoted(F.col("text")))
    raw = {}
    for name in SALES_FIELDS:
        pos = F.array_position(F.col("header"), F.lit(name))
        raw[name] = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
    count_ok = F.col("header").isNotNull() & (F.size("fields") == F.size("header"))
    numbers_ok = F.lit(True)
    for name in SALES_FIELDS:
        if FIELD_TYPES[name] != "string":
            numbers_ok = numbers_ok & _numeric_ok(raw[name], FIELD_TYPES[name])
    status = (F.when(F.col("text") == "", F.lit("blank"))
              .when(~count_ok, F.lit("field_count"))
              .when(~numbers_ok, F.lit("bad_number"))
              .otherwise(F.lit("good")))
    typed = []
    for name in SALES_FIELDS:
        v = F.nullif(raw[name], F.lit(""))
        v = v if FIELD_TYPES[name] == "string" else v.try_cast(FIELD_TYPES[name])
        typed.append(v.alias(name))
    parsed = F.inline(F.array(F.struct(status.alias("status"), *typed)))
    return staged.select(*DELIVERY, "line_no", "line", parsed)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Good data lines as typed sales rows, fields mapped by header name."""
    return (classify_lines(lines).where(F.col("status") == "good")
            .select(*DELIVERY, "line_no", *SALES_FIELDS))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Bad data lines exactly as stored, with the reason (field_count or bad_number)."""
    return (classify_lines(lines).where(F.col("status").isin("field_count", "bad_number"))
            .select(*DELIVERY, "line_no", "line", F.col("status").alias("reason")))


def validate_files(lines: DataFrame) -> DataFrame:
    """One row per delivery: header checks and counts of blank, good and bad lines."""
    deliveries = lines.select(*DELIVERY).distinct()
    headers = delivery_headers(lines)
    expected = F.array(*[F.lit(n) for n in SALES_FIELDS])
    header_ok = ((F.size("header") == len(SALES_FIELDS))
                 & (F.size(F.array_distinct("header")) == len(SALES_FIELDS))
                 & (F.array_sort("header") == F.array_sort(expected)))
    checks = headers.select(*DELIVERY, F.coalesce(header_ok, F.lit(False)).alias("header_ok"),
                            F.coalesce(F.col("header") == expected, F.lit(False))
                            .alias("standard_order"))
    counts = (classify_lines(lines).groupBy(*DELIVERY)
              .agg(F.count(F.lit(1)).alias("data_lines"),
                   F.count_if(F.col("status") == "blank").alias("blank_lines"),
                   F.count_if(F.col("status") == "good").alias("good_lines"),
                   F.count_if(F.col("status").isin("field_count", "bad_number")).alias("bad_lines")))
    zero = F.lit(0).cast("bigint")
    return (deliveries.join(checks, list(DELIVERY), "left").join(counts, list(DELIVERY), "left")
            .select(*DELIVERY, F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
                    F.coalesce("standard_order", F.lit(False)).alias("standard_order"),
                    *[F.coalesce(c, zero).alias(c)
                      for c in ("data_lines", "blank_lines", "good_lines", "bad_lines")]))


def redelivered(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether all deliveries hold the same lines.

    Deliveries agree exactly when each delivery's set of (line_no, line)
    pairs is as large as the union over all deliveries of the file.
    """
    pairs = lines.select("file_name", "received_at", "line_no", "line").distinct()
    per_delivery = (pairs.groupBy("file_name", "received_at")
                    .agg(F.count(F.lit(1)).alias("pairs")))
    union = (pairs.select("file_name", "line_no", "line").distinct()
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("union_pairs")))
    per_file = (per_delivery.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("deliveries"),
                     F.min("received_at").alias("first_received_at"),
                     F.max("received_at").alias("last_received_at"),
                     F.min("pairs").alias("min_pairs"), F.max("pairs").alias("max_pairs"))
                .where(F.col("deliveries") > 1))
    return (per_file.join(union, "file_name")
            .select("file_name", "deliveries", "first_received_at", "last_received_at",
                    ((F.col("min_pairs") == F.col("union_pairs"))
                     & (F.col("max_pairs") == F.col("union_pairs"))).alias("identical")))


def latest_feed_rows(parsed: DataFrame) -> DataFrame:
    """Feed rows cleansed by the silver rules, one per (order_number, product_number).

    The latest delivery wins: greatest received_at, then file name, then line.
    """
    keyed = parsed.select(F.struct("received_at", "file_name", "line_no").alias("__v"),
                          *SALES_FIELDS)
    cleansed = clean_sales(keyed, carry=("__v",))
    cols = [c for c in cleansed.columns if c != "__v"]
    return (cleansed.groupBy("order_number", "product_number")
            .agg(F.max_by(F.struct(*cols), F.col("__v")).alias("r"))
            .select(*[F.col(f"r.{c}") for c in cols]))


def merge_sales(base: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Base rows whose key never occurs in the feed, plus the feed's latest row per key.

    A missing order or product number is a key value like any other.
    """
    b, f = base.alias("b"), feed_rows.select("order_number", "product_number").alias("f")
    kept = b.join(f, F.col("b.order_number").eqNullSafe(F.col("f.order_number"))
                  & F.col("b.product_number").eqNullSafe(F.col("f.product_number")), "left_anti")
    return kept.unionByName(feed_rows.select(*base.columns))


def split_by_orders(df: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` that may belong to one of ``orders``, and the rows that surely don't.

    Every order sets one bit of a small bitmap that all tasks get, so most rows of a large
    table are told apart where they are read and needn't be shuffled into a join.
    """
    bits = min(max(16 * orders.count(), 1 << 15), ORDER_BITS)
    bit = F.pmod(F.xxhash64("order_number"), F.lit(bits))
    bitmaps = orders.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("__bits"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = df.join(F.broadcast(bitmaps), F.bitmap_bucket_number(bit) == F.col("__bucket"), "left")
    near = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return marked.where(near).select(*df.columns), marked.where(~near).select(*df.columns)


def upsert_silver_sales(spark: SparkSession, warehouse: Warehouse, feed_rows: DataFrame) -> DataFrame:
    """Merge feed rows into the saved silver sales table; re-applying the same feed changes nothing."""
    near, far = split_by_orders(warehouse.read(spark, "silver", "crm_sales"), feed_rows.select("order_number"))
    warehouse.publish(far.unionByName(merge_sales(near, feed_rows)), "silver", "crm_sales")
    return warehouse.read(spark, "silver", "crm_sales")


def incremental_sales_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish silver sales from the extract, then merge the delta feed into it."""
    wh = Warehouse.for_session(spark)
    publish_silver(spark, source_dir, "crm_sales_details", wh)
    feed = latest_feed_rows(parse_lines(read_source(spark, source_dir, FEED_TABLE)))
    return upsert_silver_sales(spark, wh, feed)


def extract_parse_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sales rows from the good lines of every delivered file."""
    return parse_lines(read_source(spark, source_dir, FEED_TABLE))


def extract_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine table of bad feed lines and return it."""
    wh = Warehouse.for_session(spark)
    wh.publish(quarantine_lines(read_source(spark, source_dir, FEED_TABLE)), "bronze",
               QUARANTINE_TABLE)
    return wh.read(spark, "bronze", QUARANTINE_TABLE)


def extract_file_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header and line-count checks of every delivery."""
    return validate_files(read_source(spark, source_dir, FEED_TABLE))


def redelivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files delivered more than once and whether the deliveries agree."""
    return redelivered(read_source(spark, source_dir, FEED_TABLE))


def reconcile_merge(base: DataFrame, feed_rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Per order date of the feed rows: proof that a merge applied every feed row.

    feed_keys counts feed keys; matched_keys those found in ``merged`` with
    every silver column equal (NULLs equal); replaced_rows the base rows
    that carried a feed key; complete is true when every key matched.
    """
    keys = ["order_number", "product_number"]
    cols = list(base.columns)
    f = feed_rows.select(*cols).alias("f")
    m = merged.select(*cols).alias("m")
    same = None
    for c in cols:
        cond = F.col(f"f.{c}").eqNullSafe(F.col(f"m.{c}"))
        same = cond if same is None else same & cond
    on_key = F.col("f.order_number").eqNullSafe(F.col("m.order_number")) & \
        F.col("f.product_number").eqNullSafe(F.col("m.product_number"))
    matched = (f.join(m, on_key & same, "left_semi")
               .groupBy("order_date").agg(F.count(F.lit(1)).alias("matched_keys")))
    totals = feed_rows.groupBy("order_date").agg(F.count(F.lit(1)).alias("feed_keys"))
    replaced = (base.join(feed_rows.select(*keys), keys, "left_semi")
                .join(feed_rows.select(*keys, "order_date").withColumnRenamed("order_date", "feed_date"),
                      keys)
                .groupBy(F.col("feed_date").alias("order_date"))
                .agg(F.count(F.lit(1)).alias("replaced_rows")))
    zero = F.lit(0).cast("bigint")
    out = (totals.join(matched, totals.order_date.eqNullSafe(matched.order_date), "left")
           .select(totals.order_date, "feed_keys", F.coalesce("matched_keys", zero).alias("matched_keys")))
    out = (out.join(replaced, out.order_date.eqNullSafe(replaced.order_date), "left")
           .select(out.order_date, "feed_keys", "matched_keys",
                   F.coalesce("replaced_rows", zero).alias("replaced_rows")))
    return out.withColumn("complete", F.col("feed_keys") == F.col("matched_keys"))


def feed_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the delta feed into silver sales in place, then reconcile it per order date."""
    wh = Warehouse.for_session(spark)
    base = publish_silver(spark, source_dir, "crm_sales_details", wh)
    feed_rows = latest_feed_rows(parse_lines(read_source(spark, source_dir, FEED_TABLE)))
    merged = upsert_silver_sales(spark, wh, feed_rows)
    return reconcile_merge(base, feed_rows, merged)


def apply_deliveries(spark: SparkSession, warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Bring silver sales and the sales fact up to date with delivered feed lines; return the fact.

    Bad lines are added to the quarantine table.  The fact is resolved anew only
    for orders that the lines touch; the dimensions stay.  Applying the same lines
    again changes nothing, so an update that was stopped is simply run again.
    """
    checkpoint_root(spark)
    bad = quarantine_lines(lines)
    if warehouse.latest(spark, "bronze", QUARANTINE_TABLE):
        warehouse.register(spark, "bronze", QUARANTINE_TABLE)
        bad = bad.unionByName(warehouse.read(spark, "bronze", QUARANTINE_TABLE)).distinct()
    warehouse.publish(bad, "bronze", QUARANTINE_TABLE)
    rows = latest_feed_rows(parse_lines(lines)).checkpoint(eager=True)
    sales = upsert_silver_sales(spark, warehouse, rows)
    touched = rows.select(F.col("order_number").alias("touched")).distinct()
    fact, same = warehouse.read(spark, "gold", "fact_sales"), F.col("order_number").eqNullSafe(F.col("touched"))
    orders = touched.select(F.col("touched").alias("order_number"))
    (near, far), (lines_near, _) = split_by_orders(fact, orders), split_by_orders(sales, orders)
    renewed = sales_fact(lines_near.join(touched, same, "left_semi"), warehouse.read(spark, "gold", "dim_products"),
                         warehouse.read(spark, "gold", "dim_customer"))
    warehouse.publish(far.unionByName(near.join(touched, same, "left_anti")).unionByName(renewed), "gold", "fact_sales")
    return warehouse.read(spark, "gold", "fact_sales")


def daily_warehouse_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse from the extracts, then apply all delivered feed lines to it."""
    wh = Warehouse.for_session(spark)
    gold_fact_sales(spark, source_dir, wh)
    lines = read_source(spark, source_dir, FEED_TABLE)
    # A new warehouse has no bad lines yet, whatever an earlier one left behind.
    wh.publish(quarantine_lines(lines.where("false")), "bronze", QUARANTINE_TABLE)
    return apply_deliveries(spark, wh, lines)
