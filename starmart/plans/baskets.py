"""Market-basket analytics: basket sizes, co-occurring pairs, frequent itemsets.

Pair and triple counting follows Apriori pruning: an itemset can only be
frequent if every subset is, so baskets are first reduced to their frequent
items and candidates are built only from frequent smaller sets.  Candidate
generation is a self-join of (order, item) rows on the order number with a
strict item order, which emits each itemset of an order once.  Large orders are
cut into blocks of items and joined block by block, so many tasks share one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.silver import silver_frame
from starmart.session import checkpoint_root


#: Items of one order that a task pairs with as many others at a time.
BLOCK = 200


def order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (order_number, product_number) pairs of all silver sales lines.

    Few lines repeat, so dropping repeats where the lines are read would keep nearly every row
    of a task in memory.  The lines are spread over all shuffle partitions first.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (silver_frame(spark, source_dir, "crm_sales_details").select("order_number", "product_number")
            .repartition(parts, "order_number", "product_number").distinct())


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of orders for each basket size (lines per order, repeats included)."""
    sizes = (silver_frame(spark, source_dir, "crm_sales_details").groupBy("order_number")
             .agg(F.count(F.lit(1)).alias("basket_size")))
    return sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))


def frequent_items(items: DataFrame, min_orders) -> DataFrame:
    counts = items.groupBy("product_number").agg(F.count(F.lit(1)).alias("orders"))
    return counts.where(F.col("orders") >= min_orders)


def _pairs(items: DataFrame) -> DataFrame:
    """Every pair of different items of an order, once, with the smaller item first.

    An order of n blocks is joined in n * n cells.  Each item meets the items
    of its own block's row of cells as the first of a pair, and those of its column
    as the second.
    """
    large = (items.groupBy("order_number").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > BLOCK)
             .select("order_number", F.ceil(F.col("held") / BLOCK).cast("int").alias("blocks")))
    placed = (items.join(large, "order_number", "left")
              .select("order_number", "product_number", F.coalesce("blocks", F.lit(1)).alias("blocks")))
    own = F.pmod(F.xxhash64("product_number"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = placed.select("order_number", F.col("product_number").alias("product_a"), own.alias("row"),
                      others.alias("column"))
    b = placed.select("order_number", F.col("product_number").alias("product_b"), own.alias("column"),
                      others.alias("row"))
    return (a.join(b, ["order_number", "row", "column"]).where("product_a < product_b")
            .select("order_number", "product_a", "product_b"))


def count_pairs(items: DataFrame, min_orders) -> DataFrame:
    """Pairs of items bought together in at least ``min_orders`` orders."""
    # Rows without a number make no pair.  Without them, every use of the items can read the same shuffle.
    items = items.where(F.col("order_number").isNotNull() & F.col("product_number").isNotNull())
    frequent = frequent_items(items, min_orders).select("product_number")
    kept = items.join(frequent, "product_number", "left_semi")
    return (_pairs(kept).groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def product_pair_cooccurrence(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    """Unordered product pairs in the same order at least ``min_orders`` times."""
    return count_pairs(order_items(spark, source_dir), min_orders)


def frequent_itemsets(spark: SparkSession, source_dir: str, min_support: float = 0.001) -> DataFrame:
    """Itemsets of 1 to 3 products contained in at least ``min_support`` of orders."""
    checkpoint_root(spark)
    items = order_items(spark, source_dir)
    n_orders = items.select(F.count_distinct("order_number")).scalar()
    min_orders = F.ceil(n_orders * F.lit(min_support))
    singles = frequent_items(items, min_orders)
    # Baskets reduced to frequent items feed three later stages: write them once.
    kept = items.join(singles.select("product_number"), "product_number", "left_semi")
    kept = kept.checkpoint(eager=True)
    pairs = (_pairs(kept).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders)).checkpoint(eager=True)
    # Triples (a < b < c) from order pairs (a, b) and (b, c) whose pairs are all frequent.
    fp = pairs.select("product_a", "product_b")
    op = _pairs(kept).join(fp, ["product_a", "product_b"], "left_semi").checkpoint(eager=True)
    x, y = op.alias("x"), op.alias("y")
    triples = (x.join(y, (F.col("x.order_number") == F.col("y.order_number"))
                      & (F.col("x.product_b") == F.col("y.product_a")))
               .select(F.col("x.order_number"), F.col("x.product_a").alias("a"),
                       F.col("x.product_b").alias("b"), F.col("y.product_b").alias("c")))
    ac = fp.select(F.col("product_a").alias("a"), F.col("product_b").alias("c"))
    triples = triples.join(ac, ["a", "c"], "left_semi")
    triple_counts = (triples.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("orders"))
                     .where(F.col("orders") >= min_orders))
    one = singles.select(F.array("product_number").alias("items"), F.lit(1).alias("size"), "orders")
    two = pairs.select(F.array("product_a", "product_b").alias("items"), F.lit(2).alias("size"),
                       "orders")
    three = triple_counts.select(F.array("a", "b", "c").alias("items"), F.lit(3).alias("size"),
                                 "orders")
    return one.unionByName(two).unionByName(three)
