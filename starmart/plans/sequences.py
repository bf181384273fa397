"""Products that many customers buy one after another.

Sequences grow by one product at a time.  For each customer and sequence only the
earliest date on which it can be complete is kept, as any later purchase that
follows a later completion follows the earliest one too.  Only frequent
sequences grow, and only by products that frequently follow their last one, so
the rows per customer are bounded by the number of frequent products, not by how
much the customer bought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.silver import dated_sales_frame
from starmart.session import checkpoint_root


def frequent_sequences(purchases: DataFrame, percent: int = 5, longest: int = 3) -> DataFrame:
    """``sequence`` and ``customers`` of two to ``longest`` products that at least ``percent`` % of customers follow.

    ``purchases`` has ``customer_id``, ``product_number`` and ``order_dt``.
    """
    checkpoint_root(purchases.sparkSession)
    bought = purchases.groupBy("customer_id", "product_number").agg(
        F.sort_array(F.collect_set("order_dt")).alias("dates")).checkpoint(eager=True)
    customers = bought.agg(F.count_distinct("customer_id")).first()[0]
    least = max(1, -(-customers * percent // 100))
    often = bought.groupBy("product_number").count().where(F.col("count") >= least)
    bought = bought.join(often, "product_number", "left_semi").withColumnRenamed("product_number", "next")
    bought = bought.checkpoint(eager=True)
    grown = bought.select("customer_id", F.array("next").alias("sequence"), F.col("dates")[0].alias("done"))
    followers, found = None, None
    for _ in range(longest - 1):
        if followers is None:
            pairs = grown.join(bought, "customer_id")
        else:
            last = F.element_at("sequence", -1)
            pairs = grown.join(followers, last == F.col("leader")).join(bought, ["customer_id", "next"])
        after = F.get(F.filter("dates", lambda d: d > F.col("done")), F.lit(0))
        grown = pairs.select("customer_id", F.array_append("sequence", F.col("next")).alias("sequence"),
                             after.alias("done")).where("done IS NOT NULL").checkpoint(eager=True)
        counts = grown.groupBy("sequence").agg(F.count("*").alias("customers")).where(F.col("customers") >= least)
        counts = counts.checkpoint(eager=True)
        grown = grown.join(counts, "sequence", "left_semi")
        if followers is None:
            followers = counts.select(F.col("sequence")[0].alias("leader"), F.col("sequence")[1].alias("next"))
        found = counts if found is None else found.unionByName(counts)
    return found


def purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two or three products that at least 5 % of the customers buy on successively later dates."""
    return frequent_sequences(dated_sales_frame(spark, source_dir).where("order_dt IS NOT NULL"))
