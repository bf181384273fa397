"""Customers and their sales for outside analysts, with nobody identifiable.

A pseudonym is a keyed hash (HMAC-SHA-256) of the customer id: the same in every
export with the same secret, and out of reach without it.  Attributes are coarse,
and a combination that fewer than ``smallest`` customers share is blanked.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.codes import UNKNOWN
from starmart.functions.dates import parse_day_first
from starmart.plans.silver import silver_frame
from starmart.plans.star import deduplicated_customers
from starmart.sources.catalog import Warehouse

#: Setting that holds the secret.
SECRET = "starmart.export.secret"


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of the text of ``value`` in hex; the key is the secret's SHA-256."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(b ^ pad for b in key).hex())) for pad in (0x36, 0x5C))
    first = F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256)
    return F.sha2(F.concat(outer, F.unhex(first)), 256)


def coarse_customers(customers: DataFrame, secret: str, smallest: int = 5) -> DataFrame:
    """``pseudonym``, ``country``, ``gender`` and ``birth_decade``; no combination is rarer than ``smallest``."""
    born = F.year(parse_day_first(F.col("birthdate")))
    rows = customers.select(pseudonym(F.col("customer_id"), secret).alias("pseudonym"), "country", "gender",
                            (F.floor(born / 10) * 10).cast("int").alias("birth_decade"))
    traits = ("country", "gender", "birth_decade")
    blank = (F.col("country").eqNullSafe(UNKNOWN) & F.col("gender").eqNullSafe(UNKNOWN)
             & F.col("birth_decade").isNull())
    sizes = rows.groupBy(*traits).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "hidden", blank | (F.col("n") < smallest))
    blanked = sizes.select(F.coalesce(F.sum(F.when(F.col("hidden"), F.col("n"))), F.lit(0))).scalar()
    r, s = rows.alias("r"), sizes.alias("s")
    same = [F.col(f"r.{t}").eqNullSafe(F.col(f"s.{t}")) for t in traits]
    hidden = F.col("hidden")
    return (r.join(s, same[0] & same[1] & same[2]).where(~hidden | (blanked >= smallest))
            .select("pseudonym", F.when(hidden, UNKNOWN).otherwise(F.col("r.country")).alias("country"),
                    F.when(hidden, UNKNOWN).otherwise(F.col("r.gender")).alias("gender"),
                    F.when(~hidden, F.col("r.birth_decade")).alias("birth_decade")))


def anonymised_star_export(spark: SparkSession, source_dir: str, smallest: int = 5) -> DataFrame:
    """Publish ``shared_customers`` and ``shared_sales``; return the customers.

    Without the setting ``starmart.export.secret``, each export gets a random
    secret, so its pseudonyms match no other export.
    """
    secret = spark.conf.get(SECRET, None) or secrets.token_hex(32)
    wh = Warehouse.for_session(spark)
    wh.publish(coarse_customers(deduplicated_customers(spark, source_dir), secret, smallest), "gold", "shared_customers")
    people = wh.read(spark, "gold", "shared_customers")
    sales = silver_frame(spark, source_dir, "crm_sales_details")
    lines = sales.withColumn("customer_id", pseudonym(F.col("customer_id"), secret)).withColumnRenamed(
        "customer_id", "pseudonym")
    wh.publish(lines.join(people, "pseudonym", "left_semi").select(*lines.columns), "gold", "shared_sales")
    return people
