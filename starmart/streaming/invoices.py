"""Invoice each order a week after its first line arrived; settle later changes by debit and credit notes.

Time is the arrival time of feed lines.  An order's invoice falls due when the feed
as a whole has moved on far enough, whether or not the order has another line.
Each batch saves its lines and the due times of orders it has opened.  It then looks up the
orders that fell due since the last batch and those that have new lines, works out
their documents from all their lines, and keeps the documents issued since.

A batch that runs again reads only what earlier batches saved, so it issues the
same documents, and a complete folder of documents is never written twice.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.text import trim_spaces
from starmart.sources.markers import path_exists, write_once

BATCH = "batch_id"
DUE_AFTER = timedelta(hours=168)
START = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def order_lines(landed: DataFrame) -> DataFrame:
    """Landed rows that belong to an order: its number, the product, the arrival and the amount."""
    order = trim_spaces(F.col("sls_ord_num"))
    return landed.select(order.alias("order_number"), trim_spaces(F.col("sls_prd_key")).alias("product"), "received_at",
                         "file_name", "line_no", F.coalesce("sls_sales", F.lit(0)).cast("bigint").alias("amount")
                         ).where("order_number <> ''")


def order_documents(lines: DataFrame, now) -> DataFrame:
    """All documents issued until ``now`` for the orders of ``lines``, which has all their lines.

    Of the lines of a product, the latest counts; lines that arrive together
    count by file name, then line number.
    """
    keys = ["order_number", "product"]
    versions = lines.groupBy(*keys, "received_at").agg(F.max_by("amount", F.struct("file_name", "line_no")).alias("amount"))
    before = F.lag("amount", 1, 0).over(Window.partitionBy(*keys).orderBy("received_at"))
    changes = versions.select("order_number", "received_at", (F.col("amount") - before).alias("change"))
    changes = changes.groupBy("order_number", "received_at").agg(F.sum("change").alias("change"))
    due = F.min("received_at").over(Window.partitionBy("order_number")) + F.lit(DUE_AFTER)
    changes = changes.withColumn("due", due).where(F.col("due") <= now)
    first = F.col("received_at") <= F.col("due")
    issued = changes.groupBy("order_number", F.when(first, F.col("due")).otherwise(F.col("received_at")).alias("issued_at"),
                             first.alias("first")).agg(F.sum("change").cast("bigint").alias("amount"))
    issued = issued.where(F.col("first") | (F.col("amount") != 0))
    number = F.row_number().over(Window.partitionBy("order_number").orderBy("issued_at"))
    kind = F.when(F.col("first"), "invoice").when(F.col("amount") > 0, "debit").otherwise("credit")
    return issued.select("order_number", number.alias("document_no"), kind.alias("kind"), "issued_at", "amount").where(
        F.col("issued_at") <= now)


class InvoiceSink:
    """``foreachBatch`` function that issues the documents whose time has come."""

    def __init__(self, landing_dir: str, out_dir: str):
        self.arrived = os.path.join(landing_dir, "arrived")
        self.lines, self.opened, self.clock, self.documents = (
            os.path.join(out_dir, name) for name in ("lines", "opened", "clock", "documents"))

    def _saved(self, spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
        """What earlier batches saved."""
        return spark.read.parquet(path).where(F.col(BATCH) < batch_id).drop(BATCH) if path_exists(spark, path) else None

    def times(self, batch: DataFrame, batch_id: int) -> tuple:
        """Until when earlier batches have issued documents, and until when this one may.

        The feed has moved on to the latest arrival among the ingested batches
        whose lines have all come through, including those without any.
        """
        spark = batch.sparkSession
        known = self._saved(spark, self.clock, batch_id)
        before, seen = known.agg(F.max("now"), F.max("seen")).first() if known else (None, None)
        own = batch.agg(F.max(BATCH)).first()[0]
        seen = max(-1 if n is None else n for n in (seen, own))
        arrived = spark.read.parquet(self.arrived)
        waiting = arrived.where((F.col(BATCH) > seen) & ~F.col("nothing_landed")).agg(F.min(BATCH)).first()[0]
        through = arrived if waiting is None else arrived.where(F.col(BATCH) < waiting)
        now = through.agg(F.max("latest")).first()[0]
        write_once(spark.createDataFrame([(now, seen)], "now timestamp_ntz, seen long"),
                   os.path.join(self.clock, f"{BATCH}={batch_id}"))
        saved = spark.read.parquet(os.path.join(self.clock, f"{BATCH}={batch_id}")).first()
        return before, saved.now

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"{BATCH}={batch_id}"
        before, now = self.times(batch, batch_id)
        before, now = (F.expr(START) if t is None else F.lit(t).cast("timestamp_ntz") for t in (before, now))
        write_once(order_lines(batch).repartitionByRange("order_number"), os.path.join(self.lines, own))
        lines = spark.read.parquet(self.lines).where(F.col(BATCH) <= batch_id).drop(BATCH)
        new = spark.read.parquet(os.path.join(self.lines, own))
        first = new.groupBy("order_number").agg((F.min("received_at") + F.lit(DUE_AFTER)).alias("due"))
        opened = self._saved(spark, self.opened, batch_id)
        if opened is not None:
            first = first.join(opened, "order_number", "left_anti")
        write_once(first.repartitionByRange("due"), os.path.join(self.opened, own))
        opened = spark.read.parquet(self.opened).where(F.col(BATCH) <= batch_id)
        due = opened.where((F.col("due") > before) & (F.col("due") <= now)).select("order_number")
        touched = due.unionByName(new.select("order_number")).distinct()
        issued = order_documents(lines.join(touched, "order_number", "left_semi"), now)
        write_once(issued.where(F.col("issued_at") > before), os.path.join(self.documents, own))


def start_order_invoices(landed: DataFrame, landing_dir: str, out_dir: str, checkpoint_dir: str, *,
                         available_now: bool = True) -> StreamingQuery:
    """Start invoicing a stream of landed rows; ``landing_dir`` is the folder that the ingest writes to."""
    writer = (landed.writeStream.foreachBatch(InvoiceSink(landing_dir, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def issued_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every invoice and note issued so far."""
    return spark.read.parquet(os.path.join(out_dir, "documents")).drop(BATCH)
