"""Stream delivered feed lines into a typed landing table.

The source is a folder where delivered lines arrive as Parquet files
(columns file_name, received_at, line_no, line), read in arrival order.
Each micro-batch, in ``FeedIngestSink``:

1. finds the deliveries (file_name, received_at) in the batch and drops
   those whose file name was accepted by an earlier batch (a redelivery);
   of the rest, the earliest delivery of each file name is accepted;
2. records the accepted deliveries in a registry folder for this batch id;
3. classifies the accepted lines with the batch parser and writes the good
   rows to the landing folder and the bad ones to the quarantine folder,
   both in a sub-folder for this batch id.

The registry is read only for earlier batch ids, so a batch that Spark re-runs
after a stop finds the same rows.  Landed and bad lines appear all at once, and a
sub-folder that is complete is never written again: streams that follow these
folders meet each line exactly once.

The folder ``arrived`` notes for each batch the latest ``received_at`` among all
its lines, also those that were dropped: how far time has moved on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.feed import DELIVERY, SALES_FIELDS, classify_lines
from starmart.sources.markers import path_exists, write_once

LINES_SCHEMA = "file_name STRING, received_at TIMESTAMP_NTZ, line_no BIGINT, line STRING"
BATCH = "batch_id"


def read_line_stream(spark: SparkSession, arrivals_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines as a stream, files taken oldest first."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(arrivals_dir)


class FeedIngestSink:
    """``foreachBatch`` function that lands one micro-batch of feed lines."""

    def __init__(self, out_dir: str):
        self.landing = os.path.join(out_dir, "landing")
        self.quarantine = os.path.join(out_dir, "quarantine")
        self.registry = os.path.join(out_dir, "deliveries")
        self.headers = os.path.join(out_dir, "headers")
        self.held = os.path.join(out_dir, "held")
        self.arrived = os.path.join(out_dir, "arrived")

    @staticmethod
    def _earlier(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
        """Rows that earlier batches wrote to ``path``, with the columns of ``batch``."""
        spark = batch.sparkSession
        if not path_exists(spark, path):
            return batch.limit(0)
        return spark.read.parquet(path).where(F.col(BATCH) < batch_id).select(*batch.columns)

    def accepted_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deliveries to land: the first of each file name, which may span many batches."""
        deliveries = batch.select(*DELIVERY).distinct()
        first = (self._earlier(deliveries, batch_id, self.registry).groupBy("file_name")
                 .agg(F.min("received_at").alias("first")))
        return (deliveries.join(first, "file_name", "left")
                .where(F.coalesce(F.col("received_at") == F.col("first"), F.lit(True)))
                .groupBy("file_name").agg(F.min("received_at").alias("received_at")))

    def with_headers(self, kept: DataFrame, batch_id: int) -> DataFrame:
        """Lines that can be parsed now, with their headers; lines whose header is still to come are held."""
        keys = list(DELIVERY)
        headers = kept.where(F.col("line_no") == 1)
        known = self._earlier(kept, batch_id, self.headers).join(kept.select(*keys).distinct(), keys, "left_semi")
        released = self._earlier(kept, batch_id, self.held).join(headers.select(*keys).distinct(), keys, "left_semi")
        headed = headers.unionByName(known).select(*keys).distinct()
        headers.write.mode("overwrite").parquet(os.path.join(self.headers, f"{BATCH}={batch_id}"))
        (kept.join(headed, keys, "left_anti")
         .write.mode("overwrite").parquet(os.path.join(self.held, f"{BATCH}={batch_id}")))
        return kept.join(headed, keys, "left_semi").unionByName(known).unionByName(released)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, os.path.join(self.registry, f"{BATCH}={batch_id}")
        self.accepted_deliveries(batch, batch_id).write.mode("overwrite").parquet(own)
        accepted = spark.read.parquet(own)
        kept = self.with_headers(batch.join(accepted, list(DELIVERY), "left_semi"), batch_id)
        # All tasks share the parsing, even of one large file.  The lines land in as many files as they were read in.
        parts = batch.rdd.getNumPartitions()
        shared = kept.repartition(max(parts, spark.sparkContext.defaultParallelism), *DELIVERY, "line_no")
        classified = classify_lines(shared).persist()
        nothing_landed = classified.where(F.col("status") == "good").count() == 0
        landed = classified.coalesce(parts)
        good = landed.where(F.col("status") == "good").select("file_name", "line_no", "received_at", *SALES_FIELDS)
        bad = landed.where(F.col("status").isin("field_count", "bad_number")).select(
            *DELIVERY, "line_no", "line", F.col("status").alias("reason"))
        latest = batch.agg(F.max("received_at").alias("latest"), F.lit(nothing_landed).alias("nothing_landed"))
        write_once(bad, os.path.join(self.quarantine, f"{BATCH}={batch_id}"))
        write_once(latest, os.path.join(self.arrived, f"{BATCH}={batch_id}"))
        write_once(good, os.path.join(self.landing, f"{BATCH}={batch_id}"))
        classified.unpersist()


def start_ingest(spark: SparkSession, arrivals_dir: str, out_dir: str, checkpoint_dir: str, *,
                 max_files_per_trigger: int | None = 1, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream; progress is checkpointed in ``checkpoint_dir``."""
    lines = read_line_stream(spark, arrivals_dir, max_files_per_trigger)
    writer = (lines.writeStream.foreachBatch(FeedIngestSink(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def landed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landing table: one row per (file_name, line_no) of accepted deliveries."""
    return (spark.read.parquet(os.path.join(out_dir, "landing"))
            .select("file_name", "line_no", "received_at", *SALES_FIELDS))


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bad lines of accepted deliveries, with the reason."""
    return (spark.read.parquet(os.path.join(out_dir, "quarantine"))
            .select(*DELIVERY, "line_no", "line", "reason"))


def landing_schema() -> str:
    types = {"sls_cust_id": "BIGINT"}
    fields = ", ".join(f"{n} {types.get(n, 'STRING' if n in ('sls_ord_num', 'sls_prd_key') else 'INT')}"
                       for n in SALES_FIELDS)
    return f"file_name STRING, line_no BIGINT, received_at TIMESTAMP_NTZ, {fields}, {BATCH} INT"


def read_landing_stream(spark: SparkSession, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream (for jobs downstream of the ingest)."""
    reader = spark.readStream.schema(landing_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(out_dir, "landing"))
