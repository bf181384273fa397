"""Report landed feed lines that arrived more than a week after their order date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import parse_compact_date


def late_lines(landed: DataFrame, max_days: int = 7) -> DataFrame:
    """Lines whose arrival day is more than ``max_days`` after a readable order date.

    Works on a batch or a stream.  Landed lines are unique by file name and
    line number, so a stream needs no state and reports lines of any age.
    """
    order_date = parse_compact_date(F.col("sls_order_dt"))
    delay = F.datediff(F.to_date("received_at"), order_date)
    late = (landed.select("file_name", "line_no", "received_at", order_date.alias("order_date"),
                          delay.alias("delay_days"))
            .where(F.col("delay_days") > max_days))
    return late if landed.isStreaming else late.dropDuplicates(["file_name", "line_no"])


def start_late_lines(landed: DataFrame, out_dir: str, checkpoint_dir: str, *,
                     available_now: bool = True) -> StreamingQuery:
    """Append late lines to a Parquet folder (exactly-once file sink)."""
    writer = (late_lines(landed).writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
