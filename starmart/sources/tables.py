"""Source tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The six raw extracts of the retailer, as the bronze layer receives them.
SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)
# Raw lines of the daily sales delta files.
FEED_TABLE = "sales_extract_lines"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
