"""CSV extracts: the source list and the header-CSV reader."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.catalog import Warehouse


@dataclass(frozen=True)
class SourceSpec:
    """One extract: its file below the source root and how to type it.

    ``types`` declares column types: a value that can't be read as its type
    becomes NULL, and no value decides a type.  ``infer`` asks Spark to infer
    types instead (one extra pass over the file); ``casts`` then widens columns.
    """

    table: str
    path: str
    infer: bool = False
    casts: Mapping[str, str] = field(default_factory=dict)
    types: Mapping[str, str] | None = None


SALES_TYPES = {"sls_ord_num": "string", "sls_prd_key": "string", "sls_cust_id": "bigint",
               **dict.fromkeys(("sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity",
                                "sls_price"), "int")}

# The six extracts, bronze table name -> file below the source root.  Only sales has its types inferred;
# customer ids are widened, so that larger ones to come don't change the table.
SOURCES = (
    SourceSpec("crm_cust_info", "source_crm/cust_info.csv"),
    SourceSpec("crm_prd_info", "source_crm/prd_info.csv"),
    SourceSpec("crm_sales_details", "source_crm/sales_details.csv", infer=True,
               casts={"sls_cust_id": "bigint"}),
    SourceSpec("erp_cust_az12", "source_erp/CUST_AZ12.csv"),
    SourceSpec("erp_loc_a101", "source_erp/LOC_A101.csv"),
    SourceSpec("erp_px_cat_g1v2", "source_erp/PX_CAT_G1V2.csv"),
)


def read_extract(spark: SparkSession, path: str, infer: bool = False,
                 types: Mapping[str, str] | None = None, casts: Mapping[str, str] | None = None,
                 bad_value: str | None = None) -> DataFrame:
    """Read a comma-separated file with a header.

    Without ``infer`` or ``types`` every column is STRING.  Leading and
    trailing spaces are kept and empty fields read as NULL.  ``bad_value`` names a
    column to add: whether any field of the line can't be read as its declared type.
    """
    reader = (spark.read.option("header", True)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("escape", '"')  # a doubled quote stands for one
              .option("multiLine", False))
    if infer:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    if types:
        read = {c: F.col(f"`{c}`").try_cast(kind) for c, kind in types.items()}
        bad = reduce(or_, [F.col(f"`{c}`").isNotNull() & v.isNull() for c, v in read.items()])
        df = df.select(*[v.alias(c) for c, v in read.items()], *([bad.alias(bad_value)] if bad_value else []))
    if casts:
        lookup = {k.lower(): v for k, v in casts.items()}
        df = df.select(*[F.col(f"`{c}`").cast(lookup[c.lower()]).alias(c) if c.lower() in lookup
                         else F.col(f"`{c}`") for c in df.columns])
    return df


def read_spec(spark: SparkSession, source_root: str, spec: SourceSpec) -> DataFrame:
    """Read one extract of the source list."""
    return read_extract(spark, os.path.join(source_root, spec.path), infer=spec.infer,
                        types=spec.types, casts=spec.casts)


def load_sales(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """Load a sales extract into its bronze table with declared types; ``has_bad_value`` marks damaged lines."""
    warehouse.publish(read_extract(spark, path, types=SALES_TYPES, bad_value="has_bad_value"),
                      "bronze", "crm_sales_details")
    return warehouse.read(spark, "bronze", "crm_sales_details")
