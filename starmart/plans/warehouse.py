"""Bronze ingestion and the full warehouse refresh, resumable after a stop.

The refresh writes fifteen tables in dependency order: six bronze tables
from the CSV extracts, six silver tables, the two dimensions, then the fact.
Each table carries a fingerprint of its inputs (source file listing for
bronze, upstream fingerprints otherwise).  A resumed refresh rebuilds exactly
the tables that are missing, partial, built from other inputs or changed by
another job since; all others are kept.  Because surrogate keys are a deterministic function of the
dimension's rows, a rebuilt dimension has the same keys as the one it
replaces, so a kept fact never points at keys of another dimension version.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.gold import (
    customer_dimension, product_dimension, sales_fact,
)
from starmart.plans.silver import CLEANERS, SILVER_TABLES
from starmart.sources.catalog import Warehouse
from starmart.sources.extracts import SOURCES, SourceSpec, read_spec
from starmart.sources.markers import digest, path_fingerprint

GOLD_TABLES = ("dim_customer", "dim_products", "fact_sales")
# Version of the table rules; part of every fingerprint, so changed rules rebuild.
RULES_VERSION = "1"


@dataclass(frozen=True)
class Step:
    layer: str
    table: str
    inputs: tuple[tuple[str, str], ...]
    build: Callable[[], DataFrame]
    source_path: str | None = None
    bucket_by: tuple[int, str] | None = None


def refresh_steps(spark: SparkSession, source_root: str, warehouse: Warehouse,
                  sources: Sequence[SourceSpec] = SOURCES,
                  product_buckets: int | None = None) -> list[Step]:
    """The fifteen table writes of a refresh, in dependency order.

    With ``product_buckets`` silver sales and the product dimension are
    stored bucketed by product number, so the fact's largest join reads
    both sides without shuffling the sales lines.
    """
    by_product = (product_buckets, "product_number") if product_buckets else None
    wh = warehouse
    steps: list[Step] = []
    for spec in sources:
        steps.append(Step("bronze", spec.table, (),
                          (lambda s=spec: read_spec(spark, source_root, s)),
                          os.path.join(source_root, spec.path)))
    for source, table in SILVER_TABLES.items():
        steps.append(Step("silver", table, (("bronze", source),),
                          (lambda s=source: CLEANERS[s](wh.read(spark, "bronze", s))),
                          bucket_by=by_product if source == "crm_sales_details" else None))

    def silver(source: str) -> DataFrame:
        return wh.read(spark, "silver", SILVER_TABLES[source])

    steps.append(Step("gold", "dim_customer",
                      tuple(("silver", SILVER_TABLES[s])
                            for s in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")),
                      lambda: customer_dimension(silver("crm_cust_info"), silver("erp_cust_az12"),
                                                 silver("erp_loc_a101"))))
    steps.append(Step("gold", "dim_products",
                      tuple(("silver", SILVER_TABLES[s]) for s in ("crm_prd_info", "erp_px_cat_g1v2")),
                      lambda: product_dimension(silver("crm_prd_info"), silver("erp_px_cat_g1v2")),
                      bucket_by=by_product))
    steps.append(Step("gold", "fact_sales",
                      (("silver", SILVER_TABLES["crm_sales_details"]), ("gold", "dim_products"),
                       ("gold", "dim_customer")),
                      lambda: sales_fact(silver("crm_sales_details"),
                                         wh.read(spark, "gold", "dim_products"),
                                         wh.read(spark, "gold", "dim_customer"))))
    return steps


def _levels(steps: Sequence[Step]) -> list[list[Step]]:
    """Group steps into dependency levels; steps of one level are independent."""
    level: dict[tuple[str, str], int] = {}
    grouped: list[list[Step]] = []
    for step in steps:
        depth = 1 + max((level[i] for i in step.inputs), default=-1)
        level[(step.layer, step.table)] = depth
        while len(grouped) <= depth:
            grouped.append([])
        grouped[depth].append(step)
    return grouped


def run_refresh(spark: SparkSession, source_root: str, warehouse: Warehouse, *,
                resume: bool = False, sources: Sequence[SourceSpec] = SOURCES,
                layers: Sequence[str] = ("bronze", "silver", "gold"),
                after_write: Callable[[str, str], None] | None = None,
                parallelism: int = 6,
                product_buckets: int | None = None) -> list[tuple[str, str]]:
    """Write the warehouse tables; return the (layer, table) pairs written.

    Independent tables of one dependency level are written by up to
    ``parallelism`` concurrent Spark jobs.  With ``resume`` a table is kept
    when its newest version was completed from the same inputs.
    ``after_write`` is called after each table write.
    """
    steps = [s for s in refresh_steps(spark, source_root, warehouse, sources, product_buckets)
             if s.layer in layers]
    fingerprints: dict[tuple[str, str], str] = {}
    written: list[tuple[str, str]] = []
    lock = threading.Lock()

    def run_step(step: Step) -> None:
        inputs = fingerprints[(step.layer, step.table)]
        saved = warehouse.latest(spark, step.layer, step.table) if resume else None
        if saved and saved["inputs"] == inputs:
            warehouse.register(spark, step.layer, step.table)
            return
        warehouse.publish(step.build(), step.layer, step.table, bucket_by=step.bucket_by, inputs=inputs)
        with lock:
            written.append((step.layer, step.table))
            if after_write is not None:
                after_write(step.layer, step.table)

    for level in _levels(steps):
        for step in level:
            if step.source_path is not None:
                upstream = path_fingerprint(spark, step.source_path)
            else:
                upstream = "|".join(fingerprints[i] for i in step.inputs)
            fingerprints[(step.layer, step.table)] = digest(RULES_VERSION, step.layer, step.table,
                                                            repr(step.bucket_by), upstream)
        if parallelism <= 1 or len(level) == 1:
            for step in level:
                run_step(step)
            continue
        with ThreadPoolExecutor(max_workers=min(parallelism, len(level))) as pool:
            for future in [pool.submit(run_step, step) for step in level]:
                future.result()
    return written


def table_counts(spark: SparkSession, warehouse: Warehouse,
                 sources: Sequence[SourceSpec] = SOURCES) -> DataFrame:
    """Row count of each of the fifteen tables (layer, table_name, row_count)."""
    names = ([("bronze", s.table) for s in sources]
             + [("silver", t) for t in SILVER_TABLES.values()]
             + [("gold", t) for t in GOLD_TABLES])
    return table_counts_of(spark, warehouse, names)


def ingest(spark: SparkSession, source_root: str, warehouse: Warehouse,
           sources: Sequence[SourceSpec] = SOURCES) -> DataFrame:
    """Load the CSV extracts into the bronze tables; return (table_name, row_count)."""
    run_refresh(spark, source_root, warehouse, sources=sources, layers=("bronze",))
    counts = table_counts_of(spark, warehouse, [("bronze", s.table) for s in sources])
    return counts.select("table_name", "row_count")


def table_counts_of(spark: SparkSession, warehouse: Warehouse,
                    names: Sequence[tuple[str, str]]) -> DataFrame:
    """Row counts of the named tables; each scan reads no columns, only row counts."""
    out = None
    for layer, table in names:
        part = (warehouse.read(spark, layer, table)
                .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name")))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("layer", "table_name").agg(F.count(F.lit(1)).alias("row_count"))


def refresh(spark: SparkSession, source_root: str, warehouse: Warehouse, *,
            resume: bool = False, sources: Sequence[SourceSpec] = SOURCES,
            parallelism: int = 6, product_buckets: int | None = None) -> DataFrame:
    """Rebuild (or, with ``resume``, complete) all fifteen tables; return the saved fact."""
    run_refresh(spark, source_root, warehouse, resume=resume, sources=sources,
                parallelism=parallelism, product_buckets=product_buckets)
    return warehouse.read(spark, "gold", "fact_sales")
