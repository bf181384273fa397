"""Small helpers shared by the corpus jobs: reading, Arrow functions, shared folders."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.session import checkpoint_root, scratch_path, ship_package

Batches = Iterator[pa.RecordBatch]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a folder that holds ``<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def map_arrow(df: DataFrame, function: Callable[[Batches], Batches], schema) -> DataFrame:
    """``mapInArrow`` with this package available to the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def saved(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the cluster's shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again, so that Spark plans joins by the measured size of its files.

    Below ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast, and the other side isn't shuffled.
    """
    path = new_folder(df.sparkSession, "side")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that nothing has used yet."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def fresh(name: str, df: DataFrame) -> str:
    """``name``, lengthened until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def default_tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
