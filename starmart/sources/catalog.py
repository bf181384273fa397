"""Warehouse tables: one database per layer, tables stored at known paths.

Each write of a table goes to a new folder below the table's location.  A marker
in that folder completes the version, and the catalog name is then pointed at
it.  So rows returned earlier stay readable after a later write, a table may be
rewritten from its own rows, and a write that stops half-way changes nothing.
Older versions are kept until whoever runs the warehouse removes them.

A new session can re-register a table written by an earlier one.  The format
(Parquet by default) and namespace are parameters.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.session import scratch_path
from starmart.sources.markers import folder_names, read_marker, write_marker

LAYERS = ("bronze", "silver", "gold")
MARKER = "_published.json"


@dataclass(frozen=True)
class Warehouse:
    """Where and how the bronze, silver and gold tables are stored."""

    root: str
    namespace: str = "starmart"
    format: str = "parquet"

    @classmethod
    def for_session(cls, spark: SparkSession, namespace: str | None = None,
                    format: str | None = None) -> "Warehouse":
        """The session's warehouse.

        Settings ``starmart.warehouse.root``, ``starmart.warehouse.namespace``
        and ``starmart.warehouse.format`` choose where and how tables are
        written; without them tables go below the shared checkpoint folder,
        in namespace ``starmart``, as Parquet.
        """
        root = spark.conf.get("starmart.warehouse.root", None) or scratch_path(spark, "warehouse")
        namespace = namespace or spark.conf.get("starmart.warehouse.namespace", None) or "starmart"
        format = format or spark.conf.get("starmart.warehouse.format", None) or "parquet"
        return cls(root, namespace, format)

    def database(self, layer: str) -> str:
        return f"{self.namespace}_{layer}"

    def table_name(self, layer: str, table: str) -> str:
        """The qualified name, ``<namespace>_<layer>.<table>``."""
        return f"{self.database(layer)}.{table}"

    def location(self, layer: str, table: str) -> str:
        return os.path.join(self.root, self.namespace, layer, table)

    def ensure_database(self, spark: SparkSession, layer: str) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                  f"LOCATION '{os.path.join(self.root, self.namespace, layer)}'")

    def _versions(self, spark: SparkSession, layer: str, table: str) -> list[str]:
        return [n for n in folder_names(spark, self.location(layer, table)) if n[:8].isdigit()]

    def latest(self, spark: SparkSession, layer: str, table: str) -> dict | None:
        """The newest complete version: its ``path``, ``inputs`` and ``bucket_by``."""
        for name in reversed(self._versions(spark, layer, table)):
            path = os.path.join(self.location(layer, table), name)
            if marker := read_marker(spark, os.path.join(path, MARKER)):
                return {"path": path, **marker}
        return None

    def publish(self, df: DataFrame, layer: str, table: str,
                bucket_by: tuple[int, str] | None = None, inputs: str | None = None) -> None:
        """Create or fully replace a table (data and schema).

        ``bucket_by=(n, column)`` stores the table in ``n`` hash buckets of
        ``column`` (sorted within each bucket), so joins on that column with
        another table bucketed the same way read both sides without a shuffle.
        The rows are shuffled into their buckets once, here.

        ``inputs`` is a fingerprint of what the table was built from; a resumed
        refresh keeps only versions that carry the one it expects.
        """
        spark = df.sparkSession
        self.ensure_database(spark, layer)
        versions = self._versions(spark, layer, table)
        number = int(versions[-1][:8]) + 1 if versions else 0
        path = os.path.join(self.location(layer, table), f"{number:08d}-{uuid.uuid4().hex}")
        if bucket_by:
            buckets, column = bucket_by
            draft = f"{self.table_name(layer, table)}_{uuid.uuid4().hex}"
            (df.repartition(buckets, column).write.format(self.format).option("path", path)
             .bucketBy(buckets, column).sortBy(column).saveAsTable(draft))
            spark.sql(f"DROP TABLE {draft}")  # an external table: its files stay
        else:
            df.write.format(self.format).save(path)
        write_marker(spark, os.path.join(path, MARKER), {"inputs": inputs, "bucket_by": bucket_by})
        self.register(spark, layer, table)

    def register(self, spark: SparkSession, layer: str, table: str) -> None:
        """Point the catalog name at the newest complete version of a table.

        The version may come from another session, or the name may point at
        another warehouse's copy; the definition is replaced (tables are
        external, so dropping a definition never deletes data).
        """
        self.ensure_database(spark, layer)
        name, version = self.table_name(layer, table), self.latest(spark, layer, table)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        if not version["bucket_by"]:
            spark.catalog.createTable(name, path=version["path"], source=self.format)
            return
        buckets, column = version["bucket_by"]
        fields = spark.read.format(self.format).load(version["path"]).schema.fields
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING {self.format} CLUSTERED BY (`{column}`) "
                  f"SORTED BY (`{column}`) INTO {buckets} BUCKETS LOCATION '{version['path']}'")

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        """Scan a published table by its qualified name."""
        return spark.table(self.table_name(layer, table))


def read_back_sql(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Read a published table through SQL, all rows and columns."""
    return spark.sql("SELECT * FROM IDENTIFIER(:t)", args={"t": qualified_name})
