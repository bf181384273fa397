"""Cross-site boilerplate: remove lines that occur on many different sites.

Each task sends one row for each distinct line and site of a batch, and Spark
merges the sites of a line in a HyperLogLog sketch.  Where the estimate lies
close to the limit, an exact count of the line's sites decides.  The lines found
are broadcast as sorted hashes, at most ``PART`` at a time, and cut out where
the documents lie.

Lines are compared whole; only the case of A-Z is ignored.  Rows without a site
don't add to a line's spread, but lose boilerplate like all others.  Null texts
stay null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.frames import fresh, map_arrow, read, saved
from starmart.llm.words import Table, find, slices

#: A line on this many sites or more is boilerplate.
SITES = 10
#: Sketches have 2**SKETCH registers; their estimates are within 10 % in 997 of 1,000 cases.
SKETCH, MARGIN = 10, 0.1
#: Lines in one broadcast.
PART = 4_000_000


def line_sites(docs: DataFrame, text: str = "text", site: str = "source") -> DataFrame:
    """``line`` (a hash) and ``site`` of every line; each batch of rows sends a pair once."""
    def scan(batches):
        for batch in batches:
            sites = batch.column(1).dictionary_encode()
            codes = sites.indices.to_numpy(zero_copy_only=False)
            pairs = [np.zeros((2, 0), np.int64)]
            for first, data, offsets in slices(batch.column(0)):
                lines = find(data, offsets, b"\n")
                pairs.append(np.stack([lines.hashes.view(np.int64), codes[first + lines.owners()]]))
            pairs = np.concatenate(pairs, 1)
            pairs = pairs[:, np.lexsort(pairs)]
            new = np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(0))[:pairs.shape[1]]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0, new]), sites.dictionary.take(pa.array(pairs[1, new]))],
                                             names=["line", "site"])

    rows = docs.where(F.col(site).isNotNull()).select(F.col(text), F.col(site).cast("string").alias("site"))
    return map_arrow(rows, scan, "line long, site string")


def boilerplate_lines(docs: DataFrame, text: str = "text", site: str = "source", sites: int = SITES) -> DataFrame:
    """``line`` (a hash) of every line that occurs on at least ``sites`` sites."""
    pairs = saved(line_sites(docs, text, site))
    spread = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH)))
    margin = max(1.0, sites * MARGIN)
    lines = saved(pairs.groupBy("line").agg(spread.alias("spread")).where(F.col("spread") >= sites - margin))
    near = lines.where(F.col("spread") <= sites + margin).select("line")
    exact = pairs.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("n"))
    return (lines.where(F.col("spread") > sites + margin).select("line")
            .unionByName(exact.where(F.col("n") >= sites).select("line")))


def _remover(table, at: int):
    def remove(batches):
        for batch in batches:
            texts, counts = batch.column(at).to_pylist(), np.array(batch.column(batch.num_columns - 1).to_pylist(), np.int64)
            for first, data, offsets in slices(batch.column(at)):
                lines = find(data, offsets, b"\n")
                hit = table.value.rows(lines.hashes) >= 0
                owners = lines.owners()
                for row in np.unique(owners[hit]):
                    own = slice(lines.bounds[row], lines.bounds[row + 1])
                    keep = np.ones(offsets[row + 1] - offsets[row], bool)
                    for start, end in zip(lines.starts[own][hit[own]] - offsets[row],
                                          lines.ends[own][hit[own]] - offsets[row], strict=True):
                        keep[start:end + 1] = False  # with its line end
                    texts[first + row] = data[offsets[row]:offsets[row + 1]][keep].tobytes().decode()
                    counts[first + row] += hit[own].sum()
            columns = batch.columns
            columns[at], columns[-1] = pa.array(texts, pa.string()), pa.array(counts)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
    return remove


def remove_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", sites: int = SITES,
                       removed: str | None = None) -> DataFrame:
    """``docs`` without boilerplate lines, and with one more column: how many lines each text lost."""
    lines = saved(boilerplate_lines(docs, text, site, sites))
    removed = removed or fresh("removed_lines", docs)
    out = docs.withColumn(removed, F.lit(0).cast("long"))
    schema = T.StructType([*docs.schema, T.StructField(removed, T.LongType())])
    parts = lines.count() // PART + 1
    for part in range(parts):
        keys = lines.where(F.pmod("line", F.lit(parts)) == part).toArrow().column("line").to_numpy()
        table = docs.sparkSession.sparkContext.broadcast(Table(keys.view(np.uint64)))
        out = map_arrow(saved(out) if part else out, _remover(table, docs.columns.index(text)), schema)
    return out


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return remove_boilerplate(read(spark, sf_dir, "documents").select("doc_id", "source", "text"))
