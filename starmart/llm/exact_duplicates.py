"""Exact duplicates through an extendible-hash index on shared files.

A text's key is the first 63 bits of a hash of its normalised bytes.  The index
starts with one bucket.  While a bucket holds more than ``capacity`` rows, the
directory of key prefixes doubles and the bucket splits in two.  A bucket that
no further bit can split, because one text holds most of it, gets overflow
pages instead.  The index lies in the cluster's shared folder as Parquet files,
each with a range of buckets, so any number of rows may share one text.

Equal keys alone prove nothing.  The texts of keys that occur more than once
are read again, and the directory tells which bucket each belongs to.  A task
compares the copies that it reads itself and sends one of each text to the
owner of a page of that bucket.  The owner chains the texts of each key and
compares their bytes.  Where a bucket has several pages, as for a text that
many rows share, their owners' texts are chained once more, by bucket.  Only
texts that are equal byte for byte get the same place in the chain.

Null counts as an empty text, and all empty texts are equal.  Of equal texts the
longest original stays, then the smallest id; rows that repeat that id stay too.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import map_arrow, new_folder, read, saved, small_side
from starmart.llm.words import SPACES

KEY_BITS = 63
#: The directory has at most 2**DEPTH entries.
DEPTH = 20
#: The set of keys that occur more than once has at least and at most 2 to the power of these many bits.
FILTER_BITS = 20, 30
#: Bytes of texts that a task remembers in order to send each only once.
REMEMBERED = 32 << 20


class Index(NamedTuple):
    """An index of texts: its rows, and the directory that leads from a key to its bucket."""

    rows: DataFrame  #: bucket, page, key, sha256, doc_id, n_chars
    depth: int  #: how many leading bits of a key number its directory entry
    buckets: np.ndarray  #: the bucket behind each entry
    pages: np.ndarray  #: how many pages that bucket has


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes without ASCII white space."""
    return (text or "").encode().translate(None, SPACES)


def _key(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big") >> 1


def directory(counts: np.ndarray, capacity: int) -> tuple[int, np.ndarray]:
    """Global depth, and the local depth of the bucket behind each directory entry.

    ``counts`` has the number of rows by key prefix, at the greatest depth allowed.
    """
    depth, local = 0, np.zeros(1, np.int64)
    while 1 << depth < len(counts):
        overfull = (counts.reshape(1 << depth, -1).sum(1) > capacity) & (local == depth)
        if not overfull.any():
            break
        local = np.repeat(local + overfull, 2)  # the directory doubles, overfull buckets split
        depth += 1
    return depth, local


def build_index(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                capacity: int = 4_096) -> Index:
    """Write the index of all texts to ``path`` and return it; a page of a bucket has about ``capacity`` rows."""
    spark = docs.sparkSession

    def entries(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            digests = [hashlib.sha256(normalised(t)).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t or "") for t in texts], pa.int64()),
                 pa.array(map(_key, digests), pa.int64()), pa.array([d.hex() for d in digests], pa.string())],
                names=["doc_id", "n_chars", "key", "sha256"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = saved(map_arrow(docs.select(doc_id, text), entries,
                           f"doc_id {kind}, n_chars long, key long, sha256 string"))
    # Prefixes a little finer than the buckets need: some eight for each ``capacity`` rows.
    finest = min(DEPTH, (8 * rows.count() // capacity).bit_length())
    counts = np.zeros(1 << finest, np.int64)
    held = rows.groupBy(F.shiftright("key", KEY_BITS - finest).cast("int").alias("cell")).count().toArrow()
    counts[held["cell"].to_numpy()] = held["count"].to_numpy()
    depth, local = directory(counts, capacity)
    buckets = np.arange(1 << depth) >> (depth - local) << (depth - local)
    filled = np.bincount(buckets, counts.reshape(1 << depth, -1).sum(1), 1 << depth)
    pages = np.maximum(1, -(-filled[buckets] // capacity)).astype(np.int32)
    entries_of = spark.createDataFrame(pa.table({
        "cell": np.arange(1 << depth, dtype=np.int32), "bucket": buckets.astype(np.int32), "pages": pages}))
    placed = (rows.withColumn("cell", F.shiftright("key", KEY_BITS - depth).cast("int"))
              .join(F.broadcast(entries_of), "cell")
              .withColumn("page", F.pmod(F.xxhash64("doc_id"), "pages").cast("int")))
    (placed.repartitionByRange("bucket", "page", "key").sortWithinPartitions("bucket", "page", "key")
     .select("bucket", "page", "key", "sha256", "doc_id", "n_chars").write.parquet(path))
    return Index(spark.read.parquet(path), depth, buckets, pages)


def _repeated_keys(index: Index) -> tuple[int, np.ndarray]:
    """A set of bits that has the prefix of every key that occurs more than once, and the prefix's length.

    It has 16 to 32 bits for each such key, up to 128 MB in all.
    """
    repeated = saved(index.rows.groupBy("bucket", "key").count().where("count > 1").select("key"))
    least, most = FILTER_BITS
    length = max(least, min(most, (16 * repeated.count()).bit_length()))
    cells = repeated.select((F.shiftright("key", KEY_BITS - length) + 1).alias("cell"))
    pieces = cells.groupBy(F.bitmap_bucket_number("cell")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")))
    bits = np.zeros((1 << length) // 8, np.uint8)
    for number, piece in pieces.collect():  # at most 128 MB, whatever the input
        at = (number - 1) * len(piece)
        bits[at:at + len(piece)] = np.frombuffer(piece, np.uint8)
    return length, bits


SENT = pa.schema([("bucket", pa.int32()), ("page", pa.int32()), ("key", pa.int64()), ("sha256", pa.string()),
                  ("text", pa.binary())])
CHAINED = pa.schema([("bucket", pa.int32()), ("key", pa.int64()), ("sha256", pa.string()), ("link", pa.int32()),
                     ("text", pa.binary())])


def _chain(batches):
    """Number the different texts of each key; rows come sorted by key.

    Texts of buckets with several pages (``page`` is not null) are passed on.
    """
    key, chain = None, []
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["key"] != key:
                key, chain = row["key"], []
            if row["text"] not in chain:  # compares bytes
                out.append({**row, "link": len(chain), "text": None if row["page"] is None else row["text"]})
                chain.append(row["text"])
        yield pa.RecordBatch.from_pylist(out, CHAINED)


def equal_texts(docs: DataFrame, index: Index, text: str = "text") -> DataFrame:
    """Of keys that occur more than once: ``bucket``, ``key``, ``sha256`` and ``link``, the text's place in the key's chain."""
    shared = docs.sparkSession.sparkContext.broadcast((index.depth, index.buckets, index.pages, *_repeated_keys(index)))

    def candidates(batches):
        depth, buckets, pages, length, bits = shared.value
        task = TaskContext.get().partitionId()
        seen: dict[tuple[int, bytes], bytes] = {}
        remembered = 0
        for batch in batches:
            out = []
            for value in batch.column(0):
                own = normalised(value.as_py())
                digest = hashlib.sha256(own).digest()
                key = _key(digest)
                cell = key >> (KEY_BITS - length)
                if bits[cell >> 3] >> (cell & 7) & 1 and seen.get((key, digest)) != own:
                    if remembered > REMEMBERED:
                        seen, remembered = {}, 0
                    seen[key, digest] = own
                    remembered += len(own)
                    entry = key >> (KEY_BITS - depth)
                    out.append({"bucket": int(buckets[entry]), "key": key, "sha256": digest.hex(), "text": own,
                                "page": task % int(pages[entry]) if pages[entry] > 1 else None})
            yield pa.RecordBatch.from_pylist(out, SENT)

    found = map_arrow(docs.select(text), candidates, "bucket int, page int, key long, sha256 string, text binary")
    kind = "bucket int, key long, sha256 string, link int, text binary"
    by_page = saved(map_arrow(found.repartition("bucket", "page").sortWithinPartitions("key"), _chain, kind))
    several = by_page.where("text IS NOT NULL").select("bucket", F.lit(None).cast("int").alias("page"),
                                                       "key", "sha256", "text")
    by_bucket = map_arrow(several.repartition("bucket").sortWithinPartitions("key"), _chain, kind)
    return by_page.where("text IS NULL").union(by_bucket).drop("text")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     capacity: int = 4_096) -> DataFrame:
    """Per row of ``docs``: the id that stays for its text, how many rows have the text, and its SHA-256."""
    index = build_index(docs, new_folder(docs.sparkSession, "hash-index"), doc_id, text, capacity)
    rows = index.rows.join(small_side(equal_texts(docs, index, text)), ["bucket", "key", "sha256"], "left")
    best = F.min(F.struct((-F.col("n_chars")).alias("length"), F.col("doc_id").alias("id")))
    groups = (rows.where("link IS NOT NULL").groupBy("bucket", "key", "link")
              .agg(F.count("*").alias("size"), best.alias("best"))
              .select("bucket", "key", "link", "size", F.col("best.id").alias("best_id")))
    found = rows.join(small_side(groups), ["bucket", "key", "link"], "left")
    keep = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("sha256").alias("text_sha256"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicates among all documents, white space aside."""
    return exact_duplicates(read(spark, sf_dir, "documents"))
