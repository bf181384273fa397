"""Importance resampling: draw the documents that read most like a target text collection.

Features are runs of consecutive words, hashed into a fixed number of buckets by
their CRC-32.  A bucket's gain is the log ratio of its frequency in the target and
in the documents; a document's weight sums the gains of its features.  Adding
repeatable Gumbel noise and keeping the highest scores draws documents without
replacement, in proportion to their weights.

A scan goes over each byte once.  The words of a text, joined by single spaces, get a
running CRC that is stored at every byte.  The CRC of a run of words then follows from two
prefixes: the first, shifted over the GF(2) polynomials by the length of the run,
cancels out of the second.  So longer runs cost no further scan of their bytes.

Null and empty texts have no features and weight 0; they are never drawn while
``least_words`` is above 0.  A null id draws its noise as an empty one.  Repeated
rows are scored each for itself, and ties go to the smaller id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import fresh, map_arrow, read, saved
from starmart.llm.words import PUNCTUATION, Words, find, slices
from starmart.operators.surrogate import with_dense_key

_FULL = np.uint32(0xFFFFFFFF)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Texts are scanned in pieces of this many bytes, a power of two, all side by side.
LANE = 64


def _byte_table() -> np.ndarray:
    """What a CRC register that holds one byte turns into when a zero byte follows."""
    return np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)


_BYTE = _byte_table()


def _step(register: np.ndarray) -> np.ndarray:
    """The register after one more zero byte."""
    return _BYTE[register & np.uint32(255)] ^ (register >> np.uint32(8))


def _shift_tables() -> list[np.ndarray]:
    """For each k, the effect of 2**k zero bytes on every byte of the register."""
    places = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    tables = [_step(places)]
    while len(tables) < 40:
        tables.append(_apply(tables[-1], tables[-1]))
    return tables


def _apply(table: np.ndarray, register: np.ndarray) -> np.ndarray:
    out = table[0][register & np.uint32(255)]
    for k in (1, 2, 3):
        out = out ^ table[k][(register >> np.uint32(8 * k)) & np.uint32(255)]
    return out


_SHIFTS = _shift_tables()


def shifted(register: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each register moved past as many zero bytes as ``lengths`` says."""
    out, k = register.copy(), 0
    while len(lengths) and int(lengths.max()) >> k:
        rows = np.flatnonzero((lengths >> k) & 1)
        out[rows] = _apply(_SHIFTS[k], out[rows])
        k += 1
    return out


def running_crcs(data: np.ndarray) -> np.ndarray:
    """The register after every prefix of ``data``, starting with the empty one, from zero."""
    lanes = -(-len(data) // LANE)
    padded = np.zeros(lanes * LANE, np.uint8)
    padded[:len(data)] = data
    columns = np.ascontiguousarray(padded.reshape(lanes, LANE).T).astype(np.uint32)
    ends = np.zeros(lanes, np.uint32)
    for column in columns:
        ends = _step(ends ^ column)
    reach, k = 1, LANE.bit_length() - 1
    while reach < lanes:  # each lane's end takes in twice as many lanes before it
        ends[reach:] ^= _apply(_SHIFTS[k], ends[:-reach])
        reach, k = 2 * reach, k + 1
    starts = np.append(np.uint32(0), ends[:-1]) if lanes else ends
    out = np.empty((LANE, lanes), np.uint32)
    for k, column in enumerate(columns):
        starts = _step(starts ^ column)
        out[k] = starts
    return np.append(np.uint32(0), out.T.ravel()[:len(data)])


class Prefixes:
    """Words of consecutive texts with the running CRC of their joined, lower-cased form."""

    def __init__(self, words: Words):
        lengths = words.ends - words.starts
        self.words, self.starts = words, np.cumsum(lengths + 1) - lengths - 1
        self.ends = self.starts + lengths
        owner = np.repeat(np.arange(len(lengths)), lengths)
        inside = np.arange(len(owner)) + owner  # one space after each word
        joined = np.full(len(owner) + len(lengths), 0x20, np.uint8)
        joined[inside] = _LOWER[words.data[inside - np.repeat(self.starts - words.starts, lengths)]]
        self.registers = running_crcs(joined)

    def features(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and CRC-32 of every run of ``length`` words within one text."""
        owners, last = self.words.owners(), length - 1
        first = np.flatnonzero(owners[:len(owners) - last] == owners[last:]) if len(owners) > last else owners[:0]
        start, end = self.starts[first], self.ends[first + last]
        return owners[first], self.registers[end] ^ shifted(self.registers[start] ^ _FULL, end - start) ^ _FULL


def _scan(column: pa.Array, longest: int, buckets: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Per slice of a text column: its words, and text and bucket of each feature."""
    for _, data, offsets in slices(column):
        prefixes = Prefixes(find(data, offsets, PUNCTUATION))
        found = [prefixes.features(n) for n in range(1, longest + 1)]
        owners, crcs = (np.concatenate(part) for part in zip(*found, strict=True))
        yield prefixes.words, owners, (crcs % np.uint32(buckets)).astype(np.int64)


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts each bucket holds."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in _scan(batch.column(0), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in map_arrow(texts.select(text), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's frequency in the target and in the documents, rounded down."""
    buckets = len(documents)
    s, t = documents.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
          longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_features`` and ``weight``."""
    gain = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))

    def score(batches):
        for batch in batches:
            columns = [[np.zeros(0, np.int64)] for _ in range(3)]
            for words, owners, found in _scan(batch.column(1), longest, buckets):
                texts = len(words.bounds) - 1
                sums = np.zeros(texts, np.int64)
                np.add.at(sums, owners, gain[found])
                for column, values in zip(columns, (words.counts, np.bincount(owners, minlength=texts), sums), strict=True):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(np.concatenate(c)) for c in columns)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), text)
    kind = rows.schema[0].dataType.simpleString()
    return map_arrow(rows, score, f"doc_id {kind}, n_words long, n_features long, weight long")


def draw(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
         **options) -> DataFrame:
    """``weigh`` with ``score`` and ``rank``: 1, 2, 3 ... for the documents drawn, null for all others.

    Of the documents with at least ``least_words`` words, ``percent`` of a hundred are drawn.
    """
    rows = saved(weigh(docs, target, **options))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    rows = rows.withColumn("score", F.col("weight") + noise)
    fits = F.col("n_words") >= least_words
    drawn = rows.where(fits).count() * percent // 100
    ranked = with_dense_key(rows, "rank", [fits.desc(), F.col("score").desc(), F.col("doc_id"), F.col("weight")])
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that are drawn; rows that share an id stay or go together."""
    key = fresh("drawn_id", docs)
    drawn = draw(docs, target, doc_id=doc_id, **options).where("rank IS NOT NULL").select(F.col("doc_id").alias(key))
    return docs.join(drawn, docs[doc_id].eqNullSafe(drawn[key]), "left_semi")


def document_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a tenth of all documents by their likeness to the benchmark texts."""
    drawn = draw(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
