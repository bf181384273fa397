"""Token archive: texts as token ids, entropy-coded in segments that decode in parallel.

Documents are dealt out by ranges of the order key and sorted inside each
range.  A task tokenises its range, cuts the ids into segments of whole
documents and codes each with its own static frequency table (``rans``).  An
archive is a folder of Parquet files with one row for each segment: the ids and
lengths of its documents, the table, and the coded blocks with checkpoints and
checksums.  Spark commits the files, so a lost task leaves none behind, and the
folder may lie in any store that Spark writes.

Null texts count as empty and keep their end id.  A null order key comes
first; equal keys are ordered by text.  Rows that share a document id are
archived each for itself.  A document is never split over segments.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import rans
from starmart.llm.frames import default_tokenizer, map_arrow, new_folder, read
from starmart.llm.words import Memo, find, slices

#: A segment is closed once it holds this many ids.
SEGMENT = 1 << 21

_BINARY = {"symbols": np.uint32, "frequencies": np.uint32, "states": np.uint64, "offsets": np.int64,
           "checksums": np.uint32, "words": np.uint32}
SCHEMA = ("part int, start long, n_ids long, doc_ids array<long>, lengths array<int>, "
          + ", ".join(f"{name} binary" for name in _BINARY))

_memos: dict[str, Memo] = {}


def word_ids(path: str) -> Memo:
    """A worker's memory of the ids that the tokenizer file gives to each distinct word."""
    if path not in _memos:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker on each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)

        def compute(words: list[bytes]) -> list[list[int]]:
            texts = [w.decode() for w in words]
            return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        _memos[path] = Memo(compute)
    return _memos[path]


def tokenize(column: pa.Array, memo: Memo, end_id: int | None):
    """Ids of runs of texts of a text column, and how many each text has."""
    for _, data, offsets in slices(column):
        words = find(data, offsets, kinds=True)
        ids, lengths = memo.encode(words)
        ends = np.append(0, np.cumsum(lengths))[words.bounds]
        counts = np.diff(ends)
        if end_id is not None:
            ids, counts = np.insert(ids, ends[1:], end_id), counts + 1
        yield ids, counts


def _encoder(tokenizer: str, end_id: int | None, segment: int) -> Callable:
    def encode(batches):
        memo, part, start = word_ids(tokenizer), TaskContext.get().partitionId(), 0
        ids, lengths, names, held = [], [], [], 0

        def row():
            coded = rans.encode(np.concatenate(ids))
            values = [[part], [start], [coded.count], [pa.concat_arrays(names)], [np.concatenate(lengths)]]
            values += [[np.ascontiguousarray(getattr(coded, name)).tobytes()] for name in _BINARY]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, kind) for v, kind in zip(values, _types(), strict=True)], names=_names())

        for batch in batches:
            at = 0
            for new, counts in tokenize(batch.column(1), memo, end_id):
                ids.append(new)
                lengths.append(counts)
                names.append(batch.column(0).slice(at, len(counts)))
                at, held = at + len(counts), held + len(new)
                if held >= segment:
                    yield row()
                    start += held
                    ids, lengths, names, held = [], [], [], 0
        if names:
            yield row()
    return encode


def _types() -> list[pa.DataType]:
    return [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()),
            *[pa.binary()] * len(_BINARY)]


def _names() -> list[str]:
    return ["part", "start", "n_ids", "doc_ids", "lengths", *_BINARY]


def write_archive(docs: DataFrame, path: str, tokenizer: str, order: Column | str = "doc_id",
                  doc_id: str = "doc_id", text: str = "text", end_id: int | None = 2,
                  segment: int = SEGMENT) -> None:
    """Tokenise all texts in the order of ``order`` and write them to the folder ``path``.

    ``tokenizer`` is a file of the tokenizers library whose pre-tokens never
    reach across white space or from ASCII letters into punctuation.  Each
    document ends with ``end_id``, if one is given.
    """
    key = F.col(order) if isinstance(order, str) else order
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), key.alias("place"))
    ranges = rows.repartitionByRange("place").sortWithinPartitions("place", "text")
    map_arrow(ranges.select("doc_id", "text"), _encoder(tokenizer, end_id, segment), SCHEMA).write.parquet(path)


def _decoder(digest: bool) -> Callable:
    kind = pa.int64() if digest else pa.list_(pa.int64())

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                parts = {name: np.frombuffer(row[name], kind) for name, kind in _BINARY.items()}
                parts["states"] = parts["states"].reshape(-1, rans.LANES)
                ids = rans.decode(rans.Segment(row["n_ids"], **parts))
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                spans = zip(starts, ends, strict=True)
                values = [zlib.crc32(ids[a:b].astype("<u4")) if digest else ids[a:b].astype(np.int64) for a, b in spans]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["start"] + starts), pa.array(ends - starts), pa.array(values, kind)],
                    names=["part", "doc_id", "start", "n_tokens", "value"])
    return decode


def read_archive(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """Documents of an archive: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    With ``digest``, ``ids_crc32`` stands in for ``ids``: the CRC-32 of the ids as
    little-endian unsigned 32-bit numbers.
    """
    coded = spark.read.parquet(path)
    # One number for each task that wrote: how many ids come before its range.
    totals = sorted((r[0], r[1]) for r in coded.groupBy("part").agg(F.sum("n_ids")).collect())
    before = np.cumsum([0, *(n for _, n in totals)]).tolist()
    bases = spark.createDataFrame([(p, b) for (p, _), b in zip(totals, before, strict=False)],
                                  "part int, base long")
    value = "long" if digest else "array<long>"
    rows = map_arrow(coded, _decoder(digest), f"part int, doc_id long, start long, n_tokens long, value {value}")
    return rows.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens",
        F.col("value").alias("ids_crc32" if digest else "ids"))


def archived_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all documents in the order of their ids and report what the files hold of each."""
    path = new_folder(spark, "token-archive")
    write_archive(read(spark, sf_dir, "documents"), path, default_tokenizer("word_bpe_49k.json"))
    return read_archive(spark, path, digest=True)
