"""Repeated passages: find and remove every byte that lies in a long string which also starts elsewhere.

Suffix arrays of shards decide what repeats.  A shard has to hold all places of a
string, so texts are first cut into pieces by content.  Each string of ``length``
bytes belongs to the third of it that has the smallest hash, its core.  Equal
strings have equal cores, so they meet wherever they lie.  Strings in a row that
share a core's place make a piece.

* A core that occurs once repeats nothing; this settles most texts.
* A piece that occurs more than once repeats as a whole.
* Pieces that share only their core go to a shard.  Its suffix array and the common
  prefixes of neighbours tell which of their strings repeat.

A frequent passage in ever different surroundings can make many pieces around
one core.  Above ``SHARD`` bytes, such a group is cut again, with narrower pieces and
longer cores, until its parts fit or their strings are equal as a whole.  So no
group has to fit into one task, and none is dropped.

Null counts as an empty text.  Texts shorter than ``length`` are never touched.
Repeated rows count each time, so a long text that occurs twice is removed from both.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.frames import fresh, map_arrow, read, saved
from starmart.llm.suffixes import common_prefixes, suffix_array
from starmart.llm.words import byte_runs, slices

#: Bytes of different pieces around one core that one suffix array may take.
SHARD = 1 << 20

PIECE = pa.schema([("core", pa.int64()), ("piece", pa.int64()), ("owner", pa.int64()),
                   ("at", pa.int64()), ("strings", pa.int32()), ("ahead", pa.int32())])
PIECES = "core long, piece long, owner long, at long, strings int, ahead int"
SPANS = "owner long, start long, stop long"


def _hash(data: bytes | np.ndarray, seed: int = 0) -> int:
    """64 bits as a signed number."""
    return xxhash.xxh3_64_intdigest(data, seed) - (1 << 63)


def _cut(data: np.ndarray, offsets: np.ndarray, length: int):
    """Pieces of consecutive texts: text, first and last string, place and hash of the core."""
    width = length - length // 3 + 1  # places that a core can have in a string
    strings = np.maximum(np.diff(offsets) - length + 1, 0)
    if not strings.any():
        return [np.zeros(0, np.int64)] * 5
    hashes = byte_runs(data, length // 3)
    places = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    rows = np.full(-(-len(places) // width) * width, np.uint64(2**64 - 1))
    rows[:len(places)] = places
    rows = rows.reshape(-1, width)
    up = np.minimum.accumulate(rows, axis=1).ravel()
    down = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    owner = np.repeat(np.arange(len(strings)), strings)
    first = np.arange(len(owner)) + np.repeat(offsets[:-1] - (np.cumsum(strings) - strings), strings)
    core = (np.minimum(down[first], up[first + width - 1]) & np.uint64(2**32 - 1)).astype(np.int64)
    edges = np.flatnonzero(np.append(True, (core[1:] != core[:-1]) | (owner[1:] != owner[:-1])))
    last = np.append(edges[1:], len(owner)) - 1
    return owner[edges], first[edges], first[last], core[edges], hashes[core[edges]].view(np.int64)


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    """All pieces of ``docs``, which has ``owner`` and ``text``."""
    def cut(batches):
        for batch in batches:
            owners = batch.column(0).to_numpy()
            for row, data, offsets in slices(batch.column(1)):
                texts, first, last, core, key = _cut(data, offsets, length)
                hashes = [_hash(data[a:b + length]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(hashes, pa.int64()), pa.array(owners[row + texts]), pa.array(first - offsets[texts]),
                     pa.array((last - first + 1).astype(np.int32)), pa.array((core - first).astype(np.int32))], schema=PIECE)

    return map_arrow(docs, cut, PIECES)


def _narrower(found: DataFrame, length: int, width: int) -> DataFrame:
    """Pieces with their ``bytes`` cut where their strings' distance to the core passes a multiple of ``width``."""
    def cut(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                ahead, left = row["ahead"], row["strings"]
                while left:  # strings whose core lies at most ``ahead`` and at least ``low`` bytes in
                    low = ahead // width * width
                    take = min(left, ahead - low + 1)
                    start = row["ahead"] - ahead
                    shared = row["bytes"][start + ahead - low:row["ahead"] - low - width + 1 + length]
                    out.append((_hash(shared, low + width), _hash(row["bytes"][start:start + take - 1 + length]),
                                row["owner"], row["at"] + start, take, ahead))
                    ahead, left = ahead - take, left - take
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), PIECE, strict=True)]
                                             if out else [pa.array([], f.type) for f in PIECE], schema=PIECE)

    return map_arrow(found, cut, PIECES)


def repeated_strings(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """Per piece, the starts of its strings of ``length`` bytes that also start elsewhere in the pieces."""
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)  # no UTF-8 text holds this byte
    previous, common = common_prefixes(text, suffix_array(text))
    ends = np.cumsum([len(p) + 1 for p in pieces])
    starts = ends - [len(p) + 1 for p in pieces]
    found = np.flatnonzero((common >= length) & (previous >= 0))
    found = found[found + length < ends[np.searchsorted(ends, found, "right")]]  # not across two pieces
    found = np.unique(np.append(found, previous[found]))
    return [found[a:b] - start for start, a, b in zip(
        starts, np.searchsorted(found, starts), np.searchsorted(found, ends), strict=True)]


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by spans; touching spans join."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    new = np.flatnonzero(np.append(True, starts[1:] > stops[:-1])) if len(starts) else np.zeros(0, np.int64)
    return starts[new], stops[np.append(new[1:], len(starts)) - 1] if len(new) else stops


def _shards(length: int):
    """Spans of single pieces that repeat in part; rows come sorted by core."""
    def spans(group):
        for row, found in zip(group, repeated_strings([r["bytes"] for r in group], length), strict=True):
            if row["single"] and len(found):
                for start, stop in zip(*merged(found, found + length), strict=True):
                    yield row["owner"], row["at"] + int(start), row["at"] + int(stop)

    def batch_of(rows):
        return pa.RecordBatch.from_pylist([dict(zip(("owner", "start", "stop"), r, strict=True)) for r in rows],
                                          pa.schema([("owner", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())]))

    def search(batches):
        group, size, core = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if size > SHARD and row["core"] != core:
                    yield batch_of(spans(group))
                    group, size = [], 0
                core = row["core"]
                group.append(row)
                size += len(row["bytes"])
        if group:
            yield batch_of(spans(group))

    return search


def _with_bytes(found: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """``found`` with the bytes of each piece, read from one of the texts that it lies in."""
    wanted = found.groupBy("owner").agg(F.collect_list(F.struct(
        "core", "at", "strings", "ahead", "single")).alias("wanted")).withColumnRenamed("owner", "of")
    rows = docs.join(wanted, F.col("owner") == F.col("of")).select("owner", "text", "wanted")
    schema = "core long, at long, strings int, ahead int, single boolean, owner long, bytes binary"

    def take(batches):
        for batch in batches:
            seen = set()
            for owner, text, pieces in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if owner not in seen:
                    seen.add(owner)
                    raw = text.encode()
                    yield pa.RecordBatch.from_pylist(
                        [p | {"owner": owner, "bytes": raw[p["at"]:p["at"] + p["strings"] - 1 + length]} for p in pieces],
                        pa.schema([("core", pa.int64()), ("at", pa.int64()), ("strings", pa.int32()), ("ahead", pa.int32()),
                                   ("single", pa.bool_()), ("owner", pa.int64()), ("bytes", pa.binary())]))

    # Copies of a text give the same pieces; one of each stays.
    return map_arrow(rows, take, schema).groupBy("core", "owner", "at", "strings", "ahead", "single").agg(
        F.first("bytes").alias("bytes"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``owner``, ``start`` and ``stop`` (bytes) of repeated passages; ``docs`` has ``owner`` and ``text``."""
    docs = docs.where(F.octet_length("text") >= length)
    pieces, spans, width = _pieces(docs, length), None, 1 << length.bit_length()
    while True:
        pieces = saved(pieces)
        # Written first, so that the join can split the pieces of a frequent core over several tasks.
        often = saved(pieces.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"))
        pieces = saved(pieces.join(often, "core", "left_semi"))
        kinds = saved(pieces.groupBy("core", "piece").agg(
            F.count("*").alias("n"), F.min(F.struct("owner", "at", "strings", "ahead")).alias("place")))
        whole = pieces.join(kinds.where("n > 1").select("core", "piece"), ["core", "piece"], "left_semi")
        whole = whole.select("owner", F.col("at").alias("start"), (F.col("at") + F.col("strings") + length - 1).alias("stop"))
        mixed = kinds.groupBy("core").agg(
            F.sum(F.col("place.strings") + length).alias("size"), F.count("*").alias("kinds"), F.min("n").alias("least")
        ).where("kinds > 1 AND least = 1").select("core", "size")
        mixed = saved(kinds.join(mixed, "core").select("core", "place.*", (F.col("n") == 1).alias("single"), "size"))
        fits = _with_bytes(mixed.where(F.col("size") <= SHARD), docs, length)
        partial = map_arrow(fits.repartition("core").sortWithinPartitions("core"), _shards(length), SPANS)
        new = saved(whole.unionByName(partial))
        spans = new if spans is None else spans.unionByName(new)
        large = mixed.where(F.col("size") > SHARD)
        if large.isEmpty():
            return spans
        width = max(1, width // 8)  # at 1, the pieces of a core are equal strings
        pieces = _narrower(_with_bytes(large, docs, length), length, width)


def find_repeats(docs: DataFrame, text: str = "text", length: int = 400, name: str = "repeats") -> DataFrame:
    """``docs`` with one more column: start and end byte of each repeated run in turn."""
    key, of = fresh("text_key", docs), fresh("span_owner", docs)
    keyed = docs.withColumn(key, F.xxhash64(text))
    spans = repeated_spans(keyed.select(F.col(key).alias("owner"), F.col(text).alias("text")), length)
    spans = spans.groupBy(F.col("owner").alias(of)).agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias(name))
    found = keyed.join(spans, F.col(key) == F.col(of), "left").select(*[keyed[c] for c in docs.columns], name)

    def merge(batches):
        for batch in batches:
            runs = []
            for spans in batch.column(batch.num_columns - 1).to_pylist():
                ends = merged(np.array([s["start"] for s in spans or []], np.int64),
                              np.array([s["stop"] for s in spans or []], np.int64))
                runs.append(np.stack(ends, axis=1).ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(runs, pa.list_(pa.int64()))],
                                             names=batch.schema.names)

    return map_arrow(found, merge, T.StructType([*docs.schema, T.StructField(name, T.ArrayType(T.LongType()))]))


def kept_bytes(text: str | None, runs: list[int]) -> bytes:
    """What is left of a text's bytes without the runs."""
    raw = (text or "").encode()
    edges = [0, *runs, len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """``docs`` without repeated passages; a character that is cut in two goes as a whole."""
    found = find_repeats(docs, text, length, fresh("repeats", docs))
    at = docs.columns.index(text)

    def cut(batches):
        for batch in batches:
            columns = batch.columns[:-1]
            columns[at] = pa.array([t and kept_bytes(t, r).decode(errors="ignore") for t, r in zip(
                batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return map_arrow(found, cut, docs.schema)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its bytes, those in repeated passages, their runs, and a digest of the rest."""
    found = find_repeats(read(spark, sf_dir, "documents").select("doc_id", "text"))

    def digest(batches):
        for batch in batches:
            texts, runs = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len((t or "").encode()) for t in texts], pa.int64()),
                 pa.array([sum(r[1::2]) - sum(r[::2]) for r in runs], pa.int64()),
                 pa.array([len(r) // 2 for r in runs], pa.int64()),
                 pa.array([hashlib.sha256(kept_bytes(t, r)).hexdigest() for t, r in zip(texts, runs, strict=True)], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return map_arrow(found, digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
