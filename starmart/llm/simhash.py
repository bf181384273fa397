"""Near-duplicate groups from SimHash fingerprints, found with deletion-variant signatures.

A fingerprint has 64 bits.  To find every pair that differs in at most two
bits, it is cut into two halves, fewer than the three that an exact match
would need: in one half such a pair differs by at most one bit.  Each half is
indexed under its 32 variants with one bit deleted, so the pair meets under an
equal key.  Rows with equal keys are then verified bit by bit.

Only distinct fingerprints are indexed, so copies of a text cost one entry.
Rows under one key are compared in blocks of numpy arrays, and what leaves a
task is one link from each fingerprint to the smallest of its local group,
never all pairs.  Crowded keys look up all 2,080 neighbours of a fingerprint
instead, which grows in proportion to the rows.

Null and empty texts have the fingerprint zero and link like any other.  Rows
that share a document id each get a row in the result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import fresh, map_arrow, read, saved
from starmart.operators.components import connected_components

SEED = 42
BITS = 64
#: Keys with more fingerprints than this look up neighbours instead of comparing rows.
CROWDED = 2048

_PREPARE = bytes.maketrans(bytes(range(65, 91)) + bytes(range(9, 14)), bytes(range(97, 123)) + b" " * 5)


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of one text: the majority of each bit over its word shingles' hashes."""
    words = text.encode().translate(_PREPARE).split(b" ")
    words = [w for w in words if w]
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    counts, n = np.zeros(BITS, np.int64), len(words) - k + 1
    for at in range(0, n, 1 << 16):  # long texts in blocks
        spans = zip(starts[at:min(n, at + (1 << 16))].tolist(), ends[at + k - 1:].tolist(), strict=False)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += bits.sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Columns ``doc_id`` and ``fingerprint``, the 64 bits as a signed long."""
    def scan(batches):
        for batch in batches:
            texts = batch.column(1)
            prints = np.array([fingerprint(x.as_py() or "", shingle) for x in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return map_arrow(docs.select(F.col(doc_id), F.col(text)), scan, f"doc_id {kind}, fingerprint long")


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member of each node's connected group."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _neighbour_masks(distance: int) -> np.ndarray:
    return np.array([sum(1 << b for b in bits) for d in range(1, distance + 1)
                     for bits in combinations(range(BITS), d)], np.uint64)


def _link(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows (sorted by key, then print) of equal key, at most one for each row."""
    edge = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(edge, len(keys)))
    lefts, rights = [], []
    crowded = np.repeat(sizes > CROWDED, sizes)
    for start, size in zip(edge[sizes > CROWDED], sizes[sizes > CROWDED], strict=True):
        own = prints[start:start + size]
        for mask in _neighbour_masks(distance):
            at = np.minimum(np.searchsorted(own, own ^ mask), size - 1)
            found = np.flatnonzero(own[at] == own ^ mask)
            lefts.append(start + found)
            rights.append(start + at[found])
    rows = np.flatnonzero(~crowded)
    keys, own = keys[rows], prints[rows]
    step = 1
    live = np.arange(max(0, len(rows) - step))
    while len(live):
        live = live[live + step < len(rows)]
        live = live[keys[live] == keys[live + step]]
        near = live[np.bitwise_count(own[live] ^ own[live + step]) <= distance]
        lefts.append(rows[near])
        rights.append(rows[near + step])
        step += 1
    left, right = np.concatenate([*lefts, [0]]).astype(np.int64), np.concatenate([*rights, [0]]).astype(np.int64)
    distinct, at = np.unique(prints, return_inverse=True)
    root = _roots(len(distinct), at[left], at[right])
    moved = np.flatnonzero(root != np.arange(len(distinct)))
    return distinct[moved], distinct[root[moved]]


def _verify(distance: int):
    def verify(batches):
        """Rows come sorted by key; the last key of a batch may go on in the next."""
        rest = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.append(rest[0], batch.column(0).to_numpy(zero_copy_only=False))
            prints = np.append(rest[1], batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64))
            cut = int(np.searchsorted(keys, keys[-1], "left")) if len(keys) else 0
            rest = keys[cut:], prints[cut:]
            yield from links(keys[:cut], prints[:cut])
        yield from links(*rest)

    def links(keys, prints):
        if len(keys) > 1:
            order = np.lexsort((prints, keys))
            a, b = _link(keys[order], prints[order], distance)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                                 names=["src", "dst"])
    return verify


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) that span every near pair.

    ``distance`` may be at most 3: with two halves, one then differs by at most one bit.
    """
    if not 0 <= distance <= 3:
        raise ValueError("two halves with one wildcard find pairs of up to three differing bits")
    bit = F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit")
    variants = prints.select("fingerprint").distinct().select("fingerprint", bit)
    # Without the deleted bit, the other 31 bits of its half and the position make the key.
    half = F.when(F.col("bit") < 32, F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).otherwise(
        F.shiftrightunsigned("fingerprint", 32))
    kept = half.bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, bit % 32)")))
    keyed = variants.select((F.expr("shiftleft(cast(bit AS long), 32)") + kept).alias("key"), "fingerprint")
    return map_arrow(keyed.repartition("key").sortWithinPartitions("key"), _verify(distance),
                     "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """Per document its fingerprint and the smallest document id of its group.

    Two documents belong to one group if a chain of documents joins them in
    which neighbours differ by at most ``distance`` bits.
    """
    prints = saved(fingerprints(docs, doc_id, text, shingle))
    links = saved(fingerprint_links(prints, distance))
    groups = connected_components(links.select(F.col("src").cast("string").alias("src"),
                                               F.col("dst").cast("string").alias("dst")))
    groups = groups.select(F.col("node").cast("long").alias("fingerprint"), "component")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint", "left")
    first = saved(first)
    linked = (first.where("component IS NOT NULL").groupBy("component")
              .agg(F.min("first").alias("component_id")))
    smallest = first.join(linked, "component", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(smallest, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
             distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Documents without an id are never near-duplicates of others here and all
    stay; rows that share an id are one document and stay together.
    """
    groups = near_duplicates(docs.where(F.col(doc_id).isNotNull()), doc_id, text, shingle, distance)
    name = fresh("dropped", docs)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(dropped, docs[doc_id] == dropped[name], "left_anti")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: fingerprint in hex and the smallest document id of its near-duplicate group."""
    groups = near_duplicates(read(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
