"""Benchmark decontamination: find and remove passages of test items in training text.

Every run of ``window`` words of a test item is a window; an item with fewer
words is one window as a whole.  The windows are broadcast as sorted hash
arrays.  Documents are scanned where they lie: their word windows are looked
up, and each hit is verified word by word before it counts.  Nothing is
shuffled.  A test set above ``part_bytes`` is broadcast in several parts, one
scan after the other, so the size of a broadcast has a fixed bound.

Null texts have no words and are never hit; an item without words has no
window; a null item id reads as an empty one; repeated rows are judged each
for itself; other columns pass through, whatever their names.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.frames import fresh, map_arrow, read, saved
from starmart.llm.words import PUNCTUATION, Words, buffers, find, slices

OVERLAP = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                    ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


class WindowIndex:
    """Windows of test items by length: sorted hashes, item and words of each."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.ids = [name for name, _ in items]
        words = find(*buffers(pa.array([text for _, text in items], pa.string())), PUNCTUATION)
        counts = words.counts
        found = defaultdict(list)
        for length in {window} | {int(n) for n in counts[(counts > 0) & (counts < window)]}:
            first, hashes = words.windows(length)
            owner = words.owners()[first]
            fits = counts[owner] == length if length < window else slice(None)
            found[length] = [hashes[fits], owner[fits], first[fits]]
        self.words, self.tables, self.flags = words, {}, {}
        for length, (hashes, owner, first) in found.items():
            order = np.argsort(hashes, kind="stable")
            self.tables[length] = hashes[order], owner[order], first[order]
            self.flags[length] = np.zeros(1 << 20, bool)
            self.flags[length][hashes >> np.uint64(44)] = True

    def matches(self, words: Words, length: int):
        """Verified hits: first word in ``words``, and the item."""
        first, hashes = words.windows(length)
        table, owner, origin = self.tables[length]
        maybe = np.flatnonzero(self.flags[length][hashes >> np.uint64(44)])
        left = np.searchsorted(table, hashes[maybe], "left")
        right = np.searchsorted(table, hashes[maybe], "right")
        for k in np.flatnonzero(right > left):
            at = int(first[maybe[k]])
            here = [words.text(at + j).lower() for j in range(length)]
            known = {}
            for row in range(left[k], right[k]):
                start = int(origin[row])
                same = known.get(owner[row])
                if not same:
                    known[owner[row]] = here == [self.words.text(start + j).lower() for j in range(length)]
            for item, same in known.items():
                if same:
                    yield at, int(item)


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _scan(index, column: int):
    """Batches with their last column, the overlap so far, brought up to date."""
    def scan(batches):
        tests = index.value
        for batch in batches:
            so_far = batch.column(batch.num_columns - 1).to_pylist()
            for row, data, offsets in slices(batch.column(column)):
                words = find(data, offsets, PUNCTUATION)
                hits, items = defaultdict(list), defaultdict(set)
                for length in tests.tables:
                    for at, item in tests.matches(words, length):
                        text = int(np.searchsorted(words.bounds, at, "right")) - 1
                        hits[text].append((int(words.starts[at] - offsets[text]),
                                           int(words.ends[at + length - 1] - offsets[text])))
                        items[text].add(tests.ids[item])
                for text, n in enumerate(words.counts):
                    so_far[row + text]["n_words"] = int(n)
                for text, new in hits.items():
                    old = so_far[row + text]
                    spans = _merge([*zip(old["spans"][::2], old["spans"][1::2], strict=True), *new])
                    own = words.starts[words.bounds[text]:words.bounds[text + 1]] - offsets[text]
                    old["n_hit"] = sum(int(np.searchsorted(own, b) - np.searchsorted(own, a)) for a, b in spans)
                    old["spans"] = [x for span in spans for x in span]
                    old["items"] = sorted({*old["items"], *items[text]})
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(so_far, _ARROW)], names=batch.schema.names)
    return scan


def find_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = 10, part_bytes: int = 16 << 20,
                 name: str = "overlap") -> DataFrame:
    """``docs`` with one more column, ``name``: what each text shares with the test items.

    The column holds the number of words, the number of words inside hits, the
    hit passages as start and end byte offsets in turn, and the items found.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                             F.coalesce(F.col(item_text), F.lit("")).alias("words"))
    size = tests.agg(F.coalesce(F.sum(F.octet_length("words")), F.lit(0))).first()[0]
    parts = -(-max(size, 1) // part_bytes)
    part = F.pmod(F.xxhash64("id", "words"), F.lit(parts))
    empty = F.struct(F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                     F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"))
    out = docs.select("*", empty.alias(name))
    schema = T.StructType([*docs.schema, T.StructField(name, OVERLAP)])
    for k in range(parts):
        rows = [(r.id, r.words) for r in tests.where(part == k).collect()]
        index = spark.sparkContext.broadcast(WindowIndex(rows, window))
        out = map_arrow(out if not k else saved(out), _scan(index, docs.columns.index(text)), schema)
    return out


def remove_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                   whole: bool = True, **options) -> DataFrame:
    """``docs`` without the passages of test items, or without the documents that hold one.

    With ``whole`` false, the hit passages are cut out of the text, and each
    leaves one space; all other bytes stay as they were.
    """
    name = fresh("overlap", docs)
    found = find_overlap(docs, benchmark, text, name=name, **options)
    if whole:
        return found.where(F.col(name)["n_hit"] == 0).drop(name)

    at = docs.columns.index(text)

    def cut(batches):
        for batch in batches:
            texts, spans = batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).field("spans").to_pylist()
            for k, cuts in enumerate(spans):
                if cuts:
                    raw = texts[k].encode()
                    edges = [0, *cuts, len(raw)]
                    texts[k] = b" ".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return map_arrow(found, cut, docs.schema)


def document_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found."""
    found = find_overlap(read(spark, sf_dir, "documents").select("doc_id", "text"), read(spark, sf_dir, "benchmark"))
    hit = F.col("overlap")
    return found.select(
        "doc_id", hit["n_words"].alias("n_words"), hit["n_hit"].alias("n_hit"),
        F.size(hit["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(hit["items"]), ","), 256).alias("items_sha256"),
        (hit["n_hit"] > 0).alias("contaminated"), hit["items"].alias("items"))
