"""Quality classifier: perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated trigram model with modified Kneser-Ney smoothing.
Its tokens are the common words of the trusted text; any other word stands for
its shape (letters, capitals, digits, symbols), and a word that repeats the one
before is a token of its own.  A third copy in a row is never learned and stays
an unseen token.  So shouting, symbol noise, word lists and
stuttering all look unlikely, while rare words of good prose don't.

Tokens are numbered, and one 64-bit key holds up to three numbers.  A key's leading
numbers are its context and its trailing ones the n-gram of the order below, so
counts, continuation counts and context weights are grouped sums over keys
alone.  The count tables are then cut into shards by key and broadcast; their size is
bounded, because at most ``SAMPLE_DOCS`` trusted documents with ``SAMPLE_WORDS``
words in total train the model, each with its whole text.  The n-grams of each
document join the shards where the document lies, so no text is shuffled.

A document is rejected if its perplexity lies above the ``KEEP`` quantile of
trusted documents in its language.  Null and empty texts have perplexity 1 and
are kept, as is every language without trusted documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import fresh, map_arrow, read, saved, small_side
from starmart.llm.words import Table, Words, find, mix, slices

#: Bounds of the sample that trains the model.  A text with more than a twentieth of these words is left out.
SAMPLE_DOCS, SAMPLE_WORDS = 5_000, 3_000_000
#: Words seen at least this often in the sample are tokens of their own.
COMMON = 5
#: Part of the trusted documents of a language that the threshold keeps.
KEEP = 0.995
#: N-grams in one broadcast shard.
SHARD = 1 << 20

_LOWER, _UPPER, _DIGIT, _MARK, _SYMBOL = 1, 2, 4, 8, 16
_KINDS = np.full(256, _LOWER, np.uint8)  # other characters count as letters
_KINDS[:0x80] = _SYMBOL
_KINDS[[*range(0x00, 0x21)]] = 0
_KINDS[[*b".,;:?!'\"()-"]] = _MARK
_KINDS[0x30:0x3A] = _DIGIT
_KINDS[0x41:0x5B] = _UPPER
_KINDS[0x61:0x7B] = _LOWER
#: Token numbers: three marks, then word shapes, then common words; each has 21 bits.
BITS = 21
_START, _REPEAT, _STUTTER, _SHAPE = (np.uint64(k) for k in (1, 2, 3, 4))
_WORD = _SHAPE + np.uint64(1 << 15)


class Shard:
    """A table by n-gram that travels compressed; each worker unpacks it once.

    Sorted keys are close to each other, and alike bytes lie side by side, so a
    row takes a few bytes on each executor's disk.
    """

    def __init__(self, keys: np.ndarray, *columns: np.ndarray):
        order = np.argsort(keys)
        self.packed = [self._pack(np.diff(keys[order], prepend=np.uint64(0))), *(self._pack(c[order]) for c in columns)]
        self.unpacked = None

    @staticmethod
    def _pack(values: np.ndarray) -> tuple[str, bytes]:
        planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
        return values.dtype.str, zstandard.compress(planes.tobytes())

    @staticmethod
    def _unpack(kind: str, data: bytes) -> np.ndarray:
        planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
        return np.ascontiguousarray(planes.T).view(kind).ravel()

    def table(self) -> Table:
        if self.unpacked is None:
            gaps, *columns = (self._unpack(*p) for p in self.packed)
            self.unpacked = Table(mix(np.cumsum(gaps, dtype=np.uint64)), *columns)
        return self.unpacked


@dataclass
class Model:
    common: object  # broadcast Table of common words
    counts: list  # broadcast shards: discounted count of each n-gram
    contexts: list  # broadcast shards: share and weight of each context
    share: float  # one over the number of distinct bigrams, the count behind single tokens
    unseen: float  # probability of a token that the sample lacks


def _tokens(words: Words, common: Table) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers with two start tokens before each text, and the index of each text's first token."""
    ids = common.rows(words.hashes).astype(np.int64)
    if len(ids):
        kinds = _KINDS[words.data].astype(np.int64)
        shape = np.bitwise_or.reduceat(kinds, words.starts)
        edges = kinds[words.starts] << 5 | kinds[words.ends - 1] << 10
        ids = np.where(ids < 0, int(_SHAPE) + (shape | edges), int(_WORD) + ids)
        again = np.append(False, words.hashes[1:] == words.hashes[:-1])
        again[words.bounds[:-1][words.counts > 0]] = False
        ids[again] = _REPEAT
        ids[again & np.append(False, again[:-1])] = _STUTTER
    firsts = words.bounds[:-1]
    return np.insert(ids.astype(np.uint64), np.repeat(firsts, 2), _START), firsts + 2 * np.arange(1, len(firsts) + 1)


def _grams(ids: np.ndarray, length: int) -> np.ndarray:
    """One key for every run of ``length`` tokens."""
    out = ids[:max(0, len(ids) - length + 1)]
    for k in range(1, length):
        out = out << np.uint64(BITS) | ids[k:k + len(out)]
    return out


def _discounts(rows: DataFrame, count: str) -> list[float]:
    """Discounts of counts 1, 2 and above, from how many n-grams have each count."""
    n = rows.agg(*[F.count_if(F.col(count) == k) for k in range(1, 5)]).first()
    base = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    cuts = [k - (k + 1) * base * n[k] / n[k - 1] if n[k - 1] else 0 for k in (1, 2, 3)]
    return [cut if cut > 0 else 0.5 * k for k, cut in enumerate(cuts, 1)]  # every context leaves something to new tokens


def _smoothed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Discounted counts of n-grams, and what their contexts pass on to the lower order.

    ``rows`` has ``gram``, ``context`` and ``n``.  A context's ``share`` is one
    over its count, its ``weight`` the discounts taken as a part of the count.
    """
    discounts = _discounts(rows, "n")
    cut = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
    contexts = rows.groupBy("context").agg((1 / F.sum("n")).cast("float").alias("share"),
                                           (F.sum(cut) / F.sum("n")).cast("float").alias("weight"))
    return rows.select("gram", (F.col("n") - cut).cast("float").alias("count")), contexts


def _shards(rows: DataFrame) -> list:
    """Rows broadcast as tables of about ``SHARD`` rows, by the last bits of all tokens of their first column."""
    rows = saved(rows)
    key, *columns = rows.columns
    shards = 1 << (rows.count() // SHARD).bit_length()
    tokens = F.col(key).bitwiseXOR(F.shiftright(key, BITS)).bitwiseXOR(F.shiftright(key, 2 * BITS))
    out = []
    for shard in range(shards):
        table = rows.where(tokens.bitwiseAND(F.lit(shards - 1)) == shard).toArrow()
        keys, *values = (table.column(c).to_numpy() for c in (key, *columns))
        out.append(rows.sparkSession.sparkContext.broadcast(Shard(keys.view(np.uint64), *values)))
    return out


def train(texts: DataFrame) -> Model:
    """Fit the model to the column ``text``, all of it; the caller bounds the sample."""
    context = texts.sparkSession.sparkContext

    def words(batches):
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                keys, n = np.unique(find(data, offsets).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    often = map_arrow(texts, words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON)
    often = np.array([r.key for r in often.collect()], np.int64).view(np.uint64)
    common = context.broadcast(Table(often))

    def trigrams(batches):
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                ids, _ = _tokens(find(data, offsets), common.value)
                real = (ids[2:] != _START) & (ids[2:] != _STUTTER)
                keys, n = np.unique(_grams(ids, 3)[real], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["gram", "n"])

    def suffixes(rows, length):
        """Below the highest order, an n-gram counts once for each different token before it."""
        last = F.col("gram").bitwiseAND(F.lit((1 << length * BITS) - 1))
        return saved(rows.groupBy(last.alias("gram")).agg(F.count("*").alias("n")))

    three = saved(map_arrow(texts, trigrams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))
    two = suffixes(three, 2)
    one = suffixes(two, 1)
    three, two, one = (rows.withColumn("context", F.shiftright("gram", BITS)) for rows in (three, two, one))
    (counts, contexts), (counts2, contexts2), (counts1, whole) = map(_smoothed, (three, two, one))
    top = whole.first()
    return Model(common, _shards(counts.unionByName(counts2).unionByName(counts1)),
                 _shards(contexts.unionByName(contexts2)),
                 top.share if top else 0.0, (top.weight if top else 1.0) / (one.count() + 1))


def _join(shards: list[Table], keys: np.ndarray, *missing: float) -> list[np.ndarray]:
    """The columns of the sharded table for each key; ``missing`` where it has no such row."""
    out = [np.full(len(keys), value, np.float32) for value in missing]
    shard = (keys ^ keys >> np.uint64(BITS) ^ keys >> np.uint64(2 * BITS)) & np.uint64(len(shards) - 1)
    for k, table in enumerate(shards):
        own = np.flatnonzero(shard == k)
        rows = table.rows(mix(keys[own]))
        hit = rows >= 0
        for column, values in zip(out, table.columns, strict=True):
            column[own[hit]] = values[rows[hit]]
    return out


def perplexities(docs: DataFrame, model: Model, text: str = "text", *keep: str | Column) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``n_words`` and ``perplexity`` of each text."""
    def score(batches):
        common = model.common.value
        counts, contexts = ([s.value.table() for s in shards] for shards in (model.counts, model.contexts))
        for batch in batches:
            lengths, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, data, offsets in slices(batch.column(batch.num_columns - 1)):
                words = find(data, offsets)
                ids, firsts = _tokens(words, common)
                one, two, three = (_grams(ids, n) for n in (1, 2, 3))
                # Each order adds its discounted count to the share that its context leaves the order below.
                p = _join(counts, one, 0)[0] * model.share + model.unseen
                for grams, below in ((two, one), (three, two)):
                    share, weight = _join(contexts, below[:-1], 0, 1)
                    p = _join(counts, grams, 0)[0] * share + weight * p[1:]
                logs = np.log10(p)
                sums = np.append(0, np.cumsum(logs, dtype=np.float64))
                ends = firsts + words.counts - 2
                total = sums[ends] - sums[firsts - 2]
                lengths.append(words.counts)
                scores.append(10 ** (-total / np.maximum(words.counts, 1)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate(lengths)), pa.array(np.concatenate(scores))],
                names=[*batch.schema.names[:-1], "n_words", "perplexity"])

    rows = docs.select(*keep, F.col(text))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return map_arrow(rows, score, f"{kept}, n_words long, perplexity double")


def _whole_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The texts of the ``chosen`` ids that fit into ``SAMPLE_WORDS``, in the order of the ids' hashes.

    A text that would take more than a twentieth of that by itself is left
    out, so one long text never keeps others from training.
    """
    texts = saved(docs.join(F.broadcast(chosen), "trusted_id").groupBy("trusted_id").agg(F.min("text").alias("text")))
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
    lengths = texts.select("trusted_id", words.alias("words")).where(words <= SAMPLE_WORDS // 20)
    rows = lengths.orderBy(F.xxhash64("trusted_id"), "trusted_id").collect()  # at most SAMPLE_DOCS
    fits = int(np.searchsorted(np.cumsum([r.words for r in rows]), SAMPLE_WORDS, "right"))
    kept = docs.sparkSession.createDataFrame([(r.trusted_id,) for r in rows[:fits]], chosen.schema)
    return texts.join(F.broadcast(kept), "trusted_id").select("text")


def judge(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text",
          lang: str = "lang", keep: float = KEEP) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``accepted``.

    ``trusted`` has the ids of trusted documents in its column ``doc_id``.  A
    bounded sample of half of them trains the model; all others set the thresholds.
    """
    trusted = trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id IS NOT NULL").distinct()
    learned = F.pmod(F.xxhash64("trusted_id"), F.lit(2)) == 0
    chosen = saved(trusted.where(learned).orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(SAMPLE_DOCS))
    model = train(_whole_texts(docs.select(F.col(doc_id).alias("trusted_id"), F.col(text).alias("text")), chosen))
    scores = saved(perplexities(docs, model, text, F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang")))
    judges = scores.join(trusted.join(chosen, "trusted_id", "left_anti"), F.col("doc_id") == F.col("trusted_id"))
    levels = judges.where("n_words > 0").groupBy(F.col("lang").alias("of")).agg(
        F.percentile_approx("perplexity", keep, 10_000).alias("threshold"))
    found = scores.join(small_side(levels), F.col("lang").eqNullSafe(F.col("of")), "left")
    accepted = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)) | (F.col("n_words") == 0)
    return found.select("doc_id", "lang", "n_words", "perplexity", "threshold", accepted.alias("accepted"))


def accept(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that the classifier rejects; rows without an id stay."""
    name = fresh("rejected", docs)
    rejected = judge(docs, trusted, doc_id, **options).where("NOT accepted AND doc_id IS NOT NULL")
    rejected = small_side(rejected.select(F.col("doc_id").alias(name)).distinct())
    return docs.join(rejected, docs[doc_id] == rejected[name], "left_anti")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all documents by the text of those that are labelled good."""
    return judge(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels").where("quality = 1"))
