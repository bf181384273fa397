"""Hidden Markov language model: exact likelihood of whole texts.

A state emits a symbol: one of the most common words, or the class of a rarer
word, which follows from its last letters.  The word itself then follows from
its count within the class, so every word of the corpus keeps a probability of
its own, while the tables that the states need stay bounded.  All words that
training never saw share one count in their class.

Baum-Welch trains the states.  Each round, every task runs the forward-backward
recursion over windows of its training texts and returns expected counts; Spark
sums them over all partitions.  Scoring runs the scaled forward recursion over
whole texts.  Counts of common words are broadcast; all other words of a text
are joined with the corpus counts by key.

Null and empty texts consist of the end token alone.  Rows are scored each for
itself, whatever ids they share; a null id is never held out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import map_arrow, read, saved
from starmart.llm.words import Table, Words, find, mix, slices

STATES = 12
#: Common words that are symbols of their own, and classes of all other words.
COMMON, CLASSES = 4096, 1024
#: Common words whose counts are broadcast.
HEAD = 1 << 18
#: Tokens in a training window.
WINDOW = 64
#: Documents and rounds that give the states a start, and rounds over all training text.
SEED_DOCS, SEED_ROUNDS, ROUNDS = 600, 25, 2

_END = mix(np.array([5], np.uint64))  # the end token, as a word hash
_LETTERS = np.arange(256, dtype=np.uint64)
_LETTERS[65:91] += np.uint64(32)  # A-Z count as a-z, as in the hashes, so that a word has one class


@dataclass
class States:
    """First state by kind of window (inner, opening), transitions, and emissions by symbol."""

    first: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of all words with one end token after each text, and the texts' bounds."""
    last = _LETTERS[words.data[words.ends - 1]]
    before = _LETTERS[words.data[np.maximum(words.ends - 2, words.starts)]]
    kinds = (mix(last << np.uint64(8) | before) % np.uint64(CLASSES)).astype(np.int32)
    ends = words.bounds[1:]
    return (np.insert(words.hashes, ends, _END[0]), np.insert(kinds, ends, 0),
            words.bounds + np.arange(len(words.bounds)))


def forward(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, states: States,
            opening: np.ndarray, keep: bool = False):
    """Natural log-likelihood of each sequence; with ``keep``, also the scaled forward messages.

    Sequences must come longest first: all are moved on by one symbol at a time.
    """
    logs, kept, scales = np.zeros(len(starts)), [], []
    message = None
    alive = len(starts) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), "right")
    for step, n in enumerate(alive):
        prior = states.first[opening] if message is None else message[:n] @ states.moves
        message = prior * states.emits[symbols[starts[:n] + step]]
        scale = message.sum(1)
        message /= scale[:, None]
        logs[:n] += np.log(scale)
        if keep:
            kept.append(message)
            scales.append(scale)
    return (logs, kept, scales) if keep else logs


def expected(symbols: np.ndarray, bounds: np.ndarray, states: States) -> States:
    """Expected counts of first states, moves and emissions over windows of the texts."""
    counts = np.diff(bounds)
    windows = -(-counts // WINDOW)
    place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = np.repeat(bounds[:-1], windows) + place * WINDOW
    lengths = np.minimum(WINDOW, np.repeat(bounds[1:], windows) - starts)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, opening = starts[order], lengths[order], (place[order] == 0).astype(np.int64)
    _, messages, scales = forward(symbols, starts, lengths, states, opening, keep=True)
    moves = np.zeros_like(states.moves)
    shares, at = [], []
    back = None
    for step in range(len(messages) - 1, -1, -1):
        n = len(messages[step])
        beta = np.ones((n, len(moves)))
        if back is not None:
            moves += messages[step][:len(back)].T @ back
            beta[:len(back)] = back @ states.moves.T
        here = starts[:n] + step
        shares.append(messages[step] * beta)
        at.append(symbols[here])
        back = states.emits[at[-1]] * beta / scales[step][:, None]
    share, at = np.concatenate(shares), np.concatenate(at)
    first = np.array([shares[-1][opening == k].sum(0) for k in (0, 1)])
    emits = np.stack([np.bincount(at, share[:, k], len(states.emits)) for k in range(len(moves))], 1)
    return States(first, moves * states.moves, emits)


def estimate(counts: States) -> States:
    """Parameters from expected counts; every event keeps a small count of its own."""
    first, moves, emits = counts.first + 0.1, counts.moves + 0.1, counts.emits + 0.01
    return States(first / first.sum(1, keepdims=True), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def _seed(texts: list[str | None], symbol, size: int) -> States:
    """States fitted to a few texts from a random start that is the same each time."""
    parts = [tokens(find(data, offsets)) for _, data, offsets in slices(pa.array(texts, pa.string()))]
    parts = [(symbol(hashes, kinds), bounds) for hashes, kinds, bounds in parts]
    often = sum((np.bincount(s, minlength=size) for s, _ in parts), np.zeros(size)) + 0.01
    random = np.random.default_rng(7)
    states = estimate(States(np.ones((2, STATES)), np.ones((STATES, STATES)) + 5 * np.eye(STATES),
                             often[:, None] * random.gamma(1.0, 1.0, (size, STATES))))
    for _ in range(SEED_ROUNDS if parts else 0):
        found = [expected(s, bounds, states) for s, bounds in parts]
        states = estimate(States(*(sum(getattr(f, x) for f in found) for x in ("first", "moves", "emits"))))
    return states


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its hash), ``kind`` and ``n`` of every distinct token in the column ``text``."""
    def count(batches):
        for batch in batches:
            parts = [tokens(find(data, offsets))[:2] for _, data, offsets in slices(batch.column(0))]
            if parts:
                hashes, kinds = (np.concatenate(x) for x in zip(*parts, strict=True))
                words, at, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(kinds[at]), pa.array(n)],
                                                 names=["word", "kind", "n"])

    return map_arrow(texts.select("text"), count, "word long, kind int, n long").groupBy("word", "kind").agg(
        F.sum("n").alias("n"))


def _head(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``HEAD`` of the most common words, their classes and counts, most common first."""
    step = F.floor(8 * F.log2("n")).cast("int")  # a few hundred steps of counts
    room, least = HEAD, 0
    for level, words in sorted(counts.groupBy(step).count().collect(), reverse=True):
        room -= words
        if room < 0:
            least = level + 1
            break
    head = counts.where(step >= least).toArrow()
    words, kinds, often = (head.column(c).to_numpy() for c in ("word", "kind", "n"))
    order = np.lexsort((words, -often))
    return words[order], kinds[order], often[order]


def _train_round(texts: DataFrame, symbol, states: States) -> States:
    """One Baum-Welch round over all texts: expected counts of each task, summed by Spark."""
    context = texts.sparkSession.sparkContext
    now, find_symbol = context.broadcast(states), symbol
    names = [f"s{k}" for k in range(STATES)]

    def run(batches):
        total = None
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                hashes, kinds, bounds = tokens(find(data, offsets))
                found = expected(find_symbol(hashes, kinds), bounds, now.value)
                found = np.concatenate([found.first, found.moves, found.emits])
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())],
                                             names=["row", *names])

    rows = map_arrow(texts.select("text"), run, "row long, " + ", ".join(f"{n} double" for n in names))
    found = rows.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).collect()  # a row for each symbol
    if not found:
        return states
    table = np.zeros((len(found), STATES))
    for row, *values in found:
        table[row] = values
    return estimate(States(table[:2], table[2:2 + STATES], table[2 + STATES:]))


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows of ``docs`` that aren't ``held_out`` and score every row.

    Logarithms have base 10.  ``base_score`` is the text's probability under
    single-token counts with one added, ``score`` under the hidden Markov model.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = rows.where("NOT held_out").select("doc_id", "text")
    counts = saved(count_words(texts))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, kinds, often = _head(counts)
    table = spark.sparkContext.broadcast(Table(words.view(np.uint64), often, np.minimum(np.arange(len(often)), COMMON)))
    # Words and distinct words of each class, without those that are symbols themselves.
    mass, kinds_of = np.zeros(CLASSES), np.zeros(CLASSES)
    for kind, n, v in counts.groupBy("kind").agg(F.sum("n"), F.count("*")).collect():
        mass[kind], kinds_of[kind] = n, v
    np.subtract.at(mass, kinds[:COMMON], often[:COMMON])
    np.subtract.at(kinds_of, kinds[:COMMON], 1)
    class_size = mass + kinds_of + 1

    def symbol(hashes, kinds):
        found = table.value.rows(hashes)
        rank = np.where(found >= 0, table.value.columns[1][found] if len(often) else 0, COMMON)
        return np.where(rank < COMMON, rank, COMMON + kinds)

    chosen = texts.select(F.col("doc_id").alias("chosen")).orderBy(F.xxhash64("chosen"), "chosen").limit(SEED_DOCS)
    sample = texts.join(F.broadcast(chosen.distinct()), F.col("doc_id").eqNullSafe(F.col("chosen"))).orderBy(
        "doc_id", "text").select("text").collect()
    states = _seed([r.text for r in sample], symbol, COMMON + CLASSES)
    for _ in range(ROUNDS):
        states = _train_round(texts, symbol, states)
    model, size = spark.sparkContext.broadcast(states), total + distinct + 1

    def score(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            if not batch.num_rows:
                continue
            parts, offset = [], 0
            for _, data, offsets in slices(batch.column(1)):
                hashes, kinds, bounds = tokens(find(data, offsets))
                parts.append((hashes, kinds, bounds[:-1] + offset))
                offset += len(hashes)
            hashes, kinds, starts = (np.concatenate(x) for x in zip(*parts, strict=True))
            lengths = np.diff(np.append(starts, offset))
            symbols = symbol(hashes, kinds)
            order = np.argsort(-lengths, kind="stable")
            logs = np.zeros(len(starts))
            logs[order] = forward(symbols, starts[order], lengths[order], model.value, np.ones(len(starts), np.int64))
            found = table.value.rows(hashes)
            known = found >= 0
            n = np.where(known, table.value.columns[0][found] if len(often) else 0, 0)
            within = np.where(known & (symbols >= COMMON), np.log10((n + 1) / class_size[kinds]), 0.0)
            sums = [np.add.reduceat(x, starts) for x in
                    (known.astype(np.int64), np.where(known, np.log10((n + 1) / size), 0.0), within)]
            ids = row + np.arange(len(starts))
            nothing = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), batch.column(0), batch.column(2), pa.array(lengths), pa.array(sums[0]), pa.array(sums[1]),
                 pa.array(logs / np.log(10) + sums[2]), nothing, pa.nulls(len(ids), pa.float64())], names=names)
            # All other words go on to the join, once for each text.
            rare = np.flatnonzero(~known)
            keys = np.stack([np.repeat(ids, lengths)[rare], hashes[rare].view(np.int64)])
            order = np.lexsort(keys)
            keys, classes = keys[:, order], kinds[rare][order]
            edge = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0))) if len(rare) else order
            times = np.diff(np.append(edge, len(rare)))
            blank = [pa.nulls(len(edge), t) for t in (batch.schema.types[0], pa.bool_())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[0, edge]), *blank, pa.array(times), pa.nulls(len(edge), pa.int64()),
                 *[pa.nulls(len(edge), pa.float64())] * 2, pa.array(keys[1, edge]),
                 pa.array(class_size[classes[edge]])], names=names)
            row += len(starts)

    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "word", "class_size"]
    kind = docs.schema[doc_id].dataType.simpleString()
    found = saved(map_arrow(rows.select("doc_id", "text", "held_out"), score,
                            f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                            "base_score double, score double, word long, class_size double"))
    n = F.coalesce("n", F.lit(0))
    rare = (found.where("word IS NOT NULL").select("row", "word", "class_size", F.col("n_tokens").alias("times"))
            .join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
                F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
                F.sum(F.col("times") * F.log10((n + 1) / F.lit(float(size)))).alias("more_base"),
                F.sum(F.col("times") * F.log10((n + 1) / F.col("class_size"))).alias("more_score")))
    whole = found.where("word IS NULL").drop("word", "class_size").join(rare, "row", "left")

    def plus(column: str, more: str) -> Column:
        return (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)

    return whole.select("doc_id", "held_out", "n_tokens", plus("n_known", "more_known"),
                        F.lit(total).cast("long").alias("train_tokens"), plus("base_score", "more_base"),
                        plus("score", "more_score"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; one in seven, chosen by the checksum of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read(spark, sf_dir, "documents"), held_out)
