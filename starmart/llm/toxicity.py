"""Toxicity by compression distance, with one zstandard dictionary for toxic text and one for ordinary text.

A bounded sample of labelled documents trains both dictionaries.  They share
the common words of ordinary documents; the toxic one begins with what is
typical of toxic documents: words, by their openings, and passages of several
words that may each be ordinary.  The other begins with more ordinary words.
A window is one word, or a few in a row, between blanks.  The bytes that the
toxic dictionary saves on it against the ordinary one, for its length, are its
distance.  A document counts by its most distant window, and the threshold is
the one that errs least on the labels.

Words that training never saw are caught if they share a long enough part with
known ones.  Windows are compressed once for each distinct one that a worker
meets, those of several words only if two of them stand side by side in the
toxic dictionary alone, and no text is shuffled.  Null and empty texts have distance zero.
Without toxic labels, no document is toxic.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import map_arrow, read, saved
from starmart.llm.words import PUNCTUATION, Memo, Table, Words, find, slices

#: Labelled documents of each kind that train the dictionaries, at most.
TOXIC_DOCS, ORDINARY_DOCS = 3_000, 20_000
#: Bytes of a dictionary that are its own, and bytes that both share.
OWN, SHARED = 4_096, 49_152
#: What is typical of toxic documents is so many times as frequent in them, beyond chance.
LIFT = 40
#: Words in a passage.
SPANS = (2, 3)
_BLANK = b" " * 24
_WORDS = re.compile(b"[^%s]+" % re.escape(PUNCTUATION))


def _fill(parts: list[str], size: int) -> bytes:
    """As many of the words or passages as fit, the first ones last, where references to them are cheapest."""
    taken, room = [], size
    for part in map(str.encode, parts):
        room -= len(part) + 1
        if room < 0:
            break
        taken.append(part)
    return b" ".join(reversed(taken))


def _typical(toxic_docs: int, docs: int, tried: int) -> Column:
    """Whether ``bad`` toxic and ``good`` ordinary documents are more than chance gives among ``tried`` terms.

    The likelihood ratio against the sample's share of toxic documents has to
    exceed the number of terms, so what suffices follows from the sample.
    """
    share = toxic_docs / max(1, docs)
    bad, good, both = F.col("bad"), F.col("good"), F.col("bad") + F.col("good")
    gain = bad * F.log(bad / (both * share)) + F.when(good > 0, good * F.log(good / (both * (1 - share)))).otherwise(0.0)
    return (bad > 0) & (gain > float(np.log(max(1, tried)))) & (
        bad * (docs - toxic_docs) > LIFT * (good + 0.5) * toxic_docs)


def _passages(labelled: DataFrame, toxic_docs: int, docs: int) -> list[str]:
    """Passages of a few words that are typical of toxic documents, most frequent first."""
    def count(known: frozenset | None):
        def run(batches):
            for batch in batches:
                seen = Counter()
                for text in batch.column(0).to_pylist():
                    words = _WORDS.findall((text or "").encode().lower())
                    found = {b" ".join(run) for n in SPANS for run in zip(*(words[k:] for k in range(n)), strict=False)}
                    seen.update(found if known is None else found & known)
                yield pa.RecordBatch.from_arrays([pa.array([p.decode() for p in seen], pa.string()),
                                                  pa.array(list(seen.values()), pa.int64())], names=["passage", "n"])
        return run

    bad = saved(map_arrow(labelled.where("toxic = 1").select("text"), count(None), "passage string, n long")
                .groupBy("passage").agg(F.sum("n").alias("bad")))
    typical = _typical(toxic_docs, docs, bad.count())
    # Only what would be typical if no ordinary document had it is looked for in those.
    bad = saved(bad.withColumn("good", F.lit(0)).where(typical).drop("good"))
    known = frozenset(r.passage.encode() for r in bad.select("passage").collect())
    good = map_arrow(labelled.where("toxic = 0").select("text"), count(known), "passage string, n long").groupBy(
        "passage").agg(F.sum("n").alias("good"))
    found = bad.join(good, "passage", "left").fillna(0, ["good"]).where(typical)
    return [r.passage for r in found.orderBy(F.desc("bad"), "passage").limit(OWN).collect()]


def dictionaries(labelled: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the toxic and the ordinary dictionary, from the columns ``text`` and ``toxic``."""
    def count(batches):
        for batch in batches:
            seen = Counter((word, toxic) for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                           for word in set(_WORDS.findall((text or "").encode().lower())))
            rows = [{"word": w.decode(), "toxic": t, "n": n} for (w, t), n in seen.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("word", pa.string()), ("toxic", pa.int32()), ("n", pa.int64())]))

    labelled = saved(labelled.select("text", F.col("toxic").cast("int").alias("toxic")))
    toxic_docs, docs = labelled.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    toxic, ordinary = (F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).alias(name)
                       for k, name in ((1, "bad"), (0, "good")))
    words = saved(map_arrow(labelled, count, "word string, toxic int, n long").groupBy("word").agg(toxic, ordinary))
    opening = F.explode(F.expr("transform(sequence(4, greatest(4, length(word))), k -> left(word, k))"))
    typical = _typical(toxic_docs, docs, words.where("bad > 0").count())
    openings = (words.select(opening.alias("opening"), "bad", "good").groupBy("opening")
                .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where(typical).select("opening"))
    bad = (words.where("bad > 0").select("word", "bad", opening.alias("opening")).join(openings, "opening", "left_semi")
           .select("word", "bad").distinct().orderBy(F.desc("bad"), "word").limit(OWN))
    good = words.where("good > 0").orderBy(F.desc("good"), "word").limit((OWN + SHARED) // 2)
    bad, good = [r.word for r in bad.collect()], [r.word for r in good.collect()]
    alone = set(bad)
    passages = [p for p in _passages(labelled, toxic_docs, docs) if alone.isdisjoint(p.split(" "))] if toxic_docs else []
    common = _fill(good, SHARED)
    # Passages have up to half of the room, and ordinary words fill what toxic text leaves.  Blanks stand only at the
    # front of both dictionaries: elsewhere they would match the blanks around a window.
    own = _fill(passages, OWN // 2)
    own = _fill(bad, OWN - len(own) - 1) + b" " + own
    rest = good[len(common.split()):]
    return tuple(b" ".join(b" ".join(parts).split()).rjust(OWN + SHARED + 1)
                 for parts in ((_fill(rest, OWN - len(own)), own, common), (_fill(rest, OWN), common)))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
            window_log=17, chain_log=16, hash_log=16, search_log=6, min_match=5, target_length=64,
            strategy=zstandard.STRATEGY_LAZY2))


def distances(docs: DataFrame, contents: tuple[bytes, bytes], text: str = "text", *keep: Column) -> DataFrame:
    """The columns ``keep`` and the ``distance`` of each text, in thousandths of a byte saved per byte."""
    known = docs.sparkSession.sparkContext.broadcast(contents)

    def measure(batches):
        toxic, ordinary = map(_compressor, known.value)
        pairs = [find(np.frombuffer(content, np.uint8), np.array([0, len(content)]), PUNCTUATION).windows(2)[1]
                 for content in known.value]
        pairs = Table(np.setdiff1d(*pairs))

        def windows(words: list[bytes]) -> list[list[int]]:
            out = []
            for word in words:
                word = b" ".join(_WORDS.findall(word.lower()))
                window = b"%s%s %s" % (_BLANK, word, _BLANK)
                spared = len(ordinary.compress(window)) - len(toxic.compress(window))
                out.append([max(0, 1000 * spared // (len(word) + 1))])
            return out

        memo = Memo(windows)
        for batch in batches:
            most = [np.zeros(0, np.int64)]
            for _, data, offsets in slices(batch.column(batch.num_columns - 1)):
                words = find(data, offsets, PUNCTUATION)
                found = [words]
                at, hashes = words.windows(2)
                beside = np.zeros(len(words.hashes) + 1, bool)
                beside[at[pairs.rows(hashes) >= 0]] = True
                for n in SPANS:
                    at, hashes = words.windows(n)
                    near = np.any([beside[at + k] for k in range(n - 1)], axis=0)
                    at, hashes = at[near], hashes[near]
                    found.append(Words(data, np.searchsorted(at, words.bounds), words.starts[at], words.ends[at + n - 1], hashes))
                top = np.zeros(len(words.counts), np.int64)
                for some in found:
                    each = np.append(memo.encode(some)[0], 0).astype(np.int64)
                    top = np.where(some.counts > 0, np.maximum(top, np.maximum.reduceat(each, some.bounds[:-1])), top)
                most.append(top)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(most))],
                                             names=[*batch.schema.names[:-1], "distance"])

    rows = docs.select(*keep, F.col(text))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[:-1])
    return map_arrow(rows, measure, f"{kept}distance long")


def _threshold(levels: list[tuple[int, int, int]]) -> float:
    """The distance that separates the labels with the fewest errors; ``levels``: distance, toxic, ordinary."""
    levels = sorted(levels)
    errors = best = sum(good for _, _, good in levels)  # with every document toxic
    at = 0.0 if levels else 1000.0
    for k, (level, bad, good) in enumerate(levels):
        errors += bad - good
        if errors <= best:
            higher = levels[k + 1][0] if k + 1 < len(levels) else 1000
            best, at = errors, (level + higher) / 2
    return at


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score`` from 0 to 1, and ``predicted``.

    ``labels`` has ``doc_id`` and ``toxic``; labels of held-out rows are never read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    # The name keeps the label's id apart from the document's.
    labels = labels.where("toxic IS NOT NULL").select(F.col("doc_id").alias("labelled"), "toxic")
    ids = saved(rows.where("NOT held_out").select(F.col("doc_id").alias("labelled")).distinct().join(labels, "labelled"))
    picked = [ids.where(F.col("toxic") == kind).orderBy(F.xxhash64("labelled"), "labelled").limit(most)
              for kind, most in ((1, TOXIC_DOCS), (0, ORDINARY_DOCS))]
    picked = saved(picked[0].unionByName(picked[1]))
    sample = rows.join(F.broadcast(picked), F.col("doc_id") == F.col("labelled"))
    found = saved(distances(rows, dictionaries(sample.select("text", "toxic")), "text", F.col("doc_id"), F.col("held_out")))
    levels = (found.where("NOT held_out").join(ids, F.col("doc_id") == F.col("labelled")).groupBy("distance")
              .agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).collect())  # a few hundred levels
    score = 1 / (1 + F.exp((F.lit(_threshold([tuple(r) for r in levels])) - F.col("distance")) / 50))
    return found.select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; one in five, chosen by the checksum of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return score_toxicity(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"), held_out)
