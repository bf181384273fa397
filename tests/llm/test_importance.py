"""Importance resampling against a plain version with zlib's CRC, on whole and odd texts."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import importance
from starmart.llm.words import PUNCTUATION, find, slices
from tests.conftest import data_dir

WORDS = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, target, longest, least, percent):
    def features(text):
        words = words_of(text)
        return [zlib.crc32(" ".join(words[k:k + n]).encode()) % 10_000
                for n in range(1, longest + 1) for k in range(len(words) - n + 1)]

    s = collections.Counter(b for _, text in docs for b in features(text))
    t = collections.Counter(b for text in target for b in features(text))
    ds, dt = s.total() + 10_000, t.total() + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * ds / ((s[b] + 1) * dt))) for b in s}
    out = {}
    for doc_id, text in docs:
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        own = features(text)
        weight = sum(gain[b] for b in own)
        out[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fits = sorted((i for i, text in docs if len(words_of(text)) >= least), key=lambda i: (-out[i][2], i))
    for rank, doc_id in enumerate(fits[:len(fits) * percent // 100], 1):
        out[doc_id][3] = rank
    return out


def test_any_run_of_words_has_its_own_crc():
    random = np.random.default_rng(2)
    long_word = bytes(random.integers(97, 123, 70_000, dtype=np.uint8)).decode()
    texts = ["Hello World, the É日 cat", "", None, "one", long_word + " a " + long_word, " .. "]
    for n in (1, 2, 3):
        found = []
        for row, data, offsets in slices(pa.array(texts)):
            owners, crcs = importance.Prefixes(find(data, offsets, PUNCTUATION)).features(n)
            found += zip((owners + row).tolist(), crcs.tolist(), strict=True)
        assert found == [(i, zlib.crc32(" ".join(w[k:k + n]).encode()))
                         for i, w in enumerate(map(words_of, texts)) for k in range(len(w) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_ranks_match_a_plain_version(spark, longest):
    docs, target = (spark.read.parquet(f"{data_dir('odd')}/{t}.parquet") for t in ("documents", "benchmark"))
    found = {r.doc_id: [r.n_features, r.weight, r.score, r.rank]
             for r in importance.draw(docs, target, longest=longest).collect()}
    assert found == plain_ranks([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()],
                                longest, 20, 10)


def test_documents_like_the_target_are_drawn(spark):
    rows = [(k, " ".join((["whale", "harbour", "tide"] if k % 10 == 3 else ["ledger", "invoice", "audit"]) * 10), "x")
            for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string")
    target = spark.createDataFrame([("the tide left the harbour before the whale",)], "text string")
    drawn = importance.resample(docs, target)
    assert drawn.columns == docs.columns
    assert sorted(r.doc_id for r in drawn.collect()) == list(range(3, 100, 10))


def test_odd_rows(spark):
    """Made-up rows: a null id, null and empty texts, repeated rows, and no rows at all."""
    rows = [(None, "a b", 1), (1, None, 2), (2, "", 3), (3, "same words here", 4), (3, "same words here", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    nothing = docs.where("false")
    found = importance.draw(docs, nothing, percent=100, least_words=2).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3]
    assert {r.doc_id: (r.n_features, r.weight) for r in found if r.doc_id in (1, 2)} == {1: (0, 0), 2: (0, 0)}
    assert importance.draw(nothing, docs).collect() == []
    assert importance.resample(docs, docs, percent=100, least_words=1).count() == 3
