"""Repeated passages against plain searches, on small shards, frequent passages and odd texts."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from starmart.llm import repeats, suffixes
from tests.conftest import data_dir


def plain(texts, length):
    """Runs of repeated bytes of each text, from a count of all its strings."""
    raws = [(t or "").encode() for t in texts]
    counts = Counter(r[k:k + length] for r in raws for k in range(len(r) - length + 1))
    out = []
    for raw in raws:
        hit = np.zeros(len(raw) + 2, int)
        for k in range(len(raw) - length + 1):
            if counts[raw[k:k + length]] > 1:
                hit[k + 1:k + length + 1] = 1
        edges = np.flatnonzero(np.diff(hit))
        out.append(edges.tolist())
    return out


@pytest.mark.parametrize("alphabet", [2, 4096])
def test_suffix_arrays_match_plain_sorting(monkeypatch, alphabet):
    monkeypatch.setattr(suffixes, "ALPHABET", alphabet)
    random = np.random.default_rng(1)
    for trial in range(300):
        text = random.integers(0, 1 + trial % 4, trial % 50).astype(np.uint8)
        text = np.tile(text, 1 + trial % 3)
        raw = text.tobytes()
        array = suffixes.suffix_array(text)
        assert array.tolist() == sorted(range(len(raw)), key=lambda k: raw[k:])
        if len(raw):
            previous, common = suffixes.common_prefixes(text, array)
            for a, b in zip(array[:-1], array[1:], strict=True):
                assert previous[b] == a
                n = int(common[b])
                assert raw[a:a + n] == raw[b:b + n] and raw[a + n:a + n + 1] != raw[b + n:b + n + 1]


def made_up_texts():
    """Texts with shared passages, overlaps within one text, near copies, runs of one character and odd rows."""
    random = np.random.default_rng(7)

    def noise(n):
        return "".join(random.choice(list("abcdé ÿ日"), n))

    shared, other = noise(130), noise(75)
    texts = [noise(60) + shared + noise(40), noise(10) + shared[:90] + noise(30), other, other, None, "", "short",
             noise(20) + other[5:70] + noise(20) + other[5:70], "=" * 150, "ab" * 90, noise(300)]
    texts.append(texts[-1][:140] + "!" + texts[-1][141:])
    return texts + [noise(int(random.integers(0, 60))) + shared[20:100] + noise(30) for _ in range(40)]


@pytest.mark.parametrize("shard", [1 << 20, 2_000])
def test_runs_match_a_plain_search(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD", shard)  # small shards cut the pieces of the frequent passage again
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, repeats string")
    found = {r.doc_id: r.found for r in repeats.find_repeats(docs, length=60, name="found").collect()}
    assert [found[k] for k in range(len(texts))] == plain(texts, 60)
    left = {r.doc_id: r.text for r in repeats.remove_repeats(docs, length=60).collect()}
    assert (left[2], left[3], left[4], left[6]) == ("", "", None, "short")
    assert repeats.remove_repeats(docs.where("false")).collect() == []


def test_documents_match_a_plain_search(spark, tmp_path):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    found = repeats.document_repeats(spark, data_dir("odd")).collect()
    texts = dict(docs.select("doc_id", "text").collect())
    want = dict(zip(texts, plain(texts.values(), 400), strict=True))
    assert len(found) == len(texts) and any(want.values())
    for row in found:
        runs, raw = want[row.doc_id], (texts[row.doc_id] or "").encode()
        kept = repeats.kept_bytes(texts[row.doc_id], runs)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(raw), len(raw) - len(kept), len(runs) // 2)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
