"""Corpus jobs against plain versions of the same definitions, on small and odd rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import (
    archive, boilerplate, curriculum, decontaminate, exact_duplicates, likelihood, quality, rans,
    simhash, token_counts, toxicity,
)
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, position string"
WORDS = "[^\x20\x09-\x0D]+"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, empty and very long texts, ties, copies, repeated rows and clashing column names."""
    long_text = " ".join(f"word{k % 977}" for k in range(60_000))
    rows = [
        (None, None, None, None, None, "x", None), (1, "", "en", "a", 0, None, "p"), (2, " \n\t", None, "a", 3, None, None),
        (3, "The cat sat on the mat today, and it was warm.", "en", "a", 1, "s", "p"),
        (4, "the  cat sat\non the mat today, and it was warm.", "en", None, 1, "s", "p"),
        (5, "The cat sat on the mat today, and it was warm.", "en", "b", 1, "s", "p"),
        (6, long_text, "en", "b", 1, "s", "p"), (7, "É日本 ’ x\x85y don't STOP", "fr", "c", 1, "s", "p"),
        (8, "one", "de", "c", 1, "s", "p"), (8, "one", "de", "c", 1, "s", "p"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet"))


def test_range_coding_round_trip_and_checksum():
    random = np.random.default_rng(3)
    for n in (0, 1, 63, 64, 4_097, 70_000, 200_001):
        ids = (random.zipf(1.2, n) % 50_000).astype(np.uint32)
        assert np.array_equal(rans.decode(rans.encode(ids)), ids)
    wide = np.array([0, 2**32 - 1, 7, 7], np.uint32)
    coded = rans.encode(wide)
    assert np.array_equal(rans.decode(coded), wide)
    coded.states[0, 0] ^= np.uint64(1)
    with pytest.raises(ValueError, match="checksum"):
        rans.decode(coded)


def test_archive_holds_what_the_tokenizer_gives(spark, docs, odd, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    both = docs.select("doc_id", "text").unionByName(
        odd.where("doc_id = 7 OR doc_id = 1").select(F.col("doc_id") + 10_000, "text").toDF("doc_id", "text"))
    archive.write_archive(both, str(tmp_path / "ids"), TOKENIZER, segment=5_000)
    found = {r.doc_id: r for r in archive.read_archive(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for row in sorted(both.collect(), key=lambda r: r.doc_id):
        want = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert (found[row.doc_id].ids, found[row.doc_id].start) == (want, start)
        start += len(want)


def test_fingerprints_and_groups_match_brute_force(docs):
    def fingerprint(text):
        words = re.findall(WORDS, lower(text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, a) in enumerate(rows):
        for j, b in rows[:k]:
            if (a ^ b).bit_count() <= 2:
                x, y = sorted((root(i), root(j)))
                group[y] = x
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (p, root(i)) for i, p in rows}
    assert simhash.keep_one(docs).count() == len({root(i) for i, _ in rows})


def test_crowded_keys_link_the_same_groups(monkeypatch):
    random = np.random.default_rng(5)
    centre = random.integers(0, 2**63, dtype=np.uint64)
    prints = np.unique([centre ^ np.uint64(sum(1 << int(b) for b in random.integers(0, 64, 3))) for _ in range(400)])
    keys = np.zeros(len(prints), np.int64)
    plain = simhash._link(keys, prints, 2)
    monkeypatch.setattr(simhash, "CROWDED", 10)
    crowded = simhash._link(keys, prints, 2)
    assert all(np.array_equal(a, b) for a, b in zip(plain, crowded, strict=True))


@pytest.mark.parametrize("capacity", [20, 10**6])
def test_exact_duplicates_match_grouping(docs, capacity):
    groups = collections.defaultdict(list)
    for r in docs.collect():
        groups[re.sub("[\x20\x09-\x0d]", "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates.exact_duplicates(docs, capacity=capacity).collect()} == want


def test_a_frequent_text_is_owned_by_several_pages(spark, tmp_path):
    rows = [(k, "the same text" if k % 3 else f"text {k}") for k in range(900)]
    rows = spark.createDataFrame(rows, "doc_id long, text string").repartition(12)
    index = exact_duplicates.build_index(rows, str(tmp_path / "index"), capacity=50)
    key = int(hashlib.sha256(b"thesametext").hexdigest()[:16], 16) >> 1
    entry = key >> (63 - index.depth)
    assert index.depth > 2 and index.pages[entry] >= 600 // 50
    held = index.rows.groupBy("bucket", "page").count().collect()
    assert max(r["count"] for r in held) < 100
    assert {r.bucket for r in index.rows.where(F.col("key") == key).select("bucket").distinct().collect()} == {
        index.buckets[entry]}
    assert [tuple(r) for r in exact_duplicates.equal_texts(rows, index).select("bucket", "key", "link").collect()] == [
        (index.buckets[entry], key, 0)]
    # A directory that leads elsewhere finds none of them.
    lost = index._replace(buckets=index.buckets * 0 - 1)
    assert index.rows.join(exact_duplicates.equal_texts(rows, lost), ["bucket", "key"]).count() == 0


def test_directory_doubles_until_buckets_fit():
    counts = np.zeros(16, np.int64)
    counts[[0, 1, 15]] = 60, 60, 5
    depth, local = exact_duplicates.directory(counts, 100)
    assert depth == 4 and local.tolist() == [4, 4, 3, 3, 2, 2, 2, 2, *[1] * 8]


@pytest.mark.parametrize("part_bytes", [16 << 20, 2_000])
def test_benchmark_overlap_matches_brute_force(spark, docs, part_bytes):
    pattern = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    sample = docs.where("doc_id < 150")
    items = spark.read.parquet(os.path.join(data_dir("odd"), "benchmark.parquet")).unionByName(
        spark.createDataFrame([(900, "of the"), (901, "!"), (902, None)], "item_id long, text string"))
    windows = collections.defaultdict(set)
    for r in items.collect():
        words = re.findall(pattern, lower(r.text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(str(r.item_id))
    found = {r.doc_id: r.overlap for r in decontaminate.find_overlap(sample, items, part_bytes=part_bytes).collect()}
    for r in sample.collect():
        words, hit, names = re.findall(pattern, lower(r.text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if ids := windows.get(tuple(words[k:k + n])):
                    hit |= {*range(k, k + n)}
                    names |= ids
        got = found[r.doc_id]
        assert (got.n_words, got.n_hit, got["items"]) == (len(words), len(hit), sorted(names))


def test_passages_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Keep this. ALPHA beta, gamma! And that.")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    assert decontaminate.remove_overlap(docs, items, whole=False).first().text == "Keep this.  ! And that."
    assert decontaminate.remove_overlap(docs, items).count() == 0


def test_mix_meets_its_targets(docs):
    rows = curriculum.plan_mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    total = sum(r["size"] for r in rows)
    by_source = collections.defaultdict(list)
    for r in rows:
        assert r.taken <= 2 * r["size"]
        by_source[r.source].append(r)
    for group in by_source.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= 1
        assert group[0].source_size == sum(r["size"] for r in group)
    assert math.isclose(sum(g[0].target for g in by_source.values()), 1.5 * total, rel_tol=1e-9)


def plain_mix(rows, schedules):
    """Target by source, and positions by document, from ``rows`` of id, source and size."""
    sizes = collections.Counter()
    for _, source, size in rows:
        sizes[source] += size
    ranked = sorted(sizes, key=lambda s: (s is None, s or ""))
    lines = {s: schedules[k % len(schedules)] for k, s in enumerate(ranked)}
    low, high = 0.0, 2.0 * sum(sizes.values())
    for _ in range(200):  # the words that a weight of one gets
        level = (low + high) / 2
        targets = {s: min(2.0 * sizes[s], level * sum(lines[s]) / 2) for s in ranked}
        low, high = (level, high) if sum(targets.values()) < 1.5 * sum(sizes.values()) else (low, level)

    def time_of(part, opens, closes):
        low, high = 0.0, 1.0
        for _ in range(60):
            t = (low + high) / 2
            done = (opens * t + (closes - opens) * t * t / 2) / ((opens + closes) / 2)
            low, high = (t, high) if done < part else (low, t)
        return low

    places = collections.defaultdict(list)
    for source in ranked:
        tape = sorted((np.int64(np.uint64(xxhash.xxh64_intdigest(i.to_bytes(8, "little"), 42))), i, n)
                      for i, s, n in rows if s == source)
        at, goal = 0, round(targets[source])
        for _, i, n in tape * 2:
            if at < goal and 2 * min(n, goal - at) >= n:
                places[i].append(time_of(at / targets[source], *lines[source]) * sum(targets.values()))
            at += n
    return targets, places


def test_mix_has_the_order_of_a_plain_version(spark):
    random = np.random.default_rng(5)
    parts = [("a", 40), ("b", 300), ("c", 200), (None, 100)]  # the first source can't meet its weight
    rows = [(100 * k + j * 1000, s, int(random.integers(1, 60))) for k, (s, n) in enumerate(parts) for j in range(n)]
    docs = spark.createDataFrame([(i, s, "w " * n) for i, s, n in rows], "doc_id long, source string, text string")
    targets, places = plain_mix(rows, curriculum.SCHEDULES)
    source = {i: s for i, s, _ in rows}
    for r in curriculum.plan_mix(docs).collect():
        assert math.isclose(r.target, targets[source[r.doc_id]], rel_tol=1e-9)
        assert r.positions == pytest.approx(places[r.doc_id], abs=1e-3)
    order = [r.doc_id for r in curriculum.mix(docs).collect()]
    assert order == [i for _, i in sorted((p, i) for i, found in places.items() for p in found)]
    # The first source fades and the third one grows; with constant weights, neither does.
    early = collections.Counter(source[i] for i in order[:len(order) // 2])
    late = collections.Counter(source[i] for i in order[len(order) // 2:])
    assert early["a"] > 1.2 * late["a"] and late["c"] > 2 * early["c"]
    level = [r.doc_id for r in curriculum.mix(docs, schedules=[(5.0, 5.0), (2.0, 2.0), (1.0, 1.0)]).collect()]
    assert level != order and collections.Counter(level) == collections.Counter(order)


def test_trie_counts_match_a_plain_forward_pass():
    scores = token_counts.rank_scores(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    words = [b" " + w.encode() for w in ("the", "then", "thence", "theory", "été", "x", "thththingou")]

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max((best[s][0] + scores[word[s:end]], -end + s, best[s][1] + 1)
                            for s in range(end) if word[s:end] in scores)[::2])
        return best[-1][1]

    assert token_counts.trie_counts(words, scores) == [plain(w) for w in words]


def test_each_spelling_has_its_own_token_count(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = ["rereha The THE", "Rereha the", "REREHA rereha tHE", "the Rereha"]  # made up for the test
    scores = token_counts.rank_scores(path)
    want = {k: sum(token_counts.trie_counts([b" " + w.encode()], scores)[0] for w in t.split()) for k, t in enumerate(texts)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(rows, path).collect()} == want


def test_boilerplate_lines_match_exact_counts(docs):
    sites = collections.defaultdict(set)
    for r in docs.where("source IS NOT NULL").collect():
        for line in (r.text or "").split("\n"):
            sites[lower(line)].add(r.source)
    common = {line for line, found in sites.items() if line and len(found) >= 10}
    assert common
    for r, new in zip(docs.orderBy("doc_id").collect(),
                      boilerplate.remove_boilerplate(docs).orderBy("doc_id").collect(), strict=True):
        assert new.removed_lines == sum(lower(line) in common for line in (r.text or "").split("\n"))


def test_likelihood_is_a_distribution_and_beats_single_tokens(docs):
    states = likelihood.estimate(likelihood.States(*(np.random.default_rng(1).random(s) for s in ((2, 12), (12, 12), (3, 12)))))
    for length in (1, 4):  # all texts of one length share a probability of one
        texts = np.stack(np.meshgrid(*[np.arange(3)] * length), -1).reshape(-1, length)
        starts = np.arange(len(texts)) * length
        logs = likelihood.forward(texts.reshape(-1), starts, np.full(len(texts), length), states, np.ones(len(texts), np.int64))
        assert math.isclose(np.exp(logs).sum(), 1.0, rel_tol=1e-9)
    scored = likelihood.score_texts(docs, F.col("doc_id") % 7 == 2).where("held_out")
    better, all_of = scored.agg(F.sum("score") > F.sum("base_score"), F.count("*")).first()
    assert better and all_of == docs.where("doc_id % 7 = 2").count()


def test_each_word_is_counted_once_whatever_its_capitals(spark, monkeypatch):
    spellings = ("to", "To", "TO", "tO", "Again", "AGAIN", "again", "x", "X")  # made up for the test
    rows = [(k, " ".join(spellings[(k * j) % 9] for j in range(1, 2 + k % 5))) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    seen = collections.Counter(w for k, text in rows if k % 7 != 2 for w in [*lower(text).split(), None])
    size = sum(seen.values()) + len(seen) + 1
    for head in (likelihood.HEAD, 1):  # counts from the broadcast table, and from the join
        monkeypatch.setattr(likelihood, "HEAD", head)
        for r in likelihood.score_texts(docs, F.col("doc_id") % 7 == 2).collect():
            words = [*lower(rows[r.doc_id][1]).split(), None]
            assert (r.n_tokens, r.n_known) == (len(words), sum(w in seen for w in words))
            assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / size) for w in words), rel_tol=1e-9)


def test_phrases_seen_once_count_as_evidence(spark):
    # Made up for the test: all words are common, but each order of them occurs once.
    words = [f"w{k}" for k in range(40)]
    texts = [" ".join(np.random.default_rng(seed).permutation(words)) for seed in range(8)]
    model = quality.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = [texts[0], " ".join(np.random.default_rng(99).permutation(words))]
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r.doc_id: r.perplexity for r in quality.perplexities(rows, model, "text", "doc_id").collect()}
    assert found[0] < 0.7 * found[1]


def plain_perplexity(sample, asked):
    """Interpolated modified Kneser-Ney over the words of ``sample``, all common and none repeated in a row."""
    counts = [collections.Counter() for _ in range(3)]
    for text in sample:
        words = ["<", "<", *text.split()]
        counts[2].update(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    for n in (1, 0):
        counts[n].update(gram[1:] for gram in counts[n + 1])
    cuts = []
    for table in counts:
        n = [sum(v == k for v in table.values()) for k in range(1, 5)]
        base = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        cut = [k - (k + 1) * base * n[k] / n[k - 1] if n[k - 1] else 0 for k in (1, 2, 3)]
        cuts.append([c if c > 0 else 0.5 * k for k, c in enumerate(cut, 1)])

    def probability(gram):
        if not gram:
            return 1 / (len(counts[0]) + 1)
        table, cut = counts[len(gram) - 1], cuts[len(gram) - 1]
        held = [v for g, v in table.items() if g[:-1] == gram[:-1]]
        if not held:
            return probability(gram[1:])
        n = table[gram]
        own = n - cut[min(n, 3) - 1] if n else 0
        return (own + sum(cut[min(v, 3) - 1] for v in held) * probability(gram[1:])) / sum(held)

    words = ["<", "<", *asked.split()]
    logs = [math.log10(probability(tuple(words[k:k + 3]))) for k in range(len(words) - 2)]
    return 10 ** (-sum(logs) / len(logs))


@pytest.mark.parametrize("shard", [1 << 20, 300])
def test_perplexities_match_a_plain_model(spark, monkeypatch, shard):
    monkeypatch.setattr(quality, "SHARD", shard)
    random = np.random.default_rng(6)
    texts = []
    for _ in range(60):  # made-up texts: each word leads to one of a few next ones
        words = [int(random.integers(0, 40))]
        while len(words) < 30:
            words.append((words[-1] * 3 + int(random.integers(1, 6)) ** 2) % 41)
            if words[-1] == words[-2]:
                words.pop()
                words.append((words[-1] + 1) % 41)
        texts.append(" ".join(f"w{k}" for k in words))
    often = collections.Counter(w for t in texts for w in t.split())
    assert min(often.values()) >= quality.COMMON
    model = quality.train(spark.createDataFrame([(t,) for t in texts[:50]], "text string"))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.perplexity for r in quality.perplexities(rows, model, "text", "doc_id").collect()}
    assert len(model.counts) > 1 or shard > 300
    for k in (0, 49, 50, 55, 59):
        assert math.isclose(found[k], plain_perplexity(texts[:50], texts[k]), rel_tol=1e-4)


def test_one_very_long_text_leaves_room_for_the_others(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_WORDS", 1_000)
    order = F.xxhash64("doc_id")
    ids = spark.range(60).toDF("doc_id")
    first = ids.where(F.pmod(order, F.lit(2)) == 0).orderBy(order).first().doc_id
    # Made up for the test: the first text of the sample is longer than all that the sample may hold.
    rows = [(k, "the cat sat on the mat " * (400 if k == first else 2), "en") for k in range(60)]
    docs = spark.createDataFrame([*rows, (60, "zx qq vv 77 ## zx", "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality.judge(docs, ids).collect()}
    assert found[60].perplexity > 2 * found[59].perplexity and not found[60].accepted


def test_classifiers_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    kept = quality.document_quality(spark, folder).join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("accepted").cast("int"))).collect()
    assert dict(map(tuple, kept))[1] > 0.98 and dict(map(tuple, kept))[0] < 0.1
    toxic = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(
        F.avg("predicted")).collect()
    assert dict(map(tuple, toxic))[1] > 0.75 and dict(map(tuple, toxic))[0] < 0.03


def test_rare_toxic_words_and_toxic_passages_of_ordinary_words_are_found(spark):
    # Made up for the test: syllables stand for words, and one word and one order of common words for abuse.
    random = np.random.default_rng(11)
    common = sorted({"".join(random.choice(list("bdfgklmnprst")) + random.choice(list("aeiou")) for _ in range(3))
                     for _ in range(400)})
    rows = []
    for k in range(900):
        words = list(random.choice(common, 30))
        kind = "word" if k % 90 == 0 else "passage" if k % 9 == 1 else "none"
        words[10:10] = {"word": ["zwyxhqvj"], "passage": common[50:53], "none": []}[kind]
        rows.append((k, " ".join(words), int(kind != "none"), kind))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, kind string")
    found = toxicity.score_toxicity(docs, docs.select("doc_id", "toxic"), F.col("doc_id") % 5 == 1).join(docs, "doc_id")
    rates = dict(map(tuple, found.groupBy("kind").agg(F.avg("predicted")).collect()))
    assert rates["word"] == 1 and rates["passage"] > 0.95 and rates["none"] < 0.02


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_have_defined_results(spark, odd, empty, tmp_path):
    rows = odd.limit(0) if empty else odd
    n = 0 if empty else 10
    labels = spark.createDataFrame([(3, 0), (5, 1), (None, 1), (8, None)], "doc_id long, toxic int")
    items = spark.createDataFrame([(None, "sat on the mat"), (2, None)], "item_id long, text string")
    assert quality.judge(rows, labels).count() == n
    assert likelihood.score_texts(rows, F.col("doc_id") == 3).count() == n
    assert exact_duplicates.exact_duplicates(rows).count() == n
    assert toxicity.score_toxicity(rows, labels, F.col("doc_id") == 3).count() == n
    assert simhash.near_duplicates(rows).count() == n
    assert curriculum.plan_mix(rows).count() == n
    assert token_counts.count_tokens(rows, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).count() == n
    assert boilerplate.remove_boilerplate(rows).count() == n
    assert decontaminate.remove_overlap(rows, items).count() == max(0, n - 3)
    archive.write_archive(rows, str(tmp_path / "odd"), TOKENIZER)
    assert archive.read_archive(spark, str(tmp_path / "odd"), digest=True).count() == n
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, rows, data_dir("odd"))
        assert out.count() <= 2 * n
        if stage is not corpus_pipeline.training_tokens:
            assert out.columns == rows.columns


def test_pipeline_runs_through(spark):
    rows = corpus_pipeline.run(spark, data_dir("sf0.001")).orderBy("start").collect()
    assert rows and all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))


def test_tokens_follow_the_number_of_the_file(spark, tmp_path):
    for doc_id, number in ((1, "100000"), (2, "99999"), (3, "00007")):
        pq.write_table(pa.table({"doc_id": [doc_id, doc_id + 10], "text": ["some words", "more"]}),
                       tmp_path / f"part-{number}-c000.snappy.parquet")
    rows = corpus_pipeline.training_tokens(spark, spark.read.parquet(str(tmp_path)), "")
    assert [r.doc_id for r in rows.orderBy("start").collect()] == [3, 13, 2, 12, 1, 11]
