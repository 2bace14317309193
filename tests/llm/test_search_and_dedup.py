"""Near duplicates by minwise hashing, lexical search and hard negatives against plain Python versions."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketledger.llm import hard_negatives, lexical_search, minhash_dedup

DOCUMENTS = "doc_id long, text string, score double, rank string, class string"


def _prose(rng, words, letters="abcdeé"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(1, 5))) for _ in range(words))


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    base = [_prose(rng, 60) for _ in range(25)]
    chain = [base[0]]
    for at in range(12):
        # Each text differs from the last in one word, so the ends of the chain are unlike each other.
        words = chain[-1].split(" ")
        words[5 * at % 60] = "changed"
        chain.append(" ".join(words))
    # Made up for the test: null, empty, blank, one word, upper case, other white space, one very long text, exact copies.
    return [*base, *chain[1:], *base[:3], None, "", " \n\t", "One", "one", "a\x1cb-c 12é", base[4].upper(), _prose(rng, 20_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, 0.5, "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None, None)], DOCUMENTS).repartition(3)


@pytest.mark.parametrize("part_shingles", [500_000, 300])
def test_minhash_groups_match_all_pairs(docs, texts, monkeypatch, part_shingles):
    # With few word runs to a task, the chain of near copies is dealt to several.
    monkeypatch.setattr(minhash_dedup, "PART_SHINGLES", part_shingles)
    words = [re.findall(r"[^\x20\x09-\x0D]+", _lower(text)) for text in texts]
    sets = [{tuple(row[i : i + 3]) for i in range(max(1, len(row) - 2))} if row else set() for row in words]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    found = minhash_dedup.minhash_groups(docs, n=3, percent=85).where("doc_id is not null").collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in found} == {
        i: (len(sets[i]), group.index(g), group.index(g) == i) for i, g in enumerate(group)
    }


def test_low_bits_estimate_similarity():
    rng = np.random.default_rng(2)
    shared, own = rng.integers(0, 2**63, 800, np.uint64), rng.integers(0, 2**63, 200, np.uint64)
    bits = [minhash_dedup.low_bits(minhash_dedup.minima(s, 1024)) for s in (np.append(shared, own[:100]), np.append(shared, own[100:]), own)]
    found = minhash_dedup.estimated_similarity(bits[0], np.stack(bits), 1024)
    assert found[0] == 1 and found[1] == pytest.approx(0.8, abs=0.06) and found[2] == pytest.approx(0.1, abs=0.06)


def _ranked(texts, queries, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    bags = [collections.Counter(term.findall(_lower(text))) for text in texts]
    sizes = [sum(bag.values()) for bag in bags]
    held, total, frequency = sum(1 for n in sizes if n), sum(sizes), collections.Counter(t for bag in bags for t in bag)
    for item, text in queries:
        scores = collections.Counter()
        for t, repeats in collections.Counter(term.findall(_lower(text))).items():
            for doc, bag in enumerate(bags):
                if bag[t]:
                    weight, length = math.floor(1000 * math.log((2 * held + 2) / (2 * frequency[t] + 1))), 75 + 25 * sizes[doc] * held // total
                    scores[doc] += repeats * weight * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * length))
        best = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:k]
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1))


@pytest.mark.parametrize("rows", [4096, 7])
def test_search_ranks_like_a_full_scan(spark, texts, monkeypatch, rows):
    # Small shards make bundles drop documents on their way.
    monkeypatch.setattr(lexical_search, "SHARD_ROWS", rows)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 5)
    queries = [(i, (text or "")[:200]) for i, text in enumerate(texts[::4])] + [(100, None), (101, "absent-word"), (102, texts[1])]
    docs = spark.createDataFrame([(i, text, 0.5, "x", None) for i, text in enumerate(texts)], DOCUMENTS).repartition(3)
    items = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    found = lexical_search.rank_documents(docs, items, k=4)
    assert sorted(map(tuple, found.collect())) == sorted(_ranked(texts, queries, 4))


def test_search_in_empty_tables_finds_nothing(spark, docs):
    none = docs.limit(0).withColumn("item_id", F.lit(1))
    assert lexical_search.rank_documents(none, docs.withColumnRenamed("doc_id", "item_id")).isEmpty()
    assert lexical_search.rank_documents(docs, none.select("item_id", "text")).isEmpty()
    assert minhash_dedup.minhash_groups(none).isEmpty()


def test_hard_negatives_match_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(6, 12))
    vectors = (centres[np.arange(600) % 6] + 0.3 * rng.normal(size=(600, 12))).astype(np.float32)
    vectors[50:80] = vectors[50]
    vectors[90:95] = 0
    labels = rng.integers(0, 4, 600)
    odd = [(901, None, 1), (902, [float("nan")] * 12, 1), (903, [1.0], 1), (904, [1.0] * 12, None), (None, [1.0] * 12, 1), (905, [None] * 12, 1)]
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame([*rows, *rows[:20], *odd], "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()

    whole, ids, expected = np.floor(vectors.astype(float) * 256).astype(int), np.arange(600), []
    for anchor in range(0, 600, 10):
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        order = order[order != anchor]
        for positive in order[labels[order] == labels[anchor]][:5]:
            others = order[labels[order] != labels[anchor]]
            near = others[(100 * scores[others] >= 80 * scores[positive]) & (scores[others] <= scores[positive])][:5]
            expected += [(anchor, positive, rank, other, scores[positive], scores[other]) for rank, other in enumerate(near, 1)]
    assert len(expected) > 300 and sorted(map(tuple, found)) == sorted(expected)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).isEmpty()


def test_shared_list_stops_early_without_losing_results():
    rng = np.random.default_rng(5)
    centre = np.eye(8)[0]
    near = np.floor(256 * (centre + 0.01 * rng.normal(size=(40, 8))))
    far = np.floor(256 * (np.eye(8)[rng.integers(1, 8, 4000)] + 0.01 * rng.normal(size=(4000, 8))))
    vectors, ids = np.vstack([far, near]), np.arange(4040)
    shared = hard_negatives.CandidateList(vectors, ids, np.zeros(4040, int), centre, 0.1)
    seen = []
    shared.vectors = type("Watched", (), {"__getitem__": lambda _, step, rows=shared.vectors: seen.append(step) or rows[step]})()
    found = shared.walk(near[:3], ids[4000:4003], np.zeros(3, int), np.arange(3), np.full(3, -(2**62)), np.full(3, 2**62), True, 5)
    assert len(seen) == 1
    for at in range(3):
        scores = vectors @ near[at]
        scores[4000 + at] = -np.inf
        assert found[1][found[0] == at].tolist() == np.lexsort((ids, -scores))[:5].tolist()
