"""The sharded model against a plain one with dictionaries, and its probabilities' sum."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from sharestats.llm.katz import K, _shards, discounts, pair_scores, score_texts
from sharestats.session import work_dir


def plain(texts, learned):
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    one = Counter(w for t, use in zip(tokens, learned) if use for w in t)
    two = defaultdict(Counter)
    for t, use in zip(tokens, learned):
        for h, w in zip(["<s>", *t], t) if use else ():
            two[h][w] += 1
    total = sum(one.values())
    d1 = discounts(np.array(list(one.values())))
    d2 = discounts(np.array([n for c in two.values() for n in c.values()]))
    cut = lambda d, n: n * (d[n] if n <= K else 1)
    kept = sum(cut(d1, n) for n in one.values())
    p1 = lambda w: cut(d1, one[w]) / total if one[w] else 1 - kept / total

    def p2(w, h):
        followers = two.get(h)
        if not followers:
            return p1(w)
        size, mass = sum(followers.values()), sum(cut(d2, n) for n in followers.values())
        size += mass >= size
        if followers[w]:
            return cut(d2, followers[w]) / size
        return (1 - mass / size) / (1 - sum(p1(x) for x, n in followers.items() if n)) * p1(w)
    base = lambda w: math.log10((one[w] + 0.5) / (total + 0.5 * (len(one) + 1)))
    for h in ["<s>", *list(one)[:5]]:
        assert abs(sum(p2(w, h) for w in [*one, "never seen"]) - 1) < 1e-9
    return total, [(len(t), sum(one[w] > 0 for w in t), sum(map(base, t)),
                    sum(math.log10(p2(w, h)) for h, w in zip(["<s>", *t], t))) for t in tokens]


def test_many_shards_give_the_same_scores(spark, monkeypatch):
    monkeypatch.setattr("sharestats.llm.katz.SHARD_TOKENS", 1000)
    test_matches_plain_model(spark)


def test_matches_plain_model(spark):
    rng = random.Random(9)
    texts = [" ".join(f"W{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "unheard words", "w1 unheard w1"]
    learned = [i % 4 != 1 for i in range(300)] + [True, True, False, False]
    total, want = plain(texts, learned)
    docs = spark.createDataFrame([(i, t, not use, 0) for i, (t, use) in enumerate(zip(texts, learned))],
                                 "doc_id long, text string, held boolean, score int").repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, F.col("held")).collect()}
    assert len(got) == len(texts)
    for i, (n, known, base, score) in enumerate(want):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (n, known, total, not learned[i])
        assert abs(r.base_score - base) < 1e-6 and abs(r.score - score) < 1e-6
    assert score_texts(docs.limit(0), F.col("held")).collect() == []


def test_frequent_history_keeps_mass_for_the_unseen():
    h, w = np.zeros(2, np.uint64), np.arange(2, dtype=np.uint64)
    scores = pair_scores(h, w, np.array([50, 0]), np.array([0.5, 0.1]))
    assert np.isfinite(scores).all()


def test_pairs_of_one_history_are_spread_over_shards():
    order, bounds = _shards(np.full(8000, 7, np.uint64), np.arange(8000, dtype=np.uint64), 8)
    assert sorted(order) == list(range(8000)) and np.diff(bounds).max() < 1200


def test_intermediate_files_take_less_than_half_the_texts(spark):
    rng = random.Random(5)
    texts = [" ".join(f"word{int(rng.paretovariate(0.5)) % 20000}" for _ in range(400)) for _ in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    folder = Path(work_dir(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before = size()
    assert len(score_texts(docs, F.col("doc_id") % 5 == 1).collect()) == len(texts)
    assert 2 * (size() - before) < sum(map(len, texts))
