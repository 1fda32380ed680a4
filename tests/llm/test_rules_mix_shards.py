"""Quality rules, source mixing and sharding against plain Python on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sharestats.llm.kd_shards import kd_shards
from sharestats.llm.mixing import mix_sources
from sharestats.llm.quality import _log_tail, judge_quality, text_features

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_features(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if count[r] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_features(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "a", "a b", "x x x x", "ñ é z # $$ |\nq\n\nq\n q\n"]
    texts += ["".join(rng.choice(["a", "bé", "c", "d#", "e"]) + rng.choice("  \n\t") for _ in range(n))
              for n in range(3, 90, 3)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, features int")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r.doc_id: tuple(r.features[n] for n in names) for r in text_features(frame).collect()}
    assert got == {i: brute_features(t) for i, t in enumerate(texts)}


def test_binomial_tail(spark):
    for n, x, p in ((40, 0, 0.01), (500, 3, 0.01), (3000, 20, 0.01)):
        exact = sum(math.comb(n, k) * p**k * (1 - p)**(n - k) for k in range(x + 1))
        got = spark.range(1).select(_log_tail(F.lit(x), F.lit(n), p).alias("t")).first().t
        assert abs(math.exp(got) - exact) < 1e-9


def test_cutoffs_reject_bad_and_spare_good(spark):
    clean = " ".join(f"w{i}" for i in range(60))
    noisy = " ".join(f"#$%&w{i}" for i in range(60))
    rows = [(i, clean, "en") for i in range(4000)] + [(10_000 + i, noisy, "en") for i in range(200)]
    rows += [(20_000, noisy, "xx"), (20_001, clean, None), (20_002, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 10_000)) for i, _, _ in rows] + [(None, 1), (5, None)],
                                   "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in judge_quality(text_features(docs), labels).collect()}
    assert all(got[i] for i in range(4000)) and not any(got[10_000 + i] for i in range(200))
    assert got[20_000] and got[20_001] and not got[20_002]  # no labels in these strata


def test_cutoffs_for_strata_with_few_labels(spark):
    clean = " ".join(f"w{i}" for i in range(60))
    noisy = " ".join(f"#$%&w{i}" for i in range(60))
    good = {"en": 1900, "de": 700, "fr": 700, None: 700}
    rows = [(lang, text, label) for lang, n in good.items() for text, label, m in ((clean, 1, n), (noisy, 0, 30))
            for _ in range(m)]
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t, _) in enumerate(rows)] + [(-1, noisy, "new")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, label) for i, (*_, label) in enumerate(rows)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in judge_quality(text_features(docs), labels).collect()}
    assert got == {i: label == 1 for i, (*_, label) in enumerate(rows)} | {-1: False}


def test_mix(spark):
    rng = random.Random(3)
    sizes = {"a": 4000, "b": 40, "é": 900, None: 300, "z": 0}
    rows = [(i, s, " ".join("w" * rng.randrange(1, 20))) for s, n in sizes.items() for i in range(n)]
    rows += [(9, "z", None), (9, "a", ""), (None, "a", "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("mix", F.lit(0))
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    own, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        own[r.source] += r.mix["size"]
        taken[r.source] += r.mix["size"] * r.mix["copies"]
        target[r.source] = r.mix["target"]
        assert 0 <= r.mix["copies"] <= 3 and r.mix["size"] == len(WORD.findall(r.text or ""))
    weight = dict(zip(["a", "b", "z", "é", None], [1, 2, 3, 1, 2]))
    full, want = set(), {}
    while True:
        rest = sum(own.values()) - sum(3 * own[s] for s in full)
        want = {s: 3 * own[s] if s in full else
                rest * weight[s] / sum(w for x, w in weight.items() if x not in full) for s in weight}
        over = {s for s in weight if s not in full and want[s] > 3 * own[s]}
        if not over:
            break
        full |= over
    for s in weight:
        assert abs(target[s] - want[s]) < 1e-6 * max(1, want[s])
        assert abs(taken[s] - want[s]) <= 20 + 0.001 * want[s]
    assert mix_sources(docs.limit(0)).collect() == []


def test_shards(spark):
    rng = random.Random(4)
    rows = [(i, "t" * rng.randrange(1, 400) + str(rng.randrange(900)), rng.choice(["en", "de", None]),
             rng.choice(["s1", "s2", "s2", "s2"]), i) for i in range(3000)]
    rows += [(5000 + i, "copy " * 40, "en", "s2", 1) for i in range(1500)]
    rows += [(None, None, None, None, None), (1, None, "en", "s1", 0), (1, "", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = kd_shards(docs, shards=6).collect()
    assert len(got) == len(rows)
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert sorted(size) == list(range(6)) and max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    copy = zlib.crc32(("copy " * 40).encode())
    assert all(len(h) == 1 for crc, h in homes.items() if crc not in (copy, None))
    assert kd_shards(docs.limit(0), shards=4).collect() == []
    assert {r.shard for r in kd_shards(docs.limit(1), target_bytes=10).collect()} <= set(range(100))


def test_copies_stay_together_where_a_shard_can_hold_them(spark):
    rng = random.Random(9)
    texts = ["heavy " * 40] * 30 + ["light " * 30] * 12 + [f"{rng.random()} " * rng.randrange(1, 9) for _ in range(900)]
    rows = [(i, t, i % 7, "x") for i, t in enumerate(texts)]
    # Neither language, source nor length; and a column with the name of a result.
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, other string")
    got = kd_shards(docs, shards=5).collect()
    size, homes = Counter(), defaultdict(set)
    for r in got:
        size[r.shard] += r["size"]
        homes[r.text_crc32].add(r.shard)
    assert len(got) == len(rows) and got[0].other == "x" and all(len(h) == 1 for h in homes.values())
    assert sorted(size) == list(range(5)) and max(size.values()) < 1.03 * min(size.values())


def test_a_mix_moves_no_text(spark):
    docs = spark.createDataFrame([(i, f"some words {i}", "ab"[i % 2]) for i in range(50)],
                                 "doc_id long, text string, source string")
    plan = mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
