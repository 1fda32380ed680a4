"""Near-duplicate classes on small made-up texts, against plain set similarity."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from sharestats.llm.bytetext import slices
from sharestats.llm.components import components, merge_classes
from sharestats.llm.order_minhash import keep_one_per_class, labelled_runs, near_duplicate_classes, sketches


def _text(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def test_copies_and_edits_share_a_class(spark):
    rng = random.Random(2)
    rows, groups = [], {}
    for g in range(12):
        base = _text(rng, rng.choice([60, 300, 900])).split(" ")
        for c in range(6 if g else 80):
            words = list(base)
            if c:
                words[rng.randrange(len(words))] = "edited"
            if c % 3 == 1:
                words.insert(0, "added")
            groups[len(rows)] = g
            rows.append((len(rows), " ".join(words), c))
    alone = len(rows)
    rows += [(alone + i, _text(rng, 80), 0) for i in range(40)]
    # Half of the text is shared: related, but no near copy.
    rows.append((5000, rows[0][1][:150] + " " + _text(rng, 400), 0))
    frame = spark.createDataFrame(rows, "doc_id long, text string, node int")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(frame).collect()}
    first = {}
    for i, g in groups.items():
        first.setdefault(g, i)
    assert {i: got[i] for i in groups} == {i: first[g] for i, g in groups.items()}
    assert all(got[i] == i for i in range(alone, alone + 40)) and got[5000] == 5000


def test_pairs_on_a_common_template(spark):
    rng = random.Random(5)
    template = _text(rng, 265)
    rows = []
    for pair in range(400):
        both = _text(rng, 14)
        rows += [(2 * pair + i, f"{template} {both} {_text(rng, 25)}") for i in range(2)]
    # Two texts of a pair have similarity 0.84, others 0.75.
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_odd_rows(spark):
    rows = [(1, None), (2, None), (3, ""), (4, " \n"), (5, "a b"), (6, "a b"), (6, "a b"), (None, "a b"),
            (7, "b a"), (None, "lone text"), (8, "x " * 50_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.class_id)) for r in near_duplicate_classes(frame).collect())
    assert got == sorted([("1", "1"), ("2", "2"), ("3", "3"), ("4", "4"), ("5", "5"), ("6", "5"),
                          ("6", "5"), ("None", "5"), ("7", "7"), ("None", "None"), ("8", "8")])
    assert near_duplicate_classes(frame.limit(0)).collect() == []


def test_every_pair_on_a_long_and_nearly_similar_template(spark):
    rng = random.Random(8)
    template = _text(rng, 2640)
    rows = []
    for pair in range(150):
        both = _text(rng, 65)
        rows += [(2 * pair + i, f"{template} {both} {_text(rng, 295)}") for i in range(2)]
    # Two texts of a pair have similarity 0.82, others 0.78.
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_keeps_one_of_each_pair_on_a_nearly_similar_template(spark):
    rng = random.Random(9)
    template = _text(rng, 2640)
    rows = []
    for pair in range(40):
        both = _text(rng, 65)
        rows += [(2 * pair + i, f"{template} {both} {_text(rng, 295)}") for i in range(2)]
    kept = keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == [i for i, _ in rows if i % 2 == 0]


def test_two_texts_that_share_a_single_sketch(spark):
    rng = random.Random(12)
    texts = []
    for _ in range(40_000):
        text = _text(rng, 30)
        texts += [text, f"{text} {_text(rng, 6)}"]
    # 26 common runs of 32: similarity 0.81.
    codes = np.concatenate([sketches(*labelled_runs(part)) for part in slices(pa.array(texts))])
    rare = np.flatnonzero((codes[::2] == codes[1::2]).sum(axis=1) == 1)
    assert len(rare)
    rows = [(2 * int(i) + j, texts[2 * i + j]) for i in rare for j in range(2)]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_classes_merge_by_links_between_roots(spark):
    pairs = lambda rows: spark.createDataFrame(rows, "a long, b long")
    roots = components(pairs([(1, 2), (2, 3), (10, 11), (20, 21)]))
    merged = merge_classes(roots, pairs([(1, 10), (10, 30)]))
    assert {r.node: r.root for r in merged.collect()} == {**dict.fromkeys([1, 2, 3, 10, 11, 30], 1), 20: 20, 21: 20}
    assert sorted(merge_classes(roots, pairs([])).collect()) == sorted(roots.collect())
