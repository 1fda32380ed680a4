"""Winnowed matching against a brute-force search of every window."""

from __future__ import annotations

import random
import re

from sharestats.llm.decontaminate import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(doc, items):
    own = _words(doc)
    hit, found = set(), set()
    for item_id, text in items:
        other = _words(text)
        size = min(10, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if other else set()
        for i in range(len(own) - size + 1 if windows else 0):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                if item_id is not None:
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["ab", "Cé", "x1", "the", "of", "zz", "ñu"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 7, 9, 10, 11, 25]))) for i in range(8, 25)]
    items += [(3, None), (None, text(12)), (8, items[0][1])]
    docs = []
    for i in range(120):
        body = text(rng.choice([0, 2, 9, 10, 40]))
        if i % 3:
            source = rng.choice(items)[1] or ""
            cut = rng.randrange(0, 8)
            body += source[cut:].upper() + text(rng.randrange(5))
        docs.append((i, body))
    docs += [(None, docs[5][1]), (7, docs[5][1]), (7, docs[5][1]), (900, None), (901, "")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_words int")
    rows = find_contamination(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = sorted((str(r.doc_id), r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in rows)
    assert got == sorted((str(i), *brute(t, items)) for i, t in docs)
    assert any(g[2] for g in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, items).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [(r.n_words, r.spans) for r in find_contamination(one, items).collect()] == [(2, [])]
