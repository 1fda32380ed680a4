"""Removed bytes against a brute-force search of every 50-byte string."""

from __future__ import annotations

import random

from sharestats.llm.repeats import remove_repeats


def test_matches_brute_force(spark):
    rng = random.Random(7)

    def text(n):
        return "".join(rng.choice("abé \n") for _ in range(n))
    passages = [text(n) for n in (30, 49, 60, 200)] + ["a" * 120, "\0" * 70, "ab" * 60]
    rows = [(i, text(rng.randrange(60)) + rng.choice(passages)[rng.randrange(9):] + text(rng.randrange(60)), 0)
            for i in rng.sample(range(1000), 120)]
    rows += [(2000, rows[0][1], 0), (2000, rows[0][1], 0), (2001, "lone " * 30, 0), (2001, "lone " * 30 + "x", 0),
             (None, rows[1][1], 0), (None, "none " * 30, 0), (None, "none " * 30, 0), (3000, None, 0), (3001, "", 0)]
    first = {}
    for i, t, _ in rows:
        data = (t or "").encode()
        for k in range(len(data) - 49):
            s = data[k:k + 50]
            first[s] = min(first.get(s, 1e9), 1e9 if i is None else i)
    want = []
    for i, t, _ in rows:
        data, gone = (t or "").encode(), set()
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < (1e9 if i is None else i):
                gone.update(range(k, k + 50))
        want.append((str(i), len(data), len(gone), bytes(b for k, b in enumerate(data) if k not in gone)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, mark int")
    got = [(str(r.doc_id), r.n_bytes, sum(s.end - s.start for s in r.removed), bytes(r.kept))
           for r in remove_repeats(frame).collect()]
    assert sorted(got) == sorted(want)
    assert remove_repeats(frame.limit(0)).collect() == []
