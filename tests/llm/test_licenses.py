"""Licence statements set into made-up text must be found with their family, and nothing else."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sharestats.llm.licenses import scan_licenses, term_counts, tokenize


def test_finds_planted_statements(spark):
    rng = random.Random(6)
    words = ["the", "under", "this", "work", "of", "public", "version", "free", "use"] + [f"w{i}" for i in range(500)]
    planted = {3: "Released under the MIT License.", 4: "Licensed under the Apache License, Version 2.0.",
               5: "This work is licensed under the GNU General Public License, version 3.",
               6: "Licensed under CC BY-NC 4.0."}
    rows = []
    for i in range(600):
        lines = [" ".join(rng.choices(words, k=rng.randrange(3, 30))) for _ in range(5)]
        if i % 20 in planted:
            lines[2] = planted[i % 20]
        rows.append((i, "\n".join(lines)))
    rows += [(None, "Released under the MIT License."), (700, None), (701, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.line): r.family for r in scan_licenses(docs).collect()}
    family = {3: "MIT", 4: "Apache", 5: "GPL", 6: "CC BY-NC"}
    want = {(i, 2): family[i % 20] for i in range(600) if i % 20 in planted} | {(None, 0): "MIT"}
    assert want.items() <= got.items()
    assert len(got) - len(want) <= 6  # ordinary lines above the calibrated score
    assert scan_licenses(docs.limit(0)).collect() == []


def test_every_ordinary_paragraph_is_counted(spark):
    # Made-up lines, half of them without any word that notices use.
    lines = spark.range(9000).select(F.concat(F.when(F.col("id") % 2 == 0, "Use of THE public, ").otherwise("row "), "id")
                                     .alias("paragraph"))
    statement = spark.createDataFrame([("Released under the MIT License.",), ("",), (None,)], "paragraph string")
    counts = term_counts(lines.union(statement)).groupBy("terms").agg(F.sum("n").alias("n")).collect()
    digits = {"0", "1", "2", "3", "4"}
    common = {"of", "of the", "public", "the", "the public", "use"}
    assert sum(r.n for r in counts) == 9000
    assert sum(r.n for r in counts if common <= {*r.terms}) == 4500
    assert all({*r.terms} <= common | digits for r in counts)


def test_terms_are_words_and_neighbours_of_notices(spark):
    lines = spark.createDataFrame([("The licensed, LICENSED under ours under the",), ("nothing here",)], "paragraph string")
    got = [r.terms for r in tokenize(lines).collect()]
    assert got == [["licensed", "licensed under", "the", "under", "under the"], []]
