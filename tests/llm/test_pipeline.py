"""The corpus pipeline on small made-up documents: each stage's decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, scratch_dir):
    rng = random.Random(8)

    def text(n):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    item = text(30)
    clean = [(i, text(120), "en", f"s{i % 4}", 500) for i in range(80)]
    near = [(200 + i, clean[i][1] + " more", "en", "s1", 500) for i in range(20)]
    leaked = [(300 + i, text(80) + " " + item, "en", "s2", 500) for i in range(5)]
    short = [(400 + i, text(9), "en", "s3", 40) for i in range(5)] + [(None, None, None, None, None)]
    clean.append((None, text(90), None, None, None))
    spark.createDataFrame(clean + near + leaked + short, "doc_id long, text string, lang string, source string, "
                          "n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.store(stage(spark, docs, scratch_dir))
        left.append(docs.count())
    assert left == [112, 106, 86, 81]
    assert {r.doc_id for r in docs.collect()} == {r[0] for r in clean}
    placed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in placed.select("doc_id").collect()} <= {r[0] for r in clean}
    assert placed.select("shard").distinct().count() == 16
