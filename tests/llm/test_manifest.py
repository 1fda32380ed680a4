"""The Merkle manifest against a plain tree, and its witnesses against changed rows."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from sharestats.llm.manifest import fold, leaf_digest, manifest, witness_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int, place int"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    written = [b"-" if v is None else b"%d:%s" % (len(str(v).encode()), str(v).encode()) for v in row[:5]]
    return sha256(b"".join(written)).hexdigest()


def tree(nodes):
    """The top of a tree and each node's siblings on the way up."""
    beside = [[] for _ in nodes]
    level = [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for run in runs:
            for node, below in run:
                for i in below:
                    beside[i] += [other for other, _ in run if other is not node]
        level = [(digest(n for n, _ in run), [i for _, below in run for i in below]) for run in runs]
    return level[0][0], beside


def expected(rows):
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0], leaf(r))) for s in names]
    trees = [tree([leaf(r) for r in group]) for group in groups]
    root, above = tree([top for top, _ in trees])
    return root, sorted((leaf(r), top, digest(own + further)) for group, (top, beside), further in zip(groups, trees, above)
                        for r, own in zip(group, beside))


def test_manifest_over_several_rounds(spark):
    rows = [(i * 7 % 6007, "large", "en", i, f"text {i}", 0, 0) for i in range(6000)]  # three blocks of one source
    rows += [(i, "é" if i % 2 else "z", None, None, "zażółć\n" * i, 0, 0) for i in range(9)]
    rows += [(1, None, "en", 4, None, 0, 0), (None, "", "en", 0, "", 0, 0), (5, "alone", "de", 1, "x" * 300_000, 0, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = leaf_digest("doc_id", "source", "lang", "n_chars", F.concat("text", F.lit(".")))
    found = manifest(docs, changed=changed).select(
        "doc_id", "source", "leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof"),
        fold(F.col("leaf"), F.col("witness")).alias("same"), fold(F.col("changed"), F.col("witness")).alias("other"))
    found = found.collect()
    root, proofs = expected(rows)
    assert {r.root for r in found} == {r.same for r in found} == {root}
    assert sorted((r.leaf, r.subroot, r.proof) for r in found) == proofs
    assert [r.doc_id for r in found if r.other == root] == [1]  # its text is null, so nothing was added
    assert {(r.doc_id, r.source) for r in found} == {(r[0], r[1]) for r in rows}


def test_small_manifests(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    row = (3, "s", "en", 1, "a", 0, 0)
    only = manifest(spark.createDataFrame([row], SCHEMA)).select("*", witness_digest(F.col("witness")).alias("proof")).first()
    assert only.leaf == only.subroot == only.root == leaf(row) and only.proof == digest([])
    twice = manifest(spark.createDataFrame([row, row], SCHEMA)).collect()
    assert [r.root for r in twice] == [digest([leaf(row)] * 2)] * 2
