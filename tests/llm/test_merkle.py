"""The manifest against a plain tree over the same rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tunestar.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some digests, and each one's siblings before and after it by level."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, own in enumerate(at):
            run = own - own % 3
            proofs[i].append(("".join(level[run:own]), "".join(level[own + 1 : run + 3])))
            at[i] = own // 3
        level = [digest("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0], proofs


def counted(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("depth", [1, 2, 6])
def test_same_as_a_plain_tree(spark, monkeypatch, depth):
    monkeypatch.setattr(merkle, "DEPTH", depth)
    monkeypatch.setattr(merkle, "BLOCK", 3**depth)
    # Sources of 1 to 100 rows, one without a name, a null id, repeated rows, and a column with a clashing name.
    sizes = {None: 4, "": 1, "a": 100, "b": 27, "c": 28, "é": 2, "z": 10}
    rows = [(i if i else None, s, f"text {i}\n", "x") for s, n in sizes.items() for i in range(n)]
    rows += [(5, "z", "text 5\n", "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, place string").repartition(5)
    leaves = docs.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    got = merkle.manifest(leaves).withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()

    want, subroots = [], []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((-1 if i is None else i, digest(counted(i) + counted(s) + counted(t))) for i, s, t, _ in rows if s == source)
        root, proofs = plain_tree([leaf for _, leaf in own])
        subroots.append(root)
        want.append([(leaf, root, proof) for (_, leaf), proof in zip(own, proofs)])
    top, above = plain_tree(subroots)
    expected = sorted((leaf, root, top, proof + more) for own, more in zip(want, above) for leaf, root, proof in own)
    assert sorted((r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in got) == expected
    assert all(r.folded == top and r.place == "x" for r in got)


def test_changed_row_and_no_rows(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proved = merkle.manifest(docs)
    changed = proved.withColumn("other", F.sha2(F.lit("changed"), 256))
    assert changed.where(merkle.folded(F.col("other"), F.col("proof")) == F.col("root")).count() == 0
    assert merkle.manifest(docs.where("false")).count() == 0
