"""Manifests against a tree built in plain Python, on made-up rows with nulls, repeated rows and groups of all sizes."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from partnerkit.llm.manifest import build_manifest, fold, prove_rows, row_digest

SCHEMA = "id long, part string, text string, digest string, rank int"
ROWS = [*[(i, "a", f"é{i}", "x", 1) for i in range(70)], *[(i, None, None, None, None) for i in range(9)], (None, "b", "", "y", 2),
        *[(5, "c", "same", "z", 3)] * 17, (6, "c", "other", None, None), (6, "c", "another", None, None), (1, "d́", "t", None, None),
        *[(i, f"p{i}", "alone", None, None) for i in range(12)]]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def join_up(nodes: list[tuple[str, list[list]]]) -> tuple[str, list[list]]:
    """Join (digest, proofs of the leaves below) by eights until one is left, noting the siblings in every proof."""
    while len(nodes) > 1:
        runs, nodes = [nodes[i:i + 8] for i in range(0, len(nodes), 8)], []
        for run in runs:
            names = [d for d, _ in run]
            for i, (_, proofs) in enumerate(run):
                for proof in proofs:
                    proof.append(("".join(names[:i]), "".join(names[i + 1:])))
            nodes.append((sha("".join(names)), [p for _, proofs in run for p in proofs]))
    return nodes[0]


@pytest.fixture(scope="module")
def manifest(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    return build_manifest(df, F.col("part"), F.col("id"), row_digest(F.col("id"), F.col("part"), F.col("text")), [F.col("id"), F.col("rank")])


def test_roots_and_proofs_match_a_plain_tree(manifest):
    tops, want = [], []
    for part in sorted({r[1] for r in ROWS}, key=lambda p: (p is not None, (p or "").encode())):
        rows = sorted((r[0] is not None, r[0] or 0, leaf(*r[:3]), r[4]) for r in ROWS if r[1] == part)
        proofs = [[] for _ in rows]
        top, _ = join_up([(r[2], [p]) for r, p in zip(rows, proofs)])
        tops.append((top, proofs))
        want += [(r[1] if r[0] else None, r[3], r[2], top, p) for r, p in zip(rows, proofs)]
    root, _ = join_up(tops)
    got = Counter((r.id, r.rank, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in prove_rows(manifest).collect())
    assert got == Counter((i, rank, name, top, root, tuple(p)) for i, rank, name, top, p in want)


def test_only_untouched_rows_fold_to_the_root(spark, manifest):
    some = manifest.leaves.filter("row.id in (3, 5, 69)")
    proofs = prove_rows(manifest, some)
    assert proofs.count() == some.count() == 24
    assert proofs.filter(fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert proofs.filter(fold(F.lit(leaf(3, "a", "forged")), F.col("proof")) == F.col("root")).count() == 0


def test_tables_with_one_row_and_none(spark):
    for rows, root in ((ROWS[:1], leaf(*ROWS[0][:3])), ([], None)):
        df = spark.createDataFrame(rows, SCHEMA)
        manifest = build_manifest(df, F.col("part"), F.col("id"), row_digest(F.col("id"), F.col("part"), F.col("text")), [F.col("id")])
        assert [(r.root, r.proof) for r in prove_rows(manifest).collect()] == [(root, [])] * len(rows) and manifest.root == root
