"""The Merkle manifest against a plain recursive version, on small invented rows."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.llm import merkle


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(digests: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """Root of ``digests`` and, per leaf, its (place, siblings) on every level."""
    below, passed = [[k] for k in range(len(digests))], [[] for _ in digests]
    while len(digests) > 1:
        runs = [range(a, min(a + 3, len(digests))) for a in range(0, len(digests), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    passed[leaf].append((k - run[0], [digests[j] for j in run if j != k]))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        digests = [digest(*[digests[k] for k in run]) for run in runs]
    return digests[0], passed


def plain(rows):
    """Expected (id, leaf, subroot, root, siblings, folded root, verified) of (id, group, text, presented text)."""
    leaf = lambda i, text: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)])
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    held = {g: sorted(((i is not None, i or 0, leaf(i, t), leaf(i, p)) for i, own, t, p in rows if own == g)) for g in groups}
    trees = {g: climb([r[2] for r in held[g]]) for g in groups}
    root, over = climb([trees[g][0] for g in groups])
    for g, upper in zip(groups, over):
        for (known, i, own, folded), lower in zip(held[g], trees[g][1]):
            for place, siblings in lower + upper:
                folded = digest(*siblings[:place], folded, *siblings[place:])
            yield i if known else None, own, trees[g][0], root, tuple(s for _, run in lower + upper for s in run), folded, folded == root


CASES = {
    "groups": [(i, f"g{i % 7 % 4}", f"text {i}", f"text {i if i % 3 else 'changed'}") for i in range(95)],
    # Null and repeated ids, null and empty texts, a null group, repeated rows, a group of one.
    "odd": [(None, "é", "a", "a"), (None, "é", None, ""), (1, None, "", ""), (1, None, "", ""), (1, None, "b", "c"), (2, "z", "ü\n", "ü"), *[(5, "é", "same", "same")] * 9],
    "one group": [(i, "g", "t", "t") for i in range(10)],
    "lone rows": [(i, str(i), "t", "t") for i in range(5)],
    "one row": [(7, "g", "t", "u")],
    "no rows": [],
}


@pytest.mark.parametrize("case", CASES)
def test_proofs(spark, case):
    rows = CASES[case]
    # Two columns have names that the operator uses itself.
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "id long, source string, text string, shown string, row int, place string").repartition(4)
    leaves = docs.select("*", merkle.leaf_digest([F.col("id"), F.col("text")]).alias("leaf"), merkle.leaf_digest([F.col("id"), F.col("shown")]).alias("seen"))
    found = merkle.proofs(merkle.build(leaves, "id", "source", "leaf", "seen"))
    got = Counter((r.id, r.leaf, r.subroot, r.root, tuple(r.siblings), r.folded_root, r.verified) for r in found.collect())
    assert got == Counter(plain(rows) if rows else [])
