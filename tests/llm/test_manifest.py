"""Proofs agree with a tree that is built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from launchbay.llm import manifest

SCHEMA = "doc_id long, source string, text string, path string"


def digest(*values) -> str:
    return hashlib.sha256("".join(values).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and each leaf's siblings, a text for each level."""
    level, proofs, under = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for own in run:
                for leaf in under[own]:
                    proofs[leaf].append("".join(level[i] for i in run if i != own))
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        level = [digest(*[level[i] for i in run]) for run in runs]
    return level[0], proofs


def prove(rows):
    return manifest.prove(rows, "source", "doc_id", manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text")), keep=("path",))


def test_proofs_match_a_plain_tree(spark):
    sizes = {None: 2, "": 1, "-": 3, "a": 28, "é": 10, "😀": 9}
    rows = [((n * 7919) % 1009, source, f"{source}\n{n}" if n % 4 else None, "clash")
            for source, size in sizes.items() for n in range(size)]
    rows += [(None, "a", "", "null id"), (None, "a", "x" * 100_000, "null id"), rows[10], rows[10]]
    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append(row)
    names = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        parts[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees.append(tree([leaf_of(r) for r in parts[name]]))
    root, upper = tree([subroot for subroot, _ in trees])
    want = [(row[0], row[1], row[3], leaf_of(row), subroot, root, "".join(own + above))
            for name, (subroot, proofs), above in zip(names, trees, upper) for row, own in zip(parts[name], proofs)]
    found = prove(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = found.select("key", "part", "kept.path", "leaf", "subroot", "root", manifest.siblings(F.col("path")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert found.where(manifest.fold(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()
    assert found.where(manifest.fold(F.sha2("leaf", 256), F.col("path")) == F.col("root")).isEmpty()


def test_one_row_is_its_own_root_and_none_has_no_proof(spark):
    row = (5, "a", "text", "")
    found = prove(spark.createDataFrame([row], SCHEMA)).first()
    assert found["leaf"] == found["subroot"] == found["root"] == leaf_of(row) and not found["path"]
    assert prove(spark.createDataFrame([], SCHEMA)).isEmpty()
