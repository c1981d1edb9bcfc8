"""Merkle manifest against a plain Python version."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from riskloom.llm.manifest import manifest, proof_digest

COLUMNS = ["id", "place", "text"]
SCHEMA = "id long, place string, text string, text_now string, tree string, lo int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last digest, and for each leaf the digests left and right of its nodes."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, own in enumerate(at):
            start = own // arity * arity
            paths[i].append(("".join(nodes[start:own]), "".join(nodes[own + 1 : start + arity])))
            at[i] = own // arity
        nodes = [digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], paths


def expected(rows: list[tuple], arity: int) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(*row[:3]), row))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([x[2] for x in sorted(groups[n], key=lambda x: x[:3])], arity) for n in names]
    root, above = tree([t[0] for t in trees], arity)
    out = []
    for name, (subroot, paths), upper in zip(names, trees, above):
        for (_, _, own, row), path in zip(sorted(groups[name], key=lambda x: x[:3]), paths):
            folded = leaf(row[0], row[1], row[3])
            for left, right in path + upper:
                folded = digest(left, folded, right)
            out.append((row[0], name, own, subroot, root, digest(*(x for step in path + upper for x in step)), folded, folded == root))
    return out


def compare(spark, rows: list[tuple], arity: int) -> list[tuple]:
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)
    found = manifest(df, COLUMNS, group="place", order="id", now={"text": "text_now"}, arity=arity)
    found = found.select("id", "place", "leaf", "subroot", "root", proof_digest("path"), "folded_root", "verified")
    got = sorted(map(tuple, found.collect()), key=repr)
    assert got == sorted(expected(rows, arity), key=repr)
    return got


def test_manifest_equals_plain_version(spark):
    rows = [(i, "hot", f"text {i}", f"text {i}") for i in range(70)]
    rows += [(i, None, "ü€" * i, "ü€" * i) for i in range(100, 117)]
    rows += [(i, f"s{i}", "Alone", "alone") for i in range(200, 222)]
    rows += [(300, "é", None, None), (301, "", "", "x"), (302, "Z", "", None)]
    got = compare(spark, rows, 4)
    assert [r[7] for r in got if r[0] in range(200, 222)] == [False] * 22
    assert {r[0] for r in got if not r[7]} == {*range(200, 222), 301, 302}


def test_repeated_rows_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [(None, "a", "x", "x")] * 3 + [(None, "a", "y", "y"), (1, "a", None, None), (1, "a", "z", "z"), (1, "a", "z", "z")]
    assert len(compare(spark, rows, 2)) == 7


def test_single_row_and_empty_table(spark):
    assert compare(spark, [(1, None, "only", "only")], 16)[0][7]
    empty = spark.createDataFrame([], SCHEMA)
    found = manifest(empty, COLUMNS, group="place", order="id")
    assert found.where(F.col("verified")).count() == 0 and found.count() == 0
