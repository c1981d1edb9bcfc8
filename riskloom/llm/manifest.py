"""Merkle manifest of a table: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a group are hashed together in runs until one
digest is left, and the digests of all groups in the same way give the root.
Each node carries the interval of leaf ranks that it covers.  A node's parent is the one
whose interval contains its own, found by a join on the level's bucket of ranks,
and its siblings are what the parent's interval holds besides its own.

Ranks come from range partitions and their counts, so a group may hold any share of
the rows.  Inner nodes number about a fifteenth of the leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import stored

ARITY = 16


def field(value: Column, kind: str) -> Column:
    """A value as the manifest hashes it: byte count, colon and text, or ``-`` for null."""
    text = value if kind == "string" else value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(rows: DataFrame, columns: list[str], now: dict[str, str] | None = None) -> Column:
    """SHA-256 over the named columns in order; ``now`` names other columns to read for some of them."""
    kinds, names = dict(rows.dtypes), [(now or {}).get(c, c) for c in columns]
    return F.sha2(F.concat(*(field(F.col(c), kinds[c]) for c in names)).cast("binary"), 256)


def _joined(digests: Column | str) -> Column:
    return F.array_join(digests, "")


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``lo``, the rank from 0 within ``tree`` by ``order``."""
    dealt = stored(leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "leaves")
    counts = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return dealt.withColumn("own", own).join(counts, ["tree", "part"]).withColumn("lo", F.col("before") + F.col("own")).drop("part", "own", "before")


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """Inner nodes by level: ``tree``, interval ``lo`` to ``hi``, ``digest`` and the ``children`` it was made of.

    A tree ends at the level where a single node is left.
    """
    nodes, levels, width = leaves.select("tree", "lo", (F.col("lo") + 1).alias("hi"), "digest"), [], 1
    while True:
        width *= arity
        runs = nodes.groupBy("tree", F.floor(F.col("lo") / width).alias("bucket")).agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
        # A first run with one child is a tree that has ended: every other run has others beside it.
        runs = runs.where((F.col("bucket") > 0) | (F.size("children") > 1))
        level = stored(
            runs.select(
                "tree",
                F.col("children")[0]["lo"].alias("lo"),
                F.element_at("children", -1)["hi"].alias("hi"),
                F.sha2(_joined("children.digest").cast("binary"), 256).alias("digest"),
                "children",
            ),
            "level",
        )
        if level.isEmpty():
            return levels
        levels.append(level)
        nodes = level.select("tree", "lo", "hi", "digest")


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The last digest of every tree, with the ``level`` it stands on."""
    every = leaves.select("tree", "lo", (F.col("lo") + 1).alias("hi"), "digest", F.lit(0).alias("level"))
    for n, level in enumerate(levels, 1):
        every = every.unionByName(level.select("tree", "lo", "hi", "digest", F.lit(n).alias("level")))
    return every.where("lo = 0").groupBy("tree").agg(F.max_by(F.struct("digest", "level", "hi"), "level").alias("top")).select("tree", "top.*")


def _inherit(nodes: DataFrame, parents: DataFrame, width: int, carried: list[str]) -> DataFrame:
    """``nodes`` with what their parents carry and the ``path`` of siblings up to the root.

    Parents are met in their level's bucket of ``width`` ranks.  A parent without ``children``
    stands for the end of a tree and adds no siblings.
    """
    above = parents.select("tree", F.floor(F.col("lo") / width).alias("bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("children").alias("held"), F.col("path").alias("above"), *carried)
    met = nodes.withColumn("bucket", F.floor(F.col("lo") / width)).join(above, ["tree", "bucket"]).where("lo >= from and hi <= to")
    left = F.transform(F.filter("held", lambda c: c["hi"] <= F.col("lo")), lambda c: c["digest"])
    right = F.transform(F.filter("held", lambda c: c["lo"] >= F.col("hi")), lambda c: c["digest"])
    step = F.array(F.struct(_joined(left).alias("left"), _joined(right).alias("right")))
    path = F.when(F.col("held").isNull(), F.col("above")).otherwise(F.concat(step, F.col("above")))
    return met.withColumn("path", path).select(*nodes.columns, "path", *carried)


def _paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, carried: list[str], arity: int) -> DataFrame:
    """``leaves`` with the path from each leaf to the root; ``tops`` has the path above each tree."""
    ends = tops.select("tree", F.lit(0).cast("long").alias("lo"), "hi", "level", "path", *carried)
    parents = None
    for n in range(len(levels), -1, -1):
        nodes = levels[n - 1].drop("digest") if n else leaves.withColumn("hi", F.col("lo") + 1)
        kind = levels[0].schema["children"].dataType if levels else "array<struct<lo:bigint,hi:bigint,digest:string>>"
        ended = ends.where(F.col("level") == n).withColumn("children", F.lit(None).cast(kind)).drop("level")
        parents = ended if parents is None else parents.unionByName(ended)
        parents = _inherit(nodes, parents, arity ** (n + 1), carried)
    return parents.drop("hi")


def manifest(rows: DataFrame, columns: list[str], group: str, order: str, now: dict[str, str] | None = None, arity: int = ARITY) -> DataFrame:
    """One row per row of ``rows``: its place in the Merkle tree of the table, and a check of its content.

    Leaves are the digests of ``columns``.  In each value of ``group``, null included, they
    ascend by ``order`` (null first, ties by digest); groups ascend by their UTF-8 bytes, null first.
    While several nodes remain, every ``arity`` consecutive ones become one digest.

    Returns the columns named by ``order`` and ``group``, and ``leaf``, ``subroot``
    (the group's digest), ``root``, ``path`` (the joined digests ``left`` and ``right`` of the node at each level,
    from the leaf to the root), ``folded_root`` and ``verified``.  Where rows also carry later values of some columns, ``now`` maps
    those columns to the later ones: ``folded_root`` is the root that follows from a row's later content and
    the siblings as they were, and ``verified`` tells whether it is still the root.

    Repeated rows are leaves of their own.  An empty table gives an empty result.
    Other columns are ignored.
    """
    digests = rows.select(
        F.col(order).alias("order"),
        F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("")).alias("tree"),
        leaf_digest(rows, columns).alias("digest"),
        leaf_digest(rows, columns, now).alias("now"),
    )
    leaves = stored(_ranked(stored(digests.withColumn("now", F.expr("nullif(now, digest)")), "digests"), ["order", "digest"]), "ranked")
    levels = _levels(leaves, arity)
    tops = stored(_tops(leaves, levels), "subroots")

    # The groups' digests are the leaves of one more tree.
    groups = stored(_ranked(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", "level", F.col("hi").alias("size")), ["name"]), "groups")
    upper = _levels(groups, arity)
    root = _tops(groups, upper).withColumn("root", F.col("digest")).withColumn("path", F.expr("cast(array() as array<struct<left:string,right:string>>)"))
    above = _paths(groups, upper, root, ["root"], arity)
    above = stored(above.select(F.col("name").alias("tree"), F.col("size").alias("hi"), "level", "path", F.col("digest").alias("subroot"), "root"), "group-paths")

    found = _paths(leaves, levels, above, ["subroot", "root"], arity)
    folded = F.aggregate("path", F.coalesce("now", "digest"), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]).cast("binary"), 256))
    own_group = F.expr("case when tree <> '' then substring(tree, 2) end").cast(rows.schema[group].dataType)
    return (
        found.withColumn("folded_root", folded)
        .select(F.col("order").alias(order), own_group.alias(group), F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
    )


def proof_digest(path: Column | str) -> Column:
    """SHA-256 over all siblings on a row's path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "").cast("binary"), 256)
