"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import stored

#: Edges of one node that a task takes at most.
HUB_ROWS = 1 << 20


def _meet(edges: DataFrame, least: DataFrame, large: bool) -> DataFrame:
    """``edges`` with the one row that ``least`` has for their node ``a``.

    In a ``large`` graph, the edges of a hub are dealt out to as many tasks as they need.
    """
    if not large:
        return edges.join(least, "a")
    hubs = edges.groupBy("a").agg(F.ceil(F.count("*") / HUB_ROWS).alias("parts")).where("parts > 1")
    hubs = F.broadcast(stored(hubs, "hubs"))  # at most one row for every HUB_ROWS edges
    parts = F.coalesce("parts", F.lit(1))
    dealt = edges.join(hubs, "a", "left").withColumn("part", F.pmod(F.xxhash64("b"), parts)).drop("parts")
    copies = least.join(hubs, "a", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    return dealt.join(copies, ["a", "part"]).drop("part")


def _large_star(edges: DataFrame, large: bool) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _meet(both, least, large).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame, large: bool) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges lead from larger to smaller nodes."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return _meet(edges, least, large).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``edges`` has two columns of comparable ids.  Loops and repeated edges do no harm.
    Each round roughly halves the longest path and is stored in the shared folder.  No task
    holds all edges of a node with very many.
    """
    now = stored(edges.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.toDF("node", "root")
        before, large = state, state[0] > HUB_ROWS
        linked = _large_star(now, large).distinct()
        now = stored(_small_star(stored(linked, "stars") if large else linked, large), "edges")
