"""Approximate nearest neighbours with balanced posting lists.

Centroids are fitted on a bounded sample by splitting clusters until all are
small, so the lists stay balanced.  Every vector goes to its nearest list and, near a
boundary, to others that are almost as near; an in-memory neighbour graph of the
centroids finds them.  A query walks the same graph and reads the lists whose centroids are within
a ratio of its nearest one's distance.  The ratio is not fixed: a sample of queries is
compared with all vectors, and it is wide enough to find ``RECALL`` of the sample's neighbours.  Equal vectors are
kept once with their smallest ids, and long lists are cut into blocks, so
no group of copies meets in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import stored

#: Queries compared with all vectors to choose the ratio of distances, and the share of their neighbours to find.
SAMPLE_QUERIES, RECALL = 256, 0.94
#: Queries that meet a block of a list in one task, and numbers in one batch of queries.
QUERY_ROWS, BATCH_NUMBERS = 1 << 16, 4 << 20


@dataclass
class Centroids:
    """Unit centroids and for each the numbers of its nearest others."""

    points: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, most: int, degree: int = 24, seed: int = 7) -> Centroids:
        """Split the sample in two, again and again, until no cluster has more than ``most`` vectors."""
        rng, todo, points = np.random.default_rng(seed), [sample], []
        while todo:
            part = todo.pop()
            if len(part) <= most:
                points.append(part.mean(axis=0))
                continue
            ends = part[rng.choice(len(part), 2, replace=False)]
            for _ in range(8):
                lean = part @ (ends[0] - ends[1])
                first = np.argsort(-lean, kind="stable")[: len(part) // 2]  # equal halves keep the lists balanced
                side = np.zeros(len(part), bool)
                side[first] = True
                ends = np.stack([part[side].mean(axis=0), part[~side].mean(axis=0)])
            todo += [part[side], part[~side]]
        centres = _unit(np.array(points))
        near = np.argsort(-(centres @ centres.T), axis=1, kind="stable")[:, 1 : degree + 1]
        jumps = rng.integers(0, len(centres), (len(centres), 4))  # keep the graph connected
        return cls(centres, np.hstack([near, jumps]))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of about the ``width`` nearest centroids, nearest first, by a best-first walk of the graph."""
        width = min(width, len(self.points))
        rows = np.arange(len(vectors))[:, None]
        start = np.linspace(0, len(self.points) - 1, width).astype(np.int64)
        found = np.tile(start, (len(vectors), 1))
        near = vectors @ self.points[start].T
        while True:
            asked = np.hstack([found, self.links[found[:, : max(8, width // 4)]].reshape(len(vectors), -1)])
            asked.sort(axis=1)
            new = np.einsum("qd,qcd->qc", vectors, self.points[asked], optimize=True)
            new[:, 1:][asked[:, 1:] == asked[:, :-1]] = -np.inf
            best = np.argsort(-new, axis=1, kind="stable")[:, :width]
            grown = new[rows, best]
            found = asked[rows, best]
            if np.array_equal(grown, near):
                return found, np.sqrt(np.maximum(0, 2 - 2 * near))
            near = grown

    def within(self, vectors: np.ndarray, ratio: float, width: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """Row and centroid of every centroid found within ``ratio`` times the distance of the row's nearest."""
        rows, centroids, open_ = [], [], np.arange(len(vectors))
        while len(open_):
            some, step = [], max(1, BATCH_NUMBERS // (vectors.shape[1] * (width + max(8, width // 4) * self.links.shape[1])))
            for start in range(0, len(open_), step):
                own = open_[start : start + step]
                found, far = self.search(vectors[own], width)
                near = far <= ratio * far[:, :1] + 1e-12
                done = ~near[:, -1] | (width >= len(self.points))  # else there may be more: search wider
                row, at = np.nonzero(near & done[:, None])
                rows.append(own[row])
                centroids.append(found[row, at])
                some.append(own[~done])
            open_, width = np.concatenate(some), 2 * width
        return np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.int64), *centroids])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, no null or non-finite component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _ratio_for_recall(postings: DataFrame, sample: pa.Table, centroids: Centroids, k: int, copies: int) -> float:
    """Ratio of centroid distances within which ``RECALL`` of the k nearest rows are found, measured on a sample of queries."""
    asked, points = sample["vec_id"].to_pylist(), _unit(_matrix(sample["v"]))
    far = np.sqrt(np.maximum(0, 2 - 2 * points @ centroids.points.T))
    ratios = far / np.maximum(far.min(axis=1, keepdims=True), 1e-12)

    def search(batches):
        for batch in batches:
            ids, lists = batch.column("ids").to_pylist(), batch.column("list").to_numpy()
            like = points @ _unit(_matrix(batch.column("v"))).T
            most = min((k + 1) * copies, len(ids))  # a vector is in so many lists at most
            best = np.argpartition(-like, most - 1, axis=1)[:, :most]
            out = [(q, i, like[n, j], float(ratios[n, lists[j]])) for n, q in enumerate(asked) for j in best[n] for i in ids[j] if i != q]
            yield pa.RecordBatch.from_arrays([pa.array([o[c] for o in out], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64()))], ["query_id", "vec_id", "score", "ratio"])

    found = postings.mapInArrow(search, "query_id long, vec_id long, score double, ratio double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"), F.min("ratio").alias("ratio"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    needed = np.sort(found.withColumn("rank", rank).where(F.col("rank") <= k).select("ratio").toArrow()["ratio"].to_numpy())
    return float(needed[math.ceil(RECALL * len(needed)) - 1]) if len(needed) else 1.0


def nearest(vectors: DataFrame, queries: Column, k: int = 5, sample: int = 50_000, list_size: int = 128, copies: int = 4, near: float = 1.1, ratio: float | None = None, block: int = 8192) -> DataFrame:
    """The ``k`` nearest rows found for every row that ``queries`` selects, by cosine.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``, ``vec_id``
    and ``score``; ties go to the smaller id.  Rows without an id or a direction take no part, nor do those whose
    dimension is not the most common one.  A row given twice counts once.

    ``sample`` bounds the vectors that centroids are fitted on; ``list_size`` is the aim for each list.
    A vector goes to ``copies`` lists at most, within ``near`` times its nearest
    distance; a query reads the lists within ``ratio`` times its nearest distance, by default as far as measured recall asks for.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: x.cast("double")).alias("v"), queries.alias("asks"))
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.where(F.size("v") == (sizes[0]["n"] if sizes else 0))
    by_vector = Window.partitionBy("v").orderBy("vec_id")
    distinct = stored(rows.withColumn("n", F.dense_rank().over(by_vector)).where(F.col("n") <= k + 1).groupBy("v").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    total = distinct.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, sample / total)
    fitted = distinct.where(F.pmod(F.xxhash64("v"), F.lit(1 << 30)) < int(share * (1 << 30))).select("v").toArrow()
    points = _matrix(fitted["v"]) if fitted.num_rows else _matrix(distinct.select("v").limit(1).toArrow()["v"])
    centroids = Centroids.fit(_unit(points), max(8, int(list_size * share)))
    index = spark.sparkContext.broadcast(centroids)

    def place(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                found, far = index.value.search(_unit(_matrix(part.column("v"))), max(2 * copies, 16))
                row, at = np.nonzero(far[:, :copies] <= near * far[:, :1] + 1e-12)
                yield pa.RecordBatch.from_arrays([pa.array(found[row, at], pa.int32()), part.column("ids").take(pa.array(row)), part.column("v").take(pa.array(row))], ["list", "ids", "v"])

    postings = stored(distinct.select("ids", "v").mapInArrow(place, "list int, ids array<long>, v array<double>"), "postings")
    asking = rows.where("asks").select("vec_id", "v").distinct()
    if ratio is None:
        some = asking.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES).toArrow()
        ratio = _ratio_for_recall(postings, some, centroids, k, copies) if some.num_rows else 1.0

    def read(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                row, found = index.value.within(_unit(_matrix(part.column("v"))), ratio)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), part.column("vec_id").take(pa.array(row)), part.column("v").take(pa.array(row))], ["list", "vec_id", "v"])

    asked = asking.mapInArrow(read, "list int, vec_id long, v array<double>")
    # One row per list: its vectors are cut into blocks, and the queries that read it into chunks.
    blocks = postings.groupBy("list").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    chunks = asked.groupBy("list").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("chunks"))
    layout = F.broadcast(stored(blocks.join(chunks, "list"), "layout"))

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    postings = postings.join(layout, "list").select("list", F.pmod(F.xxhash64("v"), F.col("blocks")).cast("int").alias("block"), every("chunks").alias("chunk"), "ids", "v")
    asked = asked.join(layout, "list").select("list", every("blocks").alias("block"), F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int").alias("chunk"), "vec_id", "v")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [[], [], []]
        if left.num_rows and right.num_rows:
            ids, points = left["ids"].to_pylist(), _unit(_matrix(left["v"]))
            for start in range(0, right.num_rows, 1024):
                part = right.slice(start, 1024)
                vectors = _unit(_matrix(part["v"]))
                like = vectors @ points.T
                most = min(k + 1, len(points))
                best = np.argpartition(-like, most - 1, axis=1)[:, :most]
                for query, at, own in zip(part["vec_id"].to_pylist(), best, like):
                    for j in at[own[at] > -np.inf]:
                        some = [i for i in ids[j] if i != query][:k]
                        out[0] += [query] * len(some)
                        out[1] += some
                        out[2] += [j] * len(some)
            place = {q: i for i, q in enumerate(right["vec_id"].to_pylist())}
            a, b = _matrix(right["v"])[[place[q] for q in out[0]]], _matrix(left["v"])[out[2]]
            out[2] = np.einsum("ij,ij->i", a, b) / (np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b)))
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], ["query_id", "vec_id", "score"])

    found = postings.groupBy("list", "block", "chunk").cogroup(asked.groupBy("list", "block", "chunk")).applyInArrow(compare, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
