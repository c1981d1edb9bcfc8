"""Groups of near copies by a forest of sorted MinHash signatures.

A signature is sorted in several orders, each starting at another value.  Documents
that share a prefix of an order form a region, and those with the longest common prefix stand side by side
in it.  Likely pairs of a region are confirmed on their full sets of shingles.

The work is done in two steps.  The first takes a few orders and lets a region's prefix grow
until the region fits a task, which joins most copies of a text however many there are.
The second takes all orders at the shortest prefix, but compares only documents that the
first step left apart; a region too large for a task is dealt out in blocks, so no pair is lost.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import row_keys, slices
from riskloom.llm.url_filter import build_filter, passes
from riskloom.operators.graph import components
from riskloom.session import stored

WIDTH, THRESHOLD = 3, 0.85
#: Sorted orders, the values of the shortest prefix, and how many orders the first step takes.
ORDERS, PREFIX, FIRST = 25, 5, 4
VALUES = ORDERS * PREFIX
#: Prefixes that a crowded region tries in turn.
PREFIXES = (PREFIX, 10, 20, 40, 80)
#: Documents and bytes of shingles that one task takes of a region.
MOST_DOCS, MOST_BYTES = 4096, 32 << 20
#: Chance that a pair at the threshold has fewer equal values than asked for.
MISSED = 1e-7

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_rng = np.random.default_rng(13)
_MASKS = _rng.integers(0, 2**32, VALUES, dtype=np.uint32)[:, None]
_FACTORS = _rng.integers(0, 2**32, VALUES, dtype=np.uint32)[:, None] | np.uint32(1)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def shingles(text: str | None, hashes: dict[bytes, int], width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words, A-Z in lower case; a shorter text is one run."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(own))
    out = np.zeros(len(own) - width + 1, np.uint64)
    for i in range(width):
        out = (out ^ own[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def signature(grams: np.ndarray) -> np.ndarray:
    """The low 16 bits of each MinHash value."""
    folded, least = (grams >> np.uint64(32)).astype(np.uint32), np.full(VALUES, 2**32 - 1, np.uint32)
    for start in range(0, len(folded), 1024):
        np.minimum(least, ((folded[start : start + 1024] ^ _MASKS) * _FACTORS).min(axis=1), out=least)
    return least.astype("<u2")


def least_equal(threshold: float) -> int:
    """Equal values that a pair at ``threshold`` reaches but for a chance of ``MISSED``."""
    total, m = 0.0, -1
    while total < MISSED:
        m += 1
        total += comb(VALUES, m) * threshold**m * (1 - threshold) ** (VALUES - m)
    return m


class Region:
    """Documents that share a prefix of one order, and the parts that links have joined them to so far."""

    def __init__(self, table: pa.Table, needed: int, final: bool):
        self.signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), "<u2").reshape(-1, VALUES)
        self.parts = np.unique(table["part"].to_numpy(), return_inverse=True)[1]
        self.order, self.needed, self.final = table["order"][0].as_py(), needed, final
        usual = np.sort(self.signatures, axis=0)[len(self.signatures) // 2]
        #: Documents nearest to the middle of the region come first: one of them is often linked with all others.
        self.central = np.argsort(-(self.signatures == usual).sum(axis=1), kind="stable")

    def likely(self, i: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` in other parts that may be linked with ``i``; in the final step, those that no earlier order brings together with it."""
        others = others[self.parts[others] != self.parts[i]]
        equal = self.signatures[others] == self.signatures[i]
        near = equal.sum(axis=1) >= self.needed
        others, equal = others[near], equal[near]
        if self.final and self.order and len(others):
            others = others[~equal[:, : self.order * PREFIX].reshape(len(others), -1, PREFIX).all(axis=2).any(axis=1)]
        return others

    def candidates(self) -> np.ndarray:
        """Documents in a likely pair."""
        found, left = np.zeros(len(self.parts), bool), np.ones(len(self.parts), bool)
        for i in self.central:
            left[i] = False
            if found.all():
                break
            near = self.likely(i, np.flatnonzero(left))
            found[near] = True
            found[i] |= len(near) > 0
        return found

    def links(self, grams: list[bytes], threshold: float) -> list[tuple[int, int]]:
        """Confirmed links that join all parts that belong together, at most one for each document."""
        sets, out = {}, []

        def own(i: int) -> np.ndarray:
            if i not in sets:
                sets[i] = np.frombuffer(grams[i], np.uint64)
            return sets[i]

        def join(i: int, others: np.ndarray) -> None:
            others = self.likely(i, others)
            for some in np.split(others, range(256, len(others), 256)):
                if not len(some):
                    continue
                mine, theirs = own(i), [own(o) for o in some]
                sizes, every = np.array([len(t) for t in theirs]), np.concatenate(theirs)
                hit = mine[np.minimum(np.searchsorted(mine, every), len(mine) - 1)] == every
                both = np.add.reduceat(hit.astype(np.int64), np.cumsum(sizes) - sizes)
                for o in some[both >= threshold * (len(mine) + sizes - both) - 1e-9]:
                    if self.parts[o] != self.parts[i]:
                        self.parts[self.parts == self.parts[o]] = self.parts[i]
                        out.append((int(i), int(o)))

        turned = np.roll(self.signatures, -self.order * PREFIX, axis=1).astype(">u2")
        sorted_ = np.argsort(np.ascontiguousarray(turned).view(f"S{2 * VALUES}").ravel(), kind="stable")
        for i, n in zip(sorted_, sorted_[1:]):
            join(i, np.array([n]))
        left = np.ones(len(self.parts), bool)
        for i in self.central:
            left[i] = False
            if (self.parts == self.parts[0]).all():
                break
            join(i, np.flatnonzero(left))
        return out


def _regions(table: pa.Table, needed: int, final: bool):
    """The regions in one task's rows: (rows, region)."""
    if not table.num_rows:
        return
    table = table.sort_by([("region", "ascending"), ("node", "ascending")])
    ids = table["region"].to_numpy()
    cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
    for start, stop in zip(cuts, cuts[1:]):
        if stop - start > 1:
            part = table.slice(start, stop - start)
            yield part, Region(part, needed, final)


def _ordered(sets: DataFrame, orders: range, values: int) -> DataFrame:
    """Every set once per order: ``order`` and ``turned``, the first ``values`` of its signature in that order."""
    turned = [F.struct(F.lit(o).alias("order"), F.substring(F.concat("signature", "signature"), 1 + 2 * PREFIX * o, 2 * values).alias("turned")) for o in orders]
    return sets.select("node", "part", "weight", F.explode(F.array(*turned)).alias("o")).select("node", "part", "weight", "o.*")


def _prefix(length: int):
    return F.xxhash64("order", F.lit(length), F.substring("turned", 1, 2 * length))


def _growing_regions(sets: DataFrame) -> DataFrame:
    """Members of the first orders' regions, each with the shortest prefix at which the region fits a task."""
    rows, found = _ordered(sets, range(FIRST), PREFIXES[-1]), None
    for length in PREFIXES:
        keyed = rows.withColumn("region", _prefix(length))
        sizes = stored(keyed.groupBy("region").agg(F.count("*").alias("n"), F.sum("weight").alias("total")).where("n > 1"), "regions")
        last = length == PREFIXES[-1]
        fits = keyed.join(sizes if last else sizes.where("total <= 1"), "region")
        if last:  # what is still crowded is cut by chance; the second step compares across the cuts
            fits = fits.withColumn("region", F.xxhash64("region", F.pmod(F.xxhash64("node"), F.ceil("total"))))
        fits = fits.select("region", "order", "node", "part")
        found = fits if found is None else found.unionByName(fits)
        if last or sizes.where("total > 1").isEmpty():
            return found
        rows = stored(keyed.join(sizes.where("total > 1").select("region"), "region", "left_semi").drop("region"), "crowded")


def _open_regions(sets: DataFrame) -> DataFrame:
    """Members of all regions that still hold several parts, the large ones in blocks that bring every such pair together."""
    keyed = _ordered(sets, range(ORDERS), PREFIX).withColumn("region", _prefix(PREFIX))
    parts = keyed.groupBy("region", "order", "part").agg(F.sum("weight").alias("weight"))
    sizes = parts.groupBy("region", "order").agg(F.count("*").alias("parts"), F.sum("weight").alias("total"), F.max("weight").alias("most"), F.max_by("part", "weight").alias("main"))
    # The first step has compared all of a small region of its own orders.
    sizes = sizes.where((F.col("parts") > 1) & ((F.col("order") >= FIRST) | (F.col("total") > 1)))
    sizes = sizes.select("region", "main", F.greatest(F.ceil("total"), F.lit(1)).alias("rows"), F.greatest(F.ceil(F.col("total") - F.col("most")), F.lit(1)).alias("columns"))
    own = F.xxhash64("node")
    held = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: F.struct(F.pmod(own, "rows").cast("long").alias("row"), c.cast("long").alias("column")))
    asks = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: F.struct(r.cast("long").alias("row"), F.pmod(own, "columns").cast("long").alias("column")))
    blocks = F.when(F.col("part") == F.col("main"), held).otherwise(F.array_distinct(F.concat(held, asks)))
    met = keyed.join(sizes, "region").select("region", "order", "node", "part", F.explode(blocks).alias("block"))
    return met.select(F.xxhash64("region", "block.row", "block.column").alias("region"), "order", "node", "part")


def _links(docs: DataFrame, sets: DataFrame, members: DataFrame, threshold: float, final: bool) -> DataFrame:
    """Confirmed links between different parts of the members' regions: ``a``, ``b``.

    In the ``final`` step a pair is compared only in the first order that brings it together.
    """
    needed, groups = least_equal(threshold), max(1, sets.count() // 500)
    members = members.join(sets.select("node", "text_key", "signature"), "node").withColumn("group", F.pmod("region", F.lit(groups)))

    def candidates(table: pa.Table) -> pa.Table:
        kept = [part.filter(pa.array(region.candidates())) for part, region in _regions(table, needed, final)]
        return pa.concat_tables(kept) if kept else table.slice(0, 0)

    likely = stored(members.groupBy("group").applyInArrow(candidates, members.schema), "likely")
    bloom = docs.sparkSession.sparkContext.broadcast(build_filter(likely.select(F.xxhash64("text_key").alias("hash")).distinct()))

    @F.arrow_udf("boolean")
    def wanted(hashes: pa.Array) -> pa.Array:
        return pa.array(passes(bloom.value, hashes.to_numpy(zero_copy_only=False)))

    def sets_of(batches):
        for batch in slices(batches):
            hashes = _Hashes()
            grams = [shingles(t, hashes).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), pa.array(grams, pa.binary())], ["text_key", "grams"])

    texts = docs.where("text is not null").select(F.md5("text").alias("text_key"), "text").where(wanted(F.xxhash64("text_key")))
    texts = texts.join(likely.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
    ready = likely.join(texts.mapInArrow(sets_of, "text_key string, grams binary"), "text_key")

    def confirm(table: pa.Table) -> pa.Table:
        out = []
        for part, region in _regions(table, needed, final):
            node = part["node"].to_pylist()
            out += [(node[i], node[o]) for i, o in region.links(part["grams"].to_pylist(), threshold)]
        return pa.table([pa.array([x[i] for x in out], pa.int64()) for i in range(2)], ["a", "b"])

    return stored(ready.groupBy("group").applyInArrow(confirm, "a long, b long"), "links")


def _joined(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sets`` with the part that links join them to."""
    roots = components(links).withColumnRenamed("node", "part")
    return sets.join(roots, "part", "left").withColumn("part", F.coalesce("root", "part")).drop("root")


def _between_parts(links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between documents as links between their parts."""
    parts = sets.select("node", "part")
    for side in ("a", "b"):
        links = links.join(parts.toDF(side, "part"), side).drop(side).withColumnRenamed("part", side)
    return links.select("a", "b")


def near_copies(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of three-word shingles have a Jaccard similarity of
    ``threshold`` or more.  ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included, and ``kept`` marks the rows with that id.

    A text that is null or has no words is linked with nothing.  Repeated rows are copies of each other.
    Rows without an id take part; they are kept only where no linked row has one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.md5("text").alias("text_key"), "text")

    def sign(batches):
        keys = row_keys()
        for batch in slices(batches):
            hashes = _Hashes()
            grams = [shingles(text, hashes) for text in batch.column("text").to_pylist()]
            columns = {
                "key": pa.array([next(keys) for _ in grams], pa.int64()),
                "doc_id": batch.column("doc_id"),
                "text_key": batch.column("text_key"),
                "set_key": pa.array([xxhash.xxh3_128_digest(g.tobytes()) if len(g) else None for g in grams], pa.binary()),
                "signature": pa.array([signature(g).tobytes() if len(g) else None for g in grams], pa.binary()),
                "n_shingles": pa.array([len(g) for g in grams], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = stored(texts.mapInArrow(sign, "key long, doc_id long, text_key string, set_key binary, signature binary, n_shingles long"), "signatures")
    sets = rows.where("set_key is not null").groupBy("set_key").agg(F.min("key").alias("node"), F.min_by(F.struct("text_key", "signature", "n_shingles"), "key").alias("s"))
    weight = F.greatest(F.lit(1 / MOST_DOCS), F.col("s.n_shingles") * 8 / MOST_BYTES)
    sets = stored(sets.select("set_key", "node", F.col("node").alias("part"), weight.alias("weight"), "s.text_key", "s.signature"), "sets")

    sets = stored(_joined(sets, _links(texts, sets, _growing_regions(sets), threshold, final=False)), "first-parts")
    links = _links(texts, sets, _open_regions(sets), threshold, final=True)
    sets = _joined(sets, _between_parts(links, sets))

    found = rows.select("key", "doc_id", "set_key", "n_shingles").join(sets.select("set_key", "part"), "set_key", "left").withColumn("part", F.coalesce("part", "key"))
    found = stored(found.drop("set_key", "key"), "members")
    # A table of its own, so that a large component's rows can be spread over tasks when they meet their name.
    names = stored(found.groupBy("part").agg(F.min("doc_id").alias("component_id")), "names")
    return found.join(names, "part").select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
