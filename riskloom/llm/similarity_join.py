"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents that agree in a band of MinHash values are candidates.  Their other
values are compared a few at a time, and a pair is dropped as soon as the
posterior probability that it reaches the threshold falls below a tolerance.
The pairs left are verified exactly on their n-grams.  Documents with equal n-gram sets go through as one.

Buckets are cut into blocks of bounded size, and a task returns one row per document
of a block, never its pairs.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import row_keys, slices
from riskloom.operators.graph import components
from riskloom.llm.url_filter import build_filter, passes
from riskloom.session import stored

WIDTH, THRESHOLD = 5, 0.8
BANDS, ROWS = 25, 5
#: Values compared before the next decision, and the posterior probability under which a pair is dropped.
STEP, TOLERANCE = 25, 1e-4
#: Documents and bytes of n-grams in one block of a bucket.
BLOCK_DOCS, BLOCK_BYTES = 4096, 32 << 20

_rng = np.random.default_rng(11)
_MASKS = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]
_FACTORS = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None] | np.uint32(1)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word.encode())
        return h


def ngrams(text: str | None, hashes: dict[str, int], width: int = WIDTH) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams; of a shorter text, one of all its words."""
    words = (text or "").split()
    if not words:
        return np.zeros(0, np.uint64)
    own = np.fromiter((hashes[w] for w in words), np.uint64, len(words))
    count, out = max(1, len(own) - width + 1), np.zeros(max(1, len(own) - width + 1), np.uint64)
    for i in range(min(width, len(own))):
        out = out * np.uint64(0x9E3779B97F4A7C15) + own[i : i + count]
        out ^= out >> np.uint64(29)
    return np.unique(out * np.uint64(0xBF58476D1CE4E5B9))


def minhash(grams: np.ndarray) -> np.ndarray:
    """The low 16 bits of each MinHash value."""
    folded, least = (grams >> np.uint64(32)).astype(np.uint32), np.full(len(_MASKS), 2**32 - 1, np.uint32)
    for start in range(0, len(folded), 1024):
        np.minimum(least, ((folded[start : start + 1024] ^ _MASKS) * _FACTORS).min(axis=1), out=least)
    return least.astype("<u2")


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """After each step, the equal values that a pair needs to go on.

    With every similarity equally likely beforehand, m of n equal values leave
    the probability P(Binomial(n + 1, threshold) <= m) that the pair reaches the threshold.
    """
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def likely_pairs(left: np.ndarray, right: np.ndarray, band: int, needed: list[int], same: bool):
    """Pairs of signatures, by chunks of ``left``, that may reach the threshold and meet in no earlier band."""
    for start in range(0, len(left), 128):
        part = left[start : start + 128]
        equal = np.zeros((len(part), len(right)), np.uint8)
        for h in range(STEP):
            equal += part[:, h, None] == right[None, :, h]
        alive = equal >= needed[0]
        if same:
            alive &= np.arange(len(right))[None, :] > np.arange(start, start + len(part))[:, None]
        i, j = np.nonzero(alive)
        matched = equal[i, j].astype(np.int64)
        for step, least in enumerate(needed[1:], 1):
            cut = slice(step * STEP, (step + 1) * STEP)
            matched += (part[i, cut] == right[j, cut]).sum(axis=1)
            go_on = matched >= least
            i, j, matched = i[go_on], j[go_on], matched[go_on]
        if band and len(i):
            met = (part[i, : band * ROWS] == right[j, : band * ROWS]).reshape(len(i), band, ROWS).all(axis=2).any(axis=1)
            i, j = i[~met], j[~met]
        if len(i):
            yield i + start, j


def _signatures(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(len(column), -1)


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` and ``n_links``.

    Documents are linked if the Jaccard similarity of their sets of five-word
    runs is ``threshold`` or more; a class is all that links connect, named by its smallest ``doc_id``
    (null if it has none).  ``n_links`` counts the other rows a document is linked with, copies included.
    A text without words, or null, is linked with nothing.
    """
    members = _class_members(docs, threshold, tolerance)
    names = members.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return members.join(names, "root").select("doc_id", "class_id", "n_links")


def one_of_each_class(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """The rows of ``docs`` that stay when one document of every class of ``similar_documents`` does.

    It is one with the smallest ``doc_id``; a row without an id stays only where its class has no other.  Different
    texts that share an id are told apart.  Of rows that repeat both id and text one stays.
    """
    members = _class_members(docs, threshold, tolerance)
    kept = members.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")).select(_row_name(F.col("first.doc_id"), F.col("first.text_key")).alias("_row_name")).distinct()
    named = docs.withColumn("_row_name", _row_name(F.col("doc_id"), F.md5("text")))
    return named.join(kept, "_row_name", "left_semi").dropDuplicates(["_row_name"]).select(*docs.columns)


def _row_name(doc_id: Column, text_key: Column) -> Column:
    return F.concat_ws("/", *(F.coalesce(c.cast("string"), F.lit("-")) for c in (doc_id.cast("long"), text_key)))


def _class_members(docs: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Every row's ``doc_id``, ``text_key``, number of links and ``root``, the same number in all of a class."""
    needed = least_matches(threshold, tolerance)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.md5("text").alias("text_key"), "text")

    def sign(batches):
        keys = row_keys()
        for batch in slices(batches):
            hashes, sets, signatures, sizes = _WordHashes(), [], [], []
            for text in batch.column("text").to_pylist():
                grams = ngrams(text, hashes)
                sets.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                signatures.append(minhash(grams).tobytes() if len(grams) else None)
                sizes.append(len(grams))
            key = pa.array([next(keys) for _ in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([key, batch.column("doc_id"), batch.column("text_key"), pa.array(sets, pa.binary()), pa.array(signatures, pa.binary()), pa.array(sizes, pa.int64())], ["key", "doc_id", "text_key", "set_key", "signature", "size"])

    rows = stored(texts.mapInArrow(sign, "key long, doc_id long, text_key string, set_key binary, signature binary, size long"), "signatures")
    sets = rows.where("set_key is not null").groupBy("set_key").agg(F.min("key").alias("node"), F.count("*").alias("copies"), F.min_by(F.struct("text_key", "signature", "size"), "key").alias("s"))
    sets = stored(sets.select("set_key", "node", "copies", "s.*"), "sets")

    # Buckets of at least two sets, in blocks of bounded size.
    bands = sets.select("node", "size", F.posexplode(F.array(*(F.substring("signature", 1 + 2 * ROWS * b, 2 * ROWS) for b in range(BANDS)))).alias("band", "values"))
    bands = bands.select("node", "size", "band", F.xxhash64("band", "values").alias("bucket"))
    full = bands.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("size").alias("grams")).where("n > 1")
    full = full.select("bucket", F.ceil(F.greatest(F.col("n") / BLOCK_DOCS, F.col("grams") * 8 / BLOCK_BYTES)).cast("int").alias("blocks"))
    placed = bands.join(full, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least("block", o).alias("a"), F.greatest("block", o).alias("b")))).alias("pair")
    members = placed.select("bucket", "band", "block", "node", other).select("bucket", "band", "block", "node", "pair.*")
    # Many small buckets share a task's group; a block pair of a large bucket is one of its own.
    groups = max(1, sets.count() // 500)
    group = F.when((F.col("a") == 0) & (F.col("b") == 0), F.pmod("bucket", F.lit(groups))).otherwise(F.xxhash64("bucket", "a", "b"))
    members = members.join(sets.select("node", "text_key", "copies", "signature"), "node").withColumn("group", group)

    def buckets(table: pa.Table):
        """Each bucket's block pair within a group."""
        table = table.sort_by([("bucket", "ascending"), ("a", "ascending"), ("b", "ascending"), ("node", "ascending")])
        marks = np.stack([table[c].to_numpy() for c in ("bucket", "a", "b")])
        cuts = np.concatenate([[0], np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1, [table.num_rows]]) if table.num_rows else [0]
        signatures = _signatures(table["signature"])
        bands_, blocks = table["band"].to_numpy(), table["block"].to_numpy()
        for start, stop in zip(cuts[:-1], cuts[1:]):
            a, b = marks[1, start], marks[2, start]
            left, right = (start + np.flatnonzero(blocks[start:stop] == x) for x in (a, b))
            yield table, left, right, ((left[i], right[j]) for i, j in likely_pairs(signatures[left], signatures[right], int(bands_[start]), needed, a == b))

    def candidates(table: pa.Table) -> pa.Table:
        """The members that are in a likely pair."""
        kept = np.zeros(table.num_rows, bool)
        for ordered, _, _, pairs in buckets(table):
            for i, j in pairs:
                kept[i] = kept[j] = True
        return ordered.filter(pa.array(kept)) if table.num_rows else table

    likely = stored(members.groupBy("group").applyInArrow(candidates, members.schema), "likely")
    bloom = docs.sparkSession.sparkContext.broadcast(build_filter(likely.select(F.xxhash64("text_key").alias("hash")).distinct()))

    @F.arrow_udf("boolean")
    def wanted(hashes: pa.Array) -> pa.Array:
        return pa.array(passes(bloom.value, hashes.to_numpy(zero_copy_only=False)))

    def gram_sets(batches):
        for batch in slices(batches):
            hashes = _WordHashes()
            grams = [ngrams(t, hashes).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), pa.array(grams, pa.binary())], ["text_key", "grams"])

    asked = likely.select("text_key").distinct()
    found = texts.where(F.col("text").isNotNull() & wanted(F.xxhash64("text_key"))).select("text_key", "text").join(asked, "text_key", "left_semi").dropDuplicates(["text_key"]).mapInArrow(gram_sets, "text_key string, grams binary")

    def verify(table: pa.Table) -> pa.Table:
        """Links of each member in its bucket, and the smallest node that links there connect it with."""
        out = []
        for ordered, left, right, pairs in buckets(table):
            grams, copies, node = ordered["grams"], ordered["copies"].to_numpy(), ordered["node"].to_numpy()
            links, joined, own = {}, {}, {}

            def smallest(x: int) -> int:
                while joined[x] != x:
                    joined[x] = x = joined[joined[x]]
                return x

            for i, j in pairs:
                for row in np.unique(i):
                    mine = own.setdefault(row, np.frombuffer(grams[int(row)].as_py(), np.uint64))
                    others = j[i == row]
                    theirs = [own[o] if o in own else own.setdefault(o, np.frombuffer(grams[int(o)].as_py(), np.uint64)) for o in others]
                    sizes = np.array([len(t) for t in theirs])
                    every = np.concatenate(theirs)
                    hit = mine[np.minimum(np.searchsorted(mine, every), len(mine) - 1)] == every
                    both = np.add.reduceat(hit.astype(np.int64), np.cumsum(sizes) - sizes)
                    for o in others[both >= threshold * (len(mine) + sizes - both) - 1e-9]:
                        for x, y in ((row, o), (o, row)):
                            links[x] = links.get(x, 0) + copies[y]
                            joined.setdefault(x, x)
                        x, y = smallest(row), smallest(o)
                        joined[x] = joined[y] = x if node[x] < node[y] else y
            out += [(int(node[x]), int(n), int(node[smallest(x)])) for x, n in links.items()]
        return pa.table([pa.array([r[i] for r in out], pa.int64()) for i in range(3)], ["node", "n", "least"])

    ready = likely.join(found, "text_key")
    links = stored(ready.groupBy("group").applyInArrow(verify, "node long, n long, least long"), "links")
    roots = components(links.select("node", "least"))
    near = links.groupBy("node").agg(F.sum("n").alias("n"))
    classes = sets.join(near, "node", "left").join(roots, "node", "left").select("set_key", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("root"))
    return rows.select("key", "doc_id", "text_key", "set_key").join(classes, "set_key", "left").select("doc_id", "text_key", F.coalesce("root", "key").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
