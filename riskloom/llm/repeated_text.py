"""Removing long passages that an earlier document already has.

A window is a fixed number of consecutive words.  Equal windows have the same
minimiser, the smallest hash among their short word runs, so windows are compared
within minimisers only.  Consecutive windows that share a minimiser travel as one
packed string.  A minimiser that only one document has cannot belong to a repeated
window, and a Bloom filter keeps those at home.  Minimisers with very many strings
are compared window by window through an aggregation instead, so that no task
gathers a passage that a large part of the documents share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import slices
from riskloom.llm.url_filter import build_filter, passes
from riskloom.session import stored

#: Words of the runs that minimisers are chosen from.
RUN = 8


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def words(text: str | None) -> list[bytes]:
    """Words of a text, unchanged; spaces and the control characters from tab to carriage return part them."""
    return (text or "").encode().split()


def minimisers(own: list[bytes], hashes: dict[bytes, int], window: int) -> np.ndarray:
    """The minimiser of every window of a document."""
    if len(own) < window:
        return np.zeros(0, np.int64)
    run = min(RUN, window)
    codes = np.fromiter((hashes[w] for w in own), np.uint64, len(own))
    runs = np.zeros(len(own) - run + 1, np.uint64)
    for i in range(run):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(runs)]
        runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    # The least of each stretch: running minima from both ends of blocks as long as a stretch.
    span = window - run + 1
    padded = np.full(-(-len(runs) // span) * span, 2**64 - 1, np.uint64)
    padded[: len(runs)] = runs
    table = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(own) - window + 1
    return np.minimum(behind[:count], ahead[span - 1 : span - 1 + count]).view(np.int64)


def _stretches(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.concatenate([[0], cuts]).astype(np.int64), np.append(cuts, len(values)).astype(np.int64)


def _windows(packed: bytes, window: int) -> list[bytes]:
    """The windows of a packed string, one from each word that has enough words after it."""
    gaps = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.append(gaps, len(packed))
    return [packed[a:b] for a, b in zip(starts[: len(ends) - window + 1].tolist(), ends[window - 1 :].tolist())]


def find_repeats(docs: DataFrame, window: int = 50, crowd: int = 50_000, group_size: int = 20_000) -> DataFrame:
    """Where windows stand that also start in a document with a smaller ``doc_id``.

    Rows of ``doc_id``, ``text_key`` (checksum of the text), ``start`` (first word) and ``n`` (consecutive
    windows).  Rows with a null id or text neither repeat nor are repeated.  Minimisers with more than ``crowd``
    strings are compared through an aggregation.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.md5("text").alias("text_key"), "text")

    def seen(batches):
        for batch in slices(batches):
            hashes, found, ids = _Hashes(), [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found.append(np.unique(minimisers(words(text), hashes, window)))
                ids.append(np.full(len(found[-1]), doc_id))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in (found, ids)], ["key", "doc_id"])

    shared = texts.select("doc_id", "text").mapInArrow(seen, "key long, doc_id long").groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    shared = stored(shared.where("first < last").select("key", "n"), "minimisers")
    total = shared.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    many = shared.where(F.col("n") > crowd).orderBy(F.desc("n"), "key").limit(1 << 20).select("key").toArrow()["key"].to_numpy()
    sent = spark.sparkContext.broadcast((build_filter(shared.select(F.col("key").alias("hash"))), np.sort(many)))

    def pack(batches):
        table, crowded = sent.value
        for batch in slices(batches):
            hashes, rows = _Hashes(), []
            for doc_id, text_key, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = words(text)
                keys = minimisers(own, hashes, window)
                if not len(keys):
                    continue
                starts, ends = _stretches(keys)
                keys = keys[starts]
                for i in np.flatnonzero(passes(table, keys)):
                    a, b = int(starts[i]), int(ends[i])
                    rows.append((int(keys[i]), doc_id, text_key, a, b" ".join(own[a : b + window - 1])))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary())
            out = [pa.array(c, t) for c, t in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([*out, pa.array(np.isin(out[0].to_numpy(), crowded))], ["key", "doc_id", "text_key", "start", "packed", "crowded"])

    strings = stored(texts.mapInArrow(pack, "key long, doc_id long, text_key string, start long, packed binary, crowded boolean"), "packed-windows")

    def compare(table: pa.Table) -> pa.Table:
        """Windows of one group in order of minimiser and document: the first to hold a window keeps it."""
        table = table.sort_by([("key", "ascending"), ("doc_id", "ascending")])
        out, key, first, whole = [], None, {}, {}
        for k, doc_id, text_key, start, packed in zip(*(table[c].to_pylist() for c in ("key", "doc_id", "text_key", "start", "packed"))):
            if k != key:
                key, first, whole = k, {}, {}
            if (known := whole.get(packed)) is not None and known[0] < doc_id:
                out.append((doc_id, text_key, start, known[1]))
                continue
            parts = _windows(packed, window)
            whole.setdefault(packed, (doc_id, len(parts)))
            hit = np.array([first.setdefault(w, doc_id) < doc_id for w in parts])
            for a, b in zip(*_stretches(hit)):
                if hit[a]:
                    out.append((doc_id, text_key, start + int(a), int(b - a)))
        columns = list(zip(*out)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64()))], ["doc_id", "text_key", "start", "n"])

    groups = max(1, total // group_size)
    few = strings.where("not crowded").withColumn("group", F.pmod("key", F.lit(groups))).groupBy("group").applyInArrow(compare, "doc_id long, text_key string, start long, n long")
    if not len(many):
        return few

    def unpack(batches):
        for batch in batches:
            for doc_id, text_key, start, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "start", "packed"))):
                parts = [hashlib.md5(w).digest() for w in _windows(packed, window)]
                n = len(parts)
                yield pa.RecordBatch.from_arrays([pa.array([doc_id] * n, pa.int64()), pa.array([text_key] * n, pa.string()), pa.array(range(start, start + n), pa.int64()), pa.array(parts, pa.binary())], ["doc_id", "text_key", "start", "window"])

    single = strings.where("crowded").mapInArrow(unpack, "doc_id long, text_key string, start long, window binary")
    first = single.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return few.union(single.join(first, "window").where("first < doc_id").select("doc_id", "text_key", "start", F.lit(1).cast("long").alias("n")))


def remove_repeats(docs: DataFrame, window: int = 50, crowd: int = 50_000) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    A word goes if it is covered by a window that also starts in a document with a smaller id; all
    windows are judged on the input.  A null text has no words; other columns of ``docs`` are ignored.
    """
    repeats = find_repeats(docs, window, crowd).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.md5("text").alias("text_key"), "text")

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), repeats.to_pylist()):
            own = words(text)
            if spans:
                gone = np.zeros(len(own) + 1, np.int64)
                for span in spans:
                    gone[span["start"]] += 1
                    gone[span["start"] + span["n"] + window - 1] -= 1
                kept = [w for w, g in zip(own, np.cumsum(gone)) if not g]
            else:
                kept = own
            out.append((len(own), len(own) - len(kept), b" ".join(kept).decode()))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["n_words", "n_removed", "kept"])

    return texts.join(repeats, ["doc_id", "text_key"], "left").select("doc_id", cut("text", "repeats").alias("r")).select("doc_id", "r.*")
