"""Finding benchmark text in documents with suffix arrays.

Each task builds a suffix array over the words of its documents, and every
suffix of the benchmark is looked up in it by binary search.  Only suffixes that
can match are in the array: those whose first words all occur in the benchmark.
A match names its place in the document and the benchmark items that hold it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import slices

#: ASCII letters and digits and all other characters make up words; A-Z are lower-cased.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """Words of a text: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass
class Benchmark:
    """Distinct windows of the benchmark: keys in the suffix array's order, their lengths in words and their items."""

    vocabulary: dict[bytes, int]
    keys: list[bytes]
    lengths: np.ndarray
    items: list[frozenset]
    width: int

    @classmethod
    def of(cls, rows: list[tuple], width: int) -> Benchmark:
        numbers: dict[bytes, int] = {}
        owners = defaultdict(set)
        for item, text in rows:
            own = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words(text)], ">u4")
            for i in range(max(1, len(own) - width + 1) if len(own) else 0):
                owners[own[i : i + width].tobytes()].add(item)
        keys = sorted(owners)
        return cls(numbers, keys, np.array([len(k) // 4 for k in keys], np.int64), [frozenset(owners[k]) for k in keys], width)


def suffix_array(ids: np.ndarray, least: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the suffixes that start with ``least`` known words, in order, and their first ``width`` words as sort keys.

    ``ids`` has 0 for an unknown word and between documents; what follows a 0 is no part of a suffix.
    """
    breaks = np.flatnonzero(np.append(ids, 0) == 0)
    places = np.arange(len(ids))
    room = breaks[np.searchsorted(breaks, places)] - places
    places = places[room >= least]
    ahead = np.arange(width)
    taken = np.where(ahead < room[places][:, None], np.append(ids, np.zeros(width, ids.dtype))[places[:, None] + ahead], 0)
    keys = np.ascontiguousarray(taken.astype(">u4")).view(f"S{4 * width}").ravel()
    order = np.argsort(keys, kind="stable")
    return places[order], keys[order]


def matches(ids: np.ndarray, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``ids`` where a window of the benchmark begins, and the window's number."""
    if not benchmark.keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, keys = suffix_array(ids, int(benchmark.lengths.min()), benchmark.width)
    size = 4 * benchmark.width
    low = np.searchsorted(keys, np.array(benchmark.keys, f"S{size}"))
    high = np.searchsorted(keys, np.array([k.ljust(size, b"\xff") for k in benchmark.keys], f"S{size}"), side="right")
    times = high - low
    window = np.repeat(np.arange(len(times)), times)
    at = np.arange(len(window)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
    return places[at], window


def _item_blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[list[tuple]]:
    """Benchmark rows in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        if block and size + len(row[1]) > max_bytes:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1])
    yield block


def _lookup(sent, shape):
    """Function that adds the matches of one block of the benchmark to those of earlier blocks."""

    @F.arrow_udf(shape)
    def look(texts: pa.Array, before: pa.Array) -> pa.Array:
        known, out = sent.value, []
        number = known.vocabulary.get
        earlier = iter(before.to_pylist())
        for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])], max_bytes=4 << 20):
            split = [words(t) for t in part.column("text").to_pylist()]
            ids = np.fromiter((number(w, 0) for own in split for w in (*own, b"")), np.uint32)
            starts = np.concatenate([[0], np.cumsum([len(own) + 1 for own in split])])
            at, window = matches(ids, known)
            cover = np.zeros(len(ids) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + known.lengths[window], -1)
            hit = (np.cumsum(cover) > 0).astype(np.int8)
            pairs = np.unique(np.stack([np.searchsorted(starts, at, side="right") - 1, window]), axis=1) if len(at) else np.zeros((2, 0), np.int64)
            first = np.searchsorted(pairs[0], np.arange(len(split) + 1))
            for i, own in enumerate(split):
                items = set().union(*(known.items[w] for w in pairs[1, first[i] : first[i + 1]])) - {None}
                covered = hit[starts[i] : starts[i] + len(own)]
                if (old := next(earlier)) and old["spans"]:
                    items |= set(old["items"])
                    covered = covered.copy()
                    for span in old["spans"]:
                        covered[span["start"] : span["start"] + span["length"]] = 1
                edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]))).tolist() if items or covered.any() else []
                out.append({"n_words": len(own), "spans": [{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2])], "items": sorted(items)})
        return pa.array(out, before.type)

    return look


def find_matches(docs: DataFrame, benchmark: DataFrame, width: int = 10, max_block_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` and ``items``: where benchmark text stands and whose it is.

    A window is ``width`` consecutive words of an item, or a whole shorter item
    that has words.  ``spans`` has the stretches of document words covered by
    windows as (start, length), in order and without overlap; ``items`` the ids of the items found,
    each once, without null.  A null text has no words and no matches.  A large
    benchmark is worked off in blocks of items, each block over all documents.
    Columns of ``docs`` with these names are replaced.
    """
    kept = docs.drop("n_words", "spans", "items")
    kind = benchmark.schema["item_id"].dataType
    found = kept.withColumn("matched", F.lit(None).cast(f"struct<n_words:bigint,spans:array<struct<start:bigint,length:bigint>>,items:array<{kind.simpleString()}>>"))
    shape = found.schema["matched"].dataType
    for block in _item_blocks(benchmark, max_block_bytes):
        look = _lookup(docs.sparkSession.sparkContext.broadcast(Benchmark.of(block, width)), shape)
        found = found.withColumn("matched", look("text", "matched"))
    return found.select(*kept.columns, "matched.n_words", "matched.spans", "matched.items")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents in which no benchmark window occurs, with their columns as they were."""
    return find_matches(docs, benchmark, width).where(F.size("spans") == 0).select(*docs.columns)
