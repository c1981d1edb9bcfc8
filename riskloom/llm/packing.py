"""Packing tokenised documents into sequences of one length.

Only the number of pieces of each length goes to the driver, at most as many
numbers as a sequence has tokens.  There the large lengths are rounded up in groups of equal
size, configurations of the few rounded lengths are chosen, real lengths take the
places of the rounded ones, and small lengths go by best fit into what is left.
The resulting plan is a short list of runs of equal sequences, and every piece
finds its own place from its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common import row_keys, slices, tokenizer_file
from riskloom.session import stored

#: Parts of a text that the tokenizer never joins: a plain word, full stops and commas after one, or all up to the next space.
_PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?![^ \n\t\r,.])|[,.]+(?![^ \n\t\r])|[^ \n\t\r]+")
#: Parts whose ids a task keeps at most, and their longest length.
_MOST_KEPT, _LONGEST_KEPT = 250_000, 40
#: Parts that are one word in normal form, so that only the merging of letters is left to do.
_WORD = re.compile(r"[a-zß-öø-ÿ]+|[,.]+")
#: The sign for the end of a word in the vocabulary.
_WORD_END = "</w>"


def _parts(text: str | None) -> list[str]:
    """Parts of a text for the word tokenizer, in lower case where that cannot change the result."""
    text = text or ""
    return _PARTS.findall(text if "Σ" in text or "İ" in text or "<|" in text else text.lower())


class PartIds(dict):
    """Ids of parts as little-endian unsigned 32-bit numbers; a part that is asked for first gets them with the next ``fill``."""

    def __init__(self, tokenizer):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.new = tokenizer, []
        self.merger = Tokenizer(tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True

    def __missing__(self, part: str) -> bytearray:
        self[part] = ids = bytearray()
        self.new.append((part, ids))
        return ids

    def fill(self) -> None:
        """Tokenise the new parts: words many at a time, cut where a word ends, and all others as they are."""
        words = [(p, ids) for p, ids in self.new if _WORD.fullmatch(p)]
        others = [(p, ids) for p, ids in self.new if not _WORD.fullmatch(p)]
        for i in range(0, len(words), 500):
            some = words[i : i + 500]
            found = np.array(self.merger.encode_batch_fast([" ".join(p for p, _ in some)], add_special_tokens=False)[0].ids, "<u4")
            data, cuts = found.tobytes(), (4 * np.flatnonzero(self.ends[found]) + 4).tolist()
            for (_, ids), start, end in zip(some, [0, *cuts], cuts):
                ids += data[start:end]
        for i in range(0, len(others), 500):
            some = others[i : i + 500]
            for (_, ids), found in zip(some, self.tokenizer.encode_batch_fast([p for p, _ in some], add_special_tokens=False)):
                ids += np.array(found.ids, "<u4").tobytes()
        for part, _ in self.new:
            if len(part) > _LONGEST_KEPT:
                del self[part]
        self.new = []


def token_ids(texts: list[str | None], known: PartIds) -> list[bytes]:
    """Ids of whole texts as little-endian unsigned 32-bit numbers; each distinct part is tokenised once.

    ``known`` has the ids of parts from earlier texts and gets new ones.
    """
    if len(known) > _MOST_KEPT:
        known.clear()
    found = [list(map(known.__getitem__, _parts(t))) for t in texts]
    known.fill()
    return [b"".join(own) for own in found]


def token_pieces(docs: DataFrame, capacity: int = 2048, end_id: int = 0, vocabulary: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """Token ids of every document, cut only where they exceed ``capacity``.

    One row per piece: ``key`` (one number per row of ``docs``), ``doc_id``, ``piece``
    (from 0), ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit).
    Each document ends with ``end_id``, so a null or empty text has one token.
    """

    def cut(batches):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        known, keys = PartIds(Tokenizer.from_file(tokenizer_file(vocabulary, folder))), row_keys()
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, max_bytes=2 << 20):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), token_ids(batch.column("text").to_pylist(), known)):
                ids, key = ids + end, next(keys)
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((key, doc_id, n, at // 4, len(part) // 4, part))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["key", "doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "key long, doc_id long, piece int, start long, length long, ids binary")


def _rounded_groups(counts: np.ndarray, least: int, groups: int) -> list[list[tuple[int, int]]]:
    """Lengths from ``least`` on, longest first, in groups of about equal numbers of pieces: (length, pieces)."""
    large = [(n, int(counts[n])) for n in range(len(counts) - 1, least - 1, -1) if counts[n]]
    each = max(1, -(-sum(c for _, c in large) // groups))
    out, room = [[]], each
    for n, c in large:
        while c:
            if not room:
                out.append([])
                room = each
            taken = min(c, room)
            out[-1].append((n, taken))
            c, room = c - taken, room - taken
    return [g for g in out if g]


def _configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill one sequence best, within what is left: a bounded knapsack over lengths."""
    first = next(i for i, n in enumerate(left) if n)  # the longest must go somewhere
    best = np.full(capacity + 1, -1, np.int64)
    best[0] = 0
    steps = []
    for i, size in enumerate(sizes):
        for _ in range(min(left[i] - (i == first), capacity // size)):
            grown = np.full(capacity + 1, -1, np.int64)
            grown[size:] = np.where(best[:-size] >= 0, best[:-size] + size, -1)
            better = grown > best
            if not better.any():
                break
            best = np.where(better, grown, best)
            steps.append((i, better))
    room = capacity - sizes[first]
    at = int(np.flatnonzero(best[: room + 1] >= 0)[-1])
    used = [0] * len(sizes)
    used[first] = 1
    for i, better in reversed(steps):
        if better[at]:
            used[i] += 1
            at -= sizes[i]
    return used


def plan(counts: np.ndarray, capacity: int, groups: int = 40, small_share: int = 8) -> list[tuple[int, list[tuple[int, int]]]]:
    """Runs of equal sequences: how many, and the (length, copies) that each holds, in order.

    ``counts[n]`` is the number of pieces of length n, up to ``capacity``.
    """
    rounded = _rounded_groups(counts, capacity // small_share + 1, groups)
    sizes, left = [g[0][0] for g in rounded], [sum(c for _, c in g) for g in rounded]
    runs: list[tuple[int, list[tuple[int, int]]]] = []
    while any(left):
        used = _configuration(sizes, left, capacity)
        times = max(1, min(n // u for n, u in zip(left, used) if u))
        places = [i for i, u in enumerate(used) for _ in range(u)]
        left = [n - u * times for n, u in zip(left, used)]
        # Real lengths take the places: a run ends where any of its places goes on to another length.
        queues = []
        for i in places:
            queue, need = [], times
            while need:
                n, c = rounded[i][0]
                taken = min(need, c)
                queue.append([n, taken])
                need -= taken
                rounded[i][0] = (n, c - taken)
                if c == taken:
                    rounded[i].pop(0)
            queues.append(queue)
        while queues and queues[0]:
            many = min(q[0][1] for q in queues)
            runs.append((many, [(q[0][0], 1) for q in queues]))
            for q in queues:
                q[0][1] -= many
                if not q[0][1]:
                    q.pop(0)
    by_room = defaultdict(list)
    for many, held in runs:
        by_room[capacity - sum(n * k for n, k in held)].append((many, held))
    rooms = list(by_room)
    heapq.heapify(rooms)
    for n in range(min(len(counts) - 1, capacity // small_share), 0, -1):
        need, aside = int(counts[n]), []
        while need:
            while rooms and (rooms[0] < n or not by_room[rooms[0]]):  # smaller lengths may still use it
                aside.append(heapq.heappop(rooms))
            if not rooms:
                by_room[capacity].append((-(-need // (capacity // n)), []))
                heapq.heappush(rooms, capacity)
            room = rooms[0]
            many, held = by_room[room].pop()
            each = min(room // n, need)
            full = min(many, need // each)
            if full < many:
                by_room[room].append((many - full, held))
            if room - each * n not in by_room or not by_room[room - each * n]:
                heapq.heappush(rooms, room - each * n)
            by_room[room - each * n].append((full, [*held, (n, each)]))
            need -= full * each
        for room in set(aside):
            if by_room[room]:
                heapq.heappush(rooms, room)
    return [(many, held) for some in by_room.values() for many, held in some if held]


def _slots(runs: list[tuple[int, list[tuple[int, int]]]], capacity: int) -> dict[str, np.ndarray]:
    """For each length, runs of places by rank: ``at`` orders them by length and first rank."""
    rank, rows, sequence = defaultdict(int), [], 0
    for many, held in runs:
        offset = 0
        for n, copies in held:
            rows.append((n, rank[n], sequence, copies, offset))
            rank[n] += many * copies
            offset += n * copies
        sequence += many
    length, first, base, copies, offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return {"length": length, "first": first, "base": base, "copies": copies, "offset": offset}


def pack(pieces: DataFrame, capacity: int = 2048, salts: int = 64) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: whole pieces side by side in sequences of at most ``capacity`` tokens.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and a ``key`` and ``piece`` that
    name a row, and should be a stored table, as it is read more than once.  Equal input gives equal places.
    An empty table gives an empty result.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("key", "piece"), F.lit(salts)).cast("int"))
    counted = salted.groupBy("length", "salt").count()
    before = counted.withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)))
    sums = counted.groupBy("length").agg(F.sum("count").alias("n")).toArrow()
    counts = np.zeros(capacity + 1, np.int64)
    counts[sums["length"].to_numpy()] = sums["n"].to_numpy()
    sent = pieces.sparkSession.sparkContext.broadcast(_slots(plan(counts, capacity), capacity))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        slots, n, r = sent.value, length.to_numpy(), rank.to_numpy()
        far = np.int64(1) << np.int64(48)
        run = np.searchsorted(slots["length"] * far + slots["first"], n * far + r, side="right") - 1
        sequence, within = np.divmod(r - slots["first"][run], slots["copies"][run])
        return pa.StructArray.from_arrays([pa.array(slots["base"][run] + sequence), pa.array(slots["offset"][run] + within * n)], ["sequence_id", "offset"])

    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("key", "piece")) - 1
    ranked = salted.withColumn("own", own).join(before.select("length", "salt", "before"), ["length", "salt"])
    return ranked.withColumn("place", place("length", (F.coalesce("before", F.lit(0)) + F.col("own")).cast("long"))).select(*pieces.columns, "place.sequence_id", "place.offset")
