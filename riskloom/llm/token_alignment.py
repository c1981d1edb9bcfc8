"""Alignment of two tokenizers' tokens over whole texts.

Both tokenizers read the whole text.  Where tokens of both begin at the same byte
with a space, the text is cut into windows of token ids.  Windows repeat across a
collection as words do, so each task aligns a window once and looks it up by its ids from then on.

How often two tokens are linked in the collection is counted by Spark.  The most
frequent links, a fixed number, are broadcast; the rest are joined.
"""

from __future__ import annotations

import base64
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import row_keys, slices, tokenizer_file
from riskloom.session import stored

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space from this length on overflow the fast tokenizer's stack.
_LONG_SPACE = 50_000
#: Token ids of the byte-level side in the windows that a task keeps.
_MOST_KEPT = 500_000
#: Both ids of a link in one number.
PAIR = 1 << 32
_NUMBER = struct.Struct("=q")


class ByteTokens:
    """Byte-level tokens: ids of a text, and each token's bytes."""

    def __init__(self, name: str, folder: str | None):
        import tiktoken

        with open(tokenizer_file(f"{name}.tiktoken", folder), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow, self.file = None, tokenizer_file(f"{name}.json", folder)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def ids(self, text: str) -> list[int]:
        if len(text) < _LONG_SPACE or not re.search(r"\s{%d}" % _LONG_SPACE, text):
            return self.fast.encode_ordinary(text)
        if self.slow is None:
            from tokenizers import Tokenizer

            self.slow = Tokenizer.from_file(self.file)
            self.slow.encode_special_tokens = True
        return self.slow.encode(text, add_special_tokens=False).ids


class PieceTokens:
    """Pieces with a space sign, which begin every text with a space."""

    def __init__(self, name: str, folder: str | None):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(f"{name}.model", folder))
        every = range(self.model.get_piece_size())
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(every, self.model.id_to_piece(list(every)))]

    def ids(self, text: str) -> list[int]:
        return self.model.encode(text)


def _interleaved(packed: list[np.ndarray], i: list[int], j: list[int]) -> list[bytes]:
    """Ids of every window as bytes, the right side's as negative numbers; windows begin at ``i`` and ``j``."""
    (a, b), size_a, size_b = packed, np.diff(i), np.diff(j)
    ends_a, ends_b = np.cumsum(size_a), np.cumsum(size_b)
    ids = np.empty(len(a) + len(b), np.int32)
    ids[np.arange(len(a)) + np.repeat(ends_b - size_b, size_a)] = a
    ids[np.arange(len(b)) + np.repeat(ends_a, size_b)] = ~b
    data, cuts = ids.tobytes(), [0, *(4 * (ends_a + ends_b)).tolist()]
    return [data[start:end] for start, end in zip(cuts, cuts[1:])]


class Aligner:
    """Aligns texts and keeps what it learned about windows of token ids."""

    def __init__(self, left: ByteTokens, right: PieceTokens):
        self.sides = left, right
        self.lengths = [np.array([len(t) for t in side.tokens], np.int64) for side in self.sides]
        self.spaced = [np.array([t[:1] == b" " for t in side.tokens]) for side in self.sides]
        self.names = [[str(i) for i in range(len(side.tokens))] for side in self.sides]
        self.sizes = [sizes.tolist() for sizes in self.lengths]
        #: By the ids of both sides, as bytes: a window's groups as text and its links as 64-bit numbers.
        self.groups: dict[bytes, str] = {}
        self.links: dict[bytes, bytes] = {}
        self.kept = 0

    def window(self, a: list[int], b: list[int]) -> tuple[str, bytes]:
        """Groups and links of a window that is new."""
        (name_a, name_b), (size_a, size_b) = self.names, self.sizes
        if len(a) == len(b) == 1:
            return f"{name_a[a[0]]}|{name_b[b[0]]}", _NUMBER.pack(a[0] * PAIR + b[0])
        groups, links, own_a, own_b, j, ahead = [], [], [], [], -1, 0
        for token in a:
            own_a.append(name_a[token])
            ahead -= size_a[token]
            while ahead < 0:
                j += 1
                own_b.append(name_b[b[j]])
                ahead += size_b[b[j]]
            if not ahead:  # both tokens end here
                groups.append(",".join(own_a) + "|" + ",".join(own_b))
                links.append(_NUMBER.pack(token * PAIR + b[j]))
                own_a, own_b = [], []
        return ";".join(groups), b"".join(links)

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of each side, groups, the groups' text, and the distinct links with their numbers."""
        nothing = 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not text:
            return nothing
        ids = self.sides[0].ids(" " + text), self.sides[1].ids(text)
        if any(b"".join(map(side.tokens.__getitem__, own)) != b" " + text.encode() for side, own in zip(self.sides, ids)):
            return nothing
        packed = [np.array(own, np.int32) for own in ids]
        cuts = [np.flatnonzero(spaced[own]) for spaced, own in zip(self.spaced, packed)]
        starts = [(np.cumsum(sizes[own]) - sizes[own])[cut] for sizes, own, cut in zip(self.lengths, packed, cuts)]
        _, i, j = np.intersect1d(*starts, assume_unique=True, return_indices=True)
        i, j = [*cuts[0][i].tolist(), len(ids[0])], [*cuts[1][j].tolist(), len(ids[1])]
        windows = _interleaved(packed, i, j)
        if self.kept > _MOST_KEPT:
            self.groups, self.links, self.kept = {}, {}, 0
        groups = list(map(self.groups.get, windows))
        if None in groups:
            for n, (window, known) in enumerate(zip(windows, groups)):
                if known is None:
                    groups[n], links = self.window(ids[0][i[n] : i[n + 1]], ids[1][j[n] : j[n + 1]])
                    self.groups[window], self.links[window] = groups[n], links
                    self.kept += i[n + 1] - i[n]
        links = map(self.links.__getitem__, windows)
        pairs, counts = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        return len(ids[0]), len(ids[1]), int(counts.sum()), ";".join(groups), pairs, counts


def align(docs: DataFrame, left: str = "byte_bpe_50k", right: str = "piece_bpe_32k", folder: str | None = None) -> DataFrame:
    """Token groups of every row of ``docs``, with the columns ``doc_id`` and ``text``.

    The text after one space is read by the byte-level tokenizer ``left`` and the piece tokenizer
    ``right``.  Wherever tokens of both end at the same byte, a group ends.  Returns
    ``key`` (a number for the row), ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``groups`` (the ids as ``a1,a2|b1;a3|b2,b3``) and ``links``: the pairs of tokens that end together, each with its number.

    A text that is null, empty or not spelt by the tokens of both sides, such as one that
    holds the pieces' own space sign, has no tokens.  Repeated rows and null ids keep their rows.
    """

    def rows(batches):
        aligner, keys = Aligner(ByteTokens(left, folder), PieceTokens(right, folder)), row_keys()
        for batch in slices(batches, max_bytes=1 << 20):
            found = [aligner.align(text) for text in batch.column("text").to_pylist()]
            n_a, n_b, n_groups, groups, pairs, counts = zip(*found)
            offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            links = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(counts))], ["pair", "n"]))
            key = pa.array([next(keys) for _ in found], pa.int64())
            numbers = [pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)]
            yield pa.RecordBatch.from_arrays([key, batch.column("doc_id"), *numbers, pa.array(groups, pa.string()), links], ["key", "doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "key long, doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<pair:long,n:long>>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """Every linked pair of token ids: ``a``, ``b``, ``pair``, ``n`` (its links in all rows) and ``best`` (no pair of ``b`` has more)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.pair").agg(F.sum("link.n").alias("n"))
    counts = stored(counts.select(F.expr(f"pair div {PAIR}").alias("a"), (F.col("pair") % PAIR).alias("b"), "pair", "n"), "link-counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return stored(counts.join(most, "b").select("a", "b", "pair", "n", (F.col("n") == F.col("most")).alias("best")), "links")


def score_links(aligned: DataFrame, frequent: int = 1 << 19) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links that are their right token's most frequent) and ``count_sum``.

    ``count_sum`` adds up, over a row's links, how often the collection links the same two
    tokens.  ``aligned`` is read more than once and should be a stored table.
    """
    counts = link_counts(aligned).select("pair", F.col("n").alias("count"), "best")
    own = aligned.select("key", F.explode("links").alias("link")).select("key", "link.*")
    if counts.count() <= frequent:
        met = own.join(F.broadcast(counts), "pair")
    else:
        top = stored(counts.orderBy(F.desc("count"), "pair").limit(frequent), "frequent-links")
        near = own.join(F.broadcast(top), "pair", "left")
        rare = counts.join(F.broadcast(top.select("pair")), "pair", "left_anti")
        met = near.where("count is not null").unionByName(near.where("count is null").select("key", "pair", "n").join(rare, "pair"))
    sums = met.groupBy("key").agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    zero = {"n_links": 0, "n_best": 0, "count_sum": 0}
    return aligned.join(sums, "key", "left").fillna(zero)
