"""Language identification with segmentation-marginalised unigrams.

Every language gets a probability for each piece of one fixed public
vocabulary.  A word's probability is the sum over all ways to spell it with
pieces, found by a forward pass over its characters, so no single segmentation
has to be right.  The piece probabilities are fitted by expectation
maximisation on the words of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import slices, tokenizer_file
from riskloom.session import stored

_RUNS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
#: Probabilities carry this factor for each character, which keeps products near 1.
SCALE = 12.0
#: Weight of a character that no piece spells; it is the same in every language.
UNKNOWN = 1e-2
#: Positions between two rescalings, and cells of one block of the forward pass.
RESCALE, CELLS = 32, 60_000
#: Words whose scores a task keeps at most.
MOST_KEPT = 150_000


def letter_runs(text: str) -> list[str]:
    """Runs of letters in lower case.  The pattern also takes signs such as ½ and ², which are none."""
    found = _RUNS.findall(text.lower())
    return found if "".join(found).isalpha() else ["".join(run) for w in found for alpha, run in groupby(w, str.isalpha) if alpha]


@dataclass
class Pieces:
    """The vocabulary as sorted hashes; ``order`` gives a piece's number and ``lengths`` its characters."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def load(cls, path: str) -> Pieces:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        texts = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        kept = sorted({t for t in texts if t == t.lower() and t.removeprefix("▁").isalpha()})
        hashes = np.array([cls._hash(t) for t in kept], np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], np.array([len(t) for t in kept])[order])

    @staticmethod
    def _hash(text: str) -> int:
        h = 0
        for c in text:
            h = (h * 0x9E3779B97F4A7C15 + ord(c)) % 2**64
        return h

    def find(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of the piece that starts at each character and has each length; the number of pieces where there is none."""
        rows, width = codes.shape
        longest = int(self.lengths.max(initial=1))
        found = np.full((min(longest, width), rows, width), len(self.hashes), np.int32)
        h = np.zeros((rows, width), np.uint64)
        for n in range(found.shape[0]):
            h = h[:, : width - n] * np.uint64(0x9E3779B97F4A7C15) + codes[:, n:]
            inside = np.arange(width - n)[None, :] + n < lengths[:, None]
            asked = h[inside]
            place = np.minimum(np.searchsorted(self.hashes, asked), len(self.hashes) - 1)
            found[n, :, : width - n][inside] = np.where((self.hashes[place] == asked) & (self.lengths[place] == n + 1), place, len(self.hashes))
        return found


def blocks(words: list[str]):
    """Words by length in blocks of bounded size: their places, code points and lengths."""
    lengths = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    start = 0
    while start < len(order):
        stop = min(len(order), start + max(1, CELLS // int(lengths[order[start]])))
        while stop - start > 1 and (stop - start) * lengths[order[stop - 1]] > 2 * CELLS:
            stop = (start + stop) // 2
        at = order[start:stop]
        width = int(lengths[at[-1]])
        text = "".join(("▁" + words[i]).ljust(width, "\0") for i in at)
        yield at, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(at), width).astype(np.uint64), lengths[at]
        start = stop


def _weights(found: np.ndarray, table: np.ndarray, language: np.ndarray | None) -> np.ndarray:
    """Weights of pieces: for all languages, or for each row's own."""
    return table[found] if language is None else table[found, language][:, None]


def _forward(found: np.ndarray, table: np.ndarray, language: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Summed weights of all spellings of each start of the words, and the logarithm taken out of each."""
    longest, rows, width = found.shape
    total = np.zeros((width + 1, rows, table.shape[1] if language is None else 1))
    taken = np.zeros((width + 1, rows))
    total[0] = 1
    for end in range(1, width + 1):
        for n in range(min(longest, end)):
            total[end] += total[end - n - 1] * _weights(found[n, :, end - n - 1], table, language)
        alone = found[0, :, end - 1] == len(table) - 1
        total[end] += np.where(alone[:, None], total[end - 1] * UNKNOWN, 0)
        taken[end] = taken[end - 1]
        if end % RESCALE == 0:
            near = slice(max(0, end - longest), end + 1)
            most = np.maximum(total[near].max(axis=(0, 2)), 1e-300)
            total[near] /= most[None, :, None]
            taken[near] += np.log(most)
    return total, taken


def score_words(words: list[str], pieces: Pieces, table: np.ndarray) -> np.ndarray:
    """Logarithm of each word's summed weight in each language, words x languages."""
    out = np.zeros((len(words), table.shape[1]))
    for at, codes, lengths in blocks(words):
        total, taken = _forward(pieces.find(codes, lengths), table)
        rows = np.arange(len(at))
        out[at] = np.log(np.maximum(total[lengths, rows], 1e-300)) + taken[lengths, rows][:, None]
    return out


def expected_counts(words: list[str], times: np.ndarray, language: np.ndarray, pieces: Pieces, table: np.ndarray) -> np.ndarray:
    """Expected uses of every piece in every language over all spellings of the words, pieces x languages."""
    out = np.zeros(table.shape)
    for at, codes, lengths in blocks(words):
        found, own = pieces.find(codes, lengths), language[at]
        total, taken = _forward(found, table, own)
        total, (longest, rows, width) = total[:, :, 0], found.shape
        row = np.arange(rows)
        after, left = np.zeros((width + 1, rows)), np.zeros((width + 1, rows))
        after[lengths, row] = 1
        for start in range(width - 1, -1, -1):
            for n in range(min(longest, width - start)):
                after[start] += after[start + n + 1] * table[found[n, :, start], own]
            after[start] += np.where(found[0, :, start] == len(table) - 1, after[start + 1] * UNKNOWN, 0)
            left[start] = left[start + 1]
            if (width - start) % RESCALE == 0:
                near = slice(start, start + longest + 1)
                most = after[near].max(axis=0)
                most[most == 0] = 1  # the word ends before this place
                after[near] /= most
                left[near] += np.log(most)
        scale = times[at] / np.maximum(total[lengths, row], 1e-300)
        for start in range(width):
            for n in range(min(longest, width - start)):
                piece = found[n, :, start]
                rest = after[start + n + 1] * np.exp(taken[start] + left[start + n + 1] - taken[lengths, row])
                np.add.at(out, (piece, own), total[start] * table[piece, own] * rest * scale)
    out[-1] = 0
    return out


def _table(counts: np.ndarray, lengths: np.ndarray, smoothing: float = 0.1) -> np.ndarray:
    """Scaled probabilities from counts; the last row, for no piece, is zero."""
    p = (counts[:-1] + smoothing) / (counts[:-1].sum(axis=0) + smoothing * len(lengths))
    return np.vstack([p * SCALE ** lengths[:, None], np.zeros(counts.shape[1])])


@dataclass
class LanguageModel:
    """Learned languages and the weight of every piece in each."""

    languages: list[str]
    table: np.ndarray
    vocabulary: str
    folder: str | None


def fit(labelled: DataFrame, vocabulary: str = "piece_bpe_32k.model", folder: str | None = None, max_docs: int = 20_000, rounds: int = 3) -> LanguageModel:
    """Fit piece probabilities on ``text`` and ``lang`` of ``labelled``.

    Rows with a null text or language are left out.  A language with more rows than its equal part
    of ``max_docs`` is drawn down to about that part by a hash of the text, so rare languages
    keep all of theirs; the driver sees only one number per piece and language.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").count()
    part = max_docs / max(1, sizes.count())
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < part / F.col("count") * (1 << 30)
    rows = rows.join(F.broadcast(sizes), "lang").where(drawn).select("text", "lang")  # one row per language

    def words_of(batches):
        for batch in slices(batches):
            seen = Counter()
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                seen.update((lang, w) for w in letter_runs(text))
            yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in seen], pa.string()) for i in (0, 1)] + [pa.array(seen.values(), pa.int64())], ["lang", "word", "n"])

    words = stored(rows.mapInArrow(words_of, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    pieces = Pieces.load(tokenizer_file(vocabulary, folder))
    table = _table(np.ones((len(pieces.hashes) + 1, len(languages))), pieces.lengths)
    for _ in range(rounds if languages else 0):
        sent = labelled.sparkSession.sparkContext.broadcast((pieces, table))

        def expect(batches, sent=sent):
            known, weights = sent.value
            out = np.zeros(weights.shape)
            for batch in batches:
                own = np.searchsorted(languages, batch.column("lang").to_pylist())
                out += expected_counts(batch.column("word").to_pylist(), batch.column("n").to_numpy(), own, known, weights)
            piece, own = np.nonzero(out)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(own), pa.array(out[piece, own])], ["piece", "own", "n"])

        found = words.mapInArrow(expect, "piece long, own long, n double").groupBy("piece", "own").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(table.shape)
        counts[found["piece"].to_numpy(), found["own"].to_numpy()] = found["n"].to_numpy()
        table = _table(counts, pieces.lengths)
    return LanguageModel(languages, table, vocabulary, folder)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's posterior probability (0 to 1).

    A text that is null or has no letter, and any text under a model without
    languages, gives ``und`` with score 0.  Ties go to the first language in
    order.  Columns of ``docs`` with these names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        known = sent.value
        names, scores = [], []
        pieces = Pieces.load(tokenizer_file(known.vocabulary, known.folder))
        numbers: dict[str, int] = {}
        logs = np.zeros((0, len(known.languages)))
        for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])], max_bytes=2 << 20):
            if len(numbers) > MOST_KEPT:
                numbers, logs = {}, logs[:0]
            codes = [np.array([numbers.setdefault(w, len(numbers)) for w in letter_runs(t or "")], np.int32) for t in part.column("text").to_pylist()]
            if known.languages:
                logs = np.vstack([logs, score_words(list(islice(numbers, len(logs), None)), pieces, known.table)])
            for own in codes:
                if not len(own) or not known.languages:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = logs[own].sum(axis=0)
                best = int(total.argmax())
                names.append(known.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    predict = predict.asNondeterministic()  # a filter on the result must not make it run twice
    return kept.withColumn("guess", predict("text")).select(*kept.columns, "guess.lang_pred", "guess.score")
