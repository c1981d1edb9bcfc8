"""Token counts of whole texts without making token ids.

No piece of the vocabulary crosses the start of a run of spaces or a line end,
so a text's tokens are the sum over its pre-tokens: a word with the spaces
before it, a run of spaces, or a line end.  Pieces are counted once for each
distinct pre-token of the collection.  The most frequent pre-tokens, a fixed number of
short strings, travel to every task as a dictionary; the rest are joined.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import row_keys, slices, tokenizer_file
from riskloom.session import stored

PRE_TOKEN = re.compile(r"\n| *[^ \n]+| +")
#: The vocabulary's own sign for a space; in a text it counts as one.
SPACE_SIGN = "▁"
LONGEST_FREQUENT = 64


def pre_tokens(text: str | None) -> list[str]:
    """Pre-tokens of a text; they spell it with the leading space that the tokenizer adds."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE_SIGN, " ")) if text else []


def count_pieces(words: list[str], model_file: str) -> list[int]:
    """Pieces of each pre-token; a line end before it keeps the tokenizer from adding a space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    lead = len(model.encode("\n"))
    return [len(ids) - lead for ids in model.encode(["\n" + w for w in words], num_threads=1)]


def count_tokens(docs: DataFrame, limit: int = 4096, vocabulary: str = "piece_bpe_32k.model", folder: str | None = None, frequent: int = 1 << 18) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    A null or empty text has no bytes and no tokens.  Repeated rows and null
    ids each keep their row; other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", "text")

    def vocabulary_of(batches):
        for batch in slices(batches, max_bytes=8 << 20):
            seen = Counter()
            for text in batch.column("text").to_pylist():
                seen.update(pre_tokens(text))
            yield pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

    def measure(batches):
        for batch in batches:
            pieces = count_pieces(batch.column("word").to_pylist(), tokenizer_file(vocabulary, folder))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(pieces, pa.int64())], ["word", "n", "pieces"])

    words = texts.select("text").mapInArrow(vocabulary_of, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words.mapInArrow(measure, "word string, n long, pieces long"), "pre-tokens")
    top = words.where(F.length("word") <= LONGEST_FREQUENT).orderBy(F.desc("n"), "word").limit(frequent).select("word", "pieces").toArrow()
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(top["word"].to_pylist(), top["pieces"].to_pylist())))

    def frequencies(batches):
        """A first row per document with the tokens of its frequent pre-tokens, then one row per other distinct pre-token."""
        pieces, keys = known.value.get, row_keys()
        for batch in slices(batches):
            key, ids, sizes, word, n = [], [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                row, tokens, rest = next(keys), 0, []
                for w, times in Counter(pre_tokens(text)).items():
                    if (p := pieces(w)) is None:
                        rest.append((w, times))
                    else:
                        tokens += p * times
                key += [row] * (1 + len(rest))
                ids += [doc_id] + [None] * len(rest)
                sizes += [len((text or "").encode())] + [None] * len(rest)
                word += [f"\n{row}"] + [w for w, _ in rest]  # no pre-token looks like this
                n += [tokens] + [times for _, times in rest]
            yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(word, pa.string()), pa.array(n, pa.int64())], ["key", "doc_id", "n_bytes", "word", "n"])

    parts = texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(frequencies, "key long, doc_id long, n_bytes long, word string, n long")
    return (
        parts.join(words.select("word", "pieces"), "word", "left")
        .groupBy("key")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"))
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
