"""Judging URLs against a list that may be far larger than memory.

The list has two kinds of entries: prefix rules (a host with all its
subdomains, and the start of a path) and single canonical URLs.  A URL can only
be touched by a few keys: its own canonical form, and each host suffix joined
with each path prefix as long as some rule's path.  A blocked Bloom filter built from all
entries drops nearly all keys without a shuffle; the few that pass go to an
exact join with the list, which removes the false positives.

The filter has a fixed largest size.  A list that outgrows it only lets more keys
through to the join, so the result never depends on the filter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A block is one 512-bit line of eight words; a key sets one bit in each word.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 40


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, query, fragment and trailing slashes; empty without ``://``."""
    return F.concat(url_host(url), F.regexp_replace(url_path(url), r"/+\z", ""))


def _rule_key(host: Column, path: Column) -> Column:
    return F.concat(F.lit("rule "), host, path)


def _url_key(canonical: Column) -> Column:
    return F.concat(F.lit("url "), canonical)


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash and its bit number in each of the block's words."""
    unsigned = hashes.view(np.uint64)
    block = (unsigned >> np.uint64(32)) % np.uint64(blocks)
    salts = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], np.uint64)
    low = (unsigned & np.uint64(0xFFFFFFFF))[:, None] * salts[None, :] & np.uint64(0xFFFFFFFF)
    return block.astype(np.int64), low >> np.uint64(26)


def build_filter(hashes: DataFrame, max_bytes: int = 32 << 20) -> np.ndarray:
    """Blocked Bloom filter of the 64-bit hashes in column ``hash`` as an array of blocks x 8 words.

    Tasks combine the words of each block before the shuffle, so the driver gets
    one row per block that is in use, ``max_bytes`` at most.
    """
    count = hashes.count()
    blocks = int(min(max(1, -(-count // KEYS_PER_BLOCK)), max_bytes // (8 * WORDS_PER_BLOCK)))
    names = [f"w{i}" for i in range(WORDS_PER_BLOCK)]

    def words(batches):
        for batch in batches:
            block, bits = _bits(batch.column("hash").to_numpy(zero_copy_only=False), blocks)
            used, place = np.unique(block, return_inverse=True)
            table = np.zeros((len(used), WORDS_PER_BLOCK), np.uint64)
            for i in range(WORDS_PER_BLOCK):
                np.bitwise_or.at(table[:, i], place, np.uint64(1) << bits[:, i])
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[:, i].view(np.int64)) for i in range(WORDS_PER_BLOCK))], ["block", *names])

    parts = hashes.select("hash").mapInArrow(words, "block long, " + ", ".join(f"{n} long" for n in names))
    rows = parts.groupBy("block").agg(*(F.bit_or(n).alias(n) for n in names)).toArrow()
    table = np.zeros((blocks, WORDS_PER_BLOCK), np.int64)
    if rows.num_rows:
        table[rows["block"].to_numpy()] = np.stack([rows[n].to_numpy() for n in names], axis=1)
    return table.view(np.uint64)


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each hash."""
    block, bits = _bits(hashes, len(table))
    return ((table[block] >> bits) & np.uint64(1)).all(axis=1)


def judge_urls(urls: DataFrame, rules: DataFrame, listed: DataFrame, url: str = "url", max_filter_bytes: int = 32 << 20) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule fits its host and all
    subdomains where the URL's path starts with the rule's.  The longest fitting
    rule gives the verdict (of equally long ones, the first in order of text; of a
    rule given twice, ``allow``).  Without one, a URL whose canonical form
    stands in ``listed`` (column ``url``) is blocked and any other allowed.  A null
    URL or one without ``://`` has an empty host and path and is allowed.  Existing columns
    with the names of new ones are replaced; repeated rows are each judged.
    """
    spark = urls.sparkSession
    prefix = rules.where("host is not null and path is not null").groupBy(_rule_key(F.col("host"), F.col("path")).alias("key")).agg(F.min("verdict").alias("verdict"), F.min(F.concat("host", "path")).alias("rule"))
    single = listed.select(canonical_url(F.col("url")).alias("page")).where("page <> ''").distinct().select(_url_key(F.col("page")).alias("key"), F.lit("block").alias("verdict"), F.lit(None).cast("string").alias("rule"))
    entries = prefix.unionByName(single)
    lengths = sorted(r[0] for r in rules.select(F.length("path")).where("path is not null").distinct().collect())
    bloom = spark.sparkContext.broadcast(build_filter(entries.select(F.xxhash64("key").alias("hash")), max_filter_bytes))

    @F.arrow_udf(ArrayType(IntegerType()))
    def possible(hashes: pa.Array) -> pa.Array:
        """Positions of the keys that the filter lets through."""
        offsets = hashes.offsets.to_numpy()
        hit = passes(bloom.value, hashes.values.to_numpy(zero_copy_only=False))[offsets[0] : offsets[-1]]
        row = np.repeat(np.arange(len(hashes)), np.diff(offsets))
        place = np.arange(offsets[0], offsets[-1]) - offsets[:-1][row]
        ends = np.concatenate([[0], np.cumsum(np.bincount(row[hit], minlength=len(hashes)))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(place[hit], pa.int32()))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)) if lengths else F.array().cast("array<string>")
    keys = F.array_append(
        F.flatten(F.transform(suffixes, lambda host: F.transform(F.filter(starts, lambda start: start.isNotNull()), lambda start: _rule_key(host, start)))),
        _url_key(canonical_url(F.col(url))),
    )
    parts = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict", "listed")
    hits = (
        parts.where(F.col("host") != "")
        .select(F.col(url).alias("judged"), keys.alias("keys"))
        .withColumn("at", possible(F.transform("keys", lambda k: F.xxhash64(k))))
        .select("judged", F.explode(F.transform("at", lambda i: F.get("keys", i))).alias("key"))
        .distinct()
    )
    best = hits.join(entries, "key").groupBy("judged").agg(
        F.min_by(F.struct("rule", "verdict"), F.struct(F.col("rule").isNull(), -F.length("rule"), "rule")).alias("best"),
        F.max(F.col("rule").isNull()).alias("listed"),
    )
    return (
        parts.join(best, parts[url] == best["judged"], "left")
        .withColumns({
            "rule": F.col("best.rule"),
            "verdict": F.coalesce("best.verdict", F.lit("allow")),
            "listed": F.coalesce("listed", F.lit(False)),
        })
        .drop("best", "judged")
    )
