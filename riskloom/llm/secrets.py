"""Credentials in texts, with a random forest that removes false positives.

Every long run of key-like characters is a candidate, and so is whatever is assigned to
the name of a credential, however short and with any punctuation.  A random forest trained
on labelled findings tells credentials from other such runs (long words, card numbers,
file paths, checksums) by their length, the changes between kinds of characters, how much
of them frequent words cover, signs of a path, and the words beside them.
All work on texts is done by Spark SQL functions.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import stored

LEAST_LENGTH = 16
_VALUE = rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}"
#: Names that come before a credential, and names of values that only look like one.
_SECRET_NAMES = r"(?i)(token|secret|passw|pwd|api.?key|apikey|access.?key|private.?key|auth|bearer|credential)"
#: A name up to its = or :, and what is assigned: up to white space or a quote, without the punctuation of the sentence.
_ASSIGNS = rf"{_SECRET_NAMES}[\w-]*[\"'`]?\s*[=:]+"
_ASSIGNED = r"[\"'`]?([^\s\"'`]{3,}[^\s\"'`,;.)\]}>])"
_HARMLESS_NAMES = r"(?i)(sha|md5|commit|checksum|digest|uuid|guid|isbn|card|phone|http|www[.])"
FEATURES = ["length", "digits", "capitals", "kind_changes", "case_changes", "distinct_share", "dictionary", "path_signs", "secret_name", "harmless_name", "assigned", "quoted"]


def find_candidates(texts: DataFrame, *keys: str) -> DataFrame:
    """One row per candidate: ``keys``, ``word_no`` (from 0), ``value`` and the words around it, ``before`` and ``word``.

    Words stand between white space.  A null text has no candidates.
    """
    words = F.split("text", r"\s+")

    # Words beside the two before them: a look into the array from each word would split the text anew.
    empty = F.lit("")
    names = F.zip_with(F.concat(F.array(empty), "words"), F.concat(F.array(empty, empty), "words"), lambda last, other: F.when(last.endswith("=") | last.endswith(":"), F.concat_ws(" ", other, last)))
    pairs = F.zip_with("words", names, lambda w, name: F.struct(w.alias("word"), name.alias("name")))

    def is_candidate(word: Column, name: Column) -> Column:
        holds = (word.contains("=") | word.contains(":")) & word.rlike(_ASSIGNS + _ASSIGNED)
        return word.isNotNull() & (((F.length(word) >= LEAST_LENGTH) & word.rlike(_VALUE)) | holds | name.rlike(f"{_ASSIGNS}$"))

    seen = F.transform(pairs, lambda p, i: F.when(is_candidate(p["word"], p["name"]), F.struct(i.alias("word_no"), p["word"].alias("word"))))
    found = texts.select(*keys, words.alias("words")).withColumn("seen", F.filter(seen, lambda c: c.isNotNull())).where(F.size("seen") > 0)
    near = F.transform("seen", lambda c: F.struct(c["word_no"].alias("word_no"), c["word"].alias("word"), F.array_join(F.slice("words", F.greatest(c["word_no"] - 2, F.lit(1)), F.least(c["word_no"], F.lit(3))), " ").alias("before")))
    rows = found.select(*keys, F.explode(near).alias("c")).select(*keys, "c.*")
    inside = F.regexp_extract_all("word", F.lit(_ASSIGNS + _ASSIGNED), 2)
    follows = F.when(F.col("before").rlike(f"{_ASSIGNS}$"), F.regexp_extract_all("word", F.lit(f"^{_ASSIGNED}"), 1)).otherwise(F.array().cast("array<string>"))
    rows = rows.withColumn("assigned", F.when(F.size(inside) > 0, inside).otherwise(follows))
    rest = F.aggregate("assigned", F.col("word"), lambda word, value: F.replace(word, value, F.lit(" ")))
    values = F.concat("assigned", F.regexp_extract_all(rest, F.lit(f"({_VALUE})"), 1))
    return rows.withColumn("value", F.explode(values)).drop("assigned")


def frequent_words(texts: DataFrame, most: int = 2000) -> list[str]:
    """The words of 4 to 12 letters that most texts have, at most ``most``."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\b([a-z]{4,12})\b"), 1))
    counted = texts.select(F.explode(words).alias("word")).groupBy("word").count().where("count > 1")
    return [r[0] for r in counted.orderBy(F.desc("count"), "word").limit(most).collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Candidates with ``features``, in the order of ``FEATURES``."""
    value, length = F.col("value"), F.length("value")
    known = "|".join(sorted(map(re.escape, dictionary), key=len, reverse=True)) or r"\b\B"

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    start = F.split_part("word", value, F.lit(1))
    around = F.concat_ws(" ", "before", start)
    flags = [around.rlike(_SECRET_NAMES), around.rlike(_HARMLESS_NAMES), around.rlike(r"[=:]\s*[\"']?$"), start.rlike(r"[\"'`]$")]
    columns = [
        F.least(length, F.lit(200)),
        share("[0-9]"),
        share("[A-Z]"),
        share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"),
        share("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        F.size(F.array_distinct(F.split(F.substring(value, 1, 64), ""))) / F.least(length, F.lit(64)),
        1 - F.length(F.regexp_replace(F.lower(value), known, "")) / length,
        F.regexp_count("word", F.lit(r"/|://|[.][a-z]{2,4}\b")),
        *flags,
    ]
    return found.withColumn("features", F.array(*(c.cast("double") for c in columns)))


def label_clear_cases(found: DataFrame) -> DataFrame:
    """Candidates that label themselves, for collections without reviewed findings.

    A random-looking value given to the name of a credential is one (1).  Values with one kind of
    character, and those under another name, are none (0).  All others are left out.
    """
    f = {n: F.get("features", F.lit(i)) for i, n in enumerate(FEATURES)}
    mixed = (f["digits"] > 0.1) & (f["digits"] < 1) & (f["kind_changes"] > 0.1)
    label = F.when(mixed & (f["secret_name"] == 1) & (f["assigned"] == 1), 1.0).when((f["digits"] == 0) | (f["digits"] == 1) | ((f["harmless_name"] == 1) & (f["secret_name"] == 0)), 0.0)
    return found.withColumn("label", label).where("label is not null")


def fit(labelled: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 6, seed: int = 7) -> RandomForestClassificationModel | None:
    """Train the forest on ``features`` and ``label``; about ``max_rows`` rows of each label at most, drawn by hash.

    Without labelled findings there is no model.
    """
    counts = dict(labelled.groupBy("label").count().collect())
    if not counts:
        return None
    share = F.coalesce(*(F.when(F.col("label") == k, min(1.0, max_rows / n)) for k, n in counts.items()))
    some = labelled.where(F.pmod(F.xxhash64("value", "word_no"), F.lit(1 << 30)) < share * (1 << 30))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="vector")
    return forest.fit(some.select("label", array_to_vector("features").alias("vector")))


def scan(docs: DataFrame, *keys: str, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Every candidate of ``docs`` with ``score`` (0 to 1) and ``is_secret``.

    ``labelled`` has reviewed findings in the form of ``find_candidates`` with ``label`` (1 for
    credentials); without it, clear cases of ``docs`` train the model.  With nothing to learn from, every
    candidate counts as a secret.  Columns: ``keys``, ``word_no``, ``value``, ``score``, ``is_secret``.
    """
    texts = docs.select(*keys, "text")
    found = stored(find_candidates(texts, *keys), "candidates")
    words = frequent_words(texts)
    found = with_features(found, words)
    model = fit(label_clear_cases(found) if labelled is None else with_features(labelled, words))
    if model is None:
        scored = found.withColumn("score", F.lit(1.0))
    else:
        vectors = found.withColumn("vector", array_to_vector("features"))
        classes = model.numClasses
        scored = model.transform(vectors).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)) if classes > 1 else F.lit(0.0))
    return scored.select(*keys, "word_no", "value", "score", (F.col("score") >= threshold).alias("is_secret"))


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced; all rows and columns stay.

    Findings belong to texts, not ids, so null and repeated ids do no harm.
    """
    keyed = docs.withColumn("_text_key", F.sha2("text", 256))
    found = scan(docs.select(F.sha2("text", 256).alias("_found_key"), "text"), "_found_key").where("is_secret")
    values = found.groupBy("_found_key").agg(F.sort_array(F.collect_set(F.struct(F.length("value").alias("n"), "value")), asc=False).alias("_secrets"))

    def hide(text: Column, secret: Column) -> Column:
        # A short value may also be a part of other words, which stay.
        quoted = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(secret["value"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
        short = F.regexp_replace(text, quoted, F.lit(re.sub(r"([\\$])", r"\\\1", mask)))
        return F.when(secret["n"] < LEAST_LENGTH, short).otherwise(F.replace(text, secret["value"], F.lit(mask)))

    clean = F.aggregate("_secrets", F.col("text"), hide)
    joined = keyed.join(values, keyed["_text_key"] == values["_found_key"], "left")
    return joined.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)
