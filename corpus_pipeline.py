"""Preparation of a document collection for training, stage by stage.

Each stage takes the documents that the stage before it kept and writes its
result as Parquet in the session's shared folder.  All stages but the last return
the columns of ``documents``; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import decontaminate, language, packing, secrets, similarity_join
from riskloom.session import stored
from riskloom.sources.tables import read_table


def keep_language_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts that are null or have no letter go.

    ``lang`` becomes the predicted language.
    """
    found = language.identify(docs, language.fit(docs))
    return found.where(F.col("lang_pred") != language.UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near-duplicates, the one with the smallest id.

    Different texts that share an id both stay.  Of rows that repeat both id and text one stays.
    """
    return similarity_join.one_of_each_class(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark passage occurs."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked; ``n_chars`` follows."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2,048 tokens."""
    return packing.pack(stored(packing.token_pieces(docs), "pieces")).drop("key")


STAGES = [
    ("language", keep_language_texts),
    ("near duplicates", keep_one_of_similar),
    ("benchmark", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
