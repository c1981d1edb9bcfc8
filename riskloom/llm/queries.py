"""The text and vector operators applied to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import decontaminate, html_text, language, near_copies, packing, repeated_text, secrets, similarity_join, token_alignment, token_counts, vector_search
from riskloom.session import stored
from riskloom.sources.tables import read_table


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one, among all others."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every key-like string in the documents by place and fingerprint, and whether it is a credential."""
    found = secrets.scan(read_table(spark, folder, "documents"), "doc_id")
    return found.select("doc_id", "word_no", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return similarity_join.similar_documents(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stay when passages of 50 words or more from earlier documents go."""
    found = repeated_text.remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents, told by a checksum of the id, never trains the model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = language.fit(docs.where(part != 2))
    found = language.identify(docs.select("doc_id", "text", F.coalesce(part == 2, F.lit(False)).alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"))
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item, and the items found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_matches(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    longest = F.coalesce(F.array_max(F.transform("spans", lambda span: span["length"])), F.lit(0))
    return found.select(
        "doc_id",
        F.col("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        longest.alias("longest_match"),
    )


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in all of them."""
    aligned = token_alignment.align(read_table(spark, folder, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    found = token_alignment.score_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near copies of every document, and which document of it stays."""
    return near_copies.near_copies(read_table(spark, folder, "documents"))
