"""Training-set jobs: split, scale, encode, assemble, neighbours, oversample,
and the saved preprocessing state.

Model rows are the extended features of leniently cleaned, located purchases
whose label and sixteen numeric model columns are present.  They are
stored once as Parquet in the session's shared folder, so splitting, fitting, transforming
and oversampling read the columns they need without recomputing the
features, and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import cleaning, encoding, entity, features, geo, split
from riskloom.operators.neighbors import minority_neighbors as neighbor_search
from riskloom.operators.smote import smote
from riskloom.plans.features import features_extended, located_lenient
from riskloom.session import stored, work_dir
from riskloom.sources import csv_lines, tables

SEED = 42
TEST_SIZE = 0.2
SMOTE_RATIO = 0.3


def _split_rows(features: DataFrame, seed: int = SEED, test_size: float = TEST_SIZE) -> DataFrame:
    """Model rows among ``features``, stored once, with their 'train' / 'test' assignment, worked out when read."""
    return split.stratified_split(stored(encoding.model_rows(features), "split-rows"), test_size=test_size, seed=seed)


def split_model_rows(spark: SparkSession, folder: str, seed: int = SEED, test_size: float = TEST_SIZE) -> DataFrame:
    return _split_rows(features_extended(spark, folder), seed, test_size)


def _fit(rows: DataFrame) -> encoding.FittedPreprocessor:
    return encoding.fit(rows.where(F.col("split") == "train"), seed=SEED)


def fitted(spark: SparkSession, folder: str) -> tuple[DataFrame, encoding.FittedPreprocessor]:
    rows = split_model_rows(spark, folder)
    return rows, _fit(rows)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_model_rows(spark, folder).select("row_id", "class", "split")


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    rows, state = fitted(spark, folder)
    return encoding.scale(rows, state)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    rows, state = fitted(spark, folder)
    return encoding.encode_long(rows, state)


def assembled(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of the stored model rows, made when read: that is less work than storing and reading whole arrays."""
    rows, state = fitted(spark, folder)
    return encoding.assemble(rows, state)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return assembled(spark, folder)


def feature_names(spark: SparkSession, folder: str) -> DataFrame:
    _, state = fitted(spark, folder)
    return encoding.feature_names(spark, state)


def _train_minority(vectors: DataFrame) -> DataFrame:
    return vectors.where((F.col("split") == "train") & (F.col("class") == 1)).select("row_id", "features")


def minority_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact five nearest fraud training rows of every fraud training row."""
    return neighbor_search(_train_minority(assembled(spark, folder)), k=5, seed=SEED)


def approx_minority_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Five near fraud neighbours from the nearest pivot cells only."""
    return neighbor_search(_train_minority(assembled(spark, folder)), k=5, seed=SEED, approximate=True)


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    vectors = assembled(spark, folder)
    train = vectors.where(F.col("split") == "train").select("row_id", "class", "features")
    return smote(train, ratio=SMOTE_RATIO, k=5, seed=SEED)


def _balance(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("class") == 0, 1).otherwise(0)).cast("bigint").alias("legitimate_count"),
        F.sum(F.when(F.col("class") == 1, 1).otherwise(0)).cast("bigint").alias("fraud_count"),
    ).select(
        F.lit(stage).alias("stage"),
        "rows",
        "legitimate_count",
        "fraud_count",
        F.try_divide(F.col("fraud_count").cast("double"), F.col("rows")).alias("fraud_rate"),
    )


def stage_balance(spark: SparkSession, folder: str) -> DataFrame:
    vectors = assembled(spark, folder)
    train = vectors.where(F.col("split") == "train").select("row_id", "class", "features")
    resampled = smote(train, ratio=SMOTE_RATIO, k=5, seed=SEED)
    return (
        _balance(train, "train")
        .unionByName(_balance(vectors.where(F.col("split") == "test"), "test"))
        .unionByName(_balance(resampled, "train_resampled"))
    )


def persist_state(spark: SparkSession, folder: str, out: str) -> encoding.FittedPreprocessor:
    """Fit on the training rows and write the state, split assignment, seed and
    the user, device and country statistics behind the features under ``out``."""
    # The purchases are cleaned and located once, and the saved statistics are also those of the features.
    located = stored(located_lenient(spark, folder), "located")
    statistics = {}
    for key, table in entity.statistics_tables(located).items():
        table.write.mode("overwrite").parquet(f"{out}/statistics/{key}")
        statistics[key] = spark.read.schema(table.schema).parquet(f"{out}/statistics/{key}")
    rows = _split_rows(features.features_extended(located, own=statistics))
    state = _fit(rows)
    encoding.save_state(spark, state, out)
    rows.select("row_id", "class", "split").write.mode("overwrite").parquet(f"{out}/split")
    return state


def preprocessor_persist(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "preprocessor")
    persist_state(spark, folder, out)
    return spark.read.schema(encoding.STATE_SCHEMA).parquet(f"{out}/state")


def apply_state(spark: SparkSession, out: str, purchases: DataFrame, ranges: DataFrame) -> DataFrame:
    """Feature vectors of new purchases with the state and statistics saved under ``out``.

    New purchases need no label.  One without a needed value gets no vector.
    """
    state = encoding.load_state(spark, out)
    saved = {key: spark.read.parquet(f"{out}/statistics/{key}") for key in ("user_id", "device_id", "country")}
    located = geo.ip_country_join(cleaning.clean_transactions_lenient(purchases), ranges)
    rows = encoding.model_rows(features.features_extended(located, saved=saved), label_col=None)
    return rows.select("row_id", "class", encoding.feature_vector(state).alias("features"))


def preprocessor_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted state, reload it, and vectorise newly delivered purchases."""
    out = work_dir(spark, "preprocessor")
    persist_state(spark, folder, out)
    # The parsed delivery is the ingest boundary: materialise it once.
    new = stored(csv_lines.purchases_from_lines(tables.export_lines(spark, folder)), "delivery")
    return apply_state(spark, out, new, tables.ip_country_ranges(spark, folder))


def training_set_build(spark: SparkSession, folder: str) -> DataFrame:
    """The whole training-set job; returns the per-stage balance of what it wrote.

    Writes the oversampled training vectors, the test vectors and the
    preprocessing state under a fresh folder in the checkpoint root.
    """
    out = work_dir(spark, "training-set")
    rows, state = fitted(spark, folder)
    encoding.save_state(spark, state, f"{out}/preprocessor")
    rows.select("row_id", "class", "split").write.mode("overwrite").parquet(f"{out}/preprocessor/split")
    vectors = encoding.assemble(rows, state)
    train = vectors.where(F.col("split") == "train").select("row_id", "class", "features")
    resampled = smote(train, ratio=SMOTE_RATIO, k=5, seed=SEED)
    resampled.write.mode("overwrite").parquet(f"{out}/train_resampled")
    test = vectors.where(F.col("split") == "test").select("row_id", "class", "features")
    test.write.mode("overwrite").parquet(f"{out}/test")
    written = spark.read.parquet(f"{out}/train_resampled")
    return (
        _balance(train, "train")
        .unionByName(_balance(test, "test"))
        .unionByName(_balance(written, "train_resampled"))
    )
