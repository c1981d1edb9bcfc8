"""Scaling, one-hot encoding and feature assembly, fitted on training rows.

The fitted state is small and lives on the driver: a mean and a scale per
numeric column and a sorted vocabulary per categorical column.  Applying it is
a projection with literal values, so transforming any number of rows is a
narrow, codegen-friendly map with no join.

* Scaling uses the population standard deviation of the training rows; a zero
  deviation scales by 1.  Missing values stay missing.
* A vocabulary is the distinct training values of a column, sorted by code
  point, with NULL last when it occurs; a value not seen in training gets no
  index and all-zero indicators.
* The feature array is the scaled numeric block followed by one indicator
  block per categorical column, and ``feature_names`` labels each position
  from the same vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_MODEL_COLUMNS = [
    "purchase_value",
    "age",
    "time_since_signup",
    "hours_since_prev_purchase",
    "transactions_24h",
    "user_avg_amount",
    "user_std_amount",
    "user_transaction_count",
    "user_total_amount",
    "user_fraud_rate",
    "users_per_device",
    "device_fraud_rate",
    "country_risk_score",
    "purchase_hour",
    "purchase_day_of_week",
    "value_per_hour",
]
CATEGORICAL_MODEL_COLUMNS = ["source", "browser", "sex", "country", "time_category", "age_group"]


@dataclass
class FittedPreprocessor:
    """Scaling statistics and vocabularies learned from training rows."""

    numeric: list[str]
    categorical: list[str]
    means: dict[str, float]
    scales: dict[str, float]
    vocabularies: dict[str, list]
    seed: int = 42
    extra: dict = field(default_factory=dict)

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(len(v) for v in self.vocabularies.values())

    def positions(self) -> list[dict]:
        """One record per feature position: name, kind, source column, category, mean, scale."""
        out = []
        for c in self.numeric:
            out.append(
                dict(name=c, kind="numeric", source_column=c, category=None, mean=self.means[c], scale=self.scales[c])
            )
        for c in self.categorical:
            for v in self.vocabularies[c]:
                label = "nan" if v is None else str(v)
                out.append(
                    dict(name=f"{c}_{label}", kind="indicator", source_column=c, category=v, mean=None, scale=None)
                )
        for i, rec in enumerate(out):
            rec["position"] = i
        return out


def model_rows(features: DataFrame, label_col: str | None = "class") -> DataFrame:
    """Rows with every numeric model column and, unless ``label_col`` is None, the label present."""
    cond = F.lit(True) if label_col is None else F.col(label_col).isNotNull()
    for c in NUMERIC_MODEL_COLUMNS:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return features.where(cond)


def _sort_key(v):
    return (v is None, "" if v is None else v)


def fit(train: DataFrame, numeric=NUMERIC_MODEL_COLUMNS, categorical=CATEGORICAL_MODEL_COLUMNS, seed: int = 42) -> FittedPreprocessor:
    """Learn scaling statistics and vocabularies from the training rows."""
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    stats = train.agg(*aggs).collect()[0] if aggs else {}
    means = {c: float(stats[f"m_{c}"] or 0.0) for c in numeric}
    scales = {}
    for c in numeric:
        s = stats[f"s_{c}"]
        scales[c] = 1.0 if s is None or s == 0.0 else float(s)
    vocab: dict[str, list] = {c: [] for c in categorical}
    if not categorical:
        return FittedPreprocessor(list(numeric), [], means, scales, vocab, seed)
    # Distinct values per column: bounded by the categories, not by the rows.
    stacked = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in categorical])
        ).alias("_e")
    ).select("_e.*").distinct()
    for r in stacked.collect():
        vocab[r["column_name"]].append(r["value"])
    for c in categorical:
        vocab[c] = sorted(vocab[c], key=_sort_key)
    return FittedPreprocessor(list(numeric), list(categorical), means, scales, vocab, seed)


def scaled_columns(state: FittedPreprocessor) -> list:
    return [
        ((F.col(c).cast("double") - F.lit(state.means[c])) / F.lit(state.scales[c])).alias(c)
        for c in state.numeric
    ]


def _index_expr(state: FittedPreprocessor, column: str):
    """1-based vocabulary position of the column's value; NULL when unseen."""
    vocab = state.vocabularies[column]
    known = [v for v in vocab if v is not None]
    value = F.col(column).cast("string")
    if known:
        mapping = F.create_map(*[x for i, v in enumerate(known) for x in (F.lit(v), F.lit(i + 1))])
        found = F.try_element_at(mapping, value)
    else:
        found = F.lit(None).cast("int")
    null_slot = F.lit(len(vocab)) if (vocab and vocab[-1] is None) else F.lit(None).cast("int")
    return F.when(value.isNull(), null_slot).otherwise(found).cast("int")


def scale(df: DataFrame, state: FittedPreprocessor, keep=("row_id", "split", "class")) -> DataFrame:
    return df.select(*keep, *scaled_columns(state))


def encode_long(df: DataFrame, state: FittedPreprocessor, keep=("row_id", "split")) -> DataFrame:
    """One row per input row and categorical column: index and vocabulary size."""
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            _index_expr(state, c).alias("category_index"),
            F.lit(len(state.vocabularies[c])).alias("vocabulary_size"),
        )
        for c in state.categorical
    ]
    return df.select(*keep, F.explode(F.array(*entries)).alias("_e")).select(*keep, "_e.*")


def _indicator_block(index, size: int):
    """``size`` doubles: 1.0 at the 1-based ``index``, 0.0 elsewhere (all 0.0 when NULL).

    Cut from one constant array, so that it runs compiled and works out ``index`` only once.
    """
    cut = F.lit([0.0] * (size - 1) + [1.0] + [0.0] * size)
    return F.slice(cut, F.lit(size + 1) - F.coalesce(index, F.lit(0)), F.lit(size))


def feature_vector(state: FittedPreprocessor):
    """The assembled feature array: scaled numeric values, then indicator blocks."""
    blocks = [F.array(*scaled_columns(state))]
    for c in state.categorical:
        size = len(state.vocabularies[c])
        if size == 0:
            continue
        blocks.append(_indicator_block(_index_expr(state, c), size))
    return F.concat(*blocks)


def assemble(df: DataFrame, state: FittedPreprocessor, keep=("row_id", "split", "class")) -> DataFrame:
    return df.select(*keep, feature_vector(state).alias("features"))


def feature_names(spark: SparkSession, state: FittedPreprocessor) -> DataFrame:
    rows = [(p["position"], p["name"]) for p in state.positions()]
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("name", T.StringType())])
    return spark.createDataFrame(rows, schema)


STATE_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("source_column", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)


def state_table(spark: SparkSession, state: FittedPreprocessor) -> DataFrame:
    rows = [
        (p["position"], p["name"], p["kind"], p["source_column"], p["category"], p["mean"], p["scale"])
        for p in state.positions()
    ]
    return spark.createDataFrame(rows, STATE_SCHEMA)


def save_state(spark: SparkSession, state: FittedPreprocessor, path: str) -> None:
    """Write the fitted state as a table (plus its seed) that ``load_state`` reads back."""
    state_table(spark, state).coalesce(1).write.mode("overwrite").parquet(f"{path}/state")
    spark.createDataFrame([(state.seed,)], "seed int").coalesce(1).write.mode("overwrite").parquet(f"{path}/seed")


def load_state(spark: SparkSession, path: str) -> FittedPreprocessor:
    """Rebuild a fitted preprocessor from a saved state table."""
    rows = sorted(spark.read.schema(STATE_SCHEMA).parquet(f"{path}/state").collect(), key=lambda r: r["position"])
    seed = spark.read.parquet(f"{path}/seed").collect()[0]["seed"]
    numeric, categorical, means, scales, vocab = [], [], {}, {}, {}
    for r in rows:
        if r["kind"] == "numeric":
            numeric.append(r["source_column"])
            means[r["source_column"]] = r["mean"]
            scales[r["source_column"]] = r["scale"]
        else:
            c = r["source_column"]
            if c not in vocab:
                categorical.append(c)
                vocab[c] = []
            vocab[c].append(r["category"])
    return FittedPreprocessor(numeric, categorical, means, scales, vocab, seed)
