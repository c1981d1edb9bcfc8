"""Seeded stratified train/test split with exact per-class sizes.

Sizes follow the usual stratified rule: ``n_test = ceil(test_size * n)``, each
class gets ``floor(n_train * n_c / n)`` training rows and the leftover training
places go one each to the classes with the largest fractional parts (ties to
the lower label).  Only the per-class counts reach the driver.

Which rows are chosen is decided by a seeded 64-bit hash of ``row_id``: a class
trains on its ``train_c`` rows with the smallest (hash, row_id).  Ranking a whole
class with one window would put nearly every row into one task, so the hash
range is cut into 2**bits buckets (more for larger classes, so a bucket stays
near a million rows); per-(class, bucket) counts (a bounded table) give each
bucket's offset, and only the one bucket per class in which the quota ends is
ranked row by row.  That gives the last training row of each class, and every other row
is placed by comparing its hash with that row's: no join, and no second copy of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_quotas(counts: Mapping[int, int], test_size: float) -> dict[int, int]:
    """Training rows per class for the stratified split."""
    n = sum(counts.values())
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    for label, c in counts.items():
        if c < 2:
            raise ValueError(f"class {label} has {c} row(s); every class needs at least 2")
    base = {label: (n_train * c) // n for label, c in counts.items()}
    rest = {label: (n_train * c) % n for label, c in counts.items()}
    left = n_train - sum(base.values())
    for label in sorted(counts, key=lambda lb: (-rest[lb], lb))[:left]:
        base[label] += 1
    return base


BUCKET_TARGET_ROWS = 1 << 20
MIN_BITS, MAX_BITS = 16, 20


def bucket_bits(largest_class: int) -> int:
    """Hash-bucket bits so one bucket holds about ``BUCKET_TARGET_ROWS`` rows."""
    need = math.ceil(math.log2(max(1, largest_class) / BUCKET_TARGET_ROWS)) if largest_class > BUCKET_TARGET_ROWS else 0
    return min(MAX_BITS, max(MIN_BITS, need))


def hash_key(id_col: str, seed: int):
    return F.xxhash64(F.lit(seed), F.col(id_col))


def select_smallest_by_hash(
    df: DataFrame,
    group_col: str,
    quotas: Mapping[int, int],
    seed: int,
    id_col: str = "row_id",
    bits: int = 16,
    flag_col: str = "_selected",
) -> DataFrame:
    """Flag the ``quotas[g]`` rows of each group with the smallest seeded hash.

    ``df`` is read twice for its groups and ids, so it should be a stored table.
    """
    last = _last_selected(df, group_col, quotas, seed, id_col, bits)
    if last is None:
        return _select_by_rank(df, group_col, quotas, seed, id_col, bits, flag_col)
    selected = F.lit(False)
    for label, (key, row) in last.items():
        own, same = _unsigned_order(hash_key(id_col, seed)), F.col(id_col).isNull()
        if row is not None:
            same = same | (F.col(id_col) <= F.lit(row))
        selected = F.when(F.col(group_col) == F.lit(label), (own < F.lit(key)) | ((own == F.lit(key)) & same)).otherwise(selected)
    return df.withColumn(flag_col, selected)


def _unsigned_order(h):
    """A signed number that sorts as ``h`` does when read as unsigned."""
    return h.bitwiseXOR(F.lit(-(1 << 63)))


def _last_selected(df: DataFrame, group_col: str, quotas: Mapping[int, int], seed: int, id_col: str, bits: int) -> dict | None:
    """Hash and id of the last row that each group's quota takes; None if it takes only some of the rows with one id."""
    keyed = df.select(F.col(group_col).alias("_g"), F.col(id_col).alias("_id"), hash_key(id_col, seed).alias("_h"))
    keyed = keyed.withColumn("_hb", F.shiftrightunsigned("_h", 64 - bits))
    upto = F.sum("_cnt").over(Window.partitionBy("_g").orderBy("_hb"))
    buckets = keyed.groupBy("_g", "_hb").agg(F.count(F.lit(1)).alias("_cnt")).withColumn("_upto", upto)
    quota = F.lit(0)
    for label, q in quotas.items():
        quota = F.when(F.col("_g") == label, F.lit(q)).otherwise(quota)
    ends = buckets.where((F.col("_upto") - F.col("_cnt") < quota) & (F.col("_upto") >= quota))
    ends = ends.select("_g", "_hb", (quota - F.col("_upto") + F.col("_cnt")).alias("_left")).collect()  # one row per group
    if not ends:
        return {}
    left = F.lit(None).cast("bigint")
    for r in ends:
        left = F.when((F.col("_g") == r["_g"]) & (F.col("_hb") == r["_hb"]), F.lit(r["_left"])).otherwise(left)
    rank = F.row_number().over(Window.partitionBy("_g").orderBy("_h", "_id"))
    near = keyed.withColumn("_left", left).where("_left is not null").withColumn("_past", rank - F.col("_left")).where("_past in (0, 1)")
    found: dict = {}
    for r in near.select("_g", "_past", _unsigned_order(F.col("_h")).alias("_key"), "_id").collect():  # two rows per group at most
        found.setdefault(r["_g"], {})[r["_past"]] = (r["_key"], r["_id"])
    return None if any(r[0] == r.get(1) for r in found.values()) else {label: r[0] for label, r in found.items()}


def _select_by_rank(df: DataFrame, group_col: str, quotas: Mapping[int, int], seed: int, id_col: str, bits: int, flag_col: str) -> DataFrame:
    """As ``select_smallest_by_hash``, also where an id occurs more than once: takes or leaves every row by its own rank."""
    h = hash_key(id_col, seed)
    keyed = df.withColumn("_h", h).withColumn("_hb", F.shiftrightunsigned("_h", 64 - bits))
    buckets = keyed.groupBy(group_col, "_hb").agg(F.count(F.lit(1)).alias("_cnt"))
    order = Window.partitionBy(group_col).orderBy("_hb")
    quota_expr = F.lit(0)
    for label, q in quotas.items():
        quota_expr = F.when(F.col(group_col) == label, F.lit(q)).otherwise(quota_expr)
    buckets = (
        buckets.withColumn(
            "_before", F.coalesce(F.sum("_cnt").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        )
        .withColumn("_quota", quota_expr)
        .select(group_col, "_hb", "_before", "_cnt", "_quota")
    )
    # At most 2**bits buckets per class (bits <= 20): a bounded table, broadcast to the rows.
    placed = keyed.join(F.broadcast(buckets), on=[group_col, "_hb"], how="inner")
    whole = placed.where(
        (F.col("_before") + F.col("_cnt") <= F.col("_quota")) | (F.col("_before") >= F.col("_quota"))
    ).withColumn(flag_col, F.col("_before") + F.col("_cnt") <= F.col("_quota"))
    cut = placed.where(
        (F.col("_before") < F.col("_quota")) & (F.col("_before") + F.col("_cnt") > F.col("_quota"))
    )
    in_bucket = Window.partitionBy(group_col, "_hb").orderBy("_h", id_col)
    cut = cut.withColumn(flag_col, F.col("_before") + F.row_number().over(in_bucket) <= F.col("_quota"))
    cols = df.columns + [flag_col]
    return whole.select(*cols).unionByName(cut.select(*cols))


def stratified_split(
    df: DataFrame,
    label_col: str = "class",
    test_size: float = 0.2,
    seed: int = 42,
    id_col: str = "row_id",
    split_col: str = "split",
) -> DataFrame:
    """Append ``split`` ('train' or 'test') with exact per-class sizes."""
    counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    if None in counts:
        raise ValueError("the label has missing values")
    quotas = class_quotas(counts, test_size)
    flagged = select_smallest_by_hash(df, label_col, quotas, seed, id_col, bits=bucket_bits(max(counts.values())))
    return flagged.withColumn(split_col, F.when(F.col("_selected"), "train").otherwise("test")).drop("_selected")


def stratified_folds(df: DataFrame, folds: int, label_col: str = "class", seed: int = 42, id_col: str = "row_id") -> DataFrame:
    """Append ``fold`` (1 to ``folds``): each label's rows are dealt out in turn, in the order of a seeded hash.

    The fold sizes of a label differ by one at most.  Only rows of one hash
    bucket are ranked together; the counts of the buckets before give the rest.
    """
    largest = df.groupBy(label_col).count().agg(F.max("count")).first()[0] or 0
    keyed = df.withColumn("_h", hash_key(id_col, seed)).withColumn("_hb", F.shiftrightunsigned("_h", 64 - bucket_bits(largest)))
    earlier = Window.partitionBy(label_col).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    buckets = keyed.groupBy(label_col, "_hb").agg(F.count(F.lit(1)).alias("_cnt"))
    buckets = buckets.select(label_col, "_hb", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy(label_col, "_hb").orderBy("_h", id_col)) - 1
    # At most 2**20 buckets per label: a bounded table.
    placed = keyed.withColumn("_rank", rank).join(F.broadcast(buckets), [label_col, "_hb"])
    return placed.withColumn("fold", ((F.col("_before") + F.col("_rank")) % folds + 1).cast("int")).select(*df.columns, "fold")
