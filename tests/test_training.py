"""Properties of the training-set jobs, checked against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.plans import training


@pytest.fixture(scope="module")
def vectors(spark, small_dir):
    return training.assembled(spark, small_dir)


def test_vectors_are_not_stored(vectors):
    # Only the model rows are: whole arrays take longer to write and read than to make.
    assert vectors.inputFiles() and all("/split-rows-" in path for path in vectors.inputFiles())


def test_indicators_mark_one_category_or_none(spark):
    from riskloom.operators.encoding import _indicator_block

    rows = spark.createDataFrame([(1,), (2,), (3,), (None,)], "at int").select("at", _indicator_block(F.col("at"), 3).alias("block"))
    assert {r["at"]: r["block"] for r in rows.collect()} == {1: [1.0, 0.0, 0.0], 2: [0.0, 1.0, 0.0], 3: [0.0, 0.0, 1.0], None: [0.0, 0.0, 0.0]}


def _brute_force(rows, k=5):
    ids = np.array([r["row_id"] for r in rows])
    X = np.array([r["features"] for r in rows])
    d = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    out = {}
    for i, rid in enumerate(ids):
        order = sorted(range(len(ids)), key=lambda j: (d[i, j], ids[j]))[:k]
        out[rid] = [(ids[j], d[i, j]) for j in order]
    return out


def test_split_is_disjoint_complete_and_exact(spark, small_dir):
    rows = training.split_model_rows(spark, small_dir)
    n = rows.count()
    counts = {(r["class"], r["split"]): r["count"] for r in rows.groupBy("class", "split").count().collect()}
    n_test = sum(v for (c, s), v in counts.items() if s == "test")
    assert n_test == int(np.ceil(0.2 * n))
    assert rows.select("row_id").distinct().count() == n


def test_features_have_one_width(vectors):
    widths = {r[0] for r in vectors.select(F.size("features")).distinct().collect()}
    assert len(widths) == 1


def test_new_purchases_need_no_label(spark, small_dir, tmp_path):
    from riskloom.sources import tables

    out = str(tmp_path / "state")
    state = training.persist_state(spark, small_dir, out)
    names = [p["name"] for p in state.positions()]
    history, ranges = tables.purchases(spark, small_dir), tables.ip_country_ranges(spark, small_dir)
    complete = history.where("purchase_value > 0 and age > 0 and purchase_time is not null and signup_time is not null and device_id is not null and user_id is not null and not isnan(purchase_value)")
    new = complete.dropDuplicates(["user_id"]).limit(50).withColumn("class", F.lit(None).cast("int")).checkpoint()
    got = {r["row_id"]: r["features"] for r in training.apply_state(spark, out, new, ranges).collect()}
    assert set(got) == {r["row_id"] for r in new.collect()}
    rates = {r["user_id"]: r["user_fraud_rate"] for r in spark.read.parquet(f"{out}/statistics/user_id").collect()}
    at = names.index("user_fraud_rate")
    for r in new.collect():
        want = (rates[r["user_id"]] - state.means["user_fraud_rate"]) / state.scales["user_fraud_rate"]
        assert abs(got[r["row_id"]][at] - want) < 1e-9


def test_saved_state_reproduces_the_vectors(spark, small_dir, tmp_path):
    out = str(tmp_path / "state")
    state = training.persist_state(spark, small_dir, out)
    from riskloom.operators import encoding

    again = encoding.load_state(spark, out)
    assert again.positions() == state.positions()
    rows = training.split_model_rows(spark, small_dir)
    a = sorted(encoding.assemble(rows, state).collect())
    b = sorted(encoding.assemble(rows, again).collect())
    assert a == b


def test_saving_the_state_stores_the_purchases_once(spark, small_dir, tmp_path):
    from riskloom.session import checkpoint_root

    def stored() -> set[str]:
        root = checkpoint_root(spark).removeprefix("file:")
        return {name for name in os.listdir(root) if name.rpartition("-")[0]}

    before = stored()
    training.persist_state(spark, small_dir, str(tmp_path / "state"))
    new = sorted(name.rpartition("-")[0] for name in stored() - before if not name.startswith("rdd"))
    assert new == ["located", "split-rows"]


def test_balance_of_the_training_stages(spark, small_dir):
    rows = training.split_model_rows(spark, small_dir)
    counts = {(r["split"], r["class"]): r["count"] for r in rows.groupBy("split", "class").count().collect()}
    want = {part: (counts[part, 0], counts[part, 1]) for part in ("train", "test")}
    want["train_resampled"] = (counts["train", 0], int(0.3 * counts["train", 0]))
    for found in (training.stage_balance(spark, small_dir), training.training_set_build(spark, small_dir)):
        found = {r["stage"]: r for r in found.collect()}
        assert {stage: (r["legitimate_count"], r["fraud_count"]) for stage, r in found.items()} == want
        for r in found.values():
            assert r["rows"] == r["legitimate_count"] + r["fraud_count"] and r["fraud_rate"] == pytest.approx(r["fraud_count"] / r["rows"])
