"""Exact quantiles agree with NumPy, also where most values tie."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.95, 1.0]


@pytest.mark.parametrize("accuracy", [100, 200_000])
def test_tied_values_by_group(spark, accuracy):
    rng = np.random.default_rng(3)
    values = {0: np.where(rng.random(5000) < 0.9, 7.0, rng.normal(7, 3, 5000)), 1: rng.integers(0, 3, 800) * 1.5, None: np.array([4.0, 1.0])}
    df = spark.createDataFrame([(g, float(v)) for g, own in values.items() for v in own], "g int, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", PROBS, ["g"], accuracy=accuracy, extra_aggs=[F.avg("_v")]).collect()}
    assert set(got) == set(values)
    for g, own in values.items():
        assert got[g]["n"] == len(own)
        assert [got[g][f"q{i}"] for i in range(len(PROBS))] == pytest.approx(np.quantile(own, PROBS).tolist())
        assert got[g]["_x0"] == pytest.approx(own.mean())


def test_one_value_in_many_rows(spark):
    df = spark.range(1_000_000).select(F.lit(5.0).alias("v"))
    assert exact_quantiles(df, "v", [0.5]).first()["q0"] == 5.0


def test_no_values(spark):
    empty = spark.createDataFrame([], "g int, v double")
    assert exact_quantiles(empty, "v", [0.5]).first().asDict() == {"n": 0, "q0": None}
    assert exact_quantiles(empty, "v", [0.5], ["g"]).count() == 0
