"""Fraud models: exact measures, honest folds, and explanations that add up."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from riskloom.operators.split import stratified_folds


def average_precision(rows: list[tuple[int, float]]) -> float:
    shares = []
    for label, score in rows:
        if label:
            above = [other for other, s in rows if s >= score]
            shares.append(sum(above) / len(above))
    return sum(shares) / len(shares)


def test_folds_are_even_and_repeatable(spark):
    rows = spark.createDataFrame([(i, int(i % 19 == 0)) for i in range(1003)], "row_id long, class int")
    found = {r["row_id"]: (r["class"], r["fold"]) for r in stratified_folds(rows, 5).collect()}
    again = {r["row_id"]: (r["class"], r["fold"]) for r in stratified_folds(rows.repartition(9), 5).collect()}
    sizes = defaultdict(int)
    for key in found.values():
        sizes[key] += 1
    assert found == again and len(found) == 1003
    for label in (0, 1):
        own = [sizes[label, fold] for fold in range(1, 6)]
        assert max(own) - min(own) <= 1


@pytest.fixture(scope="module")
def folds(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        label = int(i % 10 == 0)
        rows.append((i, label, i // 10 % 2 + 1, rng.gauss(2.0 * label, 1.0) if rng.random() > 0.1 else None, rng.gauss(0, 1)))
    return spark.createDataFrame(rows, "row_id long, class int, fold int, a double, b double")
