"""Risky segments equal their SQL, and a hand-made case."""

from __future__ import annotations

import pytest

from oracle import assert_same
from riskloom.operators.segments import risky_segments
from riskloom.plans import profiles


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_segments_equal_their_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(profiles.risky_segments(spark, path), profiles.RISKY_SEGMENTS_SQL, path)


def test_only_segments_above_all_broader_groups_are_returned(spark):
    # 20 rows: fraud only where a = 'x' and b = 'p'; one value of b is missing.
    rows = [("x", "p", 1)] * 4 + [("x", "q", 0)] * 6 + [("y", "p", 0)] * 8 + [("y", None, 0)] * 2 + [("x", "p", None)]
    found = risky_segments(spark.createDataFrame(rows, "a string, b string, class int"), ["a", "b"], least_rows=3).collect()
    got = {(r.a, r.b): (r.transaction_count, r.fraud_rate, r.broader_fraud_rate) for r in found}
    assert got == {("x", None): (10, 0.4, 0.2), (None, "p"): (12, pytest.approx(1 / 3), 0.2), ("x", "p"): (4, 1.0, 0.4)}
