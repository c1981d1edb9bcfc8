"""Plan shapes that matter at scale."""

from __future__ import annotations

import math

from riskloom.plans import features, location, profiles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_join_is_an_equi_join_not_a_nested_loop(spark, small_dir):
    plan = _plan(location.ip_country_join(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_feature_table_has_no_row_at_a_time_python(spark, small_dir):
    plan = _plan(features.features_base(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_sequence_windows_are_partitioned_by_user_and_bucket(spark, small_dir):
    plan = _plan(features.transactions_24h(spark, small_dir))
    assert "_uk" in plan and "_b" in plan
    assert "Window" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    df = profiles.class_imbalance(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<class:int>" in plan or "struct<class:int>" in plan


def test_reports_have_no_cross_joins(spark, small_dir):
    for job in (profiles.box_stats, profiles.histogram, profiles.fraud_rate_by_hour, profiles.purchase_value_summary):
        plan = _plan(job(spark, small_dir))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, job.__name__


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(features.features_base(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(features.features_base(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert u == v
