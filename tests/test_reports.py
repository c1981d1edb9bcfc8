"""Sketched summaries stay near the exact ranks; the batch job writes all its tables and can run again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from riskloom.operators.profile import present
from riskloom.plans import batch, cleaning, features, location, profiles
from riskloom.sources import tables


def _share_up_to(values, column, limit):
    """Shares of the values below ``limit`` and up to it."""
    return values.agg(F.avg((F.col(column) < limit).cast("int")), F.avg((F.col(column) <= limit).cast("int"))).first()


def test_approximate_summary_ranks(spark, small_dir):
    raw = tables.purchases(spark, small_dir)
    for r in profiles.approx_numeric_summary(spark, small_dir).collect():
        values = present(raw, r["column_name"])
        assert r["n"] == values.count()
        assert r["mean"] == pytest.approx(values.agg(F.avg(r["column_name"])).first()[0])
        for name, share in (("median", 0.5), ("p95", 0.95)):
            below, up_to = _share_up_to(values, r["column_name"], r[name])
            assert below - 0.001 <= share <= up_to + 0.001


def test_approximate_boxes_ranks(spark, small_dir):
    values = present(tables.purchases(spark, small_dir), "purchase_value")
    boxes = profiles.approx_box_stats(spark, small_dir).where("class is not null").collect()
    assert {r["class"] for r in boxes} == {0, 1}
    for r in boxes:
        own = values.where(F.col("class") == r["class"])
        assert r["n"] == own.count()
        for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            below, up_to = _share_up_to(own, "purchase_value", r[name])
            assert below - 0.02 <= share <= up_to + 0.02


def test_batch_writes_every_table_and_replaces_it(spark, small_dir, tmp_path):
    out = str(tmp_path / "batch")
    batch.run_batch(spark, small_dir, out)
    batch.run_batch(spark, small_dir, out)
    for name, sql in (
        ("fraud_clean", cleaning.CLEAN_TRANSACTIONS_SQL),
        ("creditcard_clean", cleaning.CLEAN_CREDIT_SQL),
        ("country_fraud_analysis", location.FRAUD_BY_COUNTRY_SQL),
        ("fraud_data_engineered", features.FEATURES_BASE_SQL),
        ("run_summary", batch.RUN_SUMMARY_SQL),
    ):
        assert_same(spark.read.parquet(f"{out}/{name}"), sql, small_dir, rel=1e-9, abs_=1e-6)


PURCHASE_SECTIONS = {
    "class_balance": (profiles.CLASS_IMBALANCE_SQL, []),
    "purchase_value": (profiles.PURCHASE_VALUE_SUMMARY_SQL, []),
    "age": (profiles.AGE_SUMMARY_SQL, []),
    "by_class": (profiles.SUMMARY_BY_CLASS_SQL, ["class"]),
    "purchase_value_box": (profiles.BOX_STATS_SQL, ["scope", "class"]),
    "rate_by_category": (profiles.FRAUD_RATE_BY_CATEGORY_SQL, ["category_column", "category_value"]),
    "rate_by_hour": (profiles.FRAUD_RATE_BY_HOUR_SQL, ["hour"]),
    "correlation": (profiles.CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    "histogram": (profiles.HISTOGRAM_SQL, ["column_name", "bin"]),
    "age_histogram_by_class": (profiles.HISTOGRAM_BY_CLASS_SQL, ["class", "bin"]),
}
CARD_SECTIONS = {
    "class_balance": (profiles.CARD_CLASS_IMBALANCE_SQL, []),
    "amount_by_class": (profiles.CARD_AMOUNT_BY_CLASS_SQL, ["Class"]),
    "amount_box": (profiles.CARD_AMOUNT_BOX_STATS_SQL, ["Class"]),
    "time_span": (profiles.CREDIT_TIME_SPAN_SQL, []),
    "histogram_by_class": (profiles.CARD_HISTOGRAM_BY_CLASS_SQL, ["column_name", "Class", "bin"]),
}


@pytest.mark.parametrize("job,sections", [(profiles.purchase_profile_report, PURCHASE_SECTIONS), (profiles.card_profile_report, CARD_SECTIONS)])
def test_profile_reports_hold_every_section(spark, small_dir, job, sections):
    found = {}
    for r in job(spark, small_dir).collect():
        found.setdefault(r["section"], {}).setdefault(r["group"], {})[r["metric"]] = r["value"]
    assert set(found) == set(sections)
    con = duck(small_dir)
    for section, (sql, keys) in sections.items():
        result = con.sql(sql)
        rows = [dict(zip(result.columns, row)) for row in result.fetchall()]
        want = {":".join(str(r[k]) for k in keys if r[k] is not None) if keys else None: r for r in rows}
        assert set(found[section]) == set(want)
        for group, metrics in found[section].items():
            for metric, value in metrics.items():
                expected = want[group][metric]
                assert value == (expected if expected is None else pytest.approx(float(expected), rel=1e-9, abs=1e-6)), (section, group, metric)
