"""Small hand-built cases with answers derived by hand."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from riskloom.functions.ip import ipv4_to_int
from riskloom.functions.time import age_group
from riskloom.operators import cleaning, encoding, entity, geo, profile, rates, split
from riskloom.operators.sequence import user_sequence
from riskloom.schemas import IP_COUNTRY_RANGES, PURCHASES

T0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def purchase(row_id, user_id=1, hours=0.0, value=10.0, device="D1", source="SEO", browser="Chrome",
             sex="M", age=30, ip="1.2.3.4", label=0, signup_hours=-48.0):
    pt = None if hours is None else T0 + dt.timedelta(hours=hours)
    st = None if signup_hours is None else T0 + dt.timedelta(hours=signup_hours)
    return (row_id, user_id, st, pt, value, device, source, browser, sex, age, ip, label)


def rows(spark, data):
    return spark.createDataFrame(data, PURCHASES)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("0.0.0.0", 0),
        ("8.8.8.8", 134744072),
        ("192.168.1.1", 3232235777),
        ("255.255.255.255", 4294967295),
        ("010.0.0.1", 167772161),
        (" 1.2.3.4 ", 16909060),
        ("+1.2.3.4", 16909060),
        ("-0.0.0.1", 1),
        ("1.2.3", None),
        ("256.1.1.1", None),
        ("1.2.3.-1", None),
        ("16777216", None),
        ("732758368.123456", None),
        ("", None),
        (None, None),
        ("unknown", None),
        ("1_0.0.0.1", None),
        ("::1", None),
    ],
)
def test_ipv4_to_int(spark, text, expected):
    df = spark.createDataFrame([(text,)], "ip string")
    assert df.select(ipv4_to_int("ip")).first()[0] == expected


def test_strict_cleaning_order(spark):
    data = [
        purchase(1, source=None, value=-1.0, age=-5),
        purchase(2, source="Unknown", value=-1.0, age=-5),  # merges with row 1 after the fill
        purchase(3, value=-2.0, age=150),
        purchase(4, value=None),
        purchase(5, value=float("nan")),
        purchase(6, user_id=None),
        purchase(7, label=None),
    ]
    out = {r["row_id"]: r for r in cleaning.clean_transactions(rows(spark, data)).collect()}
    assert sorted(out) == [1, 3]
    assert out[1]["source"] == "Unknown" and out[1]["purchase_value"] == 0.0 and out[1]["age"] == 0
    assert out[3]["purchase_value"] == 0.0 and out[3]["age"] == 120


def test_lenient_cleaning_keeps_missing(spark):
    data = [purchase(1, value=None), purchase(2, value=None), purchase(3, user_id=None, age=None)]
    out = {r["row_id"]: r for r in cleaning.clean_transactions_lenient(rows(spark, data)).collect()}
    assert sorted(out) == [1, 3]
    assert out[1]["purchase_value"] is None and out[3]["age"] is None


def _ranges(spark, data):
    return spark.createDataFrame(data, IP_COUNTRY_RANGES)


def test_first_range_wins_and_row_count_is_kept(spark):
    ranges = _ranges(spark, [
        (1, "10.0.0.0", "10.255.255.255", "Wide"),
        (2, "10.0.0.1", "10.0.0.9", "Narrow"),
        (3, "20.0.0.10", "20.0.0.0", "Inverted"),
        (4, "30.0.0.0", "30.0.0.255", None),
        (5, "16777216", "16777300", "Numeric"),
        (6, "40.0.0.0", "40.0.0.10", "Edge"),
    ])
    data = [
        purchase(1, ip="10.0.0.5"),
        purchase(2, ip="20.0.0.5"),
        purchase(3, ip="30.0.0.1"),
        purchase(4, ip="1.0.0.10"),
        purchase(5, ip="bad"),
        purchase(6, ip="40.0.0.10"),
        purchase(7, ip="40.0.0.11"),
    ]
    out = {r["row_id"]: r["country"] for r in geo.ip_country_join(rows(spark, data), ranges).collect()}
    assert out == {1: "Wide", 2: "Unknown", 3: None, 4: "Unknown", 5: "Unknown", 6: "Edge", 7: "Unknown"}


def test_narrow_range_listed_first_wins(spark):
    ranges = _ranges(spark, [(1, "10.0.0.1", "10.0.0.9", "Reserved"), (2, "10.0.0.0", "10.255.255.255", "Private")])
    data = [purchase(1, ip="10.0.0.1"), purchase(2, ip="10.0.0.10"), purchase(3, ip="10.0.0.0")]
    out = {r["row_id"]: r["country"] for r in geo.ip_country_join(rows(spark, data), ranges).collect()}
    assert out == {1: "Reserved", 2: "Private", 3: "Private"}


def test_range_join_spanning_many_buckets(spark):
    ranges = _ranges(spark, [(1, "0.0.0.0", "255.255.255.255", "All"), (2, "9.9.9.9", "9.9.9.9", "One")])
    data = [purchase(1, ip="9.9.9.9"), purchase(2, ip="200.1.2.3")]
    out = {r["row_id"]: r["country"] for r in geo.ip_country_join(rows(spark, data), ranges).collect()}
    assert out == {1: "All", 2: "All"}


def _sequence(spark, data, buckets_per_window=96):
    out = user_sequence(rows(spark, data), buckets_per_window=buckets_per_window).collect()
    return {r["row_id"]: (r["seq"], r["hours_since_prev_purchase"], r["transactions_24h"]) for r in out}


@pytest.mark.parametrize("m", [1, 4, 96])
def test_sequence_window_edges(spark, m):
    data = [purchase(1, hours=0), purchase(2, hours=12), purchase(3, hours=24)]
    assert _sequence(spark, data, m) == {1: (1, -1.0, 0), 2: (2, 12.0, 1), 3: (3, 12.0, 1)}


@pytest.mark.parametrize("m", [1, 96])
def test_sequence_ties_and_missing_times(spark, m):
    data = [
        purchase(5, hours=3),
        purchase(4, hours=3),
        purchase(6, hours=3),
        purchase(7, hours=None),
        purchase(8, hours=None),
        purchase(9, hours=100),
        purchase(10, user_id=2, hours=3),
    ]
    assert _sequence(spark, data, m) == {
        4: (1, -1.0, 0),
        5: (2, 0.0, 1),
        6: (3, 0.0, 2),
        9: (4, 97.0, 0),
        7: (5, -1.0, 0),
        8: (6, -1.0, 0),
        10: (1, -1.0, 0),
    }


def test_sequence_rows_without_time_across_id_ranges(spark, monkeypatch):
    from riskloom.operators import sequence

    monkeypatch.setattr(sequence, "NO_TIME_ID_BITS", 2)
    untimed = [3, 17, 4, 30, 5, 16, 2, 31]
    data = [purchase(100, hours=5), purchase(101, hours=1)] + [purchase(i, hours=None) for i in untimed]
    data += [purchase(i, user_id=None, hours=None) for i in (40, 9, 41)]
    got = _sequence(spark, data)
    assert got[101] == (1, -1.0, 0)
    assert got[100] == (2, 4.0, 1)
    for pos, rid in enumerate(sorted(untimed), start=3):
        assert got[rid] == (pos, -1.0, 0)
    assert [got[i][0] for i in (9, 40, 41)] == [1, 2, 3]


def test_sequence_late_rows_count_by_time(spark):
    # Row 3 arrives last but happened first.
    data = [purchase(1, hours=10), purchase(2, hours=30), purchase(3, hours=9)]
    assert _sequence(spark, data) == {3: (1, -1.0, 0), 1: (2, 1.0, 1), 2: (3, 20.0, 2)}


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in [0, 1, 18, 19, 25, 26, 35, 36, 50, 51, 65, 66, 120, None]], "age int")
    got = [r[0] for r in df.select(age_group("age")).collect()]
    assert got == [None, "<18", "<18", "18-25", "18-25", "26-35", "26-35", "36-50", "36-50", "51-65", "51-65",
                   "65+", "65+", None]


def test_entity_statistics(spark):
    data = [
        purchase(1, user_id=1, value=100.0, label=0, device="D"),
        purchase(2, user_id=1, value=200.0, label=1, device="D"),
        purchase(3, user_id=2, value=50.0, label=0, device=None),
    ]
    df = rows(spark, data)
    out = {r["row_id"]: r for r in entity.add_device_stats(entity.add_user_stats(df)).collect()}
    assert out[1]["user_avg_amount"] == 150.0 and out[1]["user_transaction_count"] == 2
    assert out[1]["user_fraud_rate"] == 0.5 and out[3]["user_std_amount"] == 0.0
    assert out[1]["users_per_device"] == 1 and out[3]["users_per_device"] is None


def test_country_report_rates(spark):
    df = spark.createDataFrame(
        [("A", 0, 1.0), ("A", 1, 2.0), ("B", 0, 1.0), ("B", 1, 2.0), ("C", 0, 1.0), ("C", 0, 2.0)],
        "country string, class int, purchase_value double",
    )
    got = [(r["rank"], r["country"], r["fraud_rate"]) for r in rates.fraud_by_country(df).orderBy("rank").collect()]
    assert got == [(1, "A", 0.5), (2, "B", 0.5), (3, "C", 0.0)]


def test_rate_rounding_is_half_even(spark):
    df = spark.createDataFrame([("A", 1, 0.0)] + [("A", 0, 0.0)] * 31, "country string, class int, purchase_value double")
    assert rates.fraud_by_country(df).first()["fraud_rate"] == 0.0312


@pytest.mark.parametrize("frauds,expected", [(1, 0.2), (10, 0.3), (50, 0.5), (49, 0.3)])
def test_sampling_recommendation_thresholds(spark, frauds, expected):
    df = spark.createDataFrame([(1,)] * frauds + [(0,)] * (1000 - frauds), "class int")
    assert profile.sampling_recommendation(df).first()["sampling_strategy"] == expected


def test_split_sizes_are_exact(spark):
    df = spark.createDataFrame([(i, 1 if i < 50 else 0) for i in range(1000)], "row_id long, class int")
    out = split.stratified_split(df, test_size=0.2, seed=42)
    got = {(r["class"], r["split"]): r["count"] for r in out.groupBy("class", "split").count().collect()}
    assert got == {(0, "train"): 760, (1, "train"): 40, (0, "test"): 190, (1, "test"): 10}
    again = split.stratified_split(df, test_size=0.2, seed=42)
    assert sorted(out.collect()) == sorted(again.collect())


def test_address_parsing_is_small_enough_to_be_compiled(spark):
    ranges = spark.createDataFrame([(1, "1.2.3.4", "1.2.3.9", "A")], "range_id long, lower_bound_ip_address string, upper_bound_ip_address string, country string")
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    code = geo.ip_ranges_prepare(ranges)._jdf.queryExecution().explainString(mode)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods


def test_split_places_each_row_by_itself(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(1000).selectExpr("id AS row_id", "int(id < 50) AS class").write.parquet(path)
    out = split.stratified_split(spark.read.parquet(path), test_size=0.2, seed=42)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_split_sizes_are_exact_with_repeated_and_missing_ids(spark):
    rows = [(None if i % 10 == 0 else i % 4, int(i < 50)) for i in range(1000)]
    out = split.stratified_split(spark.createDataFrame(rows, "row_id long, class int"), test_size=0.2, seed=42)
    got = {(r["class"], r["split"]): r["count"] for r in out.groupBy("class", "split").count().collect()}
    assert got == {(0, "train"): 760, (1, "train"): 40, (0, "test"): 190, (1, "test"): 10}


def test_selection_does_not_depend_on_bucket_count(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(3000)], "row_id long, class int")
    quotas = {0: 517, 1: 3, 2: 999}
    runs = []
    for bits in (1, 4, 16, 20):
        flagged = split.select_smallest_by_hash(df, "class", quotas, seed=7, bits=bits)
        runs.append(sorted(r["row_id"] for r in flagged.where("_selected").collect()))
    assert all(run == runs[0] for run in runs)
    ranked = sorted(
        df.withColumn("_h", split.hash_key("row_id", 7)).collect(),
        key=lambda r: (r["_h"] % (1 << 64), r["row_id"]),
    )
    expected = []
    for label, quota in quotas.items():
        expected += [r["row_id"] for r in ranked if r["class"] == label][:quota]
    assert runs[0] == sorted(expected)


def test_bucket_bits_grow_with_the_class():
    assert split.bucket_bits(10) == 16
    assert split.bucket_bits(1 << 36) == 16
    assert split.bucket_bits(1 << 38) == 18
    assert split.bucket_bits(1 << 50) == 20


def test_split_needs_two_rows_per_class(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "row_id long, class int")
    with pytest.raises(ValueError):
        split.stratified_split(df)


def test_quotas_largest_remainder():
    assert split.class_quotas({0: 950, 1: 50}, 0.2) == {0: 760, 1: 40}
    assert split.class_quotas({0: 5, 1: 3, 2: 2}, 0.3) == {0: 4, 1: 2, 2: 1}


def test_scaling_and_unseen_categories(spark):
    train = spark.createDataFrame([(1, "a"), (3, "b"), (3, None)], "x int, c string")
    state = encoding.fit(train, numeric=["x"], categorical=["c"])
    assert state.vocabularies["c"] == ["a", "b", None]
    fresh = spark.createDataFrame([(1, "a"), (3, "z"), (5, None)], "x int, c string")
    out = fresh.select(encoding.feature_vector(state).alias("f")).collect()
    mean, std = 7 / 3, (8 / 9) ** 0.5
    assert out[0]["f"] == pytest.approx([(1 - mean) / std, 1.0, 0.0, 0.0])
    assert out[1]["f"][1:] == [0.0, 0.0, 0.0]
    assert out[2]["f"][1:] == [0.0, 0.0, 1.0]


def test_scaling_uses_population_std(spark):
    train = spark.createDataFrame([(1,), (3,)], "x int")
    state = encoding.fit(train, numeric=["x"], categorical=[])
    assert [r[0] for r in train.select(*encoding.scaled_columns(state)).collect()] == [-1.0, 1.0]


def test_code_point_order_of_vocabulary(spark):
    train = spark.createDataFrame([("<18",), ("65+",), ("18-25",)], "age_group string")
    state = encoding.fit(train, numeric=[], categorical=["age_group"])
    assert state.vocabularies["age_group"] == ["18-25", "65+", "<18"]


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (10.0,)], "v double")
    out = profile.histogram(df, [("v", 5)]).orderBy("bin").collect()
    assert [r["count"] for r in out] == [2, 1, 0, 0, 1]
    assert out[0]["lower"] == 0.0 and out[-1]["upper"] == 10.0


def test_histogram_of_constant_series(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    out = profile.histogram(df, [("v", 2)]).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in out] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_category_indices_and_feature_names(spark):
    train = spark.createDataFrame([(1, "a"), (3, "b"), (3, None)], "x int, c string")
    state = encoding.fit(train, numeric=["x"], categorical=["c"])
    assert [tuple(r) for r in encoding.feature_names(spark, state).orderBy("position").collect()] == [(0, "x"), (1, "c_a"), (2, "c_b"), (3, "c_nan")]
    rows = spark.createDataFrame([(1, "b"), (2, "z"), (3, None)], "row_id int, c string")
    got = {r["row_id"]: (r["column_name"], r["category_index"], r["vocabulary_size"]) for r in encoding.encode_long(rows, state, keep=("row_id",)).collect()}
    assert got == {1: ("c", 2, 3), 2: ("c", None, 3), 3: ("c", 3, 3)}
