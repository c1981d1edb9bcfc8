"""Account rings, velocity alerts, risk history and the merge of deliveries."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from oracle import assert_same
from riskloom.operators.accounts import account_rings
from riskloom.plans import accounts, delivery
from riskloom.plans.cleaning import clean_transactions
from riskloom.schemas import EXPORT_LINES, PURCHASE_DATA_COLUMNS, PURCHASES

JOBS = [
    (accounts.user_velocity_alerts, accounts.USER_VELOCITY_ALERTS_SQL),
    (accounts.historical_risk_features, accounts.HISTORICAL_RISK_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS)
def test_jobs_equal_their_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert_same(job(spark, folder), sql, folder)


def _rings(rows):
    """Rings by merging sets of users, device after device."""
    users, ring = defaultdict(set), {}
    for r in rows:
        users[r["device_id"]].add(r["user_id"])
    for some in users.values():
        merged = set().union(*(ring.get(u, {u}) for u in some))
        ring.update(dict.fromkeys(merged, merged))
    out = {}
    for user, members in ring.items():
        if len(members) > 1:
            own = [r for r in rows if r["user_id"] in members] if min(members) == user else None
            if own:
                found = (user, len(members), len({r["device_id"] for r in own}), len(own), sum(r["class"] for r in own) / len(own))
                out.update(dict.fromkeys(members, found))
    return out


def _found(df):
    return {r["user_id"]: (r["ring_id"], r["ring_users"], r["ring_devices"], r["ring_transactions"], pytest.approx(r["ring_fraud_rate"])) for r in df.collect()}


def test_rings_equal_merged_sets(spark, small_dir):
    rows = clean_transactions(spark, small_dir).where("device_id is not null").select("user_id", "device_id", "class").collect()
    assert _rings(rows) == _found(accounts.account_rings(spark, small_dir))


def test_a_long_chain_is_one_ring(spark):
    rows = [(u, f"d{u // 2 if k else (u + 1) // 2 + 100}", u % 2) for u in range(40) for k in (0, 1)]
    rows += [(90, "own", 0), (91, None, 1), (92, None, 1)]
    df = spark.createDataFrame(rows, "user_id long, device_id string, class int")
    found = _found(account_rings(df))
    assert set(found) == set(range(40)) and {v[:2] for v in found.values()} == {(0, 40)}
    assert account_rings(df.limit(0)).count() == 0


HEADER = "user_id,signup_time,purchase_time,purchase_value,device_id,source,browser,sex,age,ip_address,class"


def test_merge_adds_each_new_record_once(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    old = [(5, 7, t, t, 1.5, "D", "SEO", "IE", None, 30, "1.2.3.4", 0), (9, 8, t, t, float("nan"), "D", "SEO", "IE", "M", 30, "1.2.3.4", 0)]
    history = spark.createDataFrame(old, PURCHASES)
    time = "2026-01-01 00:00:00"
    # Made-up delivery with known, repeated, new and deliberately unreadable lines.
    texts = [
        HEADER,
        f"7,{time},{time},1.5,D,SEO,IE,,30,1.2.3.4,0",
        f"8,{time},{time},NaN,D,SEO,IE,M,30,1.2.3.4,0",
        f"7,{time},{time},2.5,D,SEO,IE,,30,1.2.3.4,0",
        f"7,{time},{time},2.50,D,SEO,IE,NA,30,1.2.3.4,0",
        f"7,{time},yesterday,2.5,D,SEO,IE,M,30,1.2.3.4,0",
        f"7,{time},{time},2.5,D,SEO",
        f"7,{time},{time},-2.5,d,SEO,IE,M,300,1.2.3.4,",
    ]
    lines = spark.createDataFrame([(100 + i, "fraud_data_a.csv", i + 1, text) for i, text in enumerate(texts)], EXPORT_LINES)
    out = str(tmp_path / "first")
    added = delivery.merge_delivery(history, lines, out)
    assert added.columns == ["line_id", *PURCHASE_DATA_COLUMNS]
    assert {r["line_id"]: r["purchase_value"] for r in added.collect()} == {103: 2.5, 107: -2.5}
    problems = {r["line_id"]: r["problem"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert problems == {105: "invalid purchase_time", 106: "6 fields instead of 11"}
    merged = spark.read.schema(PURCHASES).parquet(f"{out}/purchases")
    assert {str(r) for r in history.collect()} <= {str(r) for r in merged.collect()}
    assert merged.count() == merged.select("row_id").distinct().count() == 4
    assert delivery.merge_delivery(merged, lines, str(tmp_path / "again")).count() == 0
