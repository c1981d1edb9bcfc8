"""CSV export round trip and CSV line parsing."""

from __future__ import annotations

import datetime as dt

import pytest

from riskloom.schemas import EXPORT_LINES, PURCHASES
from riskloom.sources import csv_lines
from riskloom.sources.csv_files import read_csv_table, write_csv_table


def test_round_trip_keeps_every_value(spark, tmp_path):
    t = dt.datetime(2026, 1, 2, 3, 4, 5, 123456)
    rows = [
        (1, 10, t, t, 0.1 + 0.2, 'dev,"x"', "", " SEO", "Côte d'Ivoire", 25, " 1.2.3.4 ", 1),
        (2, None, None, None, None, None, None, None, None, None, None, None),
        (3, 11, t, t, -0.0, "a\nb", "\\N", "Chrome", "F", 0, "", 0),
    ]
    df = spark.createDataFrame(rows, PURCHASES)
    out = str(tmp_path / "csv")
    write_csv_table(df, out)
    write_csv_table(df, out)
    back = read_csv_table(spark, out, PURCHASES)
    assert sorted(back.collect()) == sorted(df.collect())


def _lines(spark, data):
    return spark.createDataFrame(data, EXPORT_LINES)


def test_purchase_lines_parse_with_header_order(spark):
    # Made-up delivery: columns in a different order, quoted fields, a CR, tokens for missing.
    data = [
        (1, "fraud_data_a.csv", 1, "class,user_id,signup_time,purchase_time,purchase_value,device_id,source,browser,sex,age,ip_address"),
        (2, "fraud_data_a.csv", 2, '1,7,2026-01-01 00:00:00,2026-01-01 01:00:00.5,12.5,"D,1",SEO,"Chrome",M,25.9,1.2.3.4\r'),
        (3, "fraud_data_a.csv", 3, "NA,N/A,,null,NaN,nan,seo,FireFox,f,-3,"),
    ]
    out = {r["line_no"]: r for r in csv_lines.purchase_rows(_lines(spark, data)).collect()}
    assert out[2]["class"] == 1 and out[2]["device_id"] == "D,1" and out[2]["age"] == 25
    assert out[2]["purchase_time"] == dt.datetime(2026, 1, 1, 1, 0, 0, 500000)
    assert out[2]["ip_address"] == "1.2.3.4"
    assert out[3]["class"] is None and out[3]["purchase_value"] is None and out[3]["age"] == -3


def test_bad_time_text_fails(spark):
    data = [
        (1, "fraud_data_b.csv", 1, "user_id,signup_time,purchase_time,purchase_value,device_id,source,browser,sex,age,ip_address,class"),
        (2, "fraud_data_b.csv", 2, "7,yesterday,2026-01-01 00:00:00,1.0,D,SEO,IE,M,30,1.2.3.4,0"),
    ]
    with pytest.raises(Exception):
        csv_lines.purchase_timestamps(_lines(spark, data)).collect()


def test_range_ids_follow_file_then_line_order(spark):
    data = [
        (1, "ip_address_to_country_b.csv", 1, "lower_bound_ip_address,upper_bound_ip_address,country"),
        (2, "ip_address_to_country_b.csv", 2, '1.0.0.0,1.0.0.255,"Korea, Republic of"'),
        (3, "ip_address_to_country_a.csv", 1, "lower_bound_ip_address,upper_bound_ip_address,country"),
        (4, "ip_address_to_country_a.csv", 2, "16777216.0,16777471,Australia"),
        (5, "ip_address_to_country_a.csv", 3, "2.0.0.0,2.0.0.9,France"),
    ]
    out = [(r["file_name"][-5], r["range_id"], r["country"]) for r in csv_lines.range_rows(_lines(spark, data)).orderBy("range_id").collect()]
    assert out == [("a", 1, "Australia"), ("a", 2, "France"), ("b", 3, "Korea, Republic of")]


def test_delivered_files_read_as_numbered_lines(spark, tmp_path):
    from riskloom.plans.ingest import read_deliveries

    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up deliveries: one purchase file and one range file.
    (folder / "fraud_data_1.csv").write_text(
        "user_id,signup_time,purchase_time,purchase_value,device_id,source,browser,sex,age,ip_address,class\n"
        "1,2026-01-01 00:00:00,2026-01-01 02:00:00,10.5,D,SEO,Chrome,M,30,1.2.3.4,0\n"
        "2,2026-01-01 00:00:00,2026-01-01 03:00:00,NA,D,Ads,IE,F,25.9,5.6.7.8,1\r\n"
    )
    (folder / "ip_address_to_country_1.csv").write_text(
        "lower_bound_ip_address,upper_bound_ip_address,country\n1.0.0.0,1.255.255.255,\"Korea, Republic of\"\n"
    )
    out = read_deliveries(spark, str(folder))
    rows = sorted(out["purchases"].collect(), key=lambda r: r["user_id"])
    assert [r["user_id"] for r in rows] == [1, 2]
    assert rows[1]["purchase_value"] is None and rows[1]["age"] == 25 and rows[1]["class"] == 1
    ranges = out["ip_country_ranges"].collect()
    assert [(r["range_id"], r["country"]) for r in ranges] == [(1, "Korea, Republic of")]


def test_bad_number_fails_without_ansi(spark):
    data = [
        (1, "fraud_data_c.csv", 1, "user_id,signup_time,purchase_time,purchase_value,device_id,source,browser,sex,age,ip_address,class"),
        (2, "fraud_data_c.csv", 2, "7,2026-01-01 00:00:00,2026-01-01 00:00:00,twelve,D,SEO,IE,M,30,1.2.3.4,0"),
    ]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            csv_lines.purchase_rows(_lines(spark, data)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_card_lines_parse_quoted_fields(spark):
    # Made-up delivery: quoted names and label, a CR, a token for a missing amount.
    names = ["Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class"]
    values = ",".join(str(i / 4) for i in range(1, 29))
    data = [
        (1, "creditcard_a.csv", 1, ",".join(f'"{n}"' for n in names)),
        (2, "creditcard_a.csv", 2, f'10,{values},2.5,"1"\r'),
        (3, "creditcard_a.csv", 3, f'11.5,{values},NA,"0"'),
    ]
    out = sorted(csv_lines.card_rows(_lines(spark, data)).collect(), key=lambda r: r["Time"])
    assert [(r["Time"], r["V1"], r["V28"], r["Amount"], r["Class"]) for r in out] == [(10.0, 0.25, 7.0, 2.5, 1), (11.5, 0.25, 7.0, None, 0)]
