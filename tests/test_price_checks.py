"""Silver against bars and restatements, the backfill from bars, and the group index."""

import datetime as dt
from decimal import Decimal

from pricelake.operators.analytics import group_price_index
from pricelake.operators.price_checks import price_corrections, silver_bar_check

SILVER = "ingest_seq long, commodity_name string, timestamp timestamp_ntz, price_usd decimal(18,6), source string"
HISTORY = "commodity_name string, full_timestamp timestamp_ntz, price_usd decimal(18,6)"
BARS = "ticker string, bar_interval string, bar_ts timestamp, close double"
CATALOG = "ticker string, commodity_name string, commodity_group string"


def at(hour, minute=0, day=1):
    return dt.datetime(2026, 9, day, hour, minute)


def test_bar_at_or_before_each_price(spark):
    catalog = spark.createDataFrame([("B", "gold", None), ("A", "Gold", None), ("T", "Tin", None)], CATALOG)
    bars = [
        ("A", "1m", at(1), 50.0),
        ("A", "1m", at(1), 50.0),  # a repeated bar
        ("B", "1m", at(1), 40.0),  # the smaller ticker wins
        ("B", "1m", at(5), 100.0),
        ("A", "1m", at(5, 30), float("nan")),
        ("A", "1m", at(5, 40), None),
        ("A", "1d", at(5, 45), 1.0),
        ("X", "1m", at(5, 50), 1.0),  # not in the catalog
        ("T", "1m", at(3), 0.0),
    ]
    silver = [(1, "Gold", at(0, 59), 1), (2, "Gold", at(1), 55), (3, "Gold", at(4), 50), (4, "Gold", at(6), 90), (5, "Tin", at(3, 1), 9), (6, "", at(6), 1)]
    rows = spark.createDataFrame([(*s[:3], Decimal(s[3]), "feed") for s in silver], SILVER)
    found = {r[0]: (r["bar_close"], r["bar_age_seconds"], r["deviation_pct"]) for r in silver_bar_check(rows, spark.createDataFrame(bars, BARS), catalog).collect()}
    deviation = {seq: None if f[2] is None else round(f[2], 9) for seq, f in found.items()}
    assert {seq: f[:2] for seq, f in found.items()} == {1: (None, None), 2: (50.0, 0), 3: (50.0, 10800), 4: (100.0, 3600), 5: (0.0, 60), 6: (None, None)}
    assert deviation == {1: None, 2: 10.0, 3: 0.0, 4: -10.0, 5: None, 6: None}


def test_bar_check_reads_its_input_once(spark, tmp_path):
    rows = spark.createDataFrame([(1, "Gold", at(2), Decimal(55), "feed")], SILVER)
    rows.write.parquet(f"{tmp_path}/silver")
    bars, catalog = spark.createDataFrame([("A", "1m", at(1), 50.0)], BARS), spark.createDataFrame([("A", "Gold", None)], CATALOG)
    checked = silver_bar_check(spark.read.parquet(f"{tmp_path}/silver"), bars, catalog)
    assert [r["bar_close"] for r in checked.collect()] == [50.0]
    assert not [f for f in checked.inputFiles() if str(tmp_path) in f]


def test_restated_prices(spark):
    rows = [
        (1, "Gold", at(1), 10), (2, "Gold", at(1), 11),  # restated
        (3, "Gold", at(2), 10), (4, "Gold", at(2), 12), (5, "Gold", at(2), 10),  # and back again
        (6, "Gold", at(3), 10),  # Gold holds another price
        (7, "Tin", at(3), 10),
    ]
    silver = spark.createDataFrame([(*r[:3], Decimal(r[3]), f"feed {r[0]}") for r in rows], SILVER)
    history = spark.createDataFrame([("Gold", at(3), Decimal(9))], HISTORY)
    found = sorted((r[1].hour, int(r[2]), int(r[3]), r[4], r[5], r[6]) for r in price_corrections(silver, history).collect())
    assert found == [(1, 10, 11, "feed 2", 2, 2), (3, 9, 10, "feed 6", 6, 1)]


def test_group_index_starts_at_100_and_fills_days(spark):
    prices = [("Gold", 1, 50), ("Gold", 3, 100), ("Tin", 2, 8), ("Lead", 4, 3)]
    history = spark.createDataFrame([(n, at(5, day=d), Decimal(p)) for n, d, p in prices], HISTORY)
    catalog = spark.createDataFrame([("G", "Gold", "Metal"), ("T", "Tin", "Metal"), ("L", "Lead", None)], CATALOG)
    found = sorted((r[0], r[1].day, r[2], r[3], r[4]) for r in group_price_index(history, catalog).collect())
    assert found == [("Metal", 1, 100.0, 1, 1), ("Metal", 2, 100.0, 2, 1), ("Metal", 3, 150.0, 2, 1), ("Metal", 4, 150.0, 2, 0), ("Other", 4, 100.0, 1, 1)]
