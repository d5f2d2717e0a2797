"""Feed gaps, instruments without a price, the price matrix, and reading back written snapshots."""

import datetime as dt

from pricelake.operators.analytics import price_pivot
from pricelake.operators.quality import catalog_without_gold
from pricelake.operators.silver import silver_gaps


def test_gaps_longer_than_a_day(spark):
    times = ["2026-09-01 00:00:00", "2026-09-02 00:00:00", "2026-09-02 00:00:00", "2026-09-03 00:00:01", "2026-09-10 05:00:00"]
    silver = spark.createDataFrame([("Gold", t) for t in times] + [("", times[0])], "commodity_name string, t string")
    found = silver_gaps(silver.selectExpr("commodity_name", "cast(t as timestamp_ntz) as timestamp")).orderBy("gap_start").collect()
    day = dt.datetime(2026, 9, 2), dt.datetime(2026, 9, 3, 0, 0, 1), dt.datetime(2026, 9, 10, 5)
    assert [tuple(r) for r in found] == [("Gold", day[0], day[1], 86401), ("Gold", day[1], day[2], 622799)]


def test_instruments_without_a_price(spark):
    catalog = spark.createDataFrame([("A", "Class III Milk"), ("B", "Gold"), ("C", "Tin"), ("D", "Lead")], "ticker string, commodity_name string")
    bars = spark.createDataFrame([(t, dt.datetime(2026, 9, d)) for t, d in (("A", 1), ("B", 1), ("B", 3), ("C", 2))], "ticker string, bar_ts timestamp")
    names = spark.createDataFrame([(1, "Class Iii Milk"), (2, "Gold"), (3, "Tin")], "commodity_id long, commodity_name string")
    times = spark.createDataFrame([(7,)], "time_id long")
    facts = spark.createDataFrame([(1, 7), (2, 8)], "commodity_id long, time_id long")  # 8 is no known time
    found = {r["ticker"]: r["last_bar_ts"].day for r in catalog_without_gold(catalog, bars, names, times, facts).collect()}
    assert found == {"B": 3, "C": 2}


def test_pivot_averages_and_leaves_gaps(spark):
    rows = [("Gold", 1, 10.0), ("Gold", 1, 20.0), ("Tin", 1, 5.0), ("Gold", 2, 7.0)]
    history = spark.createDataFrame([(n, dt.datetime(2026, 9, d), p) for n, d, p in rows], "commodity_name string, full_timestamp timestamp, price_usd double")
    found = [(r["timestamp"].day, r["Gold"], r["Tin"]) for r in price_pivot(history).orderBy("timestamp").collect()]
    assert found == [(1, 15.0, 5.0), (2, 7.0, None)]
