"""Market times and prices at the edges of their formats; all texts are made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricelake.functions.numbers import parse_number
from pricelake.functions.times import parse_market_time


def test_offsets_are_read_from_the_whole_text(spark):
    cases = {
        "2026-09-01T12:00:00." + "1" * 60 + "+08:00": dt.datetime(2026, 9, 1, 4),
        "2026-09-01T12:00:00+08": dt.datetime(2026, 9, 1, 4),
        "2026-09-01T12:00-0530": dt.datetime(2026, 9, 1, 17, 30),
        "2026-09-01T12:00:00Z": dt.datetime(2026, 9, 1, 12),
        "2026-09-01": dt.datetime(2026, 9, 1),
        "2026-09-01T12:00:00\n": None,
        "2026-09-01T12:00:00+8": None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_market_time(F.col("t")).alias("at"))
    assert {r.t: r["at"] for r in rows.collect()} == cases


def test_numbers_end_with_the_text(spark):
    rows = spark.createDataFrame([("1.5",), ("1.5\n",), ("2e3",)], "t string").select("t", parse_number(F.col("t")).alias("x"))
    assert {r.t: r.x for r in rows.collect()} == {"1.5": 1.5, "1.5\n": None, "2e3": 2000.0}


def test_prices_keep_all_six_places(spark):
    from pricelake.operators.silver import cleaned_rows

    bronze = spark.createDataFrame(
        [(1, "20260901_120000", "gold", "123456789012.345678", "2026-09-01T12:00:00Z", "feed")],
        "ingest_seq long, batch_id string, commodity_name string, price_usd string, timestamp string, source string",
    )
    assert [r.price_usd for r in cleaned_rows(bronze).collect()] == [Decimal("123456789012.345678")]
