import datetime as dt

import numpy as np

from pyspark.sql import functions as F

from pricelake.functions.numbers import parse_number, round_half_even, round_like_python, signed_change_text
from pricelake.functions.text import normalize_name, null_if_missing
from pricelake.functions.times import parse_market_time


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_market_time_rules(spark):
    got = _one(
        spark,
        parse_market_time,
        [
            "2024-01-01T06:00:00-05:00",
            "2024-01-01T23:30:00-05:00",
            "2026-11-14T07:00:00Z",
            "2026-10-21 11:52:00",
            "2026-08-14",
            "2026-08-14T22:36:00.5+00:00",
            "2026-08-14T22:36:00.499999+00:00",
            "2026-11-28T07:49:00+08:00",
            "2026-11-28T07:49+0530",
            "2026-11-28T23:59:59.9Z",
            "2024-02-30T00:00:00+00:00",
            "2026-13-02T00:00:00+00:00",
            "10:30:00",
            "not-a-time",
            "yesterday",
            "",
            None,
        ],
    )
    assert got == [
        dt.datetime(2024, 1, 1, 11, 0),
        dt.datetime(2024, 1, 2, 4, 30),
        dt.datetime(2026, 11, 14, 7, 0),
        dt.datetime(2026, 10, 21, 11, 52),
        dt.datetime(2026, 8, 14, 0, 0),
        dt.datetime(2026, 8, 14, 22, 36, 1),
        dt.datetime(2026, 8, 14, 22, 36, 0),
        dt.datetime(2026, 11, 27, 23, 49),
        dt.datetime(2026, 11, 28, 2, 19),
        dt.datetime(2026, 11, 29, 0, 0),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_name_rule(spark):
    got = _one(
        spark,
        normalize_name,
        [" gold ", "GOLD", "crude-oil", " Natural  Gas", "Zinc\t", "class iii milk k00-0014", "\t", "", "CAFÉ", "öl"],
    )
    assert got == ["Gold", "Gold", "Crude-Oil", "Natural  Gas", "Zinc", "Class Iii Milk K00-0014", "", "", "Café", "Öl"]


def test_number_rule(spark):
    got = _one(spark, parse_number, ["7.5e1", "2.6543e+03", ".5", "-0.0", "1d", "2f", "inf", "NaN", "1,234.50", "12 345", "abc"])
    assert got == [75.0, 2654.3, 0.5, -0.0, None, None, None, None, None, None, None]


def test_missing_tokens(spark):
    got = _one(spark, null_if_missing, ["", "NA", "n/a", "#N/A N/A", "-nan", "na", " NA", "Gold"])
    assert got == [None, None, None, None, None, "na", " NA", "Gold"]


def test_rounding(spark):
    values = [0.00005, 0.00015, 0.00025, -1.01010101, 2.675, 123.45675, -0.00005]
    assert _one(spark, lambda c: round_half_even(c, 4), values, "double") == [float(np.around(v, 4)) for v in values]
    assert _one(spark, lambda c: round_like_python(c, 4), [2.00005, 6.25, -25.0, 1234567.123456], "double") == [
        round(2.00005, 4),
        6.25,
        -25.0,
        round(1234567.123456, 4),
    ]


def test_change_text(spark):
    got = _one(spark, signed_change_text, [6.25, -25.0, 0.0, 0.00001, 10.0], "double")
    assert got == ["+6.2500", "-25.0000", "0.000", "0.000", "+10.0000"]
