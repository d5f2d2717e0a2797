import datetime as dt
import math

from pyspark.sql import functions as F
from pricelake.operators import stats as ST
from pricelake.operators.analytics import price_pivot
from pricelake.plans.load import as_timestamp
from pricelake.schemas import PRICE

AS_OF = dt.datetime(2024, 1, 31, 0, 0)
DAY = dt.datetime(2024, 1, 30)
DAILY_DATES = [dt.datetime(2024, 1, d) for d in (24, 25, 26, 29, 30)]


def _bars(spark, cases):
    """Made-up bars: per ticker, intraday (close, high, low) one minute apart on one day
    and daily (close, high, low) on the last trading days, oldest first."""
    rows = []
    for ticker, (intraday, daily) in cases.items():
        for k, (c, h, lo) in enumerate(intraday):
            rows.append((ticker, "1m", DAY + dt.timedelta(hours=10, minutes=k), h, lo, c))
        for d, (c, h, lo) in zip(DAILY_DATES[-len(daily):] if daily else [], daily):
            rows.append((ticker, "1d", d, h, lo, c))
    # An identical copy of one bar, and a bar after the run time that must be ignored.
    rows.append(rows[0])
    rows.append(("A", "1m", AS_OF + dt.timedelta(minutes=1), 999.0, 999.0, 999.0))
    return spark.createDataFrame(rows, "ticker string, bar_interval string, bar_ts timestamp, high double, low double, close double")


CASES = {
    "A": ([(100.0, 101.0, 99.0), (102.0, 103.0, 101.0), (None, 104.0, 98.0)], [(95.0, None, None), (96.0, None, None), (102.0, None, None)]),
    "B": ([], [(50.0, 55.0, 45.0), (40.0, 45.0, 35.0), (30.0, 35.0, 25.0)]),
    "C": ([(10.0, None, None), (11.0, None, None)], [(11.0, None, None)]),
    "D": ([(10.0, None, None), (11.0, None, None)], []),
    "E": ([], [(7.0, None, None)]),
    "F": ([(5.0, None, None)], [(0.0, None, None), (5.0, None, None)]),
    "G": ([(10.0, None, None)], [(-20.0, None, None), (10.0, None, None)]),
    "H": ([(None, None, None), (None, None, None)], [(8.0, None, None), (9.0, None, None)]),
}


def _history(spark, series):
    rows = []
    for name, values in series.items():
        for t, v in enumerate(values):
            if v is not None:
                rows.append((name, dt.datetime(2024, 1, 1) + dt.timedelta(hours=t), float(v)))
    df = spark.createDataFrame(rows, "commodity_name string, full_timestamp timestamp_ntz, price double")
    return df.select("commodity_name", "full_timestamp", F.col("price").cast(PRICE).alias("price_usd"))


SERIES = {
    "A": [1, 2, 3, 4],
    "B": [2, 4, 6, None],
    "C": [4, 3, 2, 1],
    "D": [5, 5, 5, 5],
    "E": [None, None, None, 7],
}


def test_correlation_grid(spark):
    got = {(r.commodity_a, r.commodity_b): (r.n_shared, r.corr) for r in ST.price_correlation(_history(spark, SERIES), block_size=2).collect()}
    assert len(got) == 25
    assert got[("A", "B")][0] == 3 and abs(got[("A", "B")][1] - 1.0) < 1e-12
    assert abs(got[("A", "C")][1] + 1.0) < 1e-12
    assert got[("A", "A")][1] == 1.0 or abs(got[("A", "A")][1] - 1.0) < 1e-12
    for other in SERIES:
        assert got[("D", other)][1] is None and got[(other, "D")][1] is None
        assert got[("E", other)][1] is None
    assert got[("B", "E")] == (0, None)
    for (a, b), (n, c) in got.items():
        assert got[(b, a)][0] == n
        assert (c is None and got[(b, a)][1] is None) or abs(c - got[(b, a)][1]) < 1e-12


def test_correlation_matches_pairwise_pandas(spark):
    import pandas as pd

    series = {f"S{i}": [((i * 7 + k * 13) % 17) + (k if i % 2 else -k) * 0.5 if (i + k) % 5 else None for k in range(40)] for i in range(7)}
    got = {(r.commodity_a, r.commodity_b): r.corr for r in ST.price_correlation(_history(spark, series), block_size=3).collect()}
    expect = pd.DataFrame(series).corr()
    for a in series:
        for b in series:
            assert abs(got[(a, b)] - expect.loc[a, b]) < 1e-9


def test_histogram_and_density(spark):
    hist = _history(spark, {"I": list(range(1, 22)), "D": [5, 5, 5, 5]})
    bins = {(r.commodity_name, r.bin): r for r in ST.price_histogram(hist).collect()}
    assert [bins[("I", b)]["count"] for b in range(1, 21)] == [1] * 19 + [2]
    assert bins[("I", 20)].bin_end == 21.0
    assert [bins[("D", b)]["count"] for b in range(1, 21)] == [0] * 10 + [4] + [0] * 9
    assert bins[("D", 1)].bin_start == 4.5

    dens = {(r.commodity_name, r.point): r for r in ST.price_density(_history(spark, {"T": [1, 2, 3], "D": [5, 5], "E": [7]})).collect()}
    assert {k[0] for k in dens} == {"T"} and len(dens) == 200
    h = 1.0 * 3 ** -0.2
    at_one = sum(math.exp(-(((1 - p) / h) ** 2) / 2) for p in (1, 2, 3)) / (3 * h * math.sqrt(2 * math.pi))
    assert abs(at_one - 0.249343) < 1e-6
    assert abs(dens[("T", 1)].density - at_one * 3 * 2 / 20) < 1e-12
    assert dens[("T", 200)].price == 3.0


def test_correlation_shuffles_prices_not_pairs(spark, capsys):
    series = {f"S{i:02d}": [i + (k * i) % 7 for k in range(4)] for i in range(60)}
    grid = ST.price_correlation(_history(spark, series), block_size=20)
    assert grid.count() == 3600
    grid.explain()
    above = capsys.readouterr().out.split("FlatMapGroupsInPandas")[0]
    assert "Aggregate" not in above and "LeftOuter" not in above and "SortMergeJoin" not in above
