import datetime as dt
import random

from pyspark.sql import functions as F

from pricelake.operators.ordered import even_buckets, hour_of, max_before, number_moments, number_rows, previous_value
from pricelake.operators import silver
from pricelake.operators.silver import with_change


def _rows():
    # Made-up series: one hot key over many hours, a few small keys, tied times and null values.
    rnd = random.Random(7)
    rows = []
    seq = 0
    for key, count in (("hot", 900), ("b", 30), ("c", 1), ("d", 12)):
        for _ in range(count):
            seq += 1
            ts = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 60 * 48))
            value = None if rnd.random() < 0.05 else float(rnd.randrange(1, 1000))
            rows.append((key, ts, rnd.randrange(10**6) * 1000 + seq, value))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "k string, ts timestamp_ntz, seq long, v double")


def test_previous_value_matches_brute_force(spark):
    got = {r.seq: r.prev for r in previous_value(
        _frame(spark), ["k"], [F.col("ts"), F.col("seq")], hour_of(F.col("ts")), "v", "prev").collect()}
    by_key = {}
    for k, ts, seq, v in _rows():
        by_key.setdefault(k, []).append((ts, seq, v))
    for items in by_key.values():
        items.sort()
        prev = None
        for i, (ts, seq, v) in enumerate(items):
            assert got[seq] == (None if i == 0 else prev)
            prev = v


def test_max_before_matches_brute_force(spark):
    got = {r.seq: r.m for r in max_before(
        _frame(spark), ["k"], [F.col("seq")], F.floor(F.col("seq") / 50000000), "ts", "m").collect()}
    by_key = {}
    for k, ts, seq, v in _rows():
        by_key.setdefault(k, []).append((seq, ts))
    for items in by_key.values():
        items.sort()
        seen = None
        for seq, ts in items:
            assert got[seq] == seen
            seen = ts if seen is None else max(seen, ts)


def test_number_rows_matches_brute_force(spark):
    df = _frame(spark)
    order = [F.col("ts").desc(), F.col("seq").asc()]
    got = {r.seq: r.position for r in number_rows(df, order, hour_of(F.col("ts")), bucket_descending=True).collect()}
    expect = sorted(_rows(), key=lambda r: (-r[1].timestamp(), r[2]))
    assert [got[r[2]] for r in expect] == list(range(1, len(expect) + 1))
    per_key = {(r.k, r.seq): r.n for r in number_rows(
        df, [F.col("ts"), F.col("seq")], hour_of(F.col("ts")), partition=["k"], out="n").collect()}
    for key in ("hot", "b", "c", "d"):
        items = sorted((r[1], r[2]) for r in _rows() if r[0] == key)
        assert [per_key[(key, seq)] for _, seq in items] == list(range(1, len(items) + 1))


def test_number_moments_matches_brute_force(spark):
    for newest_first in (False, True):
        got = {r.seq: r.n for r in number_moments(_frame(spark), "ts", "seq", newest_first, "n").collect()}
        expect = sorted(_rows(), key=lambda r: (-r[1].timestamp() if newest_first else r[1].timestamp(), r[2]))
        assert [got[r[2]] for r in expect] == list(range(1, len(expect) + 1))


def test_busy_hours_are_split(spark):
    """Made-up prices: one name has most rows in one hour, many of them in one second."""
    rnd = random.Random(3)
    rows = []
    for seq in range(3000):
        name, second = ("busy", rnd.choice((5, 5, 5, rnd.randrange(3600)))) if seq % 10 else ("calm", rnd.randrange(36000))
        rows.append((seq, "b", name, 1, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=second), "feed", 2024, 1, 1, float(rnd.randrange(1, 900))))
    rnd.shuffle(rows)
    frame = spark.createDataFrame(
        rows, "ingest_seq long, batch_id string, commodity_name string, price_usd int, timestamp timestamp_ntz, source string, year int, month int, day int, _price double"
    )
    buckets = even_buckets(frame, ["commodity_name"], hour_of(F.col("timestamp")), F.struct("timestamp", F.floor(F.col("ingest_seq") / 100)), 100, "at")
    assert buckets.groupBy("commodity_name", "at").count().agg(F.max("count")).first()[0] <= 100
    got = {r.ingest_seq: r.price_change_pct for r in with_change(frame, busy=100).collect()}
    assert got == {r.ingest_seq: r.price_change_pct for r in with_change(frame).collect()}
    last = {}
    for seq, _, name, _, _, _, _, _, _, price in sorted(rows, key=lambda r: (r[4], r[0])):
        assert abs(got[seq] - (100 * (price / last[name] - 1) if name in last else 0)) < 1e-4
        last[name] = price


def test_only_large_names_are_split(spark, monkeypatch):
    """Made-up prices: one name is quoted every hour, the other in a few hours."""
    rows = [(n, "b", name, n + 1, dt.datetime(2024, 1, 1) + dt.timedelta(hours=n), "f", 2024, 1, 1, float(n + 1)) for name, count in (("Gold", 40), ("Tin", 5)) for n in range(count)]
    schema = "ingest_seq long, batch_id string, commodity_name string, price_usd int, timestamp timestamp_ntz, source string, year int, month int, day int, _price double"
    seen, split = [], silver.even_buckets
    monkeypatch.setattr(silver, "even_buckets", lambda *a: seen.append(split(*a)) or seen[-1])
    assert silver.with_change(spark.createDataFrame(rows, schema), busy=20).count() == 45
    spans = {r[0]: r[1] for r in seen[0].groupBy("commodity_name").agg(F.count_distinct("_span")).collect()}
    assert spans == {"Gold": 40, "Tin": 1}


def test_calm_names_take_one_window(spark):
    """Made-up prices of two names."""
    rows = [(n, "b", name, n, dt.datetime(2024, 1, 1) + dt.timedelta(hours=n), "f", 2024, 1, 1, float(n)) for n, name in enumerate(["Tin", "Gold", "Gold"] * 10, 1)]
    schema = "ingest_seq long, batch_id string, commodity_name string, price_usd int, timestamp timestamp_ntz, source string, year int, month int, day int, _price double"
    frame = spark.createDataFrame(rows, schema)
    calm = with_change(frame, busy=20)
    assert sorted(calm.collect()) == sorted(with_change(frame, busy=15).collect())
    plan = calm._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1 and "Join" not in plan
