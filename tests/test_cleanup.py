"""Cleaning a warehouse and price versions; all rows are made up for the tests."""

import datetime as dt
import random
from pricelake.operators.versions import price_versions

ROWS = [
    (1, " gold", "1", "2024-01-01T10:00:00Z", "feed"),
    (2, " gold", "2", "2024-01-01T10:00:00Z", "feed"),
    (3, "Gold", "3", "2024-01-01T10:00:00Z", "feed"),
    (4, "Tin", "4", "2024-01-01T10:00:00Z", "feed"),
    (5, None, "5", "2024-01-01T10:00:00Z", "feed"),
    (6, "GOLD", "bad", "2024-01-01T10:00:00Z", "feed"),
    (7, "Zinc", "bad", "2024-01-02", "feed"),
    (8, "Zinc", "8", "2024-01-02", "feed"),
]


def test_versions_of_a_pair_quoted_over_and_over(spark):
    picker, moment = random.Random(8), dt.datetime(2024, 1, 1)
    rows = [(n, "Gold" if n % 9 else "Tin", moment, picker.choice((1, 2)), "feed", moment + dt.timedelta(hours=n // 40)) for n in range(900)]
    frame = spark.createDataFrame(rows, "ingest_seq long, commodity_name string, timestamp timestamp_ntz, price_usd int, source string, landed_at timestamp_ntz")
    got = {}
    for r in price_versions(frame, arrivals=50).collect():
        got.setdefault(r.commodity_name, {})[r.version] = (r.price_usd, r.first_ingest_seq, r.known_from, r.known_to)
    for name in ("Gold", "Tin"):
        starts = []
        for seq, _, _, price, _, at in (r for r in rows if r[1] == name):
            if not starts or starts[-1][0] != price:
                starts.append((price, seq, at))
        ends = [s[2] for s in starts[1:]] + [None]
        assert got[name] == {n: (*s, end) for n, (s, end) in enumerate(zip(starts, ends), 1)}


def test_versions_shuffle_rows_once(spark, capsys):
    when = dt.datetime(2024, 1, 1)
    frame = spark.createDataFrame([(1, "Gold", when, 5, "feed", when)], "ingest_seq long, commodity_name string, timestamp timestamp_ntz, price_usd int, source string, landed_at timestamp_ntz")
    price_versions(frame).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
