import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import DIRTY_ROWS, landed
from pricelake.operators import gold as G
from pricelake.operators import quality as Q
from pricelake.operators import silver as S
from pricelake.plans import load as L
from pricelake.schemas import DIM_COMMODITY, DIM_TIME, FACT


def test_silver_rows_and_change(spark):
    rows = S.silver_clean(landed(spark)).orderBy("ingest_seq").collect()
    got = [(r.ingest_seq, r.commodity_name, float(r.price_usd), r.timestamp, r.source, r.price_change_pct) for r in rows]
    assert got == [
        (1, "Gold", 100.0, dt.datetime(2024, 1, 1, 10, 0), "feed", 0.0),
        (2, "Gold", 110.0, dt.datetime(2024, 1, 1, 11, 0), "feed", 10.0),
        (3, "Gold", 99.0, dt.datetime(2024, 1, 2, 4, 30), "feed", -10.0),
        (4, "Gold", 98.0, dt.datetime(2024, 1, 2, 4, 30), "other", -1.0101),
        (5, "Crude-Oil", 75.0, dt.datetime(2024, 1, 1, 10, 0), "feed", 0.0),
    ]
    assert [(r.year, r.month, r.day) for r in rows][2] == (2024, 1, 2)


def test_rejects_partition_bronze(spark):
    bronze = landed(spark)
    rejects = dict((r.ingest_seq, r.reason) for r in S.silver_rejects(bronze).collect())
    assert rejects == {
        6: "missing_field",
        7: "bad_price",
        8: "non_positive_price",
        9: "non_positive_price",
        10: "missing_field",
        11: "bad_price",
        12: "bad_timestamp",
        13: "missing_field",
    }
    kept = {r.ingest_seq for r in S.silver_clean(bronze).collect()}
    assert kept.isdisjoint(rejects) and kept | set(rejects) == {r[0] for r in DIRTY_ROWS}


def test_change_matches_brute_force_across_hours(spark):
    # Made-up prices every 7 minutes over two days for two names, shuffled arrival order.
    rows = []
    seq = 0
    for name, base in (("Gold", 100.0), ("Zinc", 50.0)):
        for k in range(400):
            seq += 1
            ts = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=7 * k)
            rows.append((1000 - seq, name, f"{base + (k * 37 % 11):.2f}", ts.isoformat() + "+00:00", "feed"))
    silver = S.silver_clean(landed(spark, rows)).collect()
    by_name = {}
    for r in silver:
        by_name.setdefault(r.commodity_name, []).append(r)
    for items in by_name.values():
        items.sort(key=lambda r: (r.timestamp, r.ingest_seq))
        prev = None
        for r in items:
            price = float(r.price_usd)
            expect = 0.0 if prev is None else round(100 * (price / prev - 1), 4)
            assert abs(r.price_change_pct - expect) < 1e-9
            prev = price


def test_per_landing_change_restarts(spark):
    first = landed(spark, DIRTY_ROWS[:2], batch_id="20240101_120000")
    second = landed(spark, DIRTY_ROWS[2:5], batch_id="20240102_120000")
    rows = S.silver_clean_per_landing(first.unionByName(second)).orderBy("ingest_seq").collect()
    assert [r.price_change_pct for r in rows] == [0.0, 10.0, 0.0, -1.0101, 0.0]


def _load(spark, wh, bronze):
    assert L.append_silver(wh, bronze, as_of=dt.datetime(2024, 1, 3))
    L.extend_gold(wh, wh.table("silver_commodity_prices"))


def test_new_facts_without_ids_spread_over_tasks(spark):
    pairs = [(n, f"Name {n % 20}", dt.datetime(2024, 1, 1 + n // 20), Decimal(n + 1)) for n in range(200)]
    silver = spark.createDataFrame(pairs, "ingest_seq long, commodity_name string, timestamp timestamp_ntz, price_usd decimal(18,6)")
    dim_c = spark.createDataFrame([(1, "Name 0")], DIM_COMMODITY)
    dim_t = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 2024, 1, 1, 0, 0)], DIM_TIME)
    fact = spark.createDataFrame([(1, 1, 1, Decimal(5))], FACT)
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        sizes = [r["count"] for r in G.new_facts(silver, dim_c, dim_t, fact).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 199 and max(sizes) < 100
