"""Snapshots between stages and the run record; all rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import DIRTY_ROWS, landed
from pricelake.operators import gold as G
from pricelake.operators import silver as S
from pricelake.operators import run_log
from pricelake.operators.run_log import load_run_log
from pricelake.plans import jobs
from pricelake.schemas import DIM_COMMODITY, DIM_TIME, FACT, SILVER_COLUMNS

AS_OF = dt.datetime(2024, 1, 5)


def test_staged_refresh_loads_what_the_bars_quote(spark, small_tables):
    loaded = jobs.staged_refresh(spark, small_tables)
    quotes = {(r.timestamp[:19].replace("T", " "), round(r.price_usd, 4)) for r in jobs.quote_snapshot(spark, small_tables).collect() if r.price_usd > 0}
    assert {(str(r.timestamp), float(r.price_usd)) for r in loaded.collect()} == quotes
    assert loaded.columns == [*SILVER_COLUMNS[2:], "gold_price_usd"]
    assert loaded.where("gold_price_usd IS NULL OR price_change_pct != 0").isEmpty()


def test_run_log_credits_the_first_landing(spark):
    first = landed(spark, DIRTY_ROWS[:5])
    again = landed(spark, [(seq + 100, *rest) for seq, *rest in DIRTY_ROWS[:5]], landed_at=AS_OF)
    more = landed(spark, [(50, "Gold", "5", "2024-01-01T10:00:00Z", "f"), (51, "Zinc", "5", "2024-01-01T10:00:00Z", "f")], file_name="b.csv")
    bad = landed(spark, DIRTY_ROWS[5:8], file_name="bad.csv")
    stored = [spark.createDataFrame([(1, "Gold")], DIM_COMMODITY)]
    stored.append(spark.createDataFrame([(7, dt.datetime(2024, 1, 1, 10), 2024, 1, 1, 10, 0), (8, dt.datetime(2023, 1, 1), 2023, 1, 1, 0, 0)], DIM_TIME))
    stored.append(spark.createDataFrame([(1, 1, 8, Decimal(5)), (2, 1, 99, Decimal(5))], FACT))
    log = load_run_log(again.unionByName(more).unionByName(bad).unionByName(first), *stored).orderBy("load_number").collect()
    assert [tuple(r)[1:2] + tuple(r)[3:] for r in log] == [
        ("bronze_prices_20240102_000000.csv", 5, 5, 1, 2, 4, 6),
        ("bad.csv", 3, 0, 0, 0, 0, 6),
        ("b.csv", 2, 2, 1, 0, 1, 7),
        ("bronze_prices_20240102_000000.csv", 5, 5, 0, 0, 0, 7),
    ]


def test_run_log_shuffles_parsed_rows_once(spark, small_tables, monkeypatch, capsys):
    monkeypatch.setattr(run_log, "stored", lambda rows, table: rows.explain() or rows, raising=False)
    run_log.load_run_log(jobs._bronze(spark, small_tables), *jobs._star(spark, small_tables))
    assert capsys.readouterr().out.count("Exchange") == 1


def test_run_log_adds_up(spark, small_tables):
    log = jobs.load_run_log(spark, small_tables)
    total = log.agg(F.sum("bronze_rows"), F.sum("silver_rows"), F.sum("new_facts"), F.max("gold_fact_rows")).first()
    bronze = jobs._bronze(spark, small_tables)
    facts = jobs._star(spark, small_tables)[2].count()
    added = G.new_facts(S.cleaned_rows(bronze), *jobs._star(spark, small_tables)).count()
    assert tuple(total) == (bronze.count(), S.cleaned_rows(bronze).count(), added, facts + added)


def test_rejects_are_stored_with_their_raw_text(spark, small_tables):
    rejects = jobs.silver_rejects(spark, small_tables)
    stored = spark.read.parquet(os.path.dirname(rejects.inputFiles()[0]))
    assert {"price_usd", "timestamp", "source", "commodity_name"} <= set(stored.columns)
    assert stored.count() == rejects.count() > 0
