import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from compare import rows
from pricelake.operators import quote_history as QH
from pricelake.plans.load import as_timestamp
from pricelake.sources.tables import read_bars, read_table


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    return read_bars(spark, tables), read_table(spark, tables, "commodity_catalog")


def rows_of(df):
    return rows(df.collect())


def test_texts_are_made_before_quotes_repeat(spark, capsys):
    bars = spark.createDataFrame([], "ticker string, bar_interval string, bar_ts timestamp, high double, low double, close double")
    catalog = spark.createDataFrame([], "ticker string, commodity_name string, commodity_group string")
    QH.quote_history(bars, catalog, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)).explain()
    repeated = capsys.readouterr().out.split("Generate")[0]
    assert "date_format(run_ts" in repeated and "+00:00" not in repeated and "Join" not in repeated


def test_bars_are_shuffled_for_distinct_days_and_tickers_only(spark, capsys):
    bars = spark.createDataFrame([], "ticker string, bar_interval string, bar_ts timestamp, high double, low double, close double")
    catalog = spark.createDataFrame([], "ticker string, commodity_name string, commodity_group string")
    QH.quote_history(bars, F.broadcast(catalog), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)).explain()
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", capsys.readouterr().out))
    distinct = "ticker, bar_interval, bar_ts"
    assert sorted(keys) == ["ticker", "ticker", "ticker, bar_date", distinct, distinct]
