"""Declared schemas of the stored tables and inputs; files are never read with inference."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 6)

CATALOG = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("commodity_name", T.StringType()),
        T.StructField("commodity_group", T.StringType()),
    ]
)

BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_interval", T.StringType()),
        T.StructField("bar_ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

# Landed Bronze rows: the four observation fields stay raw text.
LANDED_BRONZE = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("commodity_name", T.StringType()),
        T.StructField("price_usd", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

# The Bronze table: raw text, arrival order, batch and audit time.
BRONZE_TABLE = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("commodity_name", T.StringType()),
        T.StructField("price_usd", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

# Header CSV layout of a Bronze snapshot file.
BRONZE_CSV = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("commodity_name", T.StringType()),
        T.StructField("price_usd", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("commodity_name", T.StringType()),
        T.StructField("price_usd", PRICE),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("price_change_pct", T.DoubleType()),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER.fields]

DIM_COMMODITY = T.StructType(
    [
        T.StructField("commodity_id", T.LongType()),
        T.StructField("commodity_name", T.StringType()),
    ]
)

DIM_TIME = T.StructType(
    [
        T.StructField("time_id", T.LongType()),
        T.StructField("full_timestamp", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
    ]
)

FACT = T.StructType(
    [
        T.StructField("fact_id", T.LongType()),
        T.StructField("commodity_id", T.LongType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("price_usd", PRICE),
    ]
)

QUOTES = T.StructType(
    [
        T.StructField("commodity_name", T.StringType()),
        T.StructField("commodity_group", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("today_high", T.DoubleType()),
        T.StructField("today_low", T.DoubleType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("price_change_pct", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

# The input tables a warehouse is seeded from, by name.
INPUT_SCHEMAS = {
    "commodity_catalog": CATALOG,
    "price_bars": BARS,
    "bronze_prices": LANDED_BRONZE,
    "dim_commodity": DIM_COMMODITY,
    "dim_time": DIM_TIME,
    "fact_commodity_price": FACT,
}
