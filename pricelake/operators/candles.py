"""Candles of market bars, for charts at widths that the feed itself doesn't offer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.quotes import DAILY, MINUTE

PRICES = ("open", "high", "low", "close")


def price_candles(bars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hourly candles from minute bars, weekly and monthly ones from daily bars, per catalog ticker.

    A candle opens with the earliest open and closes with the latest close that its bars hold; one
    without any close is left out. Repeated bars count once. Candles are grouped aggregates, so a
    ticker's bars are combined where they lie and its history is never sorted.
    """
    named = bars.where(F.col("bar_interval").isin(MINUTE, DAILY)).join(catalog.select("ticker", "commodity_name"), "ticker")
    known = [F.max(F.nanvl(F.col(c), F.lit(None).cast("double"))).alias(c) for c in PRICES]
    once = named.groupBy("ticker", "commodity_name", "bar_interval", "bar_ts").agg(*known, F.max("volume").alias("volume"))
    widths = F.when(F.col("bar_interval") == MINUTE, F.array(F.lit("hour"))).otherwise(F.array(F.lit("week"), F.lit("month")))
    placed = once.withColumn("candle_width", F.explode(widths)).withColumn("candle_start", F.expr("date_trunc(candle_width, bar_ts)"))
    candles = placed.groupBy("ticker", "commodity_name", "candle_width", "candle_start").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("bar_ts"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("bar_ts"))).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )
    return candles.where(F.col("close").isNotNull()).withColumns({c: F.coalesce(c, "close") for c in ("high", "low")})
