"""Silver prices held against what else is known: later restatements and market bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.text import normalize_name
from pricelake.operators.ordered import hour_of, max_before
from pricelake.session import stored


def price_corrections(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Prices that later rows restated while Gold keeps the first one.

    ``history`` is Gold before the load of ``silver``: a (name, time) pair that it holds keeps
    that price, any other gets the price that arrived first. One row per pair whose latest
    arrival says something else. First and last arrival come from one aggregate that combines
    before the shuffle.
    """
    pairs = silver.groupBy("commodity_name", F.col("timestamp").alias("full_timestamp")).agg(
        F.min(F.struct("ingest_seq", "price_usd")).alias("_first"),
        F.max(F.struct("ingest_seq", "price_usd", "source")).alias("_last"),
        F.count(F.lit(1)).alias("silver_rows"),
    )
    stored = history.select("commodity_name", "full_timestamp", F.col("price_usd").alias("_stored"))
    priced = pairs.join(stored, ["commodity_name", "full_timestamp"], "left").withColumn(
        "gold_price_usd", F.coalesce("_stored", "_first.price_usd")
    )
    return priced.where(F.col("gold_price_usd") != F.col("_last.price_usd")).select(
        "commodity_name",
        "full_timestamp",
        "gold_price_usd",
        F.col("_last.price_usd").alias("latest_price_usd"),
        F.col("_last.source").alias("latest_source"),
        F.col("_last.ingest_seq").alias("latest_ingest_seq"),
        "silver_rows",
    )


def silver_bar_check(silver: DataFrame, bars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every Silver row beside the latest minute bar of its name at or before its time.

    Bars without a close don't count; of several tickers' bars at one time the smallest ticker's
    does. Bars and Silver rows are put in one time order, split by hour, so the as-of match needs
    no join on ranges and a busy name no single task. Both are stored first, since the match reads
    them twice and ``silver`` may have to be parsed.
    """
    names = catalog.select("ticker", normalize_name(F.col("commodity_name")).alias("commodity_name"))
    closed = (F.col("bar_interval") == "1m") & F.col("close").isNotNull() & ~F.isnan("close")
    known = (
        bars.where(closed)
        .join(names, "ticker")
        .groupBy("commodity_name", "bar_ts")
        .agg(F.min(F.struct("ticker", "close")).alias("_bar"))
        .select(
            "commodity_name",
            F.col("bar_ts").cast("timestamp_ntz").alias("timestamp"),
            F.struct("bar_ts", F.col("_bar.close").alias("bar_close")).alias("_seen"),
        )
    )
    rows = silver.select("ingest_seq", "commodity_name", "timestamp", "price_usd")
    matched = max_before(
        stored(rows.unionByName(known, allowMissingColumns=True), "prices_and_bars"),
        keys=["commodity_name"],
        order=[F.col("timestamp"), F.col("ingest_seq").asc_nulls_first()],
        bucket=hour_of(F.col("timestamp")),
        value="_seen",
        out="_last",
    ).where(F.col("ingest_seq").isNotNull())
    ratio = F.try_divide(F.col("price_usd").cast("double"), F.col("_last.bar_close"))
    return matched.select(
        "ingest_seq",
        "commodity_name",
        "timestamp",
        "price_usd",
        "_last.bar_ts",
        "_last.bar_close",
        F.timestamp_diff("SECOND", F.col("_last.bar_ts").cast("timestamp_ntz"), F.col("timestamp")).alias("bar_age_seconds"),
        (F.lit(100.0) * (ratio - F.lit(1.0))).alias("deviation_pct"),
    )
