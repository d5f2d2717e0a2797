"""Analyses of the Gold history (commodity_name, full_timestamp, price_usd).

Per-commodity "latest" answers use ``max_by`` aggregates, which combine map-side, instead
of sorting each commodity's history. Whole-history numbering goes moment by moment
(``number_moments``), so no task sees more than the prices of a moment at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.ordered import hour_of, number_moments, number_rows, previous_value

# The fixed watchlist of headline commodities, in display order.
WATCHLIST = ("Gold", "Silver", "Natural Gas", "Crude Oil")


def latest_per_commodity(history: DataFrame) -> DataFrame:
    """Each commodity's greatest time and the price then (one fact per name and time)."""
    return history.groupBy("commodity_name").agg(
        F.max("full_timestamp").alias("full_timestamp"),
        F.max_by("price_usd", "full_timestamp").alias("price_usd"),
    )


def latest_price(history: DataFrame) -> DataFrame:
    """Latest price per commodity, numbered by name.

    The numbering window spans one row per commodity, bounded by the dimension's size.
    """
    latest = latest_per_commodity(history)
    return latest.withColumn(
        "position", F.row_number().over(Window.orderBy("commodity_name")).cast("bigint")
    ).select("commodity_name", "full_timestamp", "price_usd", "position")


def latest_price_ranking(history: DataFrame) -> DataFrame:
    """Latest price per commodity, dearest first (ties by name)."""
    latest = latest_per_commodity(history)
    w = Window.orderBy(F.col("price_usd").desc(), F.col("commodity_name").asc())
    return latest.select(
        "commodity_name", "price_usd", "full_timestamp", F.row_number().over(w).cast("bigint").alias("position")
    )


def _watchlist_frame(history: DataFrame, watchlist: Sequence[str]) -> DataFrame:
    spark = history.sparkSession
    return spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(watchlist)], "position INT, commodity_name STRING"
    )


def watchlist_latest(history: DataFrame, watchlist: Sequence[str] = WATCHLIST) -> DataFrame:
    """Latest price of each watchlist name that has history, with its place in the list.

    The filter is an ``IN`` list, so it reaches the scan; the list itself is a literal of a
    few rows and is joined by broadcast.
    """
    wanted = history.where(F.col("commodity_name").isin(*watchlist))
    latest = latest_per_commodity(wanted)
    places = F.broadcast(_watchlist_frame(history, watchlist))
    return latest.join(places, "commodity_name").select(
        "position", "commodity_name", "full_timestamp", "price_usd"
    )


def watchlist_history(history: DataFrame, watchlist: Sequence[str] = WATCHLIST) -> DataFrame:
    """Whole history of the watchlist names, numbered newest first, then by name."""
    return gold_snapshot(history.where(F.col("commodity_name").isin(*watchlist)))


def group_latest_prices(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Latest price per commodity with its catalog group ('Other' when unknown or null),
    ranked by price within the group."""
    groups = catalog.groupBy("commodity_name").agg(F.max("commodity_group").alias("commodity_group"))
    latest = latest_per_commodity(history).join(groups, "commodity_name", "left")
    latest = latest.withColumn("commodity_group", F.coalesce("commodity_group", F.lit("Other")))
    w = Window.partitionBy("commodity_group").orderBy(F.col("price_usd").desc(), F.col("commodity_name").asc())
    return latest.select(
        "commodity_name",
        "commodity_group",
        "full_timestamp",
        "price_usd",
        F.row_number().over(w).cast("bigint").alias("group_rank"),
    )


def gold_timeline(history: DataFrame) -> DataFrame:
    """The history in time order (time renamed ``timestamp``), numbered by time then name."""
    return number_moments(history, "full_timestamp", "commodity_name").select(
        "commodity_name", F.col("full_timestamp").alias("timestamp"), "price_usd", "position"
    )


def gold_snapshot(history: DataFrame) -> DataFrame:
    """The history numbered newest first, then by name: the Gold snapshot's order."""
    numbered = number_moments(history, "full_timestamp", "commodity_name", newest_first=True)
    return numbered.select("commodity_name", "full_timestamp", "price_usd", "position")


def gold_preview(history: DataFrame, rows: int = 5) -> DataFrame:
    """First rows of the time-ordered history with the total row count on each.

    The first rows come from a distributed top-k; the count is a scalar subquery.
    """
    head = history.orderBy("full_timestamp", "commodity_name").limit(rows)
    total = history.agg(F.count(F.lit(1))).scalar()
    w = Window.orderBy("full_timestamp", "commodity_name")
    return head.select(
        F.row_number().over(w).cast("bigint").alias("position"),
        "commodity_name",
        F.col("full_timestamp").alias("timestamp"),
        "price_usd",
        total.cast("bigint").alias("total_rows"),
    )


def price_trend(history: DataFrame) -> DataFrame:
    """One time-ordered series per commodity: ``seq`` numbers its rows from 1.

    Long-form rows; each commodity is numbered hour by hour with running offsets, so a
    long series is not one task.
    """
    return number_rows(
        history,
        order=[F.col("full_timestamp").asc()],
        bucket=hour_of(F.col("full_timestamp")),
        partition=["commodity_name"],
        out="seq",
    ).select("commodity_name", "full_timestamp", "price_usd", "seq")


def price_pivot(history: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Timestamp by commodity matrix of mean price as doubles; gaps stay null.

    Without ``names`` a first job finds them. They become columns, so there are never more than a
    schema can hold; naming them lifts Spark's limit on values that it finds by itself.
    """
    if names is None:
        names = [r[0] for r in history.select("commodity_name").distinct().orderBy("commodity_name").collect()]
    grouped = history.withColumn("price", F.col("price_usd").cast("double")).groupBy(
        F.col("full_timestamp").alias("timestamp")
    )
    return grouped.pivot("commodity_name", list(names)).agg(F.avg("price"))


def daily_last_price(history: DataFrame) -> DataFrame:
    """Each commodity's last price of every UTC day."""
    return history.groupBy("commodity_name", F.to_date("full_timestamp").alias("price_date")).agg(
        F.max("full_timestamp").alias("last_ts"),
        F.max_by("price_usd", "full_timestamp").alias("price_usd"),
    )


def daily_price_change(history: DataFrame) -> DataFrame:
    """Day-over-day change of each commodity's last daily price.

    The previous close is the close of the commodity's most recent earlier day with
    history; the daily table is bucketed by month for the lag.
    """
    daily = daily_last_price(history).select(
        "commodity_name", "price_date", F.col("price_usd").alias("close")
    )
    with_prev = previous_value(
        daily,
        keys=["commodity_name"],
        order=[F.col("price_date")],
        bucket=F.trunc("price_date", "month"),
        value="close",
        out="prev_close",
    )
    change = F.lit(100.0) * (
        F.try_divide(F.col("close").cast("double"), F.col("prev_close").cast("double")) - F.lit(1.0)
    )
    return with_prev.select("commodity_name", "price_date", "close", "prev_close", change.alias("change_pct"))


def daily_price_mart(history: DataFrame, days: int = 30) -> DataFrame:
    """Each commodity's daily close with the figures that dashboards show beside it.

    Change is against the last earlier day with a price; drawdown against the highest close so far.
    Mean, range and volatility (standard deviation of the changes) cover the ``days`` calendar days
    that end with the row's. The windows see one row per commodity and day, so the calendar bounds them.
    """
    daily = daily_last_price(history).select("commodity_name", "price_date", F.col("price_usd").alias("close"))
    by_day = Window.partitionBy("commodity_name").orderBy(F.unix_date("price_date"))
    recent = by_day.rangeBetween(1 - days, Window.currentRow)
    price = F.col("close").cast("double")

    def above(reference: Column) -> Column:
        return F.lit(100.0) * (F.try_divide(price, reference) - F.lit(1.0))

    return daily.withColumn("change_pct", above(F.lag(price).over(by_day))).select(
        "commodity_name",
        "price_date",
        "close",
        "change_pct",
        F.avg(price).over(recent).alias("avg_close"),
        F.max(price).over(recent).alias("high_close"),
        F.min(price).over(recent).alias("low_close"),
        F.stddev_samp("change_pct").over(recent).alias("volatility_pct"),
        above(F.max(price).over(by_day)).alias("drawdown_pct"),
    )


def group_price_index(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily mean level of each catalog group's commodities, each 100 on its first day.

    A day without a price keeps the commodity's last one, up to the latest day of any commodity.
    The windows see one row per commodity and day, so they are bounded by the calendar.
    """
    daily = daily_last_price(history).select("commodity_name", "price_date", F.col("price_usd").cast("double").alias("price"))
    days = Window.partitionBy("commodity_name").orderBy("price_date")
    next_day = F.lead("price_date").over(days)
    last_day = daily.agg(F.max("price_date")).scalar()
    levels = daily.select(
        "commodity_name",
        F.col("price_date").alias("_priced"),
        F.try_divide(F.lit(100.0) * F.col("price"), F.first("price").over(days)).alias("level"),
        next_day.alias("_next"),
    ).withColumn("_until", F.coalesce(F.date_sub("_next", 1), last_day))
    groups = catalog.groupBy("commodity_name").agg(F.max("commodity_group").alias("commodity_group"))
    return (
        levels.join(groups, "commodity_name", "left")
        .select(
            F.coalesce("commodity_group", F.lit("Other")).alias("commodity_group"),
            F.explode(F.sequence("_priced", "_until")).alias("price_date"),
            "_priced",
            "level",
        )
        .groupBy("commodity_group", "price_date")
        .agg(
            F.avg("level").alias("index_level"),
            F.count(F.lit(1)).alias("members"),
            F.count_if(F.col("price_date") == F.col("_priced")).alias("priced"),
        )
    )


def approx_price_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each commodity's prices, exact count.

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank error
    ``1/accuracy``), so a hot commodity is summarised map-side.
    """
    price = F.col("price_usd").cast("double")
    q = F.percentile_approx(price, [0.05, 0.5, 0.95], accuracy)
    return silver.groupBy("commodity_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "commodity_name",
        "n",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )
