"""Quotes as a fixed-interval refresh loop would have produced them over a whole span.

A ticker's quote only changes when one of its bars becomes visible, so instead of
quoting every run time from scratch the job works on "updates":

1. each distinct bar is assigned the first run time that sees it (its bar time rounded
   up to the run grid);
2. running windows give, after each bar, the state of its interval: for minute bars the
   running extremes and the last two closes of that UTC day (a window bounded by one
   day of minute bars), for daily bars the same over the last five daily dates (a frame
   of at most five dates);
3. the state at each update run time is the state after the last bar it sees, carried
   forward per interval across the ticker's bars, of which only the last one that a run
   sees on a day is kept;
4. each update's quote is repeated for every run time until the ticker's next update.

Output rows are one per (run time, quoted instrument); no step compares run times with
bars pairwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.numbers import round_like_python
from pricelake.functions.times import CLOCK_FORMAT, DATE_FORMAT, ISO_UTC_FORMAT
from pricelake.operators.quotes import DAILY, DEFAULT_LABEL, MINUTE, distinct_bars

_STATE = ("high", "low", "closes", "close1", "close1_ts", "close2")


def _ts_literal(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def _first_run(bar_ts: Column, start: dt.datetime, step_seconds: int) -> Column:
    """The first run time at or after the bar time on the grid ``start + k * step``."""
    offset = F.unix_seconds(bar_ts) - F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp()))
    k = F.greatest(F.lit(0), F.ceil(offset / F.lit(step_seconds)))
    return F.timestamp_add("SECOND", k * F.lit(step_seconds), _ts_literal(start))


def _minute_states(bars: DataFrame) -> DataFrame:
    """State of the minute interval after the last bar that a run sees: extremes and closes of its day.

    A run at midnight may see bars of two days and the first run those of many: one bar for each.
    """
    day = bars.where(F.col("bar_interval") == MINUTE).withColumn("bar_date", F.to_date("bar_ts"))
    order = Window.partitionBy("ticker", "bar_date").orderBy("bar_ts")
    run = order.rowsBetween(Window.unboundedPreceding, 0)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    with_prev = day.withColumn("prev_close", F.last("close", ignorenulls=True).over(before))
    last = F.last(
        F.when(F.col("close").isNotNull(), F.struct("close", "bar_ts", "prev_close")), ignorenulls=True
    ).over(run)
    states = with_prev.select(
        "ticker",
        "bar_ts",
        "run_ts",
        F.max("high").over(run).alias("high"),
        F.min("low").over(run).alias("low"),
        F.count("close").over(run).alias("closes"),
        last.close.alias("close1"),
        last.bar_ts.alias("close1_ts"),
        last.prev_close.alias("close2"),
        F.lead("run_ts").over(order).alias("next_run"),
    )
    return _last_of_run(states).drop("next_run")


def _last_of_run(bars: DataFrame) -> DataFrame:
    """Bars whose successor is first seen by a later run, or that have none."""
    return bars.where(~F.col("run_ts").eqNullSafe(F.col("next_run")))


def _daily_states(bars: DataFrame) -> DataFrame:
    """State of the daily interval after every daily bar: its last five daily dates.

    The frame spans the last five dates; bars later on the current date are then dropped
    from it, so the state is what a run at this bar's time would see. Each frame holds the
    daily bars of at most five dates.
    """
    daily = bars.where(F.col("bar_interval") == DAILY).withColumn("bar_date", F.to_date("bar_ts"))
    ranked = daily.withColumn(
        "_day", F.dense_rank().over(Window.partitionBy("ticker").orderBy("bar_date"))
    )
    frame = Window.partitionBy("ticker").orderBy("_day").rangeBetween(-4, 0)
    seen = F.collect_list(F.struct("bar_ts", "high", "low", "close")).over(frame)
    current = F.col("bar_ts")
    upto = F.filter(seen, lambda x: x["bar_ts"] <= current)
    closes = F.array_sort(
        F.transform(F.filter(upto, lambda x: x["close"].isNotNull()), lambda x: F.struct(x["bar_ts"], x["close"]))
    )
    return ranked.select(
        "ticker",
        "bar_ts",
        "run_ts",
        F.array_max(F.transform(upto, lambda x: x["high"])).alias("high"),
        F.array_min(F.transform(upto, lambda x: x["low"])).alias("low"),
        F.size(closes).cast("bigint").alias("closes"),
        F.try_element_at(closes, F.lit(-1))["close"].alias("close1"),
        F.try_element_at(closes, F.lit(-1))["bar_ts"].alias("close1_ts"),
        F.try_element_at(closes, F.lit(-2))["close"].alias("close2"),
    )


def quote_history(
    bars: DataFrame,
    catalog: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    step_minutes: int = 5,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Quotes of every run time ``start, start + step, ..., end`` (inclusive), per instrument.

    Each run time's rows equal a quote snapshot as of that run time.
    """
    step = step_minutes * 60
    d = distinct_bars(bars.join(catalog.select("ticker"), "ticker", "left_semi")).where(
        F.col("bar_ts") <= _ts_literal(end)
    )
    d = d.withColumn("run_ts", _first_run(F.col("bar_ts"), start, step))
    state = F.struct(*_STATE)
    minute = _minute_states(d).select("ticker", "bar_ts", "run_ts", state.alias("m"))
    daily = _daily_states(d).select("ticker", "bar_ts", "run_ts", state.alias("d"))

    # Carry each interval's whole state forward (field by field would mix updates).
    order = Window.partitionBy("ticker").orderBy("bar_ts")
    timeline = order.rowsBetween(Window.unboundedPreceding, 0)
    carried = minute.unionByName(daily, allowMissingColumns=True).select(
        "ticker",
        "run_ts",
        F.last("m", ignorenulls=True).over(timeline).alias("m"),
        F.last("d", ignorenulls=True).over(timeline).alias("d"),
        F.lead("run_ts").over(order).alias("next_run"),
    )
    use_minute = F.col("m").isNotNull()

    def chosen(c: str) -> Column:
        return F.when(use_minute, F.col(f"m.{c}")).otherwise(F.col(f"d.{c}"))

    price = chosen("close1")
    prev = F.when(F.col("d.closes") >= 2, F.col("d.close2")).when(F.col("d.closes") == 1, chosen("close2"))
    change = F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise((price - prev) / prev * F.lit(100.0))
    quotes = _last_of_run(carried).select(
        "ticker",
        F.col("run_ts").alias("first_run"),
        F.coalesce(F.col("next_run") - F.expr(f"INTERVAL {step} SECONDS"), _ts_literal(end)).alias("last_run"),
        price.alias("price"),
        chosen("close1_ts").alias("price_ts"),
        F.coalesce(chosen("high"), price).alias("high"),
        F.coalesce(chosen("low"), price).alias("low"),
        change.alias("change"),
    ).where(F.col("price").isNotNull())
    # All that doesn't depend on the run time is made once per update, not once per run.
    named = quotes.join(catalog.select("ticker", "commodity_name", "commodity_group"), "ticker").select(
        "first_run",
        "last_run",
        "commodity_name",
        F.coalesce(F.col("commodity_group"), F.lit("Other")).alias("commodity_group"),
        round_like_python(F.col("price")).alias("price_usd"),
        round_like_python(F.col("high")).alias("today_high"),
        round_like_python(F.col("low")).alias("today_low"),
        round_like_python(F.col("change")).alias("price_change_pct"),
        F.date_format(F.col("price_ts"), ISO_UTC_FORMAT).alias("timestamp"),
    )
    # Each update's quote holds until the ticker's next update: a bounded run-time range.
    spread = named.withColumn(
        "run_ts", F.explode(F.sequence("first_run", "last_run", F.expr(f"INTERVAL {step} SECONDS")))
    )
    return spread.select(
        "run_ts",
        "commodity_name",
        "commodity_group",
        "price_usd",
        "today_high",
        "today_low",
        F.date_format("run_ts", DATE_FORMAT).alias("date"),
        F.date_format("run_ts", CLOCK_FORMAT).alias("time"),
        "price_change_pct",
        "timestamp",
        F.lit(label).alias("source"),
    )
