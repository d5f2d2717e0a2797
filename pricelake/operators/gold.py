"""Gold star schema: denormalised history and the rows an incremental load adds.

Joins are left to Catalyst and adaptive execution: the commodity dimension is small and
is broadcast by Spark's own size check, while the time dimension grows with history and
may not be, so no broadcast is forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gold_history(dim_commodity: DataFrame, dim_time: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per fact whose ids resolve in both dimensions: name, time and price."""
    c = dim_commodity.select("commodity_id", "commodity_name")
    t = dim_time.select("time_id", "full_timestamp")
    return (
        fact.select("commodity_id", "time_id", "price_usd")
        .join(c, "commodity_id")
        .join(t, "time_id")
        .select("commodity_name", "full_timestamp", "price_usd")
    )


def first_arrivals(silver: DataFrame) -> DataFrame:
    """Per (name, timestamp): the price of the earliest-arrived Silver row and its arrival."""
    g = silver.groupBy("commodity_name", "timestamp").agg(
        F.min(F.struct("ingest_seq", "price_usd")).alias("_r")
    )
    return g.select(
        "commodity_name",
        F.col("timestamp").alias("full_timestamp"),
        F.col("_r.price_usd").alias("price_usd"),
        F.col("_r.ingest_seq").alias("first_ingest_seq"),
    )


def time_parts(ts_col: str = "full_timestamp") -> list:
    ts = F.col(ts_col)
    return [
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"),
    ]


def new_commodities(silver: DataFrame, dim_commodity: DataFrame) -> DataFrame:
    """Distinct Silver names not held by the commodity dimension (exact comparison)."""
    names = silver.select("commodity_name").distinct()
    return names.join(dim_commodity.select("commodity_name"), "commodity_name", "left_anti")


def new_times(silver: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Distinct Silver market times not held by the time dimension, with calendar parts."""
    times = silver.select(F.col("timestamp").alias("full_timestamp")).distinct()
    fresh = times.join(dim_time.select("full_timestamp"), "full_timestamp", "left_anti")
    return fresh.select("full_timestamp", *time_parts())


def resolve_ids(pairs: DataFrame, dim_commodity: DataFrame, dim_time: DataFrame, how: str = "left") -> DataFrame:
    """Attach ``commodity_id`` and ``time_id`` to (commodity_name, full_timestamp) rows."""
    return pairs.join(dim_commodity.select("commodity_id", "commodity_name"), "commodity_name", how).join(
        dim_time.select("time_id", "full_timestamp"), "full_timestamp", how
    )


def unlinked(pairs: DataFrame, fact: DataFrame, narrow: bool = True) -> DataFrame:
    """Pairs with ids that no fact links yet.

    With ``narrow``, the fact is first narrowed to the id pairs the load touches (a semi-join
    whose build side is the load's own keys), so a small incremental load scans the fact instead
    of shuffling all of it for the anti-join. A large load's keys would be shuffled once more for
    that, so it does better without.
    """
    keys = ["commodity_id", "time_id"]
    linked = fact.select(*keys)
    if narrow:
        linked = linked.join(pairs.select(*keys).distinct(), keys, "left_semi")
    return pairs.join(linked, keys, "left_anti")


def new_facts(silver: DataFrame, dim_commodity: DataFrame, dim_time: DataFrame, fact: DataFrame) -> DataFrame:
    """First-arrived price of every (name, time) pair that no fact links yet.

    Stored facts are compared by name and time. Most new pairs have no ids yet, and compared by
    ids, all of these would meet in one task.
    """
    held = gold_history(dim_commodity, dim_time, fact).select("commodity_name", "full_timestamp")
    return first_arrivals(silver).join(held, ["commodity_name", "full_timestamp"], "left_anti").select(
        "commodity_name", "full_timestamp", "price_usd", "first_ingest_seq"
    )


def numbered_names(names: DataFrame, first_id) -> DataFrame:
    """New commodity ids ``first_id, first_id + 1, ...`` in name order.

    Commodity names form a small dimension, so numbering them in one ordered window is
    bounded by the number of distinct names, not by the data.
    """
    w = Window.orderBy("commodity_name")
    return names.select(
        (F.lit(first_id) + F.row_number().over(w) - 1).cast("bigint").alias("commodity_id"),
        "commodity_name",
    )


def numbered_times(times: DataFrame, first_id, first_second) -> DataFrame:
    """New time ids from the whole-second market time: ``first_id + seconds - first_second``.

    Times are whole seconds and distinct, so the ids are unique, deterministic on any
    retry and need no global ordering.
    """
    seconds = F.unix_seconds(F.col("full_timestamp").cast("timestamp"))
    return times.select(
        (F.lit(first_id) + seconds - F.lit(first_second)).cast("bigint").alias("time_id"),
        "full_timestamp",
        "year",
        "month",
        "day",
        "hour",
        "minute",
    )

