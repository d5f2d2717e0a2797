"""Every price that was once the latest known, with the span of time in which it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.ordered import number_rows, previous_value
from pricelake.session import shared_dir

PAIR = ["commodity_name", "timestamp"]


def price_versions(silver: DataFrame, arrivals: int = 100_000) -> DataFrame:
    """Versions of each (name, market time): a row starts one if its price differs from the row before.

    ``silver`` holds cleaned rows with their ``landed_at``; it is read more than once and best stored.
    Rows are shuffled once. Only a pair with more than ``arrivals`` rows is split into ranges of
    arrival numbers, so that it spreads over many tasks.
    """
    rows = silver.select(*PAIR, "ingest_seq", "price_usd", "source", F.col("landed_at").alias("known_from"))
    shared_dir(silver.sparkSession)
    crowded = rows.groupBy(*PAIR).count().where(F.col("count") > arrivals).select(*PAIR).checkpoint()
    if crowded.isEmpty():
        return _versions(rows)
    split = _split_versions(rows.join(crowded, PAIR, "left_semi"), arrivals)
    return _versions(rows.join(crowded, PAIR, "left_anti")).unionByName(split)


def _versions(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy(*PAIR).orderBy("ingest_seq")
    priced = rows.withColumn("_before", F.lag("price_usd").over(order))
    starts = priced.where(~F.col("_before").eqNullSafe(F.col("price_usd")))
    version, until = F.row_number().over(order).cast("bigint"), F.lead("known_from").over(order)
    return _columns(starts.withColumns({"version": version, "known_to": until}))


def _split_versions(rows: DataFrame, arrivals: int) -> DataFrame:
    arrival, span = F.col("ingest_seq"), F.floor(F.col("ingest_seq") / F.lit(arrivals))
    priced = previous_value(rows, PAIR, [arrival], span, "price_usd", "_before")
    starts = priced.where(~F.col("_before").eqNullSafe(F.col("price_usd"))).drop("_before")
    numbered = number_rows(starts, [arrival], span, partition=PAIR, out="version")
    # seen from the last arrival back, the previous version is the next one
    return _columns(previous_value(numbered, PAIR, [arrival.desc()], -span, "known_from", "known_to"))


def _columns(versions: DataFrame) -> DataFrame:
    return versions.select(*PAIR, "version", "price_usd", "source", F.col("ingest_seq").alias("first_ingest_seq"), "known_from", "known_to")
