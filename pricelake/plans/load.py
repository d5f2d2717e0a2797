"""Loads between layers: land Bronze, append Silver, extend or rebuild Gold, export.

Each step is safe to repeat: Bronze and Silver replace the batch partitions they write,
and Gold only ever adds rows whose natural key is new, so a second run adds nothing.
Dimensions are written before facts and re-read before facts are resolved, so ids come
from the stored tables and not from a lazily re-evaluated plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.text import null_if_missing
from pricelake.operators import gold as G
from pricelake.operators import silver as S
from pricelake.plans.warehouse import Warehouse, batch_date, max_id
from pricelake.session import stored

# Pairs of a load up to which their ids fit into a broadcast.
SMALL_LOAD = 500_000

RAW_FIELDS = ("commodity_name", "price_usd", "timestamp", "source")


def as_timestamp(as_of: dt.datetime | str | None):
    """A literal for the run clock; the current time when none is given."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def bronze_rows(landed: DataFrame, as_of=None) -> DataFrame:
    """Landed snapshot rows as Bronze: raw text with missing-value tokens as null,
    arrival number, batch and audit time. Nothing is deduplicated."""
    return landed.select(
        "ingest_seq",
        *[null_if_missing(F.col(c)).alias(c) for c in RAW_FIELDS],
        as_timestamp(as_of).alias("ingested_at"),
        "batch_id",
    )


def land_bronze(wh: Warehouse, landed: DataFrame, as_of=None) -> None:
    """Write Bronze; each batch present replaces its own partition.

    If Bronze is stored by day, it replaces its own rows there, and the day's other batches stay.
    """
    table, rows = "bronze_commodity_prices", bronze_rows(landed, as_of)
    if wh.tables[table][1] == "batch_date":
        rows = rows.withColumn("batch_date", batch_date())
        days, batches = rows.select("batch_date").distinct(), rows.select("batch_id").distinct()
        kept = wh.spark.table(wh.name(table)).join(days, "batch_date", "left_semi").join(batches, "batch_id", "left_anti")
        if not kept.isEmpty():
            rows = rows.unionByName(stored(kept, "bronze_kept"))
    wh.replace_partitions(table, rows)


def append_silver(wh: Warehouse, bronze: DataFrame, silver: DataFrame | None = None, as_of=None) -> bool:
    """Clean Bronze into Silver and write the rejects beside it.

    Bronze is parsed once and stored in the shared folder; Silver, its change and the rejects are all derived from that copy. Rows
    already stored (by arrival number) are not written again, so repeating a load is
    harmless. Returns False, with only the rejects written, when no row survives cleaning.
    """
    classified = stored(S.classify(bronze), "classified")
    keys = ["batch_date", "ingest_seq"]
    rejects = S.quarantine_from(classified).withColumn("batch_date", batch_date())
    wh.append_new("silver_rejects", rejects, keys)
    cleaned = S.cleaned_from(classified)
    if cleaned.isEmpty():
        return False
    store_silver(wh, silver if silver is not None else S.with_change(cleaned), as_of)
    return True


def store_silver(wh: Warehouse, silver: DataFrame, as_of=None) -> None:
    """Append the Silver rows whose arrival numbers the table doesn't hold yet."""
    stamped = silver.withColumns({"transformed_at": as_timestamp(as_of), "batch_date": batch_date()})
    wh.append_new("silver_commodity_prices", stamped, ["batch_date", "ingest_seq"])


def extend_gold(wh: Warehouse, silver: DataFrame) -> None:
    """Add new names, then new times, then facts for (name, time) pairs without one.

    Existing rows and ids never change; a pair that already has a fact keeps its price. Silver is
    read once: everything else comes from its first arrivals, which are stored. Stored facts
    are only read on the days that the load touches.
    """
    first, start, days, arrived = _stored_arrivals(silver)
    if start is None:
        return
    dim_c, dim_t = wh.table("dim_commodity"), wh.table("dim_time")
    wh.append("dim_commodity", G.numbered_names(G.new_commodities(first, dim_c), max_id(dim_c, "commodity_id") + 1))
    times = G.new_times(first.withColumnRenamed("full_timestamp", "timestamp"), dim_t)
    wh.append("dim_time", G.numbered_times(times, max_id(dim_t, "time_id") + 1, start))

    wh.refresh()
    pairs = G.resolve_ids(first, wh.table("dim_commodity"), wh.table("dim_time"), "inner")
    facts = wh.table("fact_commodity_price", F.col("price_date").isin(days))
    fresh = G.unlinked(pairs, facts, narrow=arrived <= SMALL_LOAD)
    wh.append("fact_commodity_price", _numbered_dated_facts(wh, fresh))
    wh.refresh()


def _stored_arrivals(silver: DataFrame) -> tuple[DataFrame, int | None, list[dt.date], int]:
    """First arrivals, stored, with their earliest second (None without rows), their days and number."""
    first = stored(G.first_arrivals(silver), "first_arrivals")
    time = F.col("full_timestamp")
    seconds = F.unix_seconds(time.cast("timestamp"))
    return first, *first.agg(F.min(seconds), F.collect_set(F.to_date(time)), F.count("*")).first()


def _numbered_dated_facts(wh: Warehouse, fresh: DataFrame) -> DataFrame:
    """New facts with ids from a freshly reserved block, and their date partition.

    The rows are numbered where they are, in at most as many tasks as the session's shuffle
    partitions, so ``monotonically_increasing_id`` is unique per row and below ``tasks << 33``; the
    block is that wide. No shuffle, no global ordering and no scan of the stored fact is needed.
    """
    tasks = max(1, int(wh.spark.conf.get("spark.sql.shuffle.partitions", "200")))
    first_id = wh.reserve_ids("fact_commodity_price", "fact_id", tasks << 33)
    return fresh.coalesce(tasks).select(
        (F.lit(first_id) + F.monotonically_increasing_id()).cast("bigint").alias("fact_id"),
        "commodity_id",
        "time_id",
        "price_usd",
        F.to_date("full_timestamp").alias("price_date"),
    )


def rebuild_gold(wh: Warehouse, silver: DataFrame) -> None:
    """Replace the whole star with one built from Silver alone (ids from 1)."""
    first, start, *_ = _stored_arrivals(silver)
    names = first.select("commodity_name").distinct()
    times = first.select("full_timestamp").distinct().select("full_timestamp", *G.time_parts())
    wh.replace_all("dim_commodity", G.numbered_names(names, 1))
    wh.replace_all("dim_time", G.numbered_times(times, 1, start or 0))
    wh.refresh()
    pairs = G.resolve_ids(
        first, wh.spark.table(wh.name("dim_commodity")), wh.spark.table(wh.name("dim_time")), "inner"
    )
    wh.replace_all("fact_commodity_price", _numbered_dated_facts(wh, pairs))
    wh.refresh()


def export_gold_snapshot(history: DataFrame, path: str) -> None:
    """Overwrite the Gold snapshot CSV: header, newest first, then by name.

    The sort is a distributed range sort; part files keep the global order by name.
    """
    (
        history.orderBy(F.col("full_timestamp").desc(), F.col("commodity_name").asc())
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .csv(path)
    )
