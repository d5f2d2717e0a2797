"""The run record of the warehouse: what each landed file brought to every layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.gold import gold_history
from pricelake.operators.ordered import number_rows, running_total
from pricelake.operators.silver import classify
from pricelake.session import stored

LANDING = ["file_name", "landed_at"]
LANDINGS_PER_BUCKET = 1_000_000  # arrival numbers whose landings are numbered together


def load_run_log(bronze: DataFrame, dim_commodity: DataFrame, dim_time: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per landing (file and landing time), as if they were loaded one after the other.

    Landings follow their smallest arrival number, which also tells them apart. A name, a time or
    a pair of both is new in the first landing that holds it, unless the stored star does; the star
    holds a pair if a fact links it. Bronze is parsed and shuffled once, to find where each row's landing
    starts; a landing is one snapshot file, so its rows fit a window.
    """
    kept = F.col("reject_reason").isNull()
    keys = [F.when(kept, F.col(c)).alias(name) for c, name in (("_name", "commodity_name"), ("_ts", "full_timestamp"))]
    rows = classify(bronze).select(*LANDING, "ingest_seq", kept.alias("kept"), *keys)
    start = F.min("ingest_seq").over(Window.partitionBy(*LANDING))
    rows = stored(rows.withColumn("start", start).drop("ingest_seq"), "landed_rows")
    landings = rows.groupBy(*LANDING, "start").agg(F.count(F.lit(1)).alias("bronze_rows"), F.count_if("kept").alias("silver_rows"))
    silver = rows.where("kept")
    star = {
        "new_commodities": (["commodity_name"], dim_commodity),
        "new_times": (["full_timestamp"], dim_time),
        "new_facts": (["commodity_name", "full_timestamp"], gold_history(dim_commodity, dim_time, fact)),
    }
    log = landings
    for name, (key, held) in star.items():
        first = silver.groupBy(*key).agg(F.min("start").alias("start"))
        new = first.join(held.select(*key), key, "left_anti").groupBy("start").agg(F.count(F.lit(1)).alias(name))
        log = log.join(new, "start", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    bucket = F.floor(F.col("start") / LANDINGS_PER_BUCKET)
    log = number_rows(log.checkpoint(), [F.col("start")], bucket, out="load_number")
    log = running_total(log, F.col("start"), bucket, "new_facts", "_added")
    facts = fact.agg(F.count(F.lit(1)).alias("_stored"))  # one row
    return log.join(F.broadcast(facts)).select(
        "load_number", *LANDING, "bronze_rows", "silver_rows", *star, (F.col("_stored") + F.col("_added")).alias("gold_fact_rows")
    )
