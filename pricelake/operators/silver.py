"""Bronze to Silver: required fields, normalised text, parsed prices and times, change.

Every filter runs before the change is computed, so a dropped row never becomes anyone's
"previous" price. The change uses ``previous_value`` over buckets of a bounded size, so one
busy commodity does not serialise the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.numbers import is_storable_price, parse_number, round_half_even
from pricelake.functions.text import is_missing, normalize_name, strip_space
from pricelake.functions.times import parse_market_time
from pricelake.operators.ordered import even_buckets, hour_of, previous_value
from pricelake.schemas import PRICE, SILVER_COLUMNS
from pricelake.session import shared_dir

REQUIRED = ("commodity_name", "price_usd", "timestamp", "source")

# Reject reasons, in the order the rules are checked.
MISSING_FIELD = "missing_field"
BAD_PRICE = "bad_price"
NON_POSITIVE_PRICE = "non_positive_price"
BAD_TIMESTAMP = "bad_timestamp"


def classify(bronze: DataFrame) -> DataFrame:
    """Bronze rows with ``_price`` (double), ``_ts`` (UTC wall time), ``_name`` and ``reject_reason``.

    ``reject_reason`` is the first rule the row fails, or null for a row that reaches Silver.
    The parsed values come out of a one-element ``inline``: each row is parsed exactly
    once, and filters on the parsed values stay above the parse instead of being pushed
    beneath it (which would parse every row again inside the filter).
    """
    missing = is_missing(F.col(REQUIRED[0]))
    for c in REQUIRED[1:]:
        missing = missing | is_missing(F.col(c))
    parsed = F.struct(
        parse_number(F.col("price_usd")).alias("_price"),
        parse_market_time(F.col("timestamp")).alias("_ts"),
        missing.alias("_missing"),
    )
    rows = bronze.select("*", F.inline(F.array(parsed)))
    price = F.col("_price")
    reason = (
        F.when(F.col("_missing"), F.lit(MISSING_FIELD))
        .when(~is_storable_price(price), F.lit(BAD_PRICE))
        .when(price <= 0, F.lit(NON_POSITIVE_PRICE))
        .when(F.col("_ts").isNull(), F.lit(BAD_TIMESTAMP))
    )
    return rows.withColumns({"_name": normalize_name(F.col("commodity_name")), "reject_reason": reason}).drop("_missing")


def cleaned_rows(bronze: DataFrame) -> DataFrame:
    """Surviving rows with Silver's columns (except the change) plus the double ``_price``."""
    return cleaned_from(classify(bronze))


def cleaned_from(classified: DataFrame) -> DataFrame:
    """``cleaned_rows`` of rows that ``classify`` has already parsed."""
    return classified.where(F.col("reject_reason").isNull()).select(
        "ingest_seq",
        "batch_id",
        F.col("_name").alias("commodity_name"),
        F.col("price_usd").try_cast(PRICE).alias("price_usd"),
        F.col("_ts").alias("timestamp"),
        strip_space(F.col("source")).alias("source"),
        F.year("_ts").alias("year"),
        F.month("_ts").alias("month"),
        F.dayofmonth("_ts").alias("day"),
        "_price",
        *[x for x in ("file_name", "landed_at") if x in classified.columns],
    )


def _change(price: str, prev: str):
    ratio = F.try_divide(F.col(price), F.col(prev))
    return F.coalesce(round_half_even((ratio - F.lit(1.0)) * F.lit(100.0)), F.lit(0.0))


def silver_clean(bronze: DataFrame) -> DataFrame:
    """Silver rows: the change is against the previous surviving row of the same name,
    ordered by market time then arrival, and 0 on a name's first row.

    The parsed rows are checkpointed first, so that Bronze is read and parsed once."""
    shared_dir(bronze.sparkSession)
    return with_change(cleaned_rows(bronze).checkpoint())


def with_change(rows: DataFrame, busy: int = 100_000) -> DataFrame:
    """Silver's columns for cleaned rows, adding the change from the previous price.

    ``rows`` are read more than once and best stored. A name with up to ``busy`` rows is one window.
    One with more is split by hour, an hour with more by second, and a second by arrival, so no task
    gets more than that; only these names' rows pay for the split.
    """
    keys, time = ["commodity_name"], F.col("timestamp")
    order = [time, F.col("ingest_seq")]
    shared_dir(rows.sparkSession)
    large = rows.groupBy(*keys).count().where(F.col("count") > busy).select(*keys, F.lit(True).alias("_large")).checkpoint()
    if large.isEmpty():
        return _with_change_from(_previous_of_name(rows, order))
    marked = rows.join(F.broadcast(large), keys, "left")  # at most one name for every ``busy`` rows
    hour = F.when(F.col("_large"), hour_of(time)).otherwise(F.lit("1970-01-01").cast("timestamp_ntz"))
    arrivals = F.floor(F.col("ingest_seq") / F.lit(busy))
    split = even_buckets(marked, keys, hour, F.struct(time.alias("second"), arrivals.alias("arrivals")), busy, "_span")
    spread = previous_value(split.where("_large"), keys, order, F.col("_span"), "_price", "_prev")
    calm = _previous_of_name(split.where("_large IS NULL"), order)
    return _with_change_from(calm).unionByName(_with_change_from(spread))


def _previous_of_name(rows: DataFrame, order: list[Column]) -> DataFrame:
    return rows.withColumn("_prev", F.lag("_price").over(Window.partitionBy("commodity_name").orderBy(*order)))


def _with_change_from(rows: DataFrame) -> DataFrame:
    return rows.withColumn("price_change_pct", _change("_price", "_prev")).select(*SILVER_COLUMNS)


def silver_clean_per_landing(bronze: DataFrame) -> DataFrame:
    """Silver as produced one landed file at a time: the change restarts in every landing
    (all rows sharing ``file_name`` and ``landed_at``). A landing is one snapshot file, so
    the window per (landing, name) is bounded by the file's size."""
    return change_per_landing(cleaned_rows(bronze)).select(*SILVER_COLUMNS)


def change_per_landing(rows: DataFrame) -> DataFrame:
    """Cleaned rows with the change from the previous price within the row's landing."""
    w = Window.partitionBy("file_name", "landed_at", "commodity_name").orderBy("timestamp", "ingest_seq")
    return rows.withColumn("_prev", F.lag("_price").over(w)).withColumn(
        "price_change_pct", _change("_price", "_prev")
    )


def silver_gaps(silver: DataFrame, min_gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Neighbouring market times of a name that lie more than ``min_gap`` apart (feed outages)."""
    times = previous_value(
        silver.select("commodity_name", "timestamp").distinct(),
        keys=["commodity_name"],
        order=[F.col("timestamp")],
        bucket=hour_of(F.col("timestamp")),
        value="timestamp",
        out="gap_start",
    )
    return times.where(F.col("timestamp") > F.col("gap_start") + F.lit(min_gap)).select(
        "commodity_name",
        "gap_start",
        F.col("timestamp").alias("gap_end"),
        F.timestamp_diff("SECOND", F.col("gap_start"), F.col("timestamp")).alias("gap_seconds"),
    )


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Every Bronze row that does not reach Silver, with the first rule it fails."""
    return classify(bronze).where(F.col("reject_reason").isNotNull()).select(
        "ingest_seq", F.col("reject_reason").alias("reason")
    )


def quarantine_rows(bronze: DataFrame) -> DataFrame:
    """Rejected rows with their raw text, for writing beside Silver."""
    return quarantine_from(classify(bronze))


def quarantine_from(classified: DataFrame) -> DataFrame:
    """``quarantine_rows`` of rows that ``classify`` has already parsed."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "ingest_seq", "batch_id", *REQUIRED, F.col("reject_reason").alias("reason")
    )


def name_spellings(bronze: DataFrame) -> DataFrame:
    """Every raw non-null name with its normalised form and row count."""
    return (
        bronze.where(F.col("commodity_name").isNotNull())
        .groupBy(F.col("commodity_name").alias("raw_name"))
        .count()
        .select(
            "raw_name",
            normalize_name(F.col("raw_name")).alias("normalized_name"),
            F.col("count").alias("rows_count"),
        )
    )


def dedupe_first_arrival(silver: DataFrame, keys=("commodity_name", "timestamp")) -> DataFrame:
    """One row per key: the earliest arrival (smallest ``ingest_seq``), columns unchanged.

    A grouped ``min`` of a struct led by ``ingest_seq`` combines map-side, so a key with
    millions of copies is reduced before the shuffle.
    """
    others = [c for c in silver.columns if c not in keys and c != "ingest_seq"]
    first = silver.groupBy(*keys).agg(F.min(F.struct("ingest_seq", *others)).alias("_r"))
    return first.select(*keys, "_r.*").select(*silver.columns)


def restrict_to_catalog(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Silver rows whose name equals a catalog name exactly (semi-join on distinct names)."""
    names = catalog.select("commodity_name").distinct()
    return silver.join(names, "commodity_name", "left_semi").select(*silver.columns)


def late_rows(silver: DataFrame, seq_bucket: int = 100_000) -> DataFrame:
    """Rows that arrived after a newer observation of the same name had already arrived.

    ``seq_bucket`` is the width of the arrival-number ranges the per-name scan is split by.
    It bounds the rows of one window, however large the table grows.
    """
    from pricelake.operators.ordered import max_before

    scanned = max_before(
        silver.select("ingest_seq", "commodity_name", "timestamp"),
        keys=["commodity_name"],
        order=[F.col("ingest_seq")],
        bucket=F.floor(F.col("ingest_seq") / F.lit(seq_bucket)),
        value="timestamp",
        out="_seen",
    )
    return scanned.where(F.col("_seen") > F.col("timestamp")).select(
        "ingest_seq",
        "commodity_name",
        "timestamp",
        F.timestamp_diff("SECOND", F.col("timestamp"), F.col("_seen")).alias("lag_seconds"),
    )
