"""Data-quality checks over Bronze, Silver and Gold; each returns a small DataFrame.

Checks only report: none of them raises on a finding. Counts are single aggregates, so
combining several into one labelled list costs one scan per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.text import normalize_name
from pricelake.functions.times import BATCH_FORMAT, parse_market_time, whole_hours_between
from pricelake.operators.analytics import latest_per_commodity
from pricelake.operators.silver import REQUIRED
from pricelake.session import shared_dir

TOP_DUPLICATES = 25


def _count(df: DataFrame, label_col: str, label: str, value_col: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(value_col)).select(
        F.lit(label).alias(label_col), value_col
    )


def labelled_counts(tables: dict[str, DataFrame], label_col: str, value_col: str) -> DataFrame:
    """One row per table: its label and row count (a union of one-row aggregates)."""
    parts = [_count(df, label_col, label, value_col) for label, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_row_count(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    return labelled_counts({"bronze": bronze, "silver": silver}, "layer", "rows_count")


def warehouse_row_counts(bronze, silver, fact, dim_commodity, dim_time) -> DataFrame:
    return labelled_counts(
        {
            "bronze_rows": bronze,
            "silver_rows": silver,
            "gold_fact_rows": fact,
            "dim_commodity_rows": dim_commodity,
            "dim_time_rows": dim_time,
        },
        "check_name",
        "value",
    )


def gold_row_counts(dim_commodity, dim_time, fact) -> DataFrame:
    return labelled_counts(
        {"dim_commodity": dim_commodity, "dim_time": dim_time, "fact_commodity_price": fact},
        "table_name",
        "rows_count",
    )


def bronze_rows_by_commodity(bronze: DataFrame) -> DataFrame:
    """Rows per raw name; null is a group of its own."""
    return bronze.groupBy("commodity_name").agg(F.count(F.lit(1)).alias("rows_count"))


def bronze_time_range(bronze: DataFrame) -> DataFrame:
    """Earliest and latest parsable market time per raw name."""
    ts = parse_market_time(F.col("timestamp"))
    return bronze.groupBy("commodity_name").agg(F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"))


def bronze_duplicates(bronze: DataFrame) -> DataFrame:
    """Groups of the same raw name, parsed market time and raw source seen twice or more."""
    g = bronze.groupBy(
        "commodity_name", parse_market_time(F.col("timestamp")).alias("market_ts"), "source"
    ).agg(F.count(F.lit(1)).alias("duplicate_rows"))
    return g.where(F.col("duplicate_rows") > 1)


def bronze_dedupe(bronze: DataFrame) -> DataFrame:
    """First arrival per (raw name, parsed market time, raw source); null keys group.

    Few rows repeat, so they are dealt out by key first: gathering repeats before that would sort
    all that a task reads.
    """
    keyed = bronze.withColumn("_market", parse_market_time(F.col("timestamp"))).repartition("commodity_name", "_market", "source")
    cols = ["ingest_seq", "batch_id", "commodity_name", "price_usd", "timestamp", "source"]
    first = keyed.groupBy(
        F.col("commodity_name").alias("_k1"), "_market", F.col("source").alias("_k3")
    ).agg(F.min(F.struct(*cols)).alias("_r"))
    return first.select("_r.*")


def silver_duplicates(silver: DataFrame) -> DataFrame:
    """(name, timestamp) groups of two or more Silver rows; the count is the group size."""
    g = silver.groupBy("commodity_name", "timestamp").agg(F.count(F.lit(1)).alias("duplicate_rows"))
    return g.where(F.col("duplicate_rows") > 1)


def top_duplicates(silver: DataFrame, limit: int = TOP_DUPLICATES) -> DataFrame:
    """The largest duplicate groups, biggest first, then by name and time.

    A distributed top-k: only ``limit`` rows per partition reach the final merge.
    """
    return _largest(silver_duplicates(silver), limit)


def _largest(duplicates: DataFrame, limit: int = TOP_DUPLICATES) -> DataFrame:
    order = [F.col("duplicate_rows").desc(), F.col("commodity_name").asc(), F.col("timestamp").asc()]
    top = duplicates.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
        "commodity_name",
        "timestamp",
        "duplicate_rows",
    )


def required_field_nulls(bronze: DataFrame) -> DataFrame:
    """Rows where any field Silver requires is null (text such as 'NaN' is not null)."""
    any_null = F.lit(False)
    for c in REQUIRED:
        any_null = any_null | F.col(c).isNull()
    return bronze.agg(F.count_if(any_null).cast("bigint").alias("null_issues"))


def fact_orphans(dim_commodity: DataFrame, dim_time: DataFrame, fact: DataFrame) -> DataFrame:
    """Facts whose commodity or time is missing from its dimension, each counted once."""
    c = dim_commodity.select("commodity_id", F.lit(True).alias("_c"))
    t = dim_time.select("time_id", F.lit(True).alias("_t"))
    j = fact.select("commodity_id", "time_id").join(c, "commodity_id", "left").join(t, "time_id", "left")
    return j.agg(F.count_if(F.col("_c").isNull() | F.col("_t").isNull()).cast("bigint").alias("issues"))


def freshness_hours(history: DataFrame, as_of) -> DataFrame:
    """Whole hours since each commodity's latest price, stalest first, then by name."""
    latest = latest_per_commodity(history).select(
        "commodity_name",
        F.col("full_timestamp").alias("latest_ts"),
        whole_hours_between(F.col("full_timestamp"), as_of.cast("timestamp_ntz")).cast("bigint").alias("age_hours"),
    )
    w = Window.orderBy(F.col("age_hours").desc(), F.col("commodity_name").asc())
    return latest.withColumn("position", F.row_number().over(w).cast("bigint"))


def silver_latest_ts(silver: DataFrame) -> DataFrame:
    return silver.groupBy("commodity_name").agg(F.max("timestamp").alias("latest_ts"))


def gold_constraint_audit(dim_commodity: DataFrame, dim_time: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows breaking each Gold constraint that Parquet does not enforce; 0 when clean."""

    def repeated(df, keys, label):
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        return g.where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(label).alias("check_name"), "violations"
        )

    c = dim_commodity.select("commodity_id").distinct().select("commodity_id", F.lit(True).alias("_c"))
    t = dim_time.select("time_id").distinct().select("time_id", F.lit(True).alias("_t"))
    refs = fact.select("commodity_id", "time_id", "price_usd").join(c, "commodity_id", "left").join(t, "time_id", "left")
    ref_counts = refs.agg(
        F.count_if(F.col("_c").isNull()).cast("bigint").alias("fact_missing_commodity"),
        F.count_if(F.col("_t").isNull()).cast("bigint").alias("fact_missing_time"),
        F.count_if(~(F.col("price_usd") > 0) | F.col("price_usd").isNull()).cast("bigint").alias("fact_price_not_positive"),
    )
    ref_rows = ref_counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check_name"), F.col(n).alias("violations"))
                    for n in ("fact_missing_commodity", "fact_missing_time", "fact_price_not_positive")
                ]
            )
        )
    )
    return (
        repeated(dim_commodity, ["commodity_name"], "dim_commodity_name_repeated")
        .unionByName(repeated(dim_time, ["full_timestamp"], "dim_time_timestamp_repeated"))
        .unionByName(repeated(fact, ["commodity_id", "time_id"], "fact_pair_repeated"))
        .unionByName(ref_rows)
    )


def landed_files(landed: DataFrame) -> DataFrame:
    """Per landed file: rows over all landings, landings, first landing, batch, whether
    the name follows the snapshot pattern and how long after its run it first landed."""
    g = landed.groupBy("file_name").agg(
        F.max("batch_id").alias("batch_id"),
        F.count(F.lit(1)).alias("rows_count"),
        F.count_distinct("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
    )
    run_time = F.try_to_timestamp(F.col("batch_id"), F.lit(BATCH_FORMAT))
    return g.select(
        "file_name",
        "batch_id",
        "rows_count",
        F.col("landings").cast("bigint"),
        "first_landed_at",
        F.col("file_name").rlike(r"^bronze_prices_.*\.csv$").alias("matches_pattern"),
        (F.unix_seconds("first_landed_at") - F.unix_seconds(run_time)).cast("bigint").alias("landing_delay_seconds"),
    )


def catalog_coverage(catalog: DataFrame, bars: DataFrame) -> DataFrame:
    """Catalog tickers against the bar feed: distinct bar counts per interval, both ways."""
    distinct_bars = bars.select("ticker", "bar_interval", "bar_ts").distinct()
    counts = distinct_bars.groupBy("ticker").agg(
        F.count_if(F.col("bar_interval") == "1m").cast("bigint").alias("minute_bars"),
        F.count_if(F.col("bar_interval") == "1d").cast("bigint").alias("daily_bars"),
    )
    cat = catalog.select("ticker", "commodity_name", F.lit(True).alias("_in"))
    return cat.join(counts, "ticker", "full").select(
        "ticker",
        "commodity_name",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalog"),
        F.coalesce(F.col("minute_bars"), F.lit(0)).cast("bigint").alias("minute_bars"),
        F.coalesce(F.col("daily_bars"), F.lit(0)).cast("bigint").alias("daily_bars"),
    )


def validation_report(
    bronze: DataFrame, silver: DataFrame, dim_commodity: DataFrame, dim_time: DataFrame, fact: DataFrame,
    history: DataFrame, as_of,
) -> DataFrame:
    """The warehouse checks as one (check_name, subject, value) table.

    Silver is read once: its rows are counted per name and time, and that table, which is
    checkpointed, gives the row count, the nulls and the duplicates.
    """
    any_null = F.lit(False)
    for c in REQUIRED:
        any_null = any_null | F.col(c).isNull()
    shared_dir(silver.sparkSession)
    groups = silver.groupBy("commodity_name", "timestamp").agg(
        F.count(F.lit(1)).alias("duplicate_rows"), F.count_if(any_null).alias("nulls")
    ).checkpoint()
    tables = {"bronze_rows": bronze, "gold_fact_rows": fact, "dim_commodity_rows": dim_commodity, "dim_time_rows": dim_time}
    counts = labelled_counts(tables, "subject", "value").select(F.lit("row_count").alias("check_name"), "subject", "value")

    def total(column: str, check: str, subject: str) -> DataFrame:
        value = F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias("value")
        return groups.agg(value).select(F.lit(check).alias("check_name"), F.lit(subject).alias("subject"), "value")

    silver_rows, nulls = total("duplicate_rows", "row_count", "silver_rows"), total("nulls", "null_issues", "silver")
    orphans = fact_orphans(dim_commodity, dim_time, fact).select(
        F.lit("orphans").alias("check_name"), F.lit("gold_fact").alias("subject"), F.col("issues").alias("value")
    )
    dups = _largest(groups.where(F.col("duplicate_rows") > 1)).select(
        F.lit("duplicates").alias("check_name"),
        F.concat(
            F.col("commodity_name"), F.lit(" @ "), F.date_format(F.col("timestamp"), "yyyy-MM-dd HH:mm:ss")
        ).alias("subject"),
        F.col("duplicate_rows").alias("value"),
    )
    fresh = freshness_hours(history, as_of).select(
        F.lit("freshness_hours").alias("check_name"), F.col("commodity_name").alias("subject"), F.col("age_hours").alias("value")
    )
    return counts.unionByName(silver_rows).unionByName(nulls).unionByName(orphans).unionByName(dups).unionByName(fresh)


def price_jumps(silver: DataFrame, threshold_pct: float = 5.0) -> DataFrame:
    """Silver rows whose price moved at least ``threshold_pct`` percent (either way) from
    the previous price of the same commodity: candidates for bad ticks or real shocks."""
    return silver.where(F.abs(F.col("price_change_pct")) >= F.lit(threshold_pct)).select(
        "ingest_seq", "commodity_name", "timestamp", "price_usd", "price_change_pct"
    )


def catalog_without_gold(catalog: DataFrame, bars: DataFrame, dim_c: DataFrame, dim_t: DataFrame, fact: DataFrame) -> DataFrame:
    """Instruments with bars whose cleaned name has no fact at a known time, with their last bar."""
    priced = fact.join(dim_t, "time_id", "left_semi").select("commodity_id").distinct()
    names = dim_c.join(priced, "commodity_id", "left_semi").select(F.col("commodity_name").alias("_cleaned"))
    last = bars.groupBy("ticker").agg(F.max("bar_ts").alias("last_bar_ts"))
    waiting = catalog.withColumn("_cleaned", normalize_name(F.col("commodity_name"))).join(names, "_cleaned", "left_anti")
    return waiting.join(last, "ticker").select("ticker", "commodity_name", "last_bar_ts")
