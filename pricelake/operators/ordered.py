"""Order-dependent operators that stay parallel when one key holds most of the rows.

A window partitioned only by commodity runs one task per commodity, so a hot commodity
becomes one huge task. These helpers split each key's ordered rows into buckets that
follow the order (for example the hour of the market time), compute inside each bucket
with an ordinary window, and carry what crosses a bucket boundary through a small
per-bucket summary that is joined back. The summary has one row per (key, bucket), so it
grows with the time span, not with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import shared_dir

_B = "_bucket"


def even_buckets(df: DataFrame, keys: Sequence[str], coarse: Column, fine: Column, limit: int, out: str) -> DataFrame:
    """Add ``out``: a bucket for ``previous_value`` that holds at most about ``limit`` rows.

    Buckets are ``coarse`` ones, such as hours. Those in which a key has more than ``limit`` rows
    are split by ``fine``, which must follow the order within them. Counting combines before the
    shuffle, so a busy bucket is never gathered; without any, the rows are only labelled.
    """
    rows = df.withColumn("_coarse", coarse)
    counts = rows.groupBy(*keys, "_coarse").count().where(F.col("count") > limit)
    shared_dir(df.sparkSession)
    busy = counts.select(*keys, "_coarse", F.lit(True).alias("_busy")).checkpoint()
    if busy.isEmpty():
        return rows.withColumnRenamed("_coarse", out)
    marked = rows.join(busy, [*keys, "_coarse"], "left")
    return marked.withColumn(out, F.struct("_coarse", F.when(F.col("_busy"), fine).alias("fine"))).drop("_coarse", "_busy")


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``, or null.

    ``bucket`` must be non-decreasing along ``order`` within a key (such as the hour of a
    timestamp that leads the order).
    """
    b = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    inner = b.withColumns(
        {
            "_prev_in": F.lag(value).over(w),
            "_first_in": F.row_number().over(w) == 1,
            "_last_in": F.lead(F.lit(1)).over(w).isNull(),
        }
    )
    tails = inner.where("_last_in").select(*keys, _B, F.col(value).alias("_tail"))
    carry = tails.select(
        *keys, _B, F.lag("_tail").over(Window.partitionBy(*keys).orderBy(_B)).alias("_carry")
    )
    joined = inner.join(carry, [*keys, _B], "left")
    return joined.withColumn(
        out, F.when(F.col("_first_in"), F.col("_carry")).otherwise(F.col("_prev_in"))
    ).drop(_B, "_prev_in", "_first_in", "_last_in", "_carry")


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the same key, or null."""
    b = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("_max_in", F.max(value).over(w))
    per_bucket = b.groupBy(*keys, _B).agg(F.max(value).alias("_bucket_max"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, _B, F.max("_bucket_max").over(wb).alias("_carry"))
    joined = inner.join(carry, [*keys, _B], "left")
    return joined.withColumn(out, F.greatest("_max_in", "_carry")).drop(_B, "_max_in", "_carry")


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    bucket: Column,
    bucket_descending: bool = False,
    partition: Sequence[str] = (),
    out: str = "position",
) -> DataFrame:
    """Add ``out``: 1, 2, ... in ``order`` (within ``partition`` if given), without one task.

    Row counts per bucket become running offsets on the small bucket table; each bucket is
    numbered by its own window task. ``bucket`` must be non-null and follow ``order``
    (descending when ``bucket_descending``).
    """
    b = df.withColumn(_B, bucket)
    counts = b.groupBy(*partition, _B).count()
    border = F.col(_B).desc() if bucket_descending else F.col(_B).asc()
    wo = Window.partitionBy(*partition).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *partition, _B, F.coalesce(F.sum("count").over(wo), F.lit(0)).alias("_offset")
    )
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy(*partition, _B).orderBy(*order)))
    joined = local.join(offsets, [*partition, _B])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        _B, "_local", "_offset"
    )


def number_moments(df: DataFrame, time: str, tie: str, newest_first: bool = False, out: str = "position") -> DataFrame:
    """Add ``out``: 1, 2, ... by ``time`` (newest first if wanted), then by ``tie``.

    Rows are sorted only within a moment. Counts per moment are added up within their hour and counts
    per hour over all hours, so no task holds the rows of an hour, nor all moments. Rows, counts and
    offsets are all keyed by ``time``.
    """
    along = Column.desc if newest_first else Column.asc
    moments = df.groupBy(time).count().withColumn(_B, hour_of(F.col(time)))
    hours = moments.groupBy(_B).agg(F.sum("count").alias("_rows"))
    before = Window.orderBy(along(F.col(_B))).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(_B, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy(_B).orderBy(along(F.col(time))).rowsBetween(Window.unboundedPreceding, -1)
    counted = moments.withColumn("_within", F.coalesce(F.sum("count").over(within), F.lit(0)))
    offsets = counted.join(hours, _B).select(time, (F.col("_earlier") + F.col("_within")).alias("_offset"))
    local = df.withColumn("_local", F.row_number().over(Window.partitionBy(time).orderBy(tie)))
    return local.join(offsets, time).withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_local", "_offset")


def running_total(df: DataFrame, order: Column, bucket: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` up to and including each row in ``order``.

    ``bucket`` must follow ``order``. Sums inside a bucket and the total of all buckets before it
    are added up, so only one row per bucket meets in one task.
    """
    b = df.withColumn(_B, bucket)
    sums = b.groupBy(_B).agg(F.sum(value).alias("_sum"))
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(_B, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy(_B).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = b.withColumn("_inside", F.sum(value).over(inside)).join(carry, _B)
    return summed.withColumn(out, F.col("_carry") + F.col("_inside")).drop(_B, "_carry", "_inside")


def hour_of(ts: Column) -> Column:
    """Hour bucket of a timestamp, the default split of a commodity's ordered history."""
    return F.date_trunc("HOUR", ts)
