"""Reading corpus tables and storing what later steps read more than once."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.session import new_run_dir, shared_dir

BATCH = 4 << 20  # bytes of texts that a Python task gets at once, about
FREQUENT = 1_000  # keys that can be told apart as frequent, at most


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """doc_id and text alone, so that no other column can clash; a null text is empty.

    Texts go to Python in batches of BATCH bytes instead of 10,000 rows, which can be a hundred
    times as much and is held several times over on both sides.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame written once as Parquet in the shared folder and read back.

    This cuts the lineage, survives lost executors, and gives Spark the true size, so that
    it broadcasts the table in a join only when it is small.
    """
    path = f"{new_run_dir(frame.sparkSession, label)}/{label}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def bucketed(frame: DataFrame, key: str, label: str) -> DataFrame:
    """The frame stored in the shared folder in hash buckets of ``key``.

    Joins on the key then read it in place; only the other side is shuffled. The catalog entry
    that Spark needs to write buckets is dropped at once; the returned frame doesn't need it.
    """
    spark = frame.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{new_run_dir(spark, label)}/{label}"
    name = f"{label}_{uuid.uuid4().hex}"
    frame.repartition(parts, key).write.bucketBy(parts, key).option("path", path).saveAsTable(name)
    found = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return found


def rows_with(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` stands in ``keys``: a stored table of distinct keys with ``n``, the rows that hold each.

    Fewer than FREQUENT keys can hold more than a FREQUENT-th of all rows each. These are broadcast,
    so that their rows stay where they are, however many they are; only the rest is shuffled.
    """
    often = F.col("n") > rows.count() / FREQUENT
    frequent, rare = F.broadcast(keys.where(often).select(key)), keys.where(~often).select(key)
    others = rows.join(frequent, key, "left_anti").join(rare, key, "left_semi")
    return rows.join(frequent, key, "left_semi").unionByName(others)


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame's rows in Spark's checkpoint folder; Spark's cleaner can remove them after use."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def sample_by_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, or all of a rarer one, chosen by a hash of doc_id.

    Labels are few by nature (languages, 0/1), so their counts fit the driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_class / count))).otherwise(share)
    point = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(point < share)


def parts_for(rows: int, each: int) -> int:
    return max(1, math.ceil(rows / each))


def text_runs(column, limit: int = 1 << 20) -> Iterator[list[str]]:
    """An Arrow text column as lists of whole texts of about ``limit`` bytes, to bound memory.

    What Arrow has freed then goes back to the system: worker processes outlive their tasks, and
    later stages run beside them.
    """
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).cumsum()
    start = 0
    while start < len(column):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(sizes.searchsorted(done + limit, side="right")))
        yield [t or "" for t in column.slice(start, end - start).to_pylist()]
        start = end
    pa.default_memory_pool().release_unused()
