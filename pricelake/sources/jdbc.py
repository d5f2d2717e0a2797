"""Relational databases over JDBC: appending a layer and reading a table in parallel.

Reads split on a numeric column into ``partitions`` ranges, so each task issues one
bounded query instead of one task pulling the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table (created if absent), as the warehouse loader does."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table in ``partitions`` parallel range queries over ``split_column``.

    The bounds come from one small ``min``/``max`` query (columns written by Spark are
    quoted, case-sensitive identifiers); Spark's first and last ranges are open-ended.
    """
    props = properties or {}
    quoted = f'"{split_column}"'
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=int(bounds[0]),
        upperBound=int(bounds[1]) + 1,
        numPartitions=partitions,
        properties=props,
    )
