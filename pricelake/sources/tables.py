"""Reading the landed input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.schemas import INPUT_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table (a Parquet file or folder) read with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market bars with NaN prices turned into nulls."""
    return nan_to_null(read_table(spark, tables_dir, "price_bars"))


def nan_to_null(bars: DataFrame) -> DataFrame:
    """Bar key and prices with NaN as null (NaN would win ``max`` and pass ``> 0``)."""
    return bars.select(
        "ticker",
        "bar_interval",
        "bar_ts",
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in ("high", "low", "close")],
    )
