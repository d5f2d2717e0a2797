"""Session settings every job relies on, and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC: market times are UTC wall times and text formats assume it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without the setting (as in tests) gets a fresh temporary folder;
    a cluster session must name a shared folder, since executors cannot see one machine's
    temporary files.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    made = tempfile.mkdtemp(prefix="pricelake-")
    spark.conf.set(CHECKPOINT_KEY, made)
    spark.sparkContext.setCheckpointDir(made)
    return made


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's tables."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def stored(rows: DataFrame, table: str) -> DataFrame:
    """The rows as a new Parquet table in the shared folder, read back.

    Readers take only the columns they need, and a row takes a small part of the room that it has
    in a checkpoint.
    """
    path = f"{new_run_dir(rows.sparkSession, table)}/{table}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
