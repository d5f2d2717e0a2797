"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the one before kept.
``run`` writes what each stage returns as Parquet in the shared folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import languages, simhash
from pricelake.llm.jobs import END_ID, word_vocabulary
from pricelake.llm.leaks import leaked_passages
from pricelake.llm.packing import pack
from pricelake.llm.repeats import LONG_STRINGS, REPEATED_PASSAGES, cut_texts
from pricelake.llm.tables import read, stored


def without(docs: DataFrame, ids: DataFrame, label: str) -> DataFrame:
    """The documents whose doc_id isn't in ``ids``, all columns as they are."""
    return docs.join(stored(ids.select("doc_id").distinct(), label), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text or letters and those whose language can't be told with trust."""
    found = languages.identify(docs, languages.fit(docs))
    return without(docs, found.where(~F.col("accepted")), "rejected")


def near_duplicates_once(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle=4, distance=4)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")), "duplicates")


def long_repeats_cut(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 400 bytes and passages of 50 words that start more than once out of all texts.

    Fifty short words take less than 400 bytes, and 400 bytes without white space are one word.
    A character that loses some of its bytes goes too. Documents without repeats stay as they are,
    and so do those with a benchmark passage: cut to pieces, it would escape the next stage.
    doc_id is a key: rows that repeat one all get the text that is left of the longest of them.
    """
    left = "_".join(["left", *docs.columns])  # longer than any other column's name
    cut = cut_texts(docs, LONG_STRINGS, REPEATED_PASSAGES)
    kept = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(kept), kept).otherwise(F.regexp_replace(F.make_valid_utf8(kept), "\ufffd", ""))
    changed = stored(cut.select("doc_id", whole.alias(left)), "cut")
    leaks = leaked_passages(docs.join(changed, "doc_id", "left_semi"), read(spark, tables_dir, "benchmark"))
    changed = without(changed, leaks, "leaks")
    size = F.coalesce(F.length(left), F.col("n_chars")) if "n_chars" in docs.columns else None
    anew = {"text": F.coalesce(left, "text"), "n_chars": size}
    columns = [anew[c].cast(docs.schema[c].dataType).alias(c) if c in anew else F.col(c) for c in docs.columns]
    return docs.join(changed, "doc_id", "left").select(columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, verbatim or lightly edited."""
    return without(docs, leaked_passages(docs, read(spark, tables_dir, "benchmark")), "leaks")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4,096 tokens beside lexical neighbours."""
    return pack(docs, word_vocabulary(), END_ID, window=4096)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", near_duplicates_once),
    ("repeated string removal", long_repeats_cut),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
