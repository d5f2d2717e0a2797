"""Runnable corpus jobs: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import languages, quality, secrets, simhash, toxicity
from pricelake.llm.leaks import leaked_passages
from pricelake.llm.packing import pack
from pricelake.llm.ranking import search
from pricelake.llm.repeats import LONG_STRINGS, WORD_PASSAGES, without_repeats
from pricelake.llm.tables import read, sample_by_class, stored
from pricelake.llm.token_files import token_checksums, write_token_files
from pricelake.llm.vectors import nearest
from pricelake.session import new_run_dir

END_ID = 2  # the id that ends every document in token files and sequences


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def word_vocabulary() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report each document as read back from them."""
    path = f"{new_run_dir(spark, 'tokens')}/files"
    write_token_files(read(spark, tables_dir, "documents"), path, word_vocabulary(), END_ID)
    return token_checksums(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens beside their lexical neighbours."""
    return pack(read(spark, tables_dir, "documents"), word_vocabulary(), END_ID, window=4096)


def held_out(divisor: int, remainder: int) -> Column:
    """Documents kept from training: those whose crc32 of doc_id as text leaves this remainder."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the languages named in three quarters of them."""
    docs, kept = read(spark, tables_dir, "documents"), held_out(4, 2)
    model = languages.fit(docs.select("doc_id", "text", "lang").where(~kept))
    found = languages.identify(docs, model)
    return found.select("doc_id", kept.alias("held_out"), "lang_pred", "score", "accepted")


def labelled(spark: SparkSession, tables_dir: str, label: str, per_label: int) -> DataFrame:
    """Whole texts of about ``per_label`` training documents with each value of a 0/1 label.

    The sample is drawn from the labels, so only its few rows meet the documents.
    """
    labels = read(spark, tables_dir, "labels").where(~held_out(5, 0)).groupBy("doc_id").agg(F.max(label).alias(label))
    sample = F.broadcast(sample_by_class(labels, label, per_label))
    return read(spark, tables_dir, "documents").select("doc_id", "text").join(sample, "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths of them."""
    found = toxicity.score(read(spark, tables_dir, "documents"), toxicity.fit(labelled(spark, tables_dir, "toxic", toxicity.SAMPLE_PER_LABEL)))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the bytes of 400-byte strings that also start elsewhere."""
    cut = without_repeats(read(spark, tables_dir, "documents"), LONG_STRINGS)
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), removed().alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the words of 50-word passages that an earlier document holds."""
    cut = without_repeats(read(spark, tables_dir, "documents"), WORD_PASSAGES)
    return cut.select("doc_id", F.col("n_units").alias("n_words"), removed().alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def removed() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose vec_id is divisible by 20."""
    return nearest(read(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with the number of edits and its place."""
    return leaked_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    found = quality.score(read(spark, tables_dir, "documents"), quality.fit(labelled(spark, tables_dir, "quality", quality.SAMPLE_PER_LABEL)))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: what the rules find, by kind, and what the network adds.

    Spans are written as ``kind:start:end``, joined by commas in the order of the text.
    """
    docs = read(spark, tables_dir, "documents")
    findings = stored(secrets.examples(secrets.sampled(docs)), "findings")
    found = secrets.scan(docs, secrets.fit(findings))
    ruled = F.filter("spans", lambda s: s["kind"] != secrets.LEARNED)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secrets.RULES]
    return found.select("doc_id", *counts, F.sha2(written(ruled), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that score highest for the terms of each benchmark item."""
    return search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), k=20)
