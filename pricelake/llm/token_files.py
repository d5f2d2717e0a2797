"""Token files: whole corpora as Simple-8b packed token ids, readable in parallel.

A token file set is a Parquet folder, so that Spark can write and read it in any store and only
finished tasks count. Each row is one chunk of a shard: the ids of consecutive documents packed
with Simple-8b, with the word at which each block of ids begins, and the documents' ids and
lengths. Shards follow each other in ascending doc_id order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm import simple8b
from pricelake.llm.tables import text_runs, texts
from pricelake.llm.tokens import word_tokenizer

CHUNK = 1 << 18  # ids after which a chunk ends with the current document
SCHEMA = "shard int, chunk int, start long, n_ids long, words binary, blocks binary, doc_ids binary, lengths binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize every document and write its ids, ended by ``end_id``, to a new folder.

    A null text is empty and gives the end id alone. Rows without doc_id are left out; rows
    repeating one are separate documents, in the order of their texts.
    """

    def chunk(shard: int, number: int, start: int, parts: list[bytes], ids: list[int]) -> pa.RecordBatch:
        values = np.frombuffer(b"".join(parts), "<u4")
        words, blocks = simple8b.encode(values)
        lengths = np.array([len(p) // 4 for p in parts], "<i8")
        row = (shard, number, start, len(values), words.astype("<u8").tobytes(), blocks.astype("<u4").tobytes(), np.array(ids, "<i8").tobytes(), lengths.tobytes())
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=[c.split()[0] for c in SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_tokenizer(tokenizer, end_id), TaskContext.get().partitionId()
        number, start, size, parts, ids = 0, 0, 0, [], []
        for batch in batches:
            doc_ids, at = batch.column(0).to_pylist(), 0
            for run_of_texts in text_runs(batch.column(1), 1 << 21):
                for encoded in encoder.encode(run_of_texts):
                    parts.append(encoded)
                    ids.append(doc_ids[at])
                    at, size = at + 1, size + len(encoded) // 4
                    if size >= CHUNK:
                        yield chunk(shard, number, start, parts, ids)
                        number, start, size, parts, ids = number + 1, start + size, 0, [], []
        if parts:
            yield chunk(shard, number, start, parts, ids)

    ordered = texts(docs).where(F.col("doc_id").isNotNull()).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SCHEMA).write.parquet(path)


def chunks(spark: SparkSession, path: str) -> DataFrame:
    """The stored chunks, each with ``start``: the ids in all chunks before it."""
    rows = spark.read.parquet(path)
    # one row per shard: as many as write tasks, whatever the number of documents
    sizes = rows.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = sizes.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    return rows.join(before, "shard").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and the document's ids as ``array<long>``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, start, ids in _documents(batches):
            yield pa.RecordBatch.from_arrays([pa.array([doc_id]), pa.array([start]), pa.array([ids.astype(np.int64)], pa.list_(pa.int64()))], names=["doc_id", "start", "ids"])

    return chunks(spark, path).mapInArrow(run, "doc_id long, start long, ids array<long>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (of little-endian 32-bit ids), decoded from the files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, s, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for d, s, ids in _documents([batch])]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return chunks(spark, path).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(batches) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in ("start", "words", "doc_ids", "lengths")}
            ids = simple8b.decode(np.frombuffer(row["words"], "<u8"))
            at = 0
            for doc_id, length in zip(np.frombuffer(row["doc_ids"], "<i8").tolist(), np.frombuffer(row["lengths"], "<i8").tolist()):
                yield doc_id, row["start"] + at, ids[at : at + length]
                at += length
