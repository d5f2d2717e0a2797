"""Nearest vectors by inner product, from a join of 8-bit blocks with exact rescoring.

Vectors are rounded to 8 bits with a scale each and packed in blocks. Every block of queries meets
every block of candidates by an equality join on a block number; one tile product gives all
approximate scores, and the rounding errors bound how far each can be off. Only pairs that may
still belong to a query's nearest are scored again on the original vectors, in double precision,
and kept in a running list per query. The bounds are strict, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.tables import parts_for, stored

QUERY_BLOCK = 2_048
BLOCK = 4_096
LANE = 16  # candidate blocks that one query block meets in one group
EXACT_DIMENSIONS = 1_024  # products of so many 8-bit values add up exactly in float32
_BLOCK_SCHEMA = "block int, ids binary, vectors binary"


def usable(vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """vec_id and vector (array of double) of the rows that take part, one per vec_id.

    Left out are null vectors, vectors without a value other than zero, those with a null or
    non-finite component, and those of another length than most. Of rows that repeat a vec_id the
    smallest vector stays; rows without vec_id are left out.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    return rows.join(F.broadcast(lengths.select("n")), F.size("vector") == F.col("n")).select("vec_id", "vector")


def _blocks(rows: DataFrame, size: int, total: int) -> DataFrame:
    """Vectors packed in blocks of about ``size``; a block is one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors = None, [], []

        def done() -> pa.RecordBatch:
            values = [pa.array([block], pa.int32()), pa.array([np.concatenate(ids).tobytes()], pa.binary()), pa.array([np.concatenate(vectors).tobytes()], pa.binary())]
            return pa.RecordBatch.from_arrays(values, names=["block", "ids", "vectors"])

        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for start in np.flatnonzero(np.concatenate(([True], numbers[1:] != numbers[:-1]))) if len(numbers) else ():
                end = start + int(np.searchsorted(numbers[start:], numbers[start], side="right"))
                if block is not None and numbers[start] != block:
                    yield done()
                    ids, vectors = [], []
                block = int(numbers[start])
                ids.append(batch.column(1).to_numpy()[start:end].astype("<i8"))
                vectors.append(batch.column(2).slice(start, end - start).flatten().to_numpy().astype("<f8"))
        if block is not None:
            yield done()

    number = F.pmod(F.xxhash64("vec_id"), F.lit(parts_for(total, size))).cast("int").alias("block")
    dealt = rows.select(number, "vec_id", "vector").repartition("block").sortWithinPartitions("block", "vec_id")
    return dealt.mapInArrow(run, _BLOCK_SCHEMA)


class Rounded:
    """Vectors of a block and their 8-bit form: values, scale, length and largest rounding error."""

    def __init__(self, ids: bytes, vectors: bytes):
        self.ids = np.frombuffer(ids, "<i8")
        self.exact = np.frombuffer(vectors, "<f8").reshape(len(self.ids), -1)
        self.scale = np.abs(self.exact).max(axis=1) / 127
        self.small = np.rint(self.exact / self.scale[:, None]).astype(np.int8)
        near = self.small * self.scale[:, None]
        self.error = np.linalg.norm(self.exact - near, axis=1)
        self.length = np.linalg.norm(near, axis=1)

    def tile(self, other: Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Approximate inner products with another block, and by how much each may be off."""
        dimensions = self.small.shape[1]
        total = np.zeros((len(self.ids), len(other.ids)))
        for at in range(0, dimensions, EXACT_DIMENSIONS):
            part = slice(at, at + EXACT_DIMENSIONS)
            total += self.small[:, part].astype(np.float32) @ other.small[:, part].astype(np.float32).T
        total *= self.scale[:, None]
        total *= other.scale
        off = np.outer(self.error, other.length + other.error)
        off += np.outer(self.length, other.error)
        return total, off * (1 + 1e-9) + 1e-12 * np.outer(self.length, other.length)


class Nearest:
    """The best ``k`` candidates of each query so far: greatest score first, ties to the smaller id."""

    def __init__(self, queries: Rounded, k: int):
        self.queries, self.k = queries, k
        self.score = np.full((len(queries.ids), k), -np.inf)
        self.id = np.full((len(queries.ids), k), np.iinfo(np.int64).max)

    def meet(self, block: Rounded) -> None:
        for start in range(0, len(self.queries.ids), 256):  # a strip of the tile bounds memory
            self._strip(block, slice(start, start + 256))

    def _strip(self, block: Rounded, rows: slice) -> None:
        queries = Rounded.__new__(Rounded)
        for name, value in vars(self.queries).items():
            setattr(queries, name, value[rows])
        near, off = queries.tile(block)
        itself = queries.ids[:, None] == block.ids
        low = np.where(itself, -np.inf, near - off)
        count = min(self.k, low.shape[1])
        # a candidate below k others' least possible scores can't be among the nearest k
        least = np.partition(low, -count, axis=1)[:, -count] if count == self.k else np.full(len(low), -np.inf)
        query, found = np.nonzero((near + off >= np.maximum(least, self.score[rows, -1])[:, None]) & ~itself)
        for at in range(0, len(query), 1 << 16):
            some = slice(at, at + (1 << 16))
            scores = (queries.exact[query[some]] * block.exact[found[some]]).sum(axis=1)
            self._keep(rows.start + query[some], block.ids[found[some]], scores)

    def _keep(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        for q, start, end in _runs(query):
            score = np.concatenate((self.score[q], scores[start:end]))
            found = np.concatenate((self.id[q], ids[start:end]))
            best = np.lexsort((found, -score))[: self.k]
            self.score[q], self.id[q] = score[best], found[best]

    def rows(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.score > -np.inf)
        columns = (self.queries.ids[query], self.id[query, place], self.score[query, place])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def _runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    if len(values):
        edges = np.concatenate(([0], np.flatnonzero(np.diff(values)) + 1, [len(values)])).tolist()
        for start, end in zip(edges, edges[1:]):
            yield int(values[start]), start, end


def nearest(vectors: DataFrame, is_query: str, k: int = 20, vector_column: str = "embedding") -> DataFrame:
    """For each row matching ``is_query`` its ``k`` nearest other rows by inner product.

    Returns query_id, rank (from 1), vec_id and score, all candidates if there are fewer than
    ``k``. Equal scores go to the smaller vec_id. See ``usable`` for the rows that take part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, best = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if group != (row["query_block"], row["lane"]):
                    if best:
                        yield best.rows()
                    group, best = (row["query_block"], row["lane"]), Nearest(Rounded(row["query_ids"], row["query_vectors"]), k)
                best.meet(Rounded(row["ids"], row["vectors"]))
        if best:
            yield best.rows()

    rows = stored(usable(vectors, vector_column), "vectors")
    asked = rows.where(is_query)
    total, queries = rows.count(), asked.count()
    lanes = parts_for(total, BLOCK * LANE)
    query_blocks = parts_for(queries, QUERY_BLOCK)
    left = _blocks(asked, QUERY_BLOCK, queries).select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    left = left.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    right = _blocks(rows, BLOCK, total).withColumn("lane", F.col("block") % lanes)
    right = right.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    met = left.join(right, ["query_block", "lane"])
    # few, large rows: one per pair of blocks; a group's rows stand together for the running lists
    met = met.repartition("query_block", "lane").sortWithinPartitions("query_block", "lane", "block")
    found = met.select("query_block", "lane", "query_ids", "query_vectors", "ids", "vectors").mapInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
