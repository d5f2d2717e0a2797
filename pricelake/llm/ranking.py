"""Ranked lexical search: the best documents for each of many queries, exactly.

Documents are cut down to the terms that the queries use, and each task arranges them in prefix
trees: terms are ordered by frequency, so that documents share the paths of their common terms.
Every node knows the greatest count of each term and the smallest length factor below it. These
bound what any document there can score, so a depth-first search skips most of the tree once it
holds enough good documents.

All scores are 64-bit integers, so results don't depend on how the documents are spread.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.tables import stored

QUERY_BLOCK = 500  # queries that one pass over the documents answers
CELLS = 1 << 23  # counts (documents x terms) of one tree, to bound memory
LEAF = 32  # documents below which a path isn't split any more
PIECE = 1 << 20  # bytes of a text that are split into terms at once

#: Terms are runs of digits, letters and everything outside ASCII; only A-Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a whole UTF-8 text in order, a piece of the text at a time."""
    folded, start = text.translate(_FOLD), 0
    while start < len(folded):
        end = folded.find(b" ", start + PIECE)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents (doc_id, text) for each query (item_id, text).

    With N documents that hold a term, L terms in them, n of one document, df documents that hold
    a term and tf of its occurrences in a document, the term weighs floor(1000 ln((2N+2)/(2df+1)))
    and adds weight * (10^9 tf div (1000 tf + 12 m)), m being 75 + 25 n N div L, once for each time
    that the query names it. Scores of 0 are left out.

    Returns item_id, rank (from 1; equal scores by ascending doc_id), doc_id and score. A null or
    blank text has no terms. Documents without doc_id take no part; rows that repeat one are
    separate documents. A query row given twice counts once; rows that share an item_id but not
    the text are ranked apart. Other columns are ignored. Queries are answered in blocks, so their
    number is not limited by memory.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    found = [_searched(texts, block, k) for block in _blocks(asked.orderBy("item_id", "text").toLocalIterator())]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("query", "item_id").orderBy(F.desc("score"), "doc_id")
    best = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def _blocks(rows: Iterator) -> Iterator[list[tuple[int, int, Counter]]]:
    """Queries as (number, item_id, term counts), QUERY_BLOCK at a time."""
    block = []
    for number, row in enumerate(rows):
        block.append((number, row["item_id"], Counter(t for piece in terms(row["text"].encode()) for t in piece)))
        if len(block) == QUERY_BLOCK:
            yield block
            block = []
    if block:
        yield block


def _searched(texts: DataFrame, queries: list[tuple[int, int, Counter]], k: int) -> DataFrame:
    """Each task's best documents for a block of queries: query, item_id, doc_id, score."""
    vocabulary = sorted(set().union(*(counts for _, _, counts in queries)))
    vectors = stored(restricted(texts, vocabulary), "vectors")
    documents, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = {r["term"]: r["count"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    frequency = np.array([held.get(i, 0) for i in range(len(vocabulary))], np.int64)
    place = np.empty(len(vocabulary), np.int64)  # of each term in the trees: most frequent first
    place[np.argsort(-frequency, kind="stable")] = np.arange(len(vocabulary))
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[i] + 1))) for i, t in enumerate(vocabulary)}
    at = {t: int(place[i]) for i, t in enumerate(vocabulary)}
    asked = []
    for number, item_id, counts in queries:
        known = [t for t in counts if weight[t] > 0]
        asked.append((number, item_id, np.array([at[t] for t in known], np.int64), np.array([weight[t] * counts[t] for t in known], np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for tree in _trees(batches, place, documents, length):
            for heap, (_, _, named, weights) in zip(best, asked):
                if len(named):
                    tree.search(named, weights, heap, k)
        rows = [(number, item_id, -lower, score) for heap, (number, item_id, _, _) in zip(best, asked) for score, lower in heap]
        columns = list(zip(*rows)) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "item_id", "doc_id", "score"])

    return vectors.mapInArrow(run, "query long, item_id long, doc_id long, score long")


def restricted(texts: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """doc_id, n (all terms) and the counts of vocabulary terms, for documents with any term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {t: i for i, t in enumerate(vocabulary)}.get
        for batch in batches:
            ids, sizes, edges, found, counts = [], [], [0], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                size, held = 0, Counter()
                for piece in terms(text.as_py() or b""):
                    size += len(piece)
                    held.update(map(number, piece))
                if size:
                    held.pop(None, None)
                    ids.append(doc_id)
                    sizes.append(size)
                    found.extend(held.keys())
                    counts.extend(held.values())
                    edges.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    return texts.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


def _trees(batches: Iterator[pa.RecordBatch], place: np.ndarray, documents: int, length: int) -> Iterator[Tree]:
    """Trees over all documents of a task, each over as many as CELLS allows."""
    rows = max(LEAF, CELLS // max(1, len(place)))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            n = part.column(1).to_numpy()
            offsets = part.column(2).offsets.to_numpy()
            held = place[part.column(2).flatten().to_numpy()]
            yield Tree(part.column(0).to_numpy(), 75 + (25 * n * documents) // length, np.diff(offsets), held, part.column(3).flatten().to_numpy(), len(place))


def _gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of weight; it grows with tf and falls with m."""
    tf = tf.astype(np.int64)
    return (1_000_000_000 * tf) // (1000 * tf + 12 * m)


class Tree:
    """Documents as paths of their terms, most frequent term first.

    Nodes are numbered in depth-first order. Node i covers the documents ``low[i]:high[i]`` of the
    sorted rows and has the children ``below[i]``.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, held: np.ndarray, counts: np.ndarray, width: int):
        row = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((held, row))
        held, counts, starts = held[order], counts[order], np.concatenate(([0], np.cumsum(sizes)))
        path = held.astype(">u4").tobytes()
        ranked = sorted(range(len(ids)), key=lambda i: path[4 * starts[i] : 4 * starts[i + 1]])
        self.ids, self.m = ids[ranked], m[ranked]
        at = np.empty(len(ids), np.int64)
        at[ranked] = np.arange(len(ids))
        self.tf = np.zeros((len(ids), width), np.int32)
        self.tf[at[row], held] = counts
        self._held, self._starts, self._sizes = held, starts[:-1][ranked], sizes[ranked]
        self.low, self.high, self.below, most, least = [], [], [], [], []
        self._grow(0, len(ids), 0, most, least)
        self.most, self.least = np.array(most), np.array(least)

    def _grow(self, low: int, high: int, depth: int, most: list, least: list) -> int:
        """Add the node of ``low:high``, whose documents share their first ``depth`` terms."""
        node = len(self.low)
        self.low.append(low)
        self.high.append(high)
        self.below.append([])
        most.append(None)
        least.append(None)
        parts = self._parts(low, high, depth) if high - low > LEAF else []
        if parts:
            self.below[node] = [self._grow(a, b, d, most, least) for a, b, d in parts]
            most[node] = reduce(np.maximum, (most[c] for c in self.below[node]))
            least[node] = min(least[c] for c in self.below[node])
        else:
            most[node], least[node] = self.tf[low:high].max(axis=0), self.m[low:high].min()
        return node

    def _parts(self, low: int, high: int, depth: int) -> list[tuple[int, int, int]]:
        """The documents by their next term, small neighbouring groups together; none if all are equal."""
        starts, sizes = self._starts[low:high], self._sizes[low:high]
        while True:
            more = sizes > depth
            if not more.any():
                return []
            term = np.where(more, self._held[np.where(more, starts + depth, 0)], -1)
            cuts = (np.flatnonzero(np.diff(term)) + 1).tolist()
            if cuts:
                break
            depth += 1  # all share this term
        parts, start = [], 0
        for cut, after in zip(cuts, [*cuts[1:], high - low]):
            if after - start > LEAF:
                parts.append((low + start, low + cut, depth))
                start = cut
        return [*parts, (low + start, high, depth)]

    def search(self, named: np.ndarray, weights: np.ndarray, heap: list[tuple[int, int]], k: int) -> None:
        """Bring the heap of the ``k`` best (score, -doc_id) up to date with this tree's documents."""
        bound = _gain(self.most[:, named], self.least[:, None]) @ weights
        todo = [0]
        while todo:
            node = todo.pop()
            if bound[node] < (heap[0][0] if len(heap) == k else 1):
                continue
            if self.below[node]:
                todo.extend(sorted(self.below[node], key=bound.__getitem__))
                continue
            low, high = self.low[node], self.high[node]
            scores = _gain(self.tf[low:high, named], self.m[low:high, None]) @ weights
            for i in np.flatnonzero(scores >= (heap[0][0] if len(heap) == k else 1)).tolist():
                entry = (int(scores[i]), -int(self.ids[low + i]))
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
