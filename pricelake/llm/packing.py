"""Packing documents into training sequences beside the documents that BM25 finds most alike.

Documents are put in order of the terms that weigh most in them, and the order is cut into shards,
so that related ones tend to meet, however large the corpus is. Each shard has its own inverted index with corpus-wide document frequencies. A seed document opens a
window; its unused neighbours follow, best first, until the window is full. The last document is
cut there, and its rest opens the next window, so only the end of a shard can need padding.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.tables import stored, text_runs, texts
from pricelake.llm.tokens import word_tokenizer

SHARD = 2_000_000  # tokens after which a shard ends with the current document
RANGE = SHARD * 3 // 4  # tokens in a range of the order, about; seldom more than a shard
MOST_RANGES = 20_000  # a larger corpus has several shards in each range
SAMPLED = 40  # documents of a range that its bounds are estimated from
LEADING = 4  # terms that set a document's place in the order
COMMON = 0.01  # share of documents that have a leading term; rarer ones lead only where these lack
TOKENIZED_AT_ONCE = 1 << 21  # bytes of text
DENSE = 8  # a term that more than one in so many documents of a shard have gets a row of weights for all
K1, B = 1.2, 0.75
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
PLACED = "place binary, doc_id long, size long, ids binary"


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, size and ids of each text with the end id; see ``ids_of`` for how they are kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer, end_id)
        for batch in batches:
            at = 0
            for run_of_texts in text_runs(batch.column(1), TOKENIZED_AT_ONCE):
                found = [np.frombuffer(ids, "<u4") for ids in encoder.encode(run_of_texts)]
                sizes = pa.array([len(ids) for ids in found], pa.int64())
                ids = pa.array([ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes() for ids in found], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(ids)), sizes, ids], names=["doc_id", "size", "ids"])
                at += len(ids)

    return texts(docs).mapInArrow(run, "doc_id long, size long, ids binary")


def ids_of(size: int, kept: bytes) -> np.ndarray:
    """A document's ids, which take two bytes each where all of them fit, else four."""
    return np.frombuffer(kept, f"<u{len(kept) // size}")


def document_frequencies(tokens: DataFrame) -> DataFrame:
    """In how many documents each term occurs, summed within tasks before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for size, ids in zip(batch.column(0), batch.column(1)):
                terms = ids_of(size.as_py(), ids.as_py())
                if terms.max() >= len(total):
                    total = np.concatenate((total, np.zeros(int(terms.max()) + 1 - len(total), np.int64)))
                total[terms] += 1  # once for a term, however often the document has it
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "documents"])

    return tokens.select("size", "ids").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))


def distinct(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each term of a document once, and how often it occurs."""
    terms = np.sort(terms, kind="stable")  # a radix sort where ids take two bytes
    ends = np.append(np.flatnonzero(terms[1:] != terms[:-1]), len(terms) - 1)
    counts = ends.copy()
    counts[1:] -= ends[:-1]
    counts[0] += 1
    return terms[ends], counts


def place_of(doc_id: int, terms: np.ndarray, idf: np.ndarray, common: np.ndarray, mean: float) -> bytes:
    """Where a document stands in the order: its heaviest terms by BM25, then a hash that parts equal ones."""
    size, (terms, counts) = len(terms), distinct(terms)
    weight = idf[terms] * counts / (counts + K1 * (1 - B + B * size / mean))
    lead = terms[np.lexsort((-weight, ~common[terms]))[:LEADING]]
    return np.array([*lead, *[0] * (LEADING - len(lead)), zlib.crc32(str(doc_id).encode())], ">u4").tobytes()


class ShardIndex:
    """BM25 postings of one shard; scores of all its documents for all terms of a seed."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray):
        sizes = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs), dtype=np.int64), sizes)
        keys, counts = np.unique(np.concatenate(docs).astype(np.int64) * len(docs) + owner, return_counts=True)
        term, self.doc = keys // len(docs), keys % len(docs)
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        self.weight = (idf[term] * counts * (K1 + 1) / (counts + norm[self.doc])).astype(np.float32)
        self.first, self.docs = np.searchsorted(term, np.arange(len(idf) + 1)), docs
        # postings of common terms as rows, which add up faster; they take at most DENSE times the room
        common = np.diff(self.first) * DENSE > len(docs)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((int(common.sum()), len(docs)), np.float32)
        dense = common[term]
        self.rows[self.row[term[dense]], self.doc[dense]] = self.weight[dense]

    def neighbours(self, seed: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share a term with the seed, best first."""
        terms, _ = distinct(self.docs[seed])
        row = self.row[terms]
        asked = np.zeros(len(self.rows), np.float32)
        asked[row[row >= 0]] = 1
        score = asked @ self.rows
        first, last = self.first[terms[row < 0]], self.first[terms[row < 0] + 1]
        count = last - first
        at = np.repeat(last - np.cumsum(count), count) + np.arange(count.sum())
        score = score + np.bincount(self.doc[at], self.weight[at], len(self.docs))
        score[used] = 0
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def pack_shard(docs: list[np.ndarray], idf: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of each piece; every token lies in one."""
    index, used = ShardIndex(docs, idf), np.zeros(len(docs), bool)
    line: list[tuple[int, int, int]] = []  # pieces in the order in which they fill windows
    room, fresh = window, 0
    waiting: Iterator[int] = iter(())
    while True:
        doc = next((d for d in waiting if not used[d]), None)
        if doc is None:
            while fresh < len(docs) and used[fresh]:
                fresh += 1
            if fresh == len(docs):
                break
            doc = fresh
            used[doc] = True
            waiting = iter(index.neighbours(doc, used).tolist())
        used[doc] = True
        at = 0
        while at < len(docs[doc]):
            length = min(room, len(docs[doc]) - at)
            line.append((doc, at, length))
            at, room = at + length, room - length
            if not room:
                room = window
                rest = len(docs[doc]) - at  # seeds the next window, if it leaves room there
                waiting = iter(index.neighbours(doc, used).tolist() if 0 < rest < window else ())
    total = sum(length for _, _, length in line)
    ends = [window] * (total // window) + [1 << b for b in range(window.bit_length() - 1, -1, -1) if total % window >> b & 1]
    sequence, offset = 0, 0
    for doc, at, length in line:
        while length:
            piece = min(length, ends[sequence] - offset)
            yield doc, at, piece, sequence, offset
            at, length, offset = at + piece, length - piece, offset + piece
            if offset == ends[sequence]:
                sequence, offset = sequence + 1, 0


def range_bounds(tokens: DataFrame, placed: Callable, ranges: int, total: int) -> list[bytes]:
    """Places that cut the order into ranges of about as many tokens each, from a sample of documents."""
    if ranges == 1:
        return []
    point = F.pmod(F.xxhash64(F.lit("range"), "doc_id", "size"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = tokens.where(point < ranges * SAMPLED / total).mapInArrow(placed, PLACED).select("place", "size")
    rows = sorted((bytes(r["place"]), r["size"]) for r in sample.collect())
    if not rows:
        return []
    sizes = np.cumsum([n for _, n in rows])
    return [rows[i][0] for i in np.searchsorted(sizes, sizes[-1] * np.arange(1, ranges) / ranges)]


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096) -> DataFrame:
    """One row per piece of a document with its place in a sequence of at most ``window`` tokens.

    ``window`` is a power of two. The rest of a shard is cut at powers of two, so no sequence
    needs padding to one. A null text is empty and packs as its end id. Rows repeating a doc_id
    are separate documents with the same id.
    """
    tokens = stored(tokenized(docs, tokenizer, end_id), "tokens")
    # the vocabulary bounds this table, not the corpus
    counted = document_frequencies(tokens).toPandas()
    idf = np.zeros(int(counted["term"].max()) + 1 if len(counted) else 1, np.float32)
    total, size = tokens.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    idf[counted["term"]] = np.log(1 + (total - counted["documents"] + 0.5) / (counted["documents"] + 0.5))
    common = np.zeros(len(idf), bool)
    common[counted["term"]] = counted["documents"] >= max(2, COMMON * total)
    sent = docs.sparkSession.sparkContext.broadcast((idf, common, size / max(total, 1)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [place_of(d.as_py(), ids_of(n.as_py(), kept.as_py()), *sent.value) for d, n, kept in zip(*batch.columns)]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.binary()), *batch.columns], names=["place", "doc_id", "size", "ids"])

    ranges = min(max(1, math.ceil(size / RANGE)), MOST_RANGES)
    bounds = docs.sparkSession.sparkContext.broadcast(range_bounds(tokens, placed, ranges, total))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in placed(batches):
            at = [bisect_right(bounds.value, place.as_py()) for place in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), *batch.columns], names=["range", *batch.schema.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, ids, docs_here, size = TaskContext.get().partitionId() << 32, [], [], 0

        def done() -> pa.RecordBatch:
            nonlocal sequences, ids, docs_here, size
            rows = []
            for doc, at, length, sequence, offset in pack_shard(docs_here, sent.value[0], window):
                crc = zlib.crc32(docs_here[doc][at : at + length].astype("<u4").tobytes())
                rows.append((ids[doc], at, length, crc, len(docs_here[doc]), sequences + sequence, offset))
            sequences, ids, docs_here, size = rows[-1][5] + 1, [], [], 0
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names=names)

        for batch in batches:
            for doc_id, length, kept in zip(*(batch.column(name) for name in ("doc_id", "size", "ids"))):
                ids.append(doc_id.as_py())
                docs_here.append(ids_of(length.as_py(), kept.as_py()))
                size += len(docs_here[-1])
                if size >= SHARD:
                    yield done()
        if ids:
            yield done()

    routed = tokens.mapInArrow(route, f"range int, {PLACED}")
    return routed.repartitionById(ranges, "range").sortWithinPartitions("place", "doc_id", "ids").mapInArrow(run, SCHEMA)
