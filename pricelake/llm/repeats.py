"""Repeated windows of text across a corpus, found without comparing pairs of documents.

Rolling hashes cut every text into phrases: a phrase begins at a trigger, the smallest hash among
its neighbours, so equal text is cut alike wherever it stands. Each window belongs to one trigger,
and equal windows lie at the same distance from equal triggers. The windows of a trigger are taken
in blocks. A block's hull is all text that its windows cover, its core the text that they share:

* equal hulls: all windows of the blocks are equal, and the verdict holds for the whole block;
* no equal core: none of the windows is repeated;
* equal cores, different hulls: the block is cut into smaller ones. Of equal hulls only the first
  goes on, so the work follows the dictionary of distinct phrases, not the number of copies.

Occurrences are counted by hash with aggregates that combine before the shuffle, so a passage that
a third of all documents share is as cheap as any other.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.tables import bucketed, rows_with, stored, text_runs, texts

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_PIECE = 1 << 20  # windows whose triggers are looked for at once, to bound memory
_PARSE = "doc_id long, seed long, trigger int, low int, high int"
_BLOCKS = "doc_id long, trigger int, first int, low int, high int, hull long, core long"


@dataclass(frozen=True)
class Unit:
    """What windows are made of and how they are searched.

    ``window``: units in a window. ``seed``: units after a trigger that must be repeated for its
    windows to be looked at. ``gram``: units in the rolling hash. ``blocks``: windows in a block,
    level by level, ending with 1. ``earlier``: a window only counts as repeated if a document with
    a smaller doc_id holds it, else if it starts anywhere else.
    """

    words: bool
    window: int
    seed: int
    gram: int
    blocks: tuple[int, ...]
    earlier: bool


#: Strings of 400 bytes that start more than once anywhere.
LONG_STRINGS = Unit(words=False, window=400, seed=128, gram=16, blocks=(64, 8, 1), earlier=False)
#: Passages of 50 words that a document with a smaller doc_id holds too.
WORD_PASSAGES = Unit(words=True, window=50, seed=16, gram=4, blocks=(8, 1), earlier=True)
#: Passages of 50 words that start more than once anywhere.
REPEATED_PASSAGES = replace(WORD_PASSAGES, earlier=False)


class Sequence:
    """One text as a run of units; words are joined by one space."""

    def __init__(self, text: bytes, words: bool):
        self.words = words
        if words:
            self.parts = text.split()
            self.data = b" ".join(self.parts)
            self.size = len(self.parts)
            lengths = np.fromiter(map(len, self.parts), np.int64, self.size)
            self.ends = np.cumsum(lengths + 1) - 1
            self.starts = self.ends - lengths
        else:
            self.data = text
            self.size = len(text)

    @cached_property
    def symbols(self) -> np.ndarray:
        """A number for each unit, for the rolling hash."""
        if self.words:
            return np.fromiter(map(zlib.crc32, self.parts), np.uint64, self.size)
        return np.frombuffer(self.data, np.uint8)

    def key(self, first: int, last: int) -> int:
        """Hash of the units from ``first`` up to ``last``, which may lie outside the text."""
        first, last = max(first, 0), min(last, self.size)
        if self.words:
            return xxhash.xxh3_64_intdigest(self.data[self.starts[first] : self.ends[last - 1]])
        return xxhash.xxh3_64_intdigest(self.data[first:last])


def rolling(symbols: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` symbols (a power of two) from each position on."""
    hashes, width, factor = (symbols.astype(np.uint64) + np.uint64(1)) * _ODD, 1, int(_ODD)
    while width < gram:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = width * 2, factor * factor % (1 << 64) | 1
    hashes ^= hashes >> np.uint64(31)
    return hashes * _ODD


def triggers(symbols: np.ndarray, unit: Unit) -> np.ndarray:
    """Rows (trigger, first window, last window), in order; every window belongs to one trigger."""
    count, reach, found = len(symbols) - unit.window + 1, unit.window - unit.seed + 1, []
    for start in range(0, max(count, 0), _PIECE):
        windows = min(_PIECE, count - start)
        hashes = rolling(symbols[start : start + windows + reach + unit.gram - 2], unit.gram)
        # the smallest hash, the first of equal ones, stands for the positions that it covers
        least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width * 2 <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < reach:
            least = np.minimum(least[: len(least) - reach + width], least[reach - width :])
        chosen = (least[:windows] & _LOW).astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        found.append(np.stack((chosen[new], new, np.append(new[1:], windows) - 1), axis=1) + start)
    if not found:
        return np.zeros((0, 3), np.int64)
    rows = np.concatenate(found)
    same = np.flatnonzero(rows[1:, 0] == rows[:-1, 0])  # a trigger whose windows lie in two pieces
    rows[same, 2] = rows[same + 1, 2]
    return np.delete(rows, same + 1, axis=0)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    types = [pa.int64() if k == "long" else pa.int32() for k in kinds]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=list(names))


def _signed(key: int) -> int:
    return key - (1 << 64) if key >> 63 else key


def _packed(docs: DataFrame) -> DataFrame:
    """Texts dealt by doc_id once, compressed, since every level reads them again.

    Of rows that repeat a doc_id one stays: the longest text, then the greatest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=1)
        for batch in batches:
            at = 0
            for some in text_runs(batch.column(1)):
                raw = [t.encode() for t in some]
                packed = pa.array([codec.compress(r, asbytes=True) for r in raw], pa.binary())
                size = pa.array([len(r) for r in raw], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(raw)), size, packed], names=["doc_id", "size", "packed"])
                at += len(raw)

    rows = texts(docs).where(F.col("doc_id").isNotNull()).mapInArrow(run, "doc_id long, size long, packed binary")
    return bucketed(rows, "doc_id", "texts").groupBy("doc_id").agg(F.max(F.struct("size", "packed")).alias("text")).select("doc_id", "text.size", "text.packed")


def unpack(packed: bytes, size: int) -> bytes:
    return pa.Codec("zstd").decompress(packed, size, asbytes=True) if size else b""


def _parse(packed: DataFrame, unit: Unit) -> DataFrame:
    """Each trigger with the hash of its seed and the windows that belong to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some, seeds, found = batch.slice(start, 500), [], []
                for size, packed in zip(some.column(1).to_pylist(), some.column(2)):
                    text = Sequence(unpack(packed.as_py(), size), unit.words)
                    found.append(triggers(text.symbols, unit))
                    seeds += [text.key(t, t + unit.seed) for t in found[-1][:, 0].tolist()]
                doc_id = np.repeat(some.column(0).to_numpy(), [len(f) for f in found])
                columns = doc_id, np.array(seeds, np.uint64).view(np.int64), *np.concatenate(found).T.astype(np.int32, order="C")
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in _PARSE.split(", ")])

    return packed.mapInArrow(run, _PARSE)


def _cut(unit: Unit, size: int):
    """Cut open ranges of windows into blocks of ``size`` with the hashes of their hull and core."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, length, packed, ranges in zip(*(batch.column(i) for i in range(4))):
                text, rows, doc_id = Sequence(unpack(packed.as_py(), length.as_py()), unit.words), [], doc_id.as_py()
                for found in ranges.as_py():
                    trigger, low, high = found["trigger"], found["low"], found["high"]
                    # blocks lie on a grid of distances from the trigger, alike in all documents
                    for step in range((trigger - high) // size, (trigger - low) // size + 1):
                        first = trigger - step * size - size + 1
                        # the text may clip hulls, so their place about the trigger counts too
                        hull = text.key(first, first + size - 1 + unit.window) ^ (trigger - max(first, 0) + (step << 32))
                        core = text.key(first + size - 1, first + unit.window) ^ step if size > 1 else hull
                        rows.append((doc_id, trigger, first, max(first, low), min(first + size - 1, high), _signed(hull), _signed(core)))
                yield _batch(rows, _BLOCKS)

    return run


def repeated_windows(packed: DataFrame, unit: Unit) -> DataFrame:
    """doc_id and ``found``: an array of (low, high), runs of starts of repeated windows."""
    parse = stored(_parse(packed, unit), "parse")
    places = [F.count("*").alias("n"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most")]
    again = F.col("least") < F.col("most") if unit.earlier else F.col("n") > 1
    seeds = stored(parse.groupBy("seed").agg(*places).where(again).select("seed", "n"), "seeds")
    still_open = rows_with(parse, seeds, "seed").select("doc_id", "trigger", "low", "high")
    good = None
    for size in unit.blocks:
        ranges = still_open.groupBy("doc_id").agg(F.collect_list(F.struct("trigger", "low", "high")).alias("ranges"))
        cut = packed.join(ranges, "doc_id").select("doc_id", "size", "packed", "ranges").mapInArrow(_cut(unit, size), _BLOCKS)
        blocks = stored(cut, f"blocks-{size}")
        hulls = blocks.groupBy("hull").agg(*places, F.min("core").alias("core"), F.min(F.struct("doc_id", "first")).alias("head"))
        if size > 1:
            mixed = hulls.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
            hulls = hulls.join(mixed.select("core", F.lit(True).alias("mixed")), "core", "left")
        else:
            hulls = hulls.withColumn("mixed", F.lit(None).cast("boolean"))
        known = hulls.where(again | F.col("mixed")).select("hull", "n", "least", "head", F.coalesce("mixed", F.lit(False)).alias("mixed"))
        judged = blocks.join(known, "hull")
        repeated = F.col("doc_id") > F.col("least") if unit.earlier else F.col("n") > 1
        head = F.col("doc_id") == F.col("least") if unit.earlier else F.struct("doc_id", "first") == F.col("head")
        judged = judged.select("doc_id", "trigger", "low", "high", repeated.alias("good"), (F.col("mixed") & head).alias("open"))
        if size > 1:
            judged = stored(judged, f"judged-{size}")
        here = judged.where("good").select("doc_id", "low", "high")
        good = here if good is None else good.unionByName(here)
        still_open = judged.where("open").select("doc_id", "trigger", "low", "high")
    return good.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("found"))


def spans(found: list[dict] | None, window: int) -> list[tuple[int, int]]:
    """Maximal runs of units, as (first, end), that repeated windows cover."""
    return _merged((f["low"], f["high"] + window) for f in found or ())


def _merged(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((first, end))
    return merged


def _byte_spans(text: bytes, found: list[dict] | None, unit: Unit) -> list[tuple[int, int]]:
    """The bytes of a text, white space between words included, that repeated windows cover."""
    cut = spans(found, unit.window)
    if not cut or not unit.words:
        return cut
    words = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)]
    return [(words[first][0], words[end - 1][1]) for first, end in cut]


def without_repeats(docs: DataFrame, unit: Unit) -> DataFrame:
    """Cut the repeated units out of every text.

    Returns doc_id, n_units, spans (array of first and end unit) and kept (the remaining bytes;
    of words, joined by one space), one row per document, its window verdicts made on the texts as
    they came. A null text is empty. Rows without doc_id are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = []
                for doc_id, size, packed, found in zip(*(batch.column(i).slice(start, 200) for i in range(4))):
                    text, cut = Sequence(unpack(packed.as_py(), size.as_py()), unit.words), spans(found.as_py(), unit.window)
                    edges = [0, *(e for s in cut for e in s), text.size]
                    kept = [_slice(text, a, b) for a, b in zip(edges[::2], edges[1::2]) if a < b]
                    rows.append((doc_id.as_py(), text.size, [{"first": a, "end": b} for a, b in cut], (b" " if unit.words else b"").join(kept)))
                span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), span, pa.binary()))], names=["doc_id", "n_units", "spans", "kept"]
                )

    packed = _packed(docs)
    joined = packed.join(repeated_windows(packed, unit), "doc_id", "left").select("doc_id", "size", "packed", "found")
    return joined.mapInArrow(run, "doc_id long, n_units long, spans array<struct<first: long, end: long>>, kept binary")


def cut_texts(docs: DataFrame, *units: Unit) -> DataFrame:
    """doc_id and ``kept``, the remaining bytes, of each document with repeats of any of the units.

    All verdicts are made on the texts as they came, and white space outside of repeats stays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                some, kept = batch.slice(start, 200), []
                for size, packed, *found in zip(*some.columns[1:]):
                    text = unpack(packed.as_py(), size.as_py())
                    cut = _merged(s for f, unit in zip(found, units) for s in _byte_spans(text, f.as_py(), unit))
                    edges = [0, *(e for s in cut for e in s), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(kept, pa.binary())], names=["doc_id", "kept"])

    packed = _packed(docs)
    names, joined = [f"found_{i}" for i in range(len(units))], packed
    for name, unit in zip(names, units):
        joined = joined.join(repeated_windows(packed, unit).withColumnRenamed("found", name), "doc_id", "left")
    repeated = joined.where(" OR ".join(f"{name} IS NOT NULL" for name in names))
    return repeated.select("doc_id", "size", "packed", *names).mapInArrow(run, "doc_id long, kept binary")


def _slice(text: Sequence, first: int, end: int) -> bytes:
    return text.data[text.starts[first] : text.ends[end - 1]] if text.words else text.data[first:end]
