"""Near duplicates by SimHash fingerprints, linked through deletion-variant signatures.

A 64-bit fingerprint is cut into fewer segments than the bits that two linked fingerprints may
differ in would need for an exact match, so that one segment differs by one bit at most. Each
segment is indexed once for every position with that bit deleted; fingerprints that agree in
such a variant meet by equality and are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.components import connected_components
from pricelake.llm.tables import checkpointed, stored, texts

BITS = 64
SEED = 42
TILE = 16_384  # fingerprints of one variant that one task compares with each other
SMALL = 12  # groups up to this size are compared all at once


def fingerprint(text: str, shingle: int) -> int:
    """Majority of each bit over the XXH64 hashes of all word shingles, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1).tolist()[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and its fingerprint as a signed long, one row per input row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return texts(docs).mapInArrow(run, "doc_id long, fp long")


def segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the segments, so many that one differs by at most one bit."""
    count = distance // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _variants(distance: int):
    """Every fingerprint under each of its one-wildcard segment variants."""
    cuts = segments(distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy().view(np.uint64)
            for first, width in cuts:
                part = (fps >> np.uint64(first)) & np.uint64((1 << width) - 1)
                for wild in range(width):
                    low = part & np.uint64((1 << wild) - 1)
                    high = (part >> np.uint64(wild + 1)) << np.uint64(wild)
                    # two variants may share a key by wrapping around; links are verified on all bits
                    key = (high | low) * np.uint64(256) + np.uint64(first + wild)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0)], names=["variant", "fp"])

    return run


def _link_small(keys: np.ndarray, fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs within runs of equal keys, comparing each row with the next, the second next..."""
    left, right, at, step = [], [], np.arange(len(fps) - 1), 1
    while len(at):
        at = at[at + step < len(fps)]
        at = at[keys[at] == keys[at + step]]
        near = np.bitwise_count(fps[at] ^ fps[at + step]) <= distance
        left.append(fps[at[near]])
        right.append(fps[at[near] + step])
        step += 1
    return np.concatenate(left or [fps[:0]]), np.concatenate(right or [fps[:0]])


def _link_large(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links in one group: each fingerprint is reached once."""
    left, right, rest = [], [], fps
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), at))
                right.append(found)
                queue.extend(found)
    return np.concatenate(left or [fps[:0]]), np.concatenate(right or [fps[:0]])


def _verify(distance: int):
    """Links among rows that share a variant and tile; the rows come sorted by both."""

    def links(variant: np.ndarray, tile: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        new = np.flatnonzero(np.concatenate(([True], (variant[1:] != variant[:-1]) | (tile[1:] != tile[:-1]))))
        sizes = np.diff(np.append(new, len(fps)))
        group = np.repeat(np.arange(len(new)), sizes)
        small = np.repeat((sizes > 1) & (sizes <= SMALL), sizes)
        found = [_link_small(group[small], fps[small], distance)]
        found += [_link_large(fps[new[i] : new[i] + sizes[i]], distance) for i in np.flatnonzero(sizes > SMALL)]
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)]
            if held:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            variant, tile, _ = rows
            # the last group may go on in the next batch
            cut = np.flatnonzero((variant != variant[-1]) | (tile != tile[-1]))
            cut = cut[-1] + 1 if len(cut) else 0
            if cut:
                yield links(*(x[:cut] for x in rows))
            held = [x[cut:] for x in rows]
        if held:
            yield links(*held)

    return run


def linked_fingerprints(fps: DataFrame, distance: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``distance`` bits.

    Within a variant shared by many fingerprints only a spanning forest is returned, so a
    dense group gives as many links as members, not all pairs. A variant with more than TILE
    fingerprints is dealt over several tasks, each comparing two of its parts.
    """
    variants = stored(fps.select("fp").distinct().mapInArrow(_variants(distance), "variant long, fp long"), "variants")
    hot = stored(variants.groupBy("variant").count().where(F.col("count") > TILE), "hot-variants")
    parts = F.coalesce(F.ceil(F.col("count") / F.lit(TILE // 2)).cast("int"), F.lit(1))
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    tile = F.least("own", "other") * F.col("parts") + F.greatest("own", "other")
    tiled = (
        variants.join(hot, "variant", "left")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .select("variant", "fp", "parts", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("variant", tile.cast("long").alias("tile"), "fp")
    )
    met = tiled.repartition("variant", "tile").sortWithinPartitions("variant", "tile")
    return met.mapInArrow(_verify(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are chained by links of at most ``distance`` bits.

    Returns doc_id, fp and component_id (the smallest doc_id of the group, the document's own
    if it has no partner), one row per input row. A null text counts as empty; texts without
    words have fingerprint zero and are linked like any other. Rows repeating a doc_id are
    separate documents with the same id. Rows without doc_id are left out.
    """
    prints = checkpointed(fingerprints(docs.where(F.col("doc_id").isNotNull()), shingle))
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = connected_components(linked_fingerprints(prints, distance))
    named = first.join(groups, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(smallest, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
