"""Bags of hashed character n-grams and the averaged-embedding classifier trained on them.

A text is the average of the vectors of its character n-grams, so words that were never seen,
such as new misspellings, share vectors with known ones. A linear softmax sits on the average.
Vectors and softmax are trained jointly by stochastic gradient descent. As both are linear,
scoring needs only each n-gram's product with the softmax weights, worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.tables import text_runs, texts

SPACE = 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class Grams:
    """Which n-grams count: lengths in characters, and the number of hash buckets."""

    shortest: int
    longest: int
    buckets: int  # a power of two


def buckets_of(texts_: list[str], grams: Grams) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) arrays of all n-grams of each length, in lower case.

    White space counts as one kind of character. An n-gram may begin or end with it, which
    marks word starts and ends, but has none inside, so it never spans two words.
    """
    padded = "".join(f" {t.lower()} " for t in texts_)
    chars = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.array([len(t.lower()) + 2 for t in texts_])
    owner = np.repeat(np.arange(len(texts_), dtype=np.int32), sizes)
    blank = (chars <= SPACE) | (chars == 0xA0) | ((chars >= 0x2000) & (chars <= 0x200A)) | (chars == 0x3000)
    codes = np.where(blank, SPACE, chars).astype(np.uint64)
    shift = np.uint64(64 - int(grams.buckets).bit_length() + 1)
    rolling, inner = codes.copy(), np.zeros(len(codes), bool)  # inner: white space inside so far
    for length in range(2, grams.longest + 1):
        if len(rolling) < 2:
            return
        inner = inner[:-1] | blank[length - 2 : -1] if length > 2 else inner[:-1]
        rolling = rolling[:-1] * _STEP + codes[length - 1 :]
        if length >= grams.shortest:
            here = np.flatnonzero(~inner)
            yield owner[here], (((rolling[here] + np.uint64(length)) * _MIX) >> shift).astype(np.int32)


def bag(text: str, grams: Grams) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of one text and the share of its n-grams in each."""
    found = [b for _, b in buckets_of([text], grams)]
    buckets, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.int32), np.zeros(0))
    return buckets, (counts / max(1, counts.sum())).astype(np.float32)


def bags(docs: DataFrame, label: str, grams: Grams) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Bags and labels of a bounded sample of documents, reduced in tasks before they are fetched."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bag(t.as_py() or "", grams) for t in batch.column(2)]
            parts = [pa.array([x[i].astype(kind).tobytes() for x in found], pa.binary()) for i, kind in enumerate(("<i4", "<f2"))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *parts], names=["doc_id", "label", "buckets", "shares"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col(label).cast("string").alias("label"), "text").mapInArrow(run, "doc_id long, label string, buckets binary, shares binary")
    rows = sorted(rows.collect())
    return [(np.frombuffer(r[2], "<i4"), np.frombuffer(r[3], "<f2").astype(np.float32)) for r in rows], np.array([r[1] for r in rows])


@dataclass
class BagClassifier:
    """Per-bucket class scores (embedding times softmax weights), bias and class names."""

    grams: Grams
    classes: list[str]
    folded: np.ndarray  # buckets x classes
    bias: np.ndarray
    sharpness: float = 1.0  # multiplies logits; fitted on held-back rows so that scores are calibrated

    def logits(self, texts_: list[str]) -> np.ndarray:
        total = np.zeros((len(texts_), len(self.classes)))
        count = np.zeros(len(texts_))
        for owner, found in buckets_of(texts_, self.grams):
            count += np.bincount(owner, minlength=len(texts_))
            for k in range(len(self.classes)):
                total[:, k] += np.bincount(owner, self.folded[:, k][found], len(texts_))
        return (total / np.maximum(count, 1)[:, None] + self.bias) * self.sharpness

    def probabilities(self, texts_: list[str]) -> np.ndarray:
        return softmax(self.logits(texts_))


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(
    found: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    grams: Grams,
    dimensions: int = 16,
    epochs: int = 12,
    rate: float = 0.5,
    batch: int = 16,
    least_documents: int = 1,
    seed: int = 7,
) -> BagClassifier:
    """Fit embeddings and softmax jointly by stochastic gradient descent, then the sharpness.

    One row in eight is held back for the calibration of scores. Steps are scaled per value by
    the gradients seen there so far, so that n-grams of rare words learn as fast as common ones.
    N-grams of fewer than ``least_documents`` documents keep a zero vector: they could only
    memorise the documents they stand in.
    """
    random = np.random.default_rng(seed)
    classes = sorted(set(labels.tolist()))
    target = np.searchsorted(classes, labels)
    order = random.permutation(len(found))
    held, used = (order[: len(order) // 8], order[len(order) // 8 :]) if len(order) >= 80 else (order, order)
    vectors = random.normal(0, 0.1, (grams.buckets, dimensions)).astype(np.float32)
    common = np.zeros(grams.buckets, np.int32)
    for r in used:
        common[found[r][0]] += 1
    vectors[common < least_documents] = 0
    found = [(b[common[b] >= least_documents], s[common[b] >= least_documents]) for b, s in found]
    weights = random.normal(0, 0.3, (dimensions, len(classes))).astype(np.float32)
    bias = np.log((np.bincount(target[used], minlength=len(classes)) + 1.0) / (len(used) + len(classes))).astype(np.float32)
    seen_v, seen_w, seen_b = np.full(grams.buckets, 1e-8, np.float32), np.full_like(weights, 1e-6), np.full_like(bias, 1e-3)
    for epoch in range(epochs):
        pace = rate * (1 - epoch / epochs)
        for start in range(0, len(used), batch):
            rows = used[start : start + batch]
            means = np.stack([found[r][1] @ vectors[found[r][0]] for r in rows])
            error = softmax(means @ weights + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error = (error / len(rows)).astype(np.float32)
            back = error @ weights.T
            step = means.T @ error
            seen_w += step * step
            weights -= pace * 0.2 * step / np.sqrt(seen_w)
            seen_b += error.sum(0) ** 2
            bias -= pace * 0.1 * error.sum(0) / np.sqrt(seen_b)
            for r, gradient in zip(rows, back):
                buckets, shares = found[r]
                size = shares * np.sqrt((gradient * gradient).mean())
                seen_v[buckets] += size * size
                vectors[buckets] -= (pace * 0.2 * shares / np.sqrt(seen_v[buckets]))[:, None] * gradient
        random.shuffle(used)
    model = BagClassifier(grams, classes, vectors @ weights, bias)
    logits = np.stack([found[r][1] @ model.folded[found[r][0]] for r in held]) + bias if len(held) else np.zeros((0, len(classes)))
    model.sharpness = sharpness(logits, target[held])
    return model


def sharpness(logits: np.ndarray, target: np.ndarray) -> float:
    """The factor on the logits that makes held-back labels likeliest."""
    if not len(target):
        return 1.0
    tried = np.geomspace(0.1, 4, 38)
    losses = [-np.log(softmax(logits * t)[np.arange(len(target)), target] + 1e-9).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def scored(docs: DataFrame, schema: str, score) -> DataFrame:
    """Apply ``score`` (texts to columns) to every whole text; doc_id comes first in the result."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for run_of_texts in text_runs(batch.column(1), 1 << 18):
                columns = [pa.array(c) for c in score(run_of_texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(run_of_texts)), *columns], names=names)
                at += len(run_of_texts)

    return texts(docs).mapInArrow(run, schema)
