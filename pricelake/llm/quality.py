"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages with one label. Every passage is encoded from its distribution of
characters and its repetition; gated attention learns from document labels which passages matter,
and the weighted sum of the encodings is scored. The model is trained in numpy by stochastic
gradient descent with hand-written gradients.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.subwords import scored

PASSAGE = 512  # bytes; every byte of a text lies in one passage
SAMPLE_PER_LABEL = 2_000  # labelled documents of each label that the model is fitted on
HIDDEN, GATE = 24, 12
FEATURES = 256 + 3
SCHEMA = "doc_id long, score double"


def passages(text: str) -> np.ndarray:
    """One row of features per passage: byte shares (square roots) and three signs of repetition."""
    data = np.frombuffer(text.encode() or b" ", np.uint8)
    count = -(-len(data) // PASSAGE)
    owner = np.arange(len(data)) // PASSAGE
    sizes = np.bincount(owner, minlength=count)
    shares = np.bincount(owner * 256 + data, minlength=count * 256).reshape(count, 256) / sizes[:, None]
    out = np.zeros((count, FEATURES), np.float32)
    out[:, :256] = np.sqrt(shares)
    # distinct 6-byte strings among all of the passage: low where words or lines recur
    if len(data) >= 6:
        gram = np.zeros(len(data) - 5, np.uint64)
        for k in range(6):
            gram = gram << np.uint64(8) | data[k : len(data) - 5 + k]
        slots = ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(51)).astype(np.int64)
        seen = np.zeros(count << 13, bool)
        seen[owner[: len(gram)] << 13 | slots] = True
        out[:, 256] = seen.reshape(count, -1).sum(axis=1) / sizes
        whole = np.zeros(1 << 16, bool)
        whole[((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)] = True
        out[:, 257] = whole.sum() / min(len(gram), 1 << 16)
    out[:, 258] = np.log1p(len(data)) / 10
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """encode: tanh(x E + e). gate: softmax of (tanh(h V) * sigmoid(h U)) w. score: z c + d."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (rows - self.mean) / self.spread
        h = np.tanh(x @ w["E"] + w["e"])
        t, g = np.tanh(h @ w["V"]), _sigmoid(h @ w["U"])
        raw = (t * g) @ w["w"]
        a = np.exp(raw - raw.max())
        a /= a.sum()
        z = a @ h
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["c"] + w["d"])}

    def gradients(self, rows: np.ndarray, label: int) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(rows)
        off = f["p"] - label
        dz = off * w["c"]
        da = f["h"] @ dz
        draw = f["a"] * (da - f["a"] @ da)
        dt = draw[:, None] * w["w"] * f["g"] * (1 - f["t"] ** 2)
        dg = draw[:, None] * w["w"] * f["t"] * f["g"] * (1 - f["g"])
        dh = np.outer(f["a"], dz) + dt @ w["V"].T + dg @ w["U"].T
        dx = dh * (1 - f["h"] ** 2)
        return {"E": f["x"].T @ dx, "e": dx.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ dg, "w": (f["t"] * f["g"]).T @ draw, "c": off * f["z"], "d": off}

    def scores(self, texts: list[str]) -> np.ndarray:
        return np.array([float(self.forward(passages(t))["p"]) for t in texts])


def train(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 12, rate: float = 0.01, batch: int = 16, seed: int = 3) -> AttentionModel:
    """Fit the model by stochastic gradient descent with Adam's step sizes."""
    random = np.random.default_rng(seed)
    count = sum(len(b) for b in bags)
    mean = sum(b.sum(axis=0, dtype=np.float64) for b in bags) / count
    spread = np.sqrt(sum(((b - mean) ** 2).sum(axis=0) for b in bags) / count)
    shapes = {"E": (FEATURES, HIDDEN), "e": (HIDDEN,), "V": (HIDDEN, GATE), "U": (HIDDEN, GATE), "w": (GATE,), "c": (HIDDEN,), "d": ()}
    weights = {k: np.asarray(random.normal(0, 1 / np.sqrt(s[0] if s else 1), s)) * (len(s) > 0 and k != "e") for k, s in shapes.items()}
    model = AttentionModel(mean.astype(np.float32), spread.astype(np.float32) + np.float32(0.02), weights)
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(bags))
        for start in range(0, len(order), batch):
            step += 1
            found = [model.gradients(bags[i], labels[i]) for i in order[start : start + batch]]
            for k in weights:
                g = sum(f[k] for f in found) / len(found) + 1e-4 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights[k] = weights[k] - pace * first[k] / (np.sqrt(second[k]) + 1e-8)
    return model


def fit(docs: DataFrame, label: str = "quality") -> AttentionModel | None:
    """Learn a 0/1 label from a sample of at most about SAMPLE_PER_LABEL documents of each.

    Training reads all passages of these. They stay in half precision, about as large as the texts.
    None if the rows have no two labels to tell apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(2):
                found.append(passages(text.as_py() or "").astype("<f2").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], names=["doc_id", "label", "rows"])

    sample = docs.where(F.col(label).isNotNull()).select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"), "text")
    rows = sorted(sample.mapInArrow(run, "doc_id long, label int, rows binary").collect())
    labels = np.array([r[1] for r in rows])
    if len(set(labels.tolist())) < 2:
        return None
    return train([np.frombuffer(r[2], "<f2").reshape(-1, FEATURES) for r in rows], labels)


def score(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """doc_id and the probability of label 1 for every whole text, one row per input row.

    A null text counts as empty, and an empty one as a single blank. Without a model every score
    is 1, so that nothing is taken for poor.
    """
    if model is None:
        return scored(docs, SCHEMA, lambda texts: [np.ones(len(texts))])
    return scored(docs, SCHEMA, lambda texts: [model.scores(texts)])
