"""Secret scans: fixed rules, and a character network that finds what the rules don't know.

The rules find assignments of passwords and the like, access keys and long hexadecimal numbers.
Every other run of key characters is a candidate. A convolutional network reads the candidate with
the text around it; a filter's strongest answer anywhere in that window counts. It learns from
labelled findings, and its threshold is set on findings kept aside.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.tables import text_runs

#: What the rules look for. The last group, if any, is the secret itself.
RULES = {
    "assign": re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
SHORTEST = {"assign": 12, "access": 18, "hex": 16}  # characters of the secret
LEARNED = "learned"  # kind of what only the network finds
KINDS = (*RULES, LEARNED)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")

BEFORE, AFTER = 24, 8  # characters around a candidate that the network sees
OPEN, CLOSE = 1, 2  # bytes that mark the candidate in its window
WIDTH, FILTERS = 5, 32
RECALL = 0.95  # of the findings kept aside, at least

SAMPLE_DOCS = 20_000  # documents that labelled findings are drawn from, about
SAMPLE_PER_LABEL = 4_000  # findings of each label, about
LONGEST_EXAMPLE = 400  # bytes of a finding's window in training; scans read all of it

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def rule_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, kind number, kind, end) of what the rules find, in that order, in code points."""
    found = []
    for number, (kind, rule) in enumerate(RULES.items()):
        for match in rule.finditer(text):
            if len(match[rule.groups]) >= SHORTEST[kind]:
                found.append((match.start(), number, kind, match.end()))
    return sorted(found)


def window(text: str, start: int, end: int) -> bytes:
    """A candidate between its marks, with the text around it."""
    parts = (text[max(0, start - BEFORE) : start], chr(OPEN), text[start:end], chr(CLOSE), text[end : end + AFTER])
    return "".join(parts).encode()


@dataclass
class Network:
    """Filters over single characters, a linear answer over their maxima, and a threshold."""

    filters: np.ndarray  # WIDTH x 256 x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    shift: float
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 0.5
    training: bool = False  # also remember where each maximum was

    def scores(self, windows: list[bytes]) -> np.ndarray:
        """The chance that each window holds a secret, over the whole of it."""
        raw = np.maximum(self._maxima(windows)[0], 0) @ self.weights + self.shift
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.offset, -50, 50)))

    def _maxima(self, windows: list[bytes], block: int = 1 << 15) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each window, where it was, and the joined characters."""
        pad = bytes(WIDTH - 1)
        joined = np.frombuffer(pad.join(windows) + pad, np.uint8)
        sizes = np.fromiter((len(w) + WIDTH - 1 for w in windows), np.int64, len(windows))
        owner = np.repeat(np.arange(len(windows)), sizes)
        best = np.full((len(windows), FILTERS), -np.inf, np.float32)
        where = np.zeros((len(windows), FILTERS), np.int64)
        padded = np.concatenate([joined, np.zeros(WIDTH, np.uint8)])
        for start in range(0, len(joined), block):
            size = min(block, len(joined) - start)
            answers = self.bias + sum(self.filters[k][padded[start + k : start + k + size]] for k in range(WIDTH))
            owners = owner[start : start + size]
            edges = np.concatenate(([0], np.flatnonzero(np.diff(owners)) + 1))
            top = np.maximum.reduceat(answers, edges)
            mine = owners[edges]
            better = top > best[mine]
            if self.training:
                for i, (a, b) in enumerate(zip(edges, [*edges[1:], size])):
                    where[mine[i]] = np.where(better[i], start + a + answers[a:b].argmax(axis=0), where[mine[i]])
            best[mine] = np.maximum(best[mine], top)
        return best, where, padded


def examples(docs: DataFrame) -> DataFrame:
    """Labelled findings of documents: ``window`` and ``secret``, a bounded sample by hash.

    What the rules find after a word such as ``password``, or as an access key, is a secret. Other
    candidates are not, but for long hexadecimal numbers, which are left out as doubtful.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column(0)):
                windows, labels = [], []
                for text in texts:
                    known = [(start, end, kind) for start, _, kind, end in rule_spans(text)]
                    for match in CANDIDATE.finditer(text):
                        kinds = {kind for start, end, kind in known if start < match.end() and match.start() < end}
                        if kinds != {"hex"}:
                            windows.append(window(text, *match.span())[:LONGEST_EXAMPLE])
                            labels.append(bool(kinds))
                yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(labels, pa.bool_())], names=["window", "secret"])

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "window binary, secret boolean")


def sampled(docs: DataFrame) -> DataFrame:
    """About SAMPLE_DOCS documents, chosen by a hash of doc_id; all of a smaller table."""
    share = SAMPLE_DOCS / max(1, docs.count())
    return docs.where(F.pmod(F.xxhash64(F.lit("findings"), "doc_id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))


def fit(findings: DataFrame, seed: int = 7) -> Network | None:
    """Learn from labelled findings (window, secret), best stored; None if either label is missing.

    About SAMPLE_PER_LABEL findings of each label are used, chosen by a hash. A secret is also
    shown with other characters of the same kinds and behind other text, so that its shape counts
    and not its spelling or a telltale word alone. A quarter of the findings is kept
    aside: they calibrate the score, and the threshold is the highest that finds RECALL of them.
    """
    counts = {r["secret"]: r["count"] for r in findings.groupBy("secret").count().collect()}
    share = F.when(F.col("secret"), SAMPLE_PER_LABEL / counts.get(True, 1)).otherwise(SAMPLE_PER_LABEL / counts.get(False, 1))
    rows = findings.where(F.pmod(F.xxhash64("window"), F.lit(1 << 30)) < share * (1 << 30)).collect()
    drawn = [sorted(bytes(r["window"]) for r in rows if r["secret"] == label) for label in (False, True)]
    if min(map(len, drawn)) < 4:
        return None
    rng = np.random.default_rng(seed)
    aside = [w[::4] for w in drawn]
    plain, secret = ([w for i, w in enumerate(ws) if i % 4] for ws in drawn)
    copies = max(2, len(plain) // len(secret))
    shown = secret + [_disguised(w, plain, rng) for w in secret for _ in range(copies)]
    net = _trained(plain + shown, np.repeat([0.0, 1.0], [len(plain), len(shown)]), rng)
    held = [aside[0], aside[1] + [_disguised(w, aside[0], rng) for w in aside[1] for _ in range(3)]]
    _calibrate(net, net.scores(held[0]), net.scores(held[1]))
    net.threshold = float(np.quantile(net.scores(held[1]), 1 - RECALL))
    return net


def _disguised(found: bytes, plain: list[bytes], rng: np.random.Generator) -> bytes:
    """A finding with other characters of the same kinds, half of the time after some other text."""
    before, rest = found.split(bytes([OPEN]), 1)
    if rng.random() < 0.5:
        before = plain[rng.integers(len(plain))].split(bytes([OPEN]), 1)[0]
    value, close, after = rest.partition(bytes([CLOSE]))
    chars = np.frombuffer(value, np.uint8).copy()
    for low, high in ((48, 57), (65, 90), (97, 122)):
        mine = (chars >= low) & (chars <= high)
        top = 102 if low == 97 and rng.random() < 0.5 else high  # hexadecimal or any letters
        chars[mine] = rng.integers(low, top + 1, mine.sum())
    return before + bytes([OPEN]) + chars.tobytes() + close + after


def _trained(windows: list[bytes], labels: np.ndarray, rng: np.random.Generator, passes: int = 4, batch: int = 128, rate: float = 0.01) -> Network:
    """Filters and weights by stochastic gradient descent with Adam steps."""
    filters = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    net = Network(filters, np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)
    net.training = True
    values = [net.filters, net.bias, net.weights]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            best, where, joined = net._maxima([windows[i] for i in rows])
            active = np.maximum(best, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ net.weights + net.shift, -50, 50))) - labels[rows]).astype(np.float32) / len(rows)
            back = np.where(best > 0, error[:, None] * net.weights, 0)
            slopes = [np.zeros_like(net.filters), back.sum(axis=0), active.T @ error]
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (joined[where + k], np.arange(FILTERS)), back)
            step += 1
            net.shift -= rate * float(error.sum())
            for value, slope, (first, second) in zip(values, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    net.training = False
    return net


def _calibrate(net: Network, plain: np.ndarray, secret: np.ndarray) -> None:
    """Fit slope and offset so that scores of the findings kept aside are chances."""
    scores = np.clip(np.concatenate([plain, secret]), 1e-9, 1 - 1e-9)
    raw = np.log(scores / (1 - scores))
    labels = np.concatenate([np.full(len(plain), 1 / (len(plain) + 2)), np.full(len(secret), (len(secret) + 1) / (len(secret) + 2))])
    slope, offset = 1.0, 0.0
    for _ in range(200):
        error = 1 / (1 + np.exp(-np.clip(slope * raw + offset, -50, 50))) - labels
        slope, offset = max(0.05, slope - 0.05 * float((error * raw).mean())), offset - 0.5 * float(error.mean())
    net.slope, net.offset = slope, offset


def scan(docs: DataFrame, net: Network | None) -> DataFrame:
    """doc_id and ``spans``: kind, start, end (code points, end exclusive) and score, in order.

    Whole texts are read; a null text is empty. What the rules find always stays, with a score of 1.
    The network adds candidates that touch none of it, as kind ``learned``. Without a network only
    the rules count. Other columns are ignored, and rows that repeat a doc_id are scanned apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_runs(batch.column(1)):
                found = [[(s, e, kind, 1.0) for s, _, kind, e in rule_spans(text)] for text in texts]
                if net is not None:
                    _add_learned(texts, found)
                spans = [[{"kind": k, "start": s, "end": e, "score": p} for s, e, k, p in f] for f in found]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(spans, kind)], names=["doc_id", "spans"])
                start += len(texts)

    def _add_learned(texts: list[str], found: list[list]) -> None:
        owners, places, windows = [], [], []
        for i, text in enumerate(texts):
            known = found[i]
            for match in CANDIDATE.finditer(text):
                a, b = match.span()
                if not any(s < b and a < e for s, e, _, _ in known):
                    owners.append(i)
                    places.append((a, b))
                    windows.append(window(text, a, b))
        if windows:
            scores = net.scores(windows)
            for at in np.flatnonzero(scores >= net.threshold).tolist():
                found[owners[at]].append((*places[at], LEARNED, float(scores[at])))
            for i in {owners[at] for at in np.flatnonzero(scores >= net.threshold).tolist()}:
                found[i].sort(key=lambda span: (span[0], KINDS.index(span[2])))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, f"doc_id long, spans {SPANS}")
