"""Benchmark passages in a corpus, verbatim or lightly edited, by the q-gram lemma.

A passage of m characters with up to e edits keeps at least m - q + 1 - q * e of its q-grams, and
keeps them near one diagonal: the distance between a q-gram's place in the document and in the
passage shifts by one per inserted or deleted character. Shared q-grams are counted in overlapping
bands of diagonals; only the parts of a text around bands that reach that bound are aligned. Long
texts are searched in overlapping pieces. Passages too short for a single edit are looked for word
for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.tables import text_runs, texts

EDITS = 0.1  # edits allowed per character of a passage
Q, SHORT_Q = 8, 5  # bytes in a q-gram, small enough for the bound to be positive at every length
SHORT = 32  # bytes in plain form below which a passage needs the shorter q-grams
PIECE = 1 << 18  # bytes of a text that are searched at once
MEETINGS = 1 << 21  # shared q-grams of a piece, at most, unless it is short already
CROWDED = 32  # shared q-grams for each byte of a piece that only repetitive texts and passages reach
BLOCK_CHARS = 4_000_000  # benchmark characters looked for in one pass over the corpus
SCHEMA = "doc_id long, item_id long, edits int, passage_chars int, start long, end long"
_APART = re.compile(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
# UTF-8 of characters that stand without spaces: South-East Asian and CJK scripts, and punctuation beyond ASCII
_ALONE = rb"\xc2[\xa0-\xbf]|\xe0[\xb8-\xbb].|\xe1[\x80-\x82\x9e\x9f].|\xe2[\x80\x81].|[\xe3-\xe9]..|\xef[\xa4-\xab\xbc-\xbf].|\xf0[\xa0-\xbf].."
_WORDS = re.compile(rb"%b|(?:(?!%b)[^ ])+" % (_ALONE, _ALONE), re.DOTALL)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def plain(text: str) -> bytes:
    """Lower case, with one space for every run of ASCII characters that aren't letters or digits."""
    return _APART.sub(b" ", text.lower().encode()).strip()


def grams(text: bytes, q: int) -> np.ndarray:
    """The q-gram at each place as one number: its bytes, of which there are eight at most."""
    if len(text) < q:
        return np.zeros(0, np.uint64)
    padded = np.frombuffer(text + bytes(8), np.uint8)
    found = np.lib.stride_tricks.as_strided(padded, (len(text) - q + 1, 8), (1, 1)).copy().view("<u8").ravel()
    return found & np.uint64((1 << 8 * q) - 1)


def edits_within(passage: bytes, text: bytes, most: int) -> tuple[int, int] | None:
    """Fewest edits that turn the passage into some part of the text, and where that part ends.

    None if it takes more than ``most``. Rows run along the text, vectorised; insertions within a
    row are settled by a running minimum.
    """
    if text.find(passage) >= 0:
        return 0, text.find(passage) + len(passage)
    letters, places = np.frombuffer(text, np.uint8), np.arange(len(text) + 1, dtype=np.int32)
    row = np.zeros(len(text) + 1, np.int32)  # the part may start anywhere
    for i, letter in enumerate(passage, 1):
        new = np.minimum(row + 1, np.concatenate((np.array([i], np.int32), row[:-1] + (letters != letter))))
        row = np.minimum.accumulate(new - places) + places
        if row.min() > most:
            return None
    end = int(row.argmin())
    return (int(row[end]), end) if row[end] <= most else None


@dataclass
class Passages:
    """Passages of one block and the places of their q-grams, sorted for lookup."""

    ids: list[int]
    passages: list[bytes]
    rate: float = EDITS
    q: int = Q
    gram: np.ndarray = field(init=False)
    item: np.ndarray = field(init=False)
    place: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        found = [grams(p, self.q) for p in self.passages]
        gram = np.concatenate(found or [np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(found)), [len(g) for g in found])
        place = np.concatenate([np.arange(len(g)) for g in found] or [np.zeros(0, np.int64)])
        order = np.argsort(gram, kind="stable")
        self.gram, self.item, self.place = gram[order], item[order], place[order]
        self.most = np.array([int(len(p) * self.rate) for p in self.passages])
        lengths = np.array([len(p) for p in self.passages])
        self.longest = int(lengths.max(initial=1))
        self.reach = self.longest + int(self.most.max(initial=0))  # bytes of a text that a match can take
        self.least = np.maximum(lengths - self.q + 1 - self.q * self.most, 1)
        self.bits = 22
        self.seen = np.zeros(1 << self.bits, bool)  # a quick test that most places fail
        self.seen[self._slot(self.gram)] = True

    def _slot(self, gram: np.ndarray) -> np.ndarray:
        return (gram * _MIX) >> np.uint64(64 - self.bits)

    def parts(self, text: bytes, low: int, high: int) -> Iterator[tuple[int, int, int]]:
        """(passage, start, end) of parts of ``text[low:high]`` that share enough q-grams with a passage."""
        gram = grams(text[low:high], self.q)
        at = np.flatnonzero(self.seen[self._slot(gram)])
        first, last = (np.searchsorted(self.gram, gram[at], side=s) for s in ("left", "right"))
        count = last - first
        if count.sum() > CROWDED * (high - low):  # counting bands would take longer than aligning all of it
            edges = np.zeros(len(self.gram) + 1, np.int64)
            edges[np.unique(first[count > 0])] += 1
            edges[np.unique(last[count > 0])] -= 1
            met = np.bincount(self.item[np.cumsum(edges[:-1]) > 0], minlength=len(self.least))
            yield from ((i, low, high) for i in np.flatnonzero(met >= self.least).tolist())
            return
        if count.sum() > MEETINGS and high - low > 4 * self.reach:  # repetitive: halves that overlap by a match
            middle = (low + high) // 2
            yield from self.parts(text, low, middle + self.reach)
            yield from self.parts(text, middle, high)
            return
        at, first, count = at[count > 0], first[count > 0], count[count > 0]
        if not len(at):
            return
        entry = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        at = np.repeat(at, count)
        # no band of a passage can share more q-grams than the whole piece does
        enough = np.bincount(self.item[entry], minlength=len(self.least)) >= self.least
        if not enough.any():
            return
        wanted = enough[self.item[entry]]
        entry, at = entry[wanted], at[wanted]
        item, diagonal = self.item[entry], at - self.place[entry] + self.longest
        # bands are twice as wide as the edits may shift a diagonal and overlap by half
        width = self.most[item] + 1
        keys = np.concatenate([item << 40 | (diagonal // width + half) for half in (0, 1)])
        places = np.concatenate((self.place[entry], self.place[entry]))
        band, member = np.unique(keys, return_inverse=True)
        # a passage's q-gram counts once in a band, however often the text repeats it
        shared = np.bincount(np.unique(member * self.longest + places) // self.longest, minlength=len(band))
        item, start, end = -1, 0, 0
        for key in band[shared >= self.least[band >> 40]].tolist():
            i, step = key >> 40, key & ((1 << 40) - 1)
            most = int(self.most[i])
            first = low + (step - 1) * (most + 1) - self.longest - most
            after = low + (step + 1) * (most + 1) - self.longest + len(self.passages[i]) + most
            if i == item and first <= end:
                end = after  # neighbouring bands are aligned together
                continue
            if item >= 0:
                yield item, max(start, 0), end
            item, start, end = i, first, after
        if item >= 0:
            yield item, max(start, 0), end

    def search(self, text: bytes) -> list[tuple[int, int, int, int, int]]:
        """(item id, edits, passage length, start, end) of the best match of each passage found."""
        best: dict[int, tuple[int, int]] = {}
        for low in range(0, len(text) if self.passages else 0, PIECE):
            for i, start, end in self.parts(text, low, min(len(text), low + PIECE + self.reach)):
                most = best[i][0] - 1 if i in best else int(self.most[i])
                found = edits_within(self.passages[i], text[start:end], most) if most >= 0 else None
                if found:
                    best[i] = found[0], start + found[1]
        return [(self.ids[i], e, len(self.passages[i]), max(0, end - len(self.passages[i])), end) for i, (e, end) in sorted(best.items())]


class ShortPassages:
    """Passages too short for an edit, found where they stand as whole words."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        self.ids: dict[bytes, list[int]] = {}
        self.sizes: dict[bytes, set[int]] = {}  # of the passages that begin with a word
        for item_id, passage in rows:
            if word := _WORDS.match(passage):
                self.ids.setdefault(passage, []).append(item_id)
                self.sizes.setdefault(word[0], set()).add(len(passage))

    def search(self, text: bytes) -> list[tuple[int, int, int, int, int]]:
        """Like ``Passages.search``, with the first place of each passage."""
        if not self.ids:
            return []
        first: dict[bytes, int] = {}
        words = [m.span() for m in _WORDS.finditer(text)]
        ends = {end for _, end in words}
        for start, end in words:
            for size in self.sizes.get(text[start:end], ()):
                if start + size in ends and text[start : start + size] in self.ids:
                    first.setdefault(text[start : start + size], start)
        return [(i, 0, len(p), start, start + len(p)) for p, start in first.items() for i in self.ids[p]]


def leaked_passages(docs: DataFrame, benchmark: DataFrame, rate: float = EDITS) -> DataFrame:
    """Each benchmark passage that a document holds within ``rate`` edits per character.

    Returns doc_id, item_id, edits, passage_chars and the place (start, end) in the document's plain
    form. Case, punctuation and white space don't count. Passages too short for an edit match only as
    whole words. Null texts and passages without a letter or digit match nothing; of rows repeating an
    item_id each is looked for. The benchmark is searched in blocks of bounded size, one pass over the
    corpus each.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for number in range(blocks):
        rows = sorted((r["item_id"], plain(r["text"])) for r in items.where(block == number).distinct().collect())
        edited = [r for r in rows if int(len(r[1]) * rate)]
        kinds = [(Q, [r for r in edited if len(r[1]) >= SHORT]), (SHORT_Q, [r for r in edited if len(r[1]) < SHORT])]
        searches = [Passages([r[0] for r in some], [r[1] for r in some], rate, q) for q, some in kinds if some]
        searches.append(ShortPassages([r for r in rows if not int(len(r[1]) * rate)]))
        here = texts(docs).mapInArrow(_searched(searches), SCHEMA)
        found = here if found is None else found.unionByName(here)
    return found


def _searched(searches: list[Passages | ShortPassages]):
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    kinds = [pa.int32() if c.endswith(" int") else pa.int64() for c in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at, rows = batch.column(0).to_pylist(), 0, []
            for some in text_runs(batch.column(1)):
                for text in some:
                    folded = plain(text)
                    rows += [(ids[at], *found) for search in searches for found in search.search(folded)]
                    at += 1
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return run
