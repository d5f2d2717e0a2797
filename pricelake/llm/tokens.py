"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

WORD_END = "</w>"
PUNCTUATION = ".,:;!?#$%&*|"  # always parted from letters before it, unlike an apostrophe
LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"  # one code point each in any normal form, and simple to lower-case
TOGETHER = 200  # words that are encoded in one call


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes follow from code point 256 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden) if b != 32}


class WordTokenizer:
    """A word-level BPE tokenizer that remembers the ids of words it has met.

    Such a tokenizer splits at white space, drops it and marks each word's last piece, so a
    text's ids are those of its space-separated stretches in turn. Texts are split only at the
    space and the line feed; the tokenizer itself sees everything else, other white space
    included. Words of Latin letters skip its normalisation, which they don't need, and are
    encoded many at a time and told apart by the word ends.

    Known words are kept in Arrow and NumPy arrays, about 25 bytes each.
    """

    def __init__(self, path: str, end_id: int, remember: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.byte_letters = byte_letters()
        self.end = np.uint32(end_id).astype("<u4").tobytes()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for piece, i in vocabulary.items() if piece.endswith(WORD_END)]] = True
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([""], pa.large_string())  # words and the punctuation after them
        self.sizes, self.ids = np.zeros(1, np.int32), np.zeros(0, "<u4")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids and the end id, as little-endian unsigned 32-bit integers."""
        stretches = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        coded = stretches.flatten().dictionary_encode()
        parts = pa.chunked_array(self._parted(coded.dictionary)).combine_chunks().dictionary_encode()
        # first the distinct stretches from their parts, then the texts from their stretches
        order = self._places(parts.dictionary)[parts.indices.to_numpy().reshape(2, -1).T.ravel()]
        ids, sizes = _gathered(self.ids, self.sizes, order), self.sizes[order].reshape(-1, 2).sum(axis=1)
        order = coded.indices.to_numpy()
        ids = _gathered(ids, sizes, order)
        edges = np.concatenate(([0], np.cumsum(sizes[order])))[stretches.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() + self.end for a, b in zip(edges, edges[1:])]

    def _parted(self, stretches: pa.Array) -> list[pa.Array]:
        """Each stretch as a word and one punctuation mark after it, or whole and an empty text."""
        words = pc.utf8_rtrim(stretches, PUNCTUATION)
        marks = pc.subtract(pc.utf8_length(stretches), pc.utf8_length(words))
        letters = pc.match_substring_regex(words, LETTERS)
        parted = pc.and_(pc.equal(marks, 1), pc.or_(letters, pc.equal(words, "")))
        words = pc.if_else(parted, words, stretches)
        lower = pc.if_else(pc.and_(letters, pc.or_(parted, pc.equal(marks, 0))), pc.utf8_lower(words), words)
        return [lower, pc.if_else(parted, pc.utf8_slice_codeunits(stretches, -1), "")]

    def _places(self, parts: pa.Array) -> np.ndarray:
        """Where each part stands among the known words, once the new ones are encoded."""
        if len(self.words) > self.remember:
            self._forget()
        found = pc.index_in(parts, value_set=self.words)
        new = found.is_null()
        places = found.fill_null(0).to_numpy().astype(np.int64)
        fresh = parts.filter(new)
        if len(fresh):
            letters = pc.match_substring_regex(fresh, LETTERS)
            first = len(self.words)
            for some, encoded in ((fresh.filter(letters), self._encode_letters), (fresh.filter(pc.invert(letters)), self._encode_each)):
                ids, sizes = encoded(some.to_pylist())
                self.words = pa.concat_arrays([self.words, some])
                self.ids, self.sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes))
            letters, at = letters.to_numpy(zero_copy_only=False), np.empty(len(fresh), np.int64)
            at[letters], at[~letters] = np.arange(letters.sum()), letters.sum() + np.arange((~letters).sum())
            places[new.to_numpy(zero_copy_only=False)] = first + at
        return places

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], "<u4"), np.array([len(ids) for ids in found], np.int32)

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        runs = [" ".join(words[start : start + TOGETHER]) for start in range(0, len(words), TOGETHER)]
        runs = [r if r.isascii() else r.encode().decode("latin-1").translate(self.byte_letters) for r in runs]
        ids = np.array([i for e in self.plain.encode_batch_fast(runs, add_special_tokens=False) for i in e.ids], "<u4")
        return ids, np.diff(np.flatnonzero(self.closes[ids]), prepend=-1).astype(np.int32)


def _gathered(ids: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Runs of ``ids``, which follow each other with these sizes, in a new order."""
    lengths = sizes[order]
    shift = (np.cumsum(sizes) - sizes)[order] - (np.cumsum(lengths) - lengths)
    return ids[np.repeat(shift, lengths) + np.arange(lengths.sum())]


@cache
def word_tokenizer(path: str, end_id: int) -> WordTokenizer:
    """One tokenizer for all tasks that a worker process runs in turn, with the words it knows."""
    return WordTokenizer(path, end_id)
