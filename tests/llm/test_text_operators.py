"""Corpus operators against brute force on small made-up texts, odd rows included."""

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from pricelake.llm import leaks, repeats, simhash, simple8b
from pricelake.operators.components import connected_components

WORDS = [a + b for a in "ba ke li mo nu pra".split() for b in "ton ver sil da gu me ris".split()]


def prose(seed: int, count: int) -> str:
    picker = random.Random(seed)
    return " ".join(picker.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, periodic, short, empty and null texts."""
    shared, base = prose(1, 90), prose(2, 150)
    texts = [base, base, base + " more", prose(3, 60) + " " + shared + " " + prose(4, 40), shared, "ab " * 300, "x" * 900, "", None, "one", " \n\t "]
    texts += [prose(5, 30) + "\n" + shared, "ab " * 250 + prose(6, 80), "é" * 250 + prose(7, 10), prose(8, 64), prose(9, 70), base.replace("baton", "kever", 2)]
    texts += [prose(20 + i, 58 + i) for i in range(12)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Extra columns named like ones that the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "f", None) for i, t in rows], "doc_id long, text string, size int, fp string, low int").repartition(3)


def test_long_strings_match_brute_force(docs, rows):
    window, starts = repeats.LONG_STRINGS.window, Counter()
    data = {i: (t or "").encode() for i, t in rows}
    for text in data.values():
        starts.update(text[i : i + window] for i in range(len(text) - window + 1))
    found = {r["doc_id"]: r for r in repeats.without_repeats(docs, repeats.LONG_STRINGS).collect()}
    assert found.keys() == data.keys()
    for i, text in data.items():
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - window + 1):
            if starts[text[at : at + window]] > 1:
                gone[at : at + window] = True
        assert found[i]["n_units"] == len(text)
        assert bytes(found[i]["kept"]) == np.frombuffer(text, np.uint8)[~gone].tobytes(), i


def test_word_passages_match_brute_force(docs, rows):
    window, first = repeats.WORD_PASSAGES.window, defaultdict(lambda: 1 << 60)
    words = {i: (t or "").encode().split() for i, t in rows}
    for i, text in words.items():
        for at in range(len(text) - window + 1):
            key = tuple(text[at : at + window])
            first[key] = min(first[key], i)
    found = {r["doc_id"]: r for r in repeats.without_repeats(docs, repeats.WORD_PASSAGES).collect()}
    for i, text in words.items():
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - window + 1):
            if first[tuple(text[at : at + window])] < i:
                gone[at : at + window] = True
        assert bytes(found[i]["kept"]) == b" ".join(w for w, g in zip(text, gone) if not g), i


def test_triggers_cover_every_window_whatever_the_piece(monkeypatch):
    symbols = np.frombuffer((prose(11, 900) + "a" * 2000).encode(), np.uint8)
    whole = repeats.triggers(symbols, repeats.LONG_STRINGS)
    monkeypatch.setattr(repeats, "_PIECE", 700)
    assert np.array_equal(repeats.triggers(symbols, repeats.LONG_STRINGS), whole)
    covered = np.concatenate([np.arange(low, high + 1) for _, low, high in whole])
    assert np.array_equal(covered, np.arange(len(symbols) - repeats.LONG_STRINGS.window + 1))


def plain_fingerprint(text: str, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_match_brute_force(docs, rows):
    prints = {i: plain_fingerprint(t, 4) for i, t in rows}
    label = groups(prints, 4)
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fp"] % (1 << 64), r["component_id"]) for r in found} == {i: (prints[i], label[i]) for i in prints}


@pytest.mark.parametrize("tile", [simhash.TILE, 16])
def test_dense_fingerprints_link_up_in_any_tiling(spark, monkeypatch, tile):
    """A chain of fingerprints up to four bits apart and one far away; small tiles split variants."""
    monkeypatch.setattr(simhash, "TILE", tile)
    picker, prints = random.Random(5), [0x0F0F_1234_5678_9ABC]
    for _ in range(60):
        prints.append(prints[picker.randrange(len(prints))] ^ sum(1 << b for b in picker.sample(range(64), 4)))
    prints.append(prints[0] ^ 0xFFFF_FFFF_0000_0000)
    frame = spark.createDataFrame([(simhash_signed(p),) for p in prints], "fp long")
    joined = connected_components(simhash.linked_fingerprints(frame)).collect()
    assert len({r["component"] for r in joined}) == 1
    assert len(joined) == len(set(prints)) - 2


def simhash_signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)} | {201: 200}
    assert {r["node"]: r["component"] for r in found} == expected


def test_simple8b_round_trip():
    picker = np.random.default_rng(1)
    for bits in (1, 7, 16, 31, 45, 60):
        values = picker.integers(0, 1 << bits, 5000, dtype=np.uint64) >> picker.integers(0, bits, 5000).astype(np.uint64)
        words, offsets = simple8b.encode(values)
        assert np.array_equal(simple8b.decode(words), values)
        assert np.array_equal(simple8b.decode(words[offsets[2] : offsets[3]]), values[2 * simple8b.BLOCK : 3 * simple8b.BLOCK])
    assert len(simple8b.encode(np.zeros(0, np.uint64))[0]) == 0
    with pytest.raises(ValueError):
        simple8b.encode(np.array([1 << 61], np.uint64))


def test_leaks_find_verbatim_and_edited_passages_only(spark):
    passages = [(1, prose(50, 40)), (2, prose(51, 25)), (3, None), (4, "too short")]
    edited = passages[0][1].replace("ton", "tan", 3).upper()
    texts = [prose(60, 100) + " " + passages[0][1] + ". " + prose(61, 50), edited, prose(62, 300), None, "", prose(63, 9) + "\n" + passages[1][1].replace(" ", " -- ")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = leaks.leaked_passages(docs, spark.createDataFrame(passages, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): r["edits"] for r in found} == {(0, 1): 0, (1, 1): 3, (5, 2): 0}


def test_short_passages_match_as_whole_words(spark):
    passages = [(1, "Who am I?"), (2, "42"), (3, "東京は"), (4, "?!"), (5, "who am i"), (6, "café")]
    texts = ["So, who -- am I now", "who am in 421 cafés", "x 42.", "ここ東京はどこ", "“Café” who am", None, "who who am i"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = leaks.leaked_passages(docs, spark.createDataFrame(passages, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (0, 5), (2, 2), (3, 3), (4, 6), (6, 1), (6, 5)]
    assert all(r["edits"] == 0 and leaks.plain(texts[r["doc_id"]])[r["start"] : r["end"]] == leaks.plain(dict(passages)[r["item_id"]]) for r in found)


def fewest_edits(passage: bytes, text: bytes) -> int:
    """Plain alignment of the passage with any part of the text."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (letter != other)))
        row = new
    return min(row)


def test_every_match_within_the_edits_is_found():
    """Passages of all lengths from 10 to 60 bytes, changed in up to one place more than allowed."""
    picker = random.Random(12)
    for size in range(10, 61):
        passage = leaks.plain(prose(size, 20))[:size].strip().ljust(size, b"x")
        search = leaks.Passages([1], [passage], q=leaks.SHORT_Q if size < leaks.SHORT else leaks.Q)
        for edits in range(size // 10 + 2):
            changed = bytearray(passage)
            for place in sorted(picker.sample(range(size), edits), reverse=True):
                changed[place : place + 1] = picker.choice((b"", b"q", bytes(changed[place : place + 1]) + b"z"))
            text = leaks.plain(prose(size + 500, 30)) + b" " + bytes(changed) + b" " + leaks.plain(prose(size + 900, 9))
            least = fewest_edits(passage, text)
            assert [found[1] for found in search.search(text)] == ([least] if least <= size // 10 else []), (size, edits)


def test_long_repetitive_texts_take_little_memory():
    """A megabyte of one word, against a passage that repeats it and one that nearly does."""
    passages = [b"kever " * 60, b"kever " * 30 + b"kiver " * 4 + b"kever " * 30, b"baton " * 50]
    search = leaks.Passages([1, 2, 3], passages)
    text = b"kever " * 170_000
    tracemalloc.start()
    found = search.search(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(f[0], f[1]) for f in found] == [(1, 0), (2, 4)] and peak < 200e6
