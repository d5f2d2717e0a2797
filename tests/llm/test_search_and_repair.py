"""Ranked search, conversation repair and secret scans against plain versions on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from pricelake.llm import conversations, ranking, secrets

WORDS = [a + b for a in "ba ke li mo nu pra é 7".split() for b in "ton ver sil DA gu".split()]


def prose(seed: int, count: int) -> str:
    picker = random.Random(seed)
    return " ".join(picker.choice(WORDS[: picker.randint(3, len(WORDS))]) for _ in range(count))


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, queries, k):
    held = {i: plain_terms(t) for i, t in docs}
    held = {i: t for i, t in held.items() if t}
    N, L = len(held), sum(map(len, held.values()))
    df = Counter(t for words in held.values() for t in set(words))
    found = {}
    for item, text in queries:
        scores = []
        for i, words in held.items():
            tf, m = Counter(words), 75 + (25 * len(words) * N) // L
            scores.append((sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * ((10**9 * tf[t]) // (1000 * tf[t] + 12 * m)) for t in plain_terms(text)), -i))
        best = sorted((s for s in scores if s[0] > 0), reverse=True)[:k]
        found |= {(item, rank): (-i, score) for rank, (score, i) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("leaf, cells, block", [(32, 1 << 23, 500), (2, 3000, 3)])
def test_search_matches_brute_force(spark, monkeypatch, leaf, cells, block):
    """Copies tie; small trees and blocks of queries give the same ranks."""
    monkeypatch.setattr(ranking, "LEAF", leaf)
    monkeypatch.setattr(ranking, "CELLS", cells)
    monkeypatch.setattr(ranking, "QUERY_BLOCK", block)
    docs = [(i, prose(i % 150, 1 + (i * 7) % 90)) for i in range(220)] + [(900, None), (901, ""), (902, "?! \n"), (903, "É é 7TON, ton_ton"), (904, "kever " * 3000)]
    queries = [(i, prose(1000 + i, 12)) for i in range(8)] + [(50, None), (51, "--"), (52, "é É 7ton KEVER kever"), (53, "unknown words")]
    frame = spark.createDataFrame([(i, t, 5, "x") for i, t in docs], "doc_id long, text string, n int, terms string").repartition(3)
    found = ranking.search(frame, spark.createDataFrame(queries + queries[:2], "item_id long, text string"), k=20).collect()
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found} == plain_search(docs, queries, 20)


def test_terms_are_the_same_whatever_the_piece(monkeypatch):
    text = (prose(3, 500) + "\0[x]{y}`z@Z/9:").encode()
    whole = [t for piece in ranking.terms(text) for t in piece]
    monkeypatch.setattr(ranking, "PIECE", 7)
    assert [t for piece in ranking.terms(text) for t in piece] == whole == [t.encode() for t in plain_terms(text.decode())]


def test_search_of_empty_tables(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.search(docs, queries).collect() == []
    assert ranking.search(queries.toDF("doc_id", "text"), queries.limit(0)).collect() == []


def plain_repair(turns):
    """The cheapest well-formed outcome by trying every edit, at most two new turns in each gap."""
    best = None
    for plan in product(*([["", "I", "II"]] + [[e + i for e in "KRD" for i in ("", "I", "II")]] * len(turns))):
        audit, cost, roles, at = "".join(plan), 0, "", -1
        for edit in audit:
            if edit == "I":
                cost, roles = cost + 3, roles + "?"
                continue
            at += 1
            role, fault = turns[at]
            if edit == "D":
                cost += 4
            elif fault in "bd":
                break
            else:
                cost, roles = cost + 3 * (edit == "R") + 3 * (fault == "t"), roles + (role if edit == "K" else "?")
        else:
            if re.fullmatch(r"(s?([u?][a?])+)?", roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_cheapest_edits_match_every_plan():
    picker = random.Random(4)
    for size in (0, 1, 2, 3, 4):
        for _ in range(30 if size < 4 else 12):
            turns = [(picker.choice("suuaa-"), picker.choice("---tbd")) for _ in range(size)]
            assert conversations.cheapest_edits("".join(a + b for a, b in turns)) == plain_repair(turns), turns


def test_long_conversations_compare_by_prefix():
    cost, audit = conversations.cheapest_edits("u-" * 3000)
    assert cost == 3 * 1500 and len(audit) >= 3000
    trail, one, other = conversations.Trail(), 0, 0
    letters = "".join(random.Random(1).choice("DIKR") for _ in range(500))
    for letter in letters:
        one = trail.extend(one, letter)
    for letter in letters[:331] + "Z" + letters[332:]:
        other = trail.extend(other, letter)
    assert trail.before(one, other) and not trail.before(other, one)
    assert trail.before(trail.ancestor(one, 80), one) and not trail.before(one, trail.ancestor(one, 80))


def test_repaired_conversations(spark):
    """Made-up chats: a sound one, one with every fault, null fields, a repeated row and no id."""
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.")]
    rows += [(2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "cut"), (2, 4, "assistant", " \n"), (2, None, "robot", None)]
    rows += [(None, 5, "assistant", "Alone.")]
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn long, role string, text string, cost int, audit string")
    report = conversations.repair_report(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (2, 2, 1, 1, 3, 18, "DKDRD")  # no turn, one, its copy, the cut one, the blank one
    assert found[None] == (0, 0, 0, 0, 0, 3, "IK")
    repaired = conversations.repaired_turns(turns, report)
    made = {}
    for r in repaired.collect():
        made.setdefault(r["conv_id"], []).append((r["place"], r["edit"], r["role"], r["text"]))
    assert made[2] == [(1, "K", "user", "One."), (2, "R", "assistant", "cut")]
    assert made[None] == [(1, "I", "user", ""), (2, "K", "assistant", "Alone.")]
    sums = {r["conv_id"]: r["sha256"] for r in conversations.digests(repaired).collect()}
    assert sums[2] == hashlib.sha256(b"user:One.\nassistant:cut").hexdigest()
    assert conversations.repair_report(turns.limit(0)).collect() == []


def made_up_key(picker: random.Random, letters: str, size: int) -> str:
    """Random characters that look like a credential but open nothing."""
    return "".join(picker.choice(letters) for _ in range(size))


def test_rules_keep_their_spans():
    key = "AKIA" + "Q" * 14
    text = f'é PassWord : "abcdefghij/+" token=short {key} x {"0af" * 6} secret=token=abcdefghijkl api_key = \'0123456789abcdef0\''
    found = [(kind, text[start:end]) for start, _, kind, end in secrets.rule_spans(text)]
    assert found == [
        ("assign", 'PassWord : "abcdefghij/+'),
        ("access", key),
        ("hex", "0af" * 6),
        ("assign", "secret=token=abcdefghijkl"),
        ("assign", "api_key = '0123456789abcdef0"),
        ("hex", "0123456789abcdef0"),
    ]
    assert secrets.rule_spans("token: token: abcdefghijkl paſſword=abcdefghijklmn") == []


def test_network_finds_keys_without_a_telltale_word(spark):
    """Half of the made-up keys stand where no rule looks; plain words and addresses stay out."""
    picker = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = []
    for i in range(400):
        words = prose(i, 40).replace(" ", "") if i % 5 == 0 else prose(i, 40)
        cue = f' token = "{made_up_key(picker, letters, 32)}" ' if i % 4 == 0 else f" mail.{i}@example.com.example www.example.com/pages "
        texts.append(words + cue + prose(i + 500, 20))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    net = secrets.fit(secrets.examples(docs))
    hidden = [(1000 + i, f"{prose(i, 9)} {made_up_key(picker, letters, 32)} {prose(i, 5)}") for i in range(60)]
    clean = [(2000 + i, f"{prose(i + 900, 60)} info.{i}@example.com.example") for i in range(60)]
    odd = [(3000, None), (3001, ""), (3002, "token = 'abcdefghijklmnop'"), (3003, "x" * 100_000)]
    found = {r["doc_id"]: r["spans"] for r in secrets.scan(spark.createDataFrame(hidden + clean + odd, "doc_id long, text string"), net).collect()}
    assert len(found) == len(hidden + clean + odd)
    assert np.mean([any(s["kind"] == secrets.LEARNED for s in found[i]) for i, _ in hidden]) >= 0.8
    assert np.mean([bool(found[i]) for i, _ in clean]) <= 0.1
    assert found[3000] == found[3001] == [] and [s["kind"] for s in found[3002]] == ["assign"]
    assert secrets.fit(secrets.examples(docs.limit(0))) is None


def test_long_windows_score_like_short_blocks():
    net = secrets._trained([b"\x01a1b2\x02", b"\x01abcd\x02"] * 20, np.tile([1.0, 0.0], 20), np.random.default_rng(1))
    windows = [b"\x01" + b"ab" * 40 + b"\x02", b"\x01a1\x02", b"\x01" + b"xyz9" * 30 + b"\x02"]
    assert np.array_equal(net._maxima(windows)[0], net._maxima(windows, block=16)[0])
