"""Classifiers, token files, packing and vector search on small made-up rows, odd ones included."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelake.llm import languages, packing, quality, toxicity
from pricelake.llm.packing import pack
from pricelake.llm.token_files import read_token_files, token_checksums, write_token_files
from pricelake.llm.vectors import nearest
from pricelake.session import new_run_dir

TEXTS = ["The thing, it's 12 DON'T!", None, "", "a.. b.,\tc\x1cd <|endoftext|>", "ΑΣ é straße 日本", "word " * 9000, "The thing, it's 12 DON'T!"]


@pytest.fixture(scope="module")
def expected():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Tokenizer.from_file(path)
    return path, {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}


def test_token_files_round_trip(spark, expected):
    path, ids = expected
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    folder = f"{new_run_dir(spark, 'test-tokens')}/files"
    write_token_files(docs, folder, path, 2)
    rows = sorted(read_token_files(spark, folder).collect())
    assert [r["ids"] for r in rows] == [ids[i] for i in range(len(TEXTS))]
    assert [r["start"] for r in rows] == [sum(len(ids[k]) for k in range(i)) for i in range(len(TEXTS))]
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_checksums(spark, folder).collect()}
    assert sums == {i: zlib.crc32(np.array(v, "<u4").tobytes()) for i, v in ids.items()}


def test_packing_places_every_token_once(spark, expected):
    path, ids = expected
    rows = pack(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), path, 2, window=1024).collect()
    pieces = sorted((r["doc_id"], r["start"], r["length"]) for r in rows)
    for i, tokens in ids.items():
        mine = [(s, n) for d, s, n in pieces if d == i]
        assert [s for s, _ in mine] == [sum(n for _, n in mine[:k]) for k in range(len(mine))]
        assert sum(n for _, n in mine) == len(tokens)
    for sequence in {r["sequence_id"] for r in rows}:
        size = sum(r["length"] for r in rows if r["sequence_id"] == sequence)
        assert size <= 1024 and size & (size - 1) == 0


def test_alike_documents_share_a_shard_in_a_large_corpus(spark, expected, monkeypatch):
    """Pairs of equal texts among 3,000 that all have the same rarest term."""
    monkeypatch.setattr(packing, "SHARD", 20_000)
    monkeypatch.setattr(packing, "RANGE", 15_000, raising=False)
    picker, words = random.Random(4), "river stone cloud market garden window silver forest summer bridge letter engine".split()
    texts = [" ".join(picker.choices(words, [picker.random() ** 4 for _ in words], k=30)) + " zebra" for _ in range(1500)]
    docs = spark.createDataFrame([(i, texts[i % 1500]) for i in range(3000)], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # sequence ids then tell tasks apart
    try:
        rows = pack(docs, expected[0], 2, window=256).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["length"] for r in rows) == sum(r["doc_tokens"] for r in rows if r["start"] == 0)
    shard = {r["doc_id"]: r["sequence_id"] >> 32 for r in rows}
    assert len(set(shard.values())) > 4
    assert sum(shard[i] == shard[i + 1500] for i in range(1500)) > 1450


def test_neighbours_equal_brute_force_over_all_terms():
    picker = np.random.default_rng(5)
    docs = [(picker.random(size) ** 2 * 300).astype("<u2") for size in picker.integers(20, 200, 60)]
    idf = np.linspace(0.1, 6, 300).astype(np.float32)
    index, mean = packing.ShardIndex(docs, idf), np.mean([len(d) for d in docs])
    for seed in range(60):
        score = np.zeros(60)
        for other, doc in enumerate(docs):
            for term in set(docs[seed].tolist()) if other != seed else ():
                count = (doc == term).sum()
                score[other] += idf[term] * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(doc) / mean))
        found = index.neighbours(seed, np.arange(60) == seed)
        assert sorted(found) == np.flatnonzero(score).tolist()
        assert np.allclose(score[found], np.sort(score[score > 0])[::-1], rtol=1e-4)


def test_nearest_equals_brute_force_with_ties_and_odd_vectors(spark):
    picker = np.random.default_rng(2)
    vectors = picker.normal(size=(120, 8)).astype(np.float32)
    vectors[50:60] = vectors[40]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(200, None), (220, [0.0] * 8), (240, [float("nan")] + [1.0] * 7), (260, [None] + [1.0] * 7), (280, [1.0])]
    found = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", k=15).collect()
    exact = vectors.astype(float)
    for query in range(0, 120, 20):
        score = (exact * exact[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(120), -score)).tolist() if i != query][:15]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == best
    assert {r["query_id"] for r in found} == set(range(0, 120, 20))


def test_classifiers_tell_made_up_classes_apart(spark):
    picker, rows = random.Random(3), []
    for i in range(160):
        kind = i % 2
        words = [picker.choice(("lorba", "tindo", "messu") if kind else ("krech", "wumpf", "zisch")) for _ in range(60)]
        rows.append((i, " ".join(words), "aa" if kind else "bb", kind))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, mark int")
    asked = docs.select("doc_id", "text").union(spark.createDataFrame([(900, None), (901, "12 !"), (902, "")], "doc_id long, text string"))
    named = {r["doc_id"]: r for r in languages.identify(asked, languages.fit(docs)).collect()}
    assert all(named[i]["lang_pred"] == lang for i, _, lang, _ in rows)
    assert all(named[i]["lang_pred"] == "und" and not named[i]["accepted"] for i in (900, 901, 902))
    for model in (toxicity, quality):
        scores = {r["doc_id"]: r["score"] for r in model.score(asked, model.fit(docs, "mark")).collect()}
        assert all((scores[i] >= 0.5) == (kind == 1) for i, _, _, kind in rows)
        assert 0 <= scores[900] <= 1 and len(scores) == 163
        assert model.fit(docs.where("mark = 1"), "mark") is None


def test_quality_trains_on_all_passages_of_long_texts(spark, monkeypatch):
    texts = [" ".join(str(i * k) for i in range(20_000)) for k in (1, 7)]
    seen = []
    monkeypatch.setattr(quality, "train", lambda bags, labels: seen.extend(bags))
    quality.fit(spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, mark int"), "mark")
    assert [len(bag) for bag in seen] == [len(quality.passages(t)) for t in texts]
