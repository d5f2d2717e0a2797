"""Corpus jobs and pipeline stages over small written tables; all texts are made up for the tests."""

import hashlib
import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from pricelake.llm import jobs
from pricelake.session import new_run_dir

SOUNDS = {"aa": "lo ba tin do mes su".split(), "bb": "krech wumpf zisch grott schn pfau".split()}
PASSAGE = "which of these seven rivers carries the most water past the old stone bridge in spring"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _kept int, component_id string, spans string"


def prose(seed: int, lang: str, count: int) -> str:
    picker = random.Random(seed)
    return " ".join("".join(picker.choices(SOUNDS[lang], k=3)) for _ in range(count))


def documents():
    """Texts in two made-up languages: copies, a shared stretch, a benchmark passage, empty and null ones."""
    shared = prose(999, "aa", 60)
    texts = [(prose(i, lang, 80), lang) for i in range(60) for lang in ("aa", "bb")]
    texts += [(texts[4][0], "aa"), (texts[4][0].upper(), None), (None, "aa"), ("", "bb"), ("12 !", None)]
    texts += [(prose(500 + i, "aa", 50) + " " + shared + " " + prose(600 + i, "aa", 50), "aa") for i in range(3)]
    texts += [(prose(700, "aa", 60) + " " + PASSAGE + " " + prose(701, "aa", 60), "aa")]
    return [(i, text, lang, "web", None if text is None else len(text)) for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def tables(spark, rows):
    return written(spark, rows)


def written(spark, rows) -> str:
    folder = new_run_dir(spark, "test-tables")
    spark.createDataFrame([(*r, 1, "x", None) for r in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    marks = [(r[0], int(r[2] == "aa"), int(r[2] == "bb")) for r in rows if r[2]]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, PASSAGE), (2, None), (3, "")] if rows else []
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def digest(units, gone, joint=b"") -> tuple[int, int, str]:
    return len(units), sum(gone), hashlib.sha256(joint.join(u for u, g in zip(units, gone) if not g)).hexdigest()


def test_repeated_strings_report(spark, tables, rows):
    found = {r.doc_id: r for r in jobs.repeated_strings_removed(spark, tables).collect()}
    data, starts = {r[0]: (r[1] or "").encode() for r in rows}, Counter()
    for text in data.values():
        starts.update(text[i : i + 400] for i in range(len(text) - 399))
    assert found.keys() == data.keys()
    for i, text in data.items():
        gone = [False] * len(text)
        for at in range(len(text) - 399):
            if starts[text[at : at + 400]] > 1:
                gone[at : at + 400] = [True] * 400
        runs = sum(g and not before for before, g in zip([False, *gone], gone))
        n_bytes, n_removed, sha = digest([text[k : k + 1] for k in range(len(text))], gone)
        assert found[i][1:5] == (n_bytes, n_removed, runs, sha)
    assert any(r.n_removed for r in found.values())


def test_repeated_passages_report(spark, tables, rows):
    found = {r.doc_id: r for r in jobs.repeated_passages_removed(spark, tables).collect()}
    first, words = {}, {r[0]: (r[1] or "").encode().split() for r in rows}
    for i, text in words.items():
        for at in range(len(text) - 49):
            first.setdefault(tuple(text[at : at + 50]), i)
    for i, text in words.items():
        gone = [False] * len(text)
        for at in range(len(text) - 49):
            if first[tuple(text[at : at + 50])] < i:
                gone[at : at + 50] = [True] * 50
        assert found[i][1:4] == digest(text, gone, b" ")
    assert any(r.n_removed for r in found.values())


def test_near_duplicate_report(spark, tables, rows):
    found = {r.doc_id: r for r in jobs.near_duplicate_documents(spark, tables).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in found.items()}
    assert len(found) == len(rows) and all(len(r.fingerprint) == 16 for r in found.values())
    reach = {i: i for i in prints}
    for _ in prints:  # the smallest doc_id travels along links until nothing changes
        step = {i: min(reach[k] for k in prints if (prints[i] ^ prints[k]).bit_count() <= 4) for i in prints}
        if step == reach:
            break
        reach = step
    assert {i: r.component_id for i, r in found.items()} == reach


@pytest.mark.parametrize("job, edge, label", [("document_quality", 0.3, "aa"), ("document_toxicity", 0.5, "bb")])
def test_scored_documents(spark, tables, rows, job, edge, label):
    found = {r.doc_id: r for r in getattr(jobs, job)(spark, tables).collect()}
    assert len(found) == len(rows)
    for i, text, lang, *_ in rows:
        r = found[i]
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= edge)
        if text and lang:
            assert r.predicted == (lang == label), i


def test_language_report(spark, tables, rows):
    found = {r.doc_id: r for r in jobs.document_languages(spark, tables).collect()}
    for i, text, lang, *_ in rows:
        assert found[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        letters = any(c.isalpha() for c in text or "")
        assert found[i].lang_pred == ("und" if not letters else lang or "aa")


def test_pipeline_stages_drop_and_cut_what_they_should(spark, tables, rows):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    by_id = {r[0]: r[1] for r in rows}
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = jobs.stored(stage(spark, docs, tables), "stage")
        assert docs.columns == columns
        left.append({r.doc_id: r.text for r in docs.collect()})
    known, once, cut, clean = left
    assert by_id.keys() - known.keys() == {i for i, t in by_id.items() if not any(c.isalpha() for c in t or "")}
    assert known.keys() - once.keys() == {120, 121}  # a copy and one in capitals; the first text stays
    changed = {i for i in cut if cut[i] != once[i]}
    assert cut.keys() == once.keys() and changed == {125, 126, 127}
    assert all(prose(999, "aa", 60) not in cut[i] for i in changed)
    assert cut.keys() - clean.keys() == {128}
    packed = corpus_pipeline.packed(spark, docs, tables).collect()
    assert {r.doc_id for r in packed} == clean.keys()


def test_pipeline_cuts_repeated_words_and_long_strings(spark, tables):
    """Sixty short words and one long word are cut wherever they stand.

    49 words that repeat stay, and so do texts that repeat a benchmark passage, for the next stage to drop.
    """
    picker = random.Random(5)
    short, few = (" ".join("".join(picker.choices("abcdefgh", k=4)) for _ in range(n)) for n in (60, 49))
    word = "".join(picker.choices("abcdefgh", k=450))
    assert len(short) < 400
    texts = [f"One {short}\nlast  line.", f"Two\t{short.replace(' ', '  ', 1)} é", f"{word} three", f"Four {word}", f"Five {few} 5", f"Six {few} 6", None]
    texts += [f"{number} {few} {PASSAGE} end {number}" for number in ("Seven", "Eight")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.long_repeats_cut(spark, docs, tables).collect()}
    left = ["One \nlast  line.", "Two\t é", " three", "Four ", *texts[4:]]
    assert found == {i: (t, len(t or "")) for i, t in enumerate(left)}


def test_empty_tables(spark):
    """No documents, labels or benchmark items: each job and the pipeline return no rows."""
    empty = written(spark, [])
    for job in (
        jobs.repeated_strings_removed, jobs.near_duplicate_documents, jobs.document_quality, jobs.document_languages,
        jobs.benchmark_leaks, jobs.document_secrets, jobs.ranked_documents, corpus_pipeline.run,
    ):
        assert job(spark, empty).count() == 0, job.__name__
