"""Odd input of the text operators and the pipeline's stages. All texts are made up for these tests."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from sandflow.llm import archives, language, lines, near_duplicates, toxicity, winnowing
from sandflow.llm.token_files import _tokenizer, spaced_words
from sandflow.session import RELEASE_CONF

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
DOCS = "doc_id long, text string"
NOTICE = "The same notice stands below every single article here"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS + ", lang string")
    assert winnowing.compare_with_edits(docs).count() == 0
    model = language.train_language_model(docs)
    assert language.identify_languages(docs, model).count() == 0
    found = language.identify_languages(spark.createDataFrame([(1, "some text"), (2, None)], DOCS), model).collect()
    assert [(r.lang_pred, r.lang_score) for r in found] == [("und", 0.0)] * 2


def test_equal_texts_teach_a_language_once(spark):
    rows = [(i, "aaaa bbbb", "one") for i in range(50)] + [(99, "cccc dddd", "two")]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    many, once = (language.train_language_model(d) for d in (docs, docs.where("doc_id in (0, 99)")))
    assert many.languages == once.languages and (many.costs == once.costs).all()


def test_toxic_spans_stay_in_place_after_a_dotted_capital(spark):
    model = toxicity.ToxicityModel({"zzrude": 9.0}, {}, toxicity.np.array([1.0, -3.0, -1.0, 0.0, 0.0]), toxicity.np.array([-2.0, 4.0]))
    text = "İİ İstanbul is ZZRUDE today"
    spans = toxicity.score_toxicity(spark.createDataFrame([(1, text)], DOCS), model).first().toxicity.spans
    assert [text[s.begin:s.end] for s in spans] == ["ZZRUDE"]


def test_separators_stay_in_words():
    assert spaced_words(" a\x1cb\t\x1f　c\n") == ["a\x1cb", "\x1f", "c"]
    assert spaced_words(" a \x85b ") == ["a", "b"] and spaced_words("") == []


def test_groups_that_are_nearly_alike_equal_all_pairs(spark, monkeypatch):
    """Texts around the limit of similarity, compared in one block and in many."""
    rng = random.Random(8)
    rows, whole = [], words(rng, 120)
    for i in range(90):
        own = list(whole)
        for at in rng.sample(range(120), rng.randint(1, 9)):
            own[at] = words(rng, 1)[0]
        rows.append((i, " ".join(own)))
    sets = [{tuple(t.split()[i:i + 4]) for i in range(117)} for _, t in rows]
    least = list(range(90))
    while True:
        before = list(least)
        for a in range(90):
            for b in range(90):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    assert 2 < len(set(least)) < 90
    docs = spark.createDataFrame(rows, DOCS)
    for block in (near_duplicates.BLOCK, 1_000):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, shingle_words=4).collect()} == dict(enumerate(least))


def test_archives_in_a_folder_without_a_scheme(spark, scratch):
    html = "x" * 200
    pages = spark.createDataFrame([(1, "http://a.b/", html), (2, "http://a.b/", html), (3, None, None)], "page_id long, url string, html string")
    archives.write_archives(pages, f"{scratch}/plain")
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in archives.capture_histories(spark, f"{scratch}/plain").collect()}
    assert found == {1: ("response", None, 200), 2: ("revisit", 1, 200), 3: ("response", None, 0)}


@pytest.fixture
def tables(spark, scratch):
    rng = random.Random(9)
    labels = [(i, int(i % 4 == 0)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/tables/labels.parquet")
    item = " ".join(words(rng, 20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/tables/benchmark.parquet")
    texts = [" ".join(words(rng, 30) + ["zzrude"] * (i % 4 == 0)) for i in range(80)]
    rows = [(i, t, len(t), "a", "b", "c") for i, t in enumerate(texts)]
    rows += [(100, texts[1], 1, "a", "b", "c"), (101, f"{texts[2]} {item}", 1, "a", "b", "c"), (102, None, None, "a", "b", "c"), (None, "no id", 5, "a", "b", "c")]
    rows += [(i, f"{' '.join(words(rng, 30))}\n{NOTICE}", 1, "a", "b", "c") for i in range(110, 116)]
    return f"{scratch}/tables", spark.createDataFrame(rows, DOCS + ", n_chars long, toxicity string, drop string, line_report string")


def test_stages_drop_what_they_name_and_keep_all_columns(spark, tables):
    folder, docs = tables
    ids = lambda df: {r.doc_id for r in df.collect()}
    every = ids(docs)
    toxic = set(range(0, 80, 4))
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:4]:
            assert stage(spark, rows, folder).schema.names == docs.columns, name
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert ids(kept) == every - toxic and {r.toxicity for r in kept.collect()} == {"a"}
    cleaned = {r.doc_id: r for r in corpus_pipeline.drop_shared_lines(spark, docs, folder).collect()}
    assert [i for i, r in cleaned.items() if NOTICE in (r.text or "")] == [115]
    assert cleaned.keys() == every and {(r.drop, r.line_report) for r in cleaned.values()} == {("b", "c")}
    assert cleaned[110].n_chars == len(cleaned[110].text)
    assert every - ids(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == {100}
    assert every - ids(corpus_pipeline.drop_benchmark(spark, docs, folder)) == {101}


def test_near_duplicates_delete_the_shuffle_files_of_finished_steps(spark):
    texts = [" ".join(f"w{i % 7}x{k}" for k in range(40)) + f" {i}" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: set(re.findall(r"shuffle_\d+", stored.getAllFiles().mkString(" ")))
    before, setting = shuffles(), spark.conf.get(RELEASE_CONF, None)
    found = near_duplicates.near_duplicates(docs, shingle_words=4)
    for _ in range(50):  # files are deleted in the background
        if len(left := shuffles() - before) < 5:  # of about 70
            break
        time.sleep(0.1)
    assert len(left) < 5 and spark.conf.get(RELEASE_CONF, None) == setting
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 7 for i in range(20)}


@needs_tokenizers
def test_each_distinct_word_is_encoded_once_and_as_in_its_text():
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        ours = _tokenizer(f.read())
    plain, kept = Tokenizer.from_file(file), ours.tokenizer
    texts = ["It's 10% <b>OFF</b>\n　now…", None, "", " a\x1fb \x1f c\x1c ", "ÉTÉ été", "<|endoftext|> it's now"] + [" ".join(words(random.Random(i), 90)) for i in range(9)]
    for again in (False, True):
        sizes, ids = ours.encode(pa.array(texts), 1)
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [[*plain.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
        ours.tokenizer = None  # the second time every word is known
    ours.tokenizer = kept
    with open(file, encoding="utf-8") as f:
        assert _tokenizer(f.read()) is ours  # other tasks of the same worker know them too
