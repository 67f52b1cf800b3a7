"""Each text operator against a plain version, an exact round trip or held-out accuracy, on made-up rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sandflow.llm import archives, contamination, language, lines, near_duplicates, pieces, token_files, toxicity, url_rules, winnowing

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
DOCS = "doc_id long, text string"


def sentence(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(n))


def odd_docs(spark):
    """Nulls, an empty and a blank text, repeated rows, and a text much longer than the others."""
    rng = random.Random(5)
    rows = [(None, "no id"), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, sentence(rng, 30_000))]
    return spark.createDataFrame(rows, DOCS)


def empty(df):
    return df.sparkSession.createDataFrame([], df.schema)


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame(
        [("net", "", "block"), ("a.net", "/x/", "allow"), ("a.net", "/x/y", "block"), ("b.a.net", "/", "allow"), ("a.net", "/x/", "block"), (None, "/", "block")],
        "host string, path string, verdict string")
    urls = {"http://q.a.net/x/y?z": "a.net/x/y", "http://A.net/x/": "a.net/x/", "http://xa.net/x/": "net", "http://b.a.net/x/y": "a.net/x/y",
            "http://c.b.a.net/": "b.a.net/", "http://net.org/": None, "no url": None, None: None, "ftp://net": "net"}
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules, default="allow").collect()}
    assert {u: r for u, (r, _) in found.items()} == urls
    assert found["http://A.net/x/"][1] == "block" and found[None][1] == "allow"
    assert url_rules.judge_urls(empty(pages), rules).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    rng, rows = random.Random(1), []
    for group in range(12):
        words = sentence(rng, rng.randint(20, 80)).split()
        for _ in range(rng.randint(1, 9)):
            own = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                own[rng.randrange(len(own))] = sentence(rng, 1)
            rows.append((len(rows) * 3 + 1, " ".join(own)))
    docs = spark.createDataFrame(rows + [(None, rows[0][1]), (0, None), (2, " "), (5, "short one"), (8, "short ONE")], DOCS)
    sets = {}
    for doc, text in docs.where("doc_id is not null").collect():
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    least = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = near_duplicates.near_duplicates(docs, shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == least | {None: None}
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found if r.doc_id is not None)


def test_winnowing_keeps_the_rightmost_smallest_and_finds_shared_runs():
    rng = np.random.default_rng(3)
    for n in (0, 1, 5, 24, 25, 300):
        hashes = rng.integers(0, 9, n).astype(np.uint32)
        width = min(winnowing.WINDOW, n)
        plain = {max(range(i, i + width), key=lambda j: (-int(hashes[j]), j)) for i in range(n - width + 1)} if n else set()
        assert winnowing.winnow(hashes).tolist() == sorted(plain)
    words = random.Random(2)
    a, b, shared = (sentence(words, 60) for _ in range(3))
    shared = shared[:winnowing.GRAM + winnowing.WINDOW - 1]
    assert set(winnowing.fingerprint(a + shared + b)[0]) & set(winnowing.fingerprint(b + shared + a[::-1])[0])


def test_edits_take_the_next_document(spark):
    rows = [(i, sentence(random.Random(i), i % 7)) for i in range(0, 90, 2)]
    found = {r.doc_id: r for r in winnowing.compare_with_edits(spark.createDataFrame(rows, DOCS)).collect()}
    texts, ids = dict(rows), sorted(dict(rows), reverse=True)
    for doc, after in zip(ids, ids[1:] + ids[:1]):
        third = len(texts[doc]) // 3
        edited = texts[doc][:len(texts[doc]) - third] + texts[after][:third]
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    odd = winnowing.compare_with_edits(odd_docs(spark)).collect()
    assert len(odd) == 7 and len({r.fingerprint for r in odd if r.doc_id == 4}) == 1


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    texts = [(i, sentence(rng, 40, "abcdeé" if i % 2 else "stuvwx"), "one" if i % 2 else "two") for i in range(80)]
    docs = spark.createDataFrame(texts, DOCS + ", lang string")
    model = language.train_language_model(docs.where("doc_id < 40"))
    found = language.identify_languages(docs.where("doc_id >= 40"), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.lang_score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.identify_languages(odd_docs(spark), model).collect()}
    assert odd[1] == odd[2] == odd[3] == "und" and odd[5] in ("one", "two")


def test_toxic_words_are_learned_and_located(spark):
    rng, rows, labels = random.Random(6), [], []
    for i in range(300):
        words = sentence(rng, 40).split()
        if i % 3 == 0:
            for at in rng.sample(range(40), 3):
                words[at] = rng.choice(["zzrude", "zznasty", "zzvile"])  # stand-ins for insults
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs.where("doc_id < 240"), labels, chain_docs=60)
    found = toxicity.score_toxicity(docs.where("doc_id >= 240"), model).collect()
    assert np.mean([(r.toxicity.score >= 0.5) == (r.doc_id % 3 == 0) for r in found]) >= 0.95
    marked = {r.text[s.begin:s.end] for r in found if r.doc_id % 3 == 0 for s in r.toxicity.spans}
    assert {"zzrude", "zznasty", "zzvile"} <= marked
    odd = {r.doc_id: r.toxicity.score for r in toxicity.score_toxicity(odd_docs(spark), model).collect()}
    assert odd[1] == odd[2] == odd[3] < 0.5


def test_chain_marginals_equal_the_sum_over_all_tags():
    chain, at, evidence = np.array([0.7, -0.4, -0.9, 0.3, -0.2]), [1, 2, 5], [2.0, 1.0, 3.0]
    weights, total = np.zeros(3), 0.0
    for tags in np.ndindex(*[2] * 6):
        score, before = 0.0, 0
        for i, tag in enumerate(tags):
            score += {(0, 0): 0.0, (0, 1): chain[2], (1, 1): chain[3], (1, 0): chain[4]}[before, tag] + tag * (chain[1] + (chain[0] * evidence[at.index(i)] if i in at else 0))
            before = tag
        total += np.exp(score)
        weights += [np.exp(score) * tags[i] for i in at]
    found, log_total = toxicity.marginals(chain, at, evidence)
    assert np.allclose(found, weights / total) and np.isclose(log_total, np.log(total))
    texts = [([0], [1.5]), (at, evidence), ([4, 9], [0.5, 2.5])]
    assert np.isclose(toxicity.log_sum(chain, *toxicity.side_by_side(texts)), sum(toxicity.marginals(chain, *t)[1] for t in texts))


def test_shared_lines_stay_in_one_document(spark):
    shared, rare = "The Same Notice stands below every article here", "This line is long enough but only four have it."
    rows = [(i, f"own {i}\n  {shared if i % 2 else shared.lower()}\t\n" + (rare if i < 4 else "x")) for i in range(6)]
    found = {r.doc_id: r for r in lines.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[i].line_report.n_dropped for i in range(6)] == [1, 1, 1, 1, 1, 0]
    assert found[0].text == f"own 0\n{rare}" and found[5].text == rows[5][1]
    odd = {r.doc_id: r.line_report for r in lines.dedup_lines(odd_docs(spark)).collect()}
    assert odd[1].n_lines == odd[2].n_lines == 1 and odd[1].sha256 == hashlib.sha256(b"").hexdigest()


def test_benchmark_items_are_found_whole_and_reworded(spark):
    rng = random.Random(8)
    items = [(i, sentence(rng, 30, "klmnopq")) for i in range(5)]
    reworded = items[1][1].split()
    reworded[4] = reworded[15] = "other"
    rows = [(i, sentence(rng, 200)) for i in range(20)]
    rows += [(100, f"{rows[0][1]} {items[0][1].upper()} {rows[1][1]}"), (101, f"{rows[2][1]}\n{' '.join(reworded)}"), (102, None), (None, items[2][1])]
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items + [(9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated_documents(docs, benchmark).collect()}
    assert found == {(100, 0), (101, 1), (None, 2)}
    assert {r.doc_id for r in contamination.without_benchmark(docs, benchmark).collect()} == {*range(20), 102, None}


def test_short_and_reworded_benchmark_items_are_found_in_long_documents(spark):
    rng, rows, items = random.Random(10), [], []
    for i in range(300):
        size = 8 + i % 17
        question, answer = sentence(rng, size - 2).split(), sentence(rng, 2)
        items.append((i, f"{' '.join(question)}. {answer}"))
        if i % 2:  # three fifths of the words stay, the answer among them
            for k in rng.sample(range(size - 2), size * 2 // 5):
                question[k] = "other"
        rows.append((i, f"{sentence(rng, rng.randint(0, 90))} {' '.join(question)}. {answer} {sentence(rng, 90)}"))
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated_documents(docs, benchmark, block=100).collect()}
    assert {(i, i) for i in range(300)} - found == set()


def test_benchmark_items_found_do_not_depend_on_other_documents(spark):
    rng = random.Random(12)
    items = [(i, sentence(rng, 8 + i % 3)) for i in range(300)]
    rows = [(i, f"{sentence(rng, 40)} {text} {sentence(rng, 40)}") for i, text in items]
    others = [(1000 + i, sentence(rng, 60, "abcd")) for i in range(600)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    alone, among = (
        {tuple(r) for r in contamination.contaminated_documents(spark.createDataFrame(docs, DOCS), benchmark).where("doc_id < 1000").collect()}
        for docs in (rows, rows + others))
    assert alone == among


def test_index_misses_no_window_that_matches():
    rng = random.Random(11)
    column = pa.array([sentence(rng, rng.randint(1, 25), "ab") for _ in range(40)] + [""])
    texts = pa.array([sentence(rng, n, "ab") for n in (0, 1, 9, 31, 32, 33, 48, 49, 200)] + [None, "a " + column[3].as_py()])
    index, (words, first) = contamination.index_items(column), contamination._words(texts)
    expected = set()
    for row in range(len(texts)):
        for i, item in enumerate(index.items):
            for at in range(first[row], max(first[row + 1] - 16, first[row] + 1), 16):
                a, b = max(first[row], at - len(item)), min(first[row + 1], at + 32 + len(item))
                if len(item) >= contamination.MIN_WORDS and contamination.common_subsequence(item, words[a:b]).mean() >= contamination.PARAPHRASE:
                    expected.add((row, i, a, b))
    assert expected and expected <= set(contamination.windows(words, first, index))


def test_loser_tree_merges_runs_in_order():
    rng = random.Random(9)
    for n in (0, 1, 2, 3, 7, 16):
        runs = [sorted((rng.randint(0, 50),) for _ in range(rng.randint(0, 20))) for _ in range(n)]
        assert list(archives.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_archives_give_back_every_page(spark, scratch):
    same = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 9  # looks like a record boundary
    rows = [(1, "http://b.net/", "x"), (2, "http://a.net/z", same), (3, None, same), (4, "http://a.net/", None), (None, "http://c.org/", same), (5, "http://a.net/\n", same)]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{scratch}/w")
    found = archives.capture_histories(spark, f"file://{scratch}/w").collect()
    payloads = {i: (h or "").encode() for i, _, h in rows}
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in found} == {i: (len(p), hashlib.sha256(p).hexdigest()) for i, p in payloads.items()}
    assert {r.page_id: r.refers_to for r in found if r.record_type == "revisit"} == {3: 2, 5: 2}
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)


def test_damaged_archives_are_noticed():
    with pytest.raises(EOFError):
        list(archives.read_records(io.BytesIO(b"\x1f\x8b\x08\x00")))


def test_range_coder_gives_ids_back():
    rng = np.random.default_rng(7)
    for ids in (np.zeros(0, np.int64), np.full(5000, 7), rng.integers(0, 49_408, 9000), rng.zipf(1.5, 9000) % 1000):
        data = token_files.pack(np.array([3]), np.array([len(ids)]), ids.astype(np.int64))
        assert (token_files.unpack(data)[2] == ids).all()
    with pytest.raises(ValueError):
        token_files.unpack(data[:-900] + bytes([data[-900] ^ 255]) + data[-899:])


@needs_tokenizers
def test_each_distinct_word_is_looked_up_once():
    asked = []

    class Watched(dict):
        def get(self, word, default=None):
            asked.append(word)
            return super().get(word, default)

        def __contains__(self, word):
            asked.append(word)
            return super().__contains__(word)

        def __getitem__(self, word):
            asked.append(word)
            return super().__getitem__(word)

    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = token_files.WordTokenizer(f.read())
    tokenizer.known = Watched(tokenizer.known)
    first = tokenizer.encode(pa.array(["one two three", "two 三 one"]), 1)
    assert sorted(asked) == sorted(["one", "two", "three", "三"])
    again = tokenizer.encode(pa.array(["one two three", "two 三 one"]), 1)
    assert len(asked) == 8 and all((a == b).all() for a, b in zip(first, again))


@needs_tokenizers
def test_token_files_hold_the_tokenizers_ids(spark, scratch):
    from tokenizers import Tokenizer

    file, folder = os.path.join(TOKENIZERS, "word_bpe_49k.json"), f"file://{scratch}/ids"
    rows = [(i, sentence(random.Random(i), i)) for i in range(30)] + [(40, None), (41, "It's 10% <b>OFF</b>\n　now…")]
    token_files.write_token_files(spark.createDataFrame(rows, DOCS), file, folder)
    found, start = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}, 0
    for doc, text in rows:
        ids = np.array([*Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found[doc])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@needs_tokenizers
def test_pieces_are_the_best_and_decode_exactly(spark):
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    vocabulary = pieces.load_vocabulary(file)
    texts = ["The cats sat.", "", "  two  spaces ", "▁ marker ▁", "日本 héllo\n\tZ", "A" * 300, "\U0001F600"]
    ids, rows = pieces.encode_batch(pa.array(texts), vocabulary)
    assert pieces.decode_ids(ids.astype(np.int64), rows, vocabulary).to_pylist() == texts
    usable = {p.replace(b" ", pieces.MARKER): i for i, p in enumerate(vocabulary.pieces) if p and i not in set(vocabulary.byte_ids.tolist())}
    longest = max(map(len, usable))
    spaced = ["unbelievably", " " * 8, "if x:" + " " * 8 + "return  x ", "  name" + " " * 21 + "size", " " * 700 + "far", "a" + " " * 273 + "b" + " " * 256, " "]
    ids, rows = pieces.encode_batch(pa.array(spaced), vocabulary)
    assert pieces.decode_ids(ids.astype(np.int64), rows, vocabulary).to_pylist() == spaced
    for text, begin, end in zip(spaced, rows[:-1], rows[1:]):
        word = f" {text}".encode().replace(b" ", pieces.MARKER)
        best = [0.0]
        for stop in range(1, len(word) + 1):
            best.append(max((best[start] + vocabulary.scores[usable[word[start:stop]]] for start in range(max(0, stop - longest), stop) if word[start:stop] in usable), default=-np.inf))
        assert np.isclose(vocabulary.scores[ids[begin:end]].sum(), best[-1])
    marked = ["▁▁", " ▁ ▁▁a", "  ▁"]  # characters of the text that look like the marker
    ids, rows = pieces.encode_batch(pa.array(marked), vocabulary)
    assert pieces.decode_ids(ids.astype(np.int64), rows, vocabulary).to_pylist() == marked
    odd = pieces.decode(pieces.encode(odd_docs(spark), file), file).collect()
    assert all(r.decoded == r.text for r in odd)
