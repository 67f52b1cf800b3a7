"""Alignment of two tokenizers against a plain version with one loop per token. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from sandflow.llm import alignment

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")


def plain_tokens(texts):
    """Ids and bytes of both tokenizers for each text, from the libraries that own the files."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in plain)}
    for text in texts:
        whole = b" " + (text or "").encode()
        own = [(i, bytes(letter[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        other = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        good = text and all(b"".join(t for _, t in side) == whole for side in (own, other))
        yield (own, other) if good else ([], [])


def plain_alignment(texts):
    """``(n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` of each text."""
    found, docs = [], Counter()
    for a, b in plain_tokens(texts):
        spans = []
        for side in (a, b):
            at, own = 0, []
            for i, token in side:
                own.append((at, at := at + len(token), i))
            spans.append(own)
        both = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for s, e, i in side if start < e <= end) for side in spans) for start, end in zip([0, *both], both))
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        docs.update(set(links))
        found.append((len(a), len(b), len(both), links, hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
    most = Counter()
    for (i, _), n in docs.items():
        most[i] = max(most[i], n)
    return [(n_a, n_b, n, len(links), sum(docs[p] == most[p[0]] for p in links), sum(docs[p] for p in links), sha) for n_a, n_b, n, links, sha in found]


def test_equals_plain_alignment(spark, monkeypatch):
    rng = random.Random(6)
    words = ["the", "thereof", "Straße", "naïve", "  ", "\t", "\n", "😀", "日本語", "0", "2024", "don't", "<|endoftext|>", "<s>", "<0x41>", "a_b", "...", "antidisestablishment", " "]
    texts = [None, "", " ", "▁ is a sign of its own", "\u0000", "é", "x" * 3_000, *["same text again"] * 40]
    texts += ["".join(rng.choice(words) + rng.choice([" ", " ", ""]) for _ in range(rng.randint(1, 80))) for _ in range(150)]
    docs = spark.createDataFrame([(k, t, "kept out") for k, t in enumerate(texts)], "doc_id long, text string, container string").repartition(3)
    files = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *files).collect()}
    assert found == dict(enumerate(plain_alignment(texts)))
    assert alignment.align_tokenizers(docs.where("false"), *files).count() == 0


def test_bitmaps_give_back_their_documents():
    rng = random.Random(7)
    held = sorted({(p, rng.randrange(1_000)) for p in range(50) for _ in range(rng.choice([1, 3, 40, 900]))})
    pairs, docs = map(alignment.np.array, zip(*held))
    back = []
    for pair, dense, found in alignment.bitmaps(pairs, docs, 1_000):
        for rows, n, own in alignment.documents_of(alignment.np.full(len(pair), dense), found.to_pylist()):
            back += zip(alignment.np.repeat(pair[rows], n).tolist(), own.tolist())
    assert sorted(back) == held
