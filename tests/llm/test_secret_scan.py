"""Secrets in texts: known forms against Python's ``re``, unknown ones by accuracy. All credentials are made up for these tests."""

from __future__ import annotations

import base64
import random
import re

from sandflow.llm import secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_spans(text):
    text = text or ""
    found = [("assign", m) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(((k, m.start(), m.end()) for k, m in found), key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_known_forms_equal_plain_search(spark):
    rng = random.Random(3)
    parts = ['password: "', "Token=", "API_KEY = '", "apikey:", "secret: token: ", "AKIA", "AKIA" + "Q7" * 9, "ab01" * 7, "ab0", "=", "x", "😀é", "\n", " ", "hunter22", "toKen", ": ", "'"]
    texts = [None, "", "token=token=abcdefgh", "secret: token: abcdef", "AKIAAKIA" + "A" * 12, "a" * 24, "A" * 24, "é" + "0" * 23, "password:\thunter22"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [("0123456789abcdef01234567 " * 3_000) + "token: zzzzzz"]  # more matches than one chunk
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets if s.kind != "random"] for r in secret_scan.find_secrets(docs).collect()}
    assert found == {k: plain_spans(t) for k, t in enumerate(texts)}
    assert secret_scan.find_secrets(docs.where("false")).count() == 0


def test_random_tokens_differ_from_names(spark):
    rng = random.Random(4)
    words = "get set user account settings from database http server request handler message queue factory builder index value content type parser stream".split()
    keys = [base64.b64encode(rng.randbytes(n)).decode().rstrip("=") for n in rng.choices([24, 30, 32, 48, 64], k=300)]
    camel = lambda: "".join(w.title() for w in rng.choices(words, k=rng.randint(4, 8)))
    names = [f() for f in (camel, lambda: "_".join(rng.choices(words, k=6)), lambda: "/".join(rng.choices(words, k=6)), lambda: "".join(rng.choices(words, k=5)),
                           lambda: "-".join(rng.choices(words, k=4)) + str(rng.randint(2000, 2030)), lambda: camel() + str(rng.randint(1, 99))) for _ in range(100)]
    names += ["0" * 40, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "1234567890" * 4, "-" * 60, "=" * 30]
    rows = [(k, f"see {t} here") for k, t in enumerate([*keys, *names])]
    hits = {r.doc_id for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("exists(secrets, s -> s.kind = 'random')").collect()}
    found, wrong = sum(k < len(keys) for k in hits), [rows[k][1] for k in hits if k >= len(keys)]
    assert found >= 0.9 * len(keys) and len(wrong) <= 0.01 * len(names), (found, len(keys), wrong)
