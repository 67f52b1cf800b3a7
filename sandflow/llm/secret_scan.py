r"""Secrets in texts: known forms by pattern, and unknown ones by how random they look.

Three patterns find assignments to names such as ``password``, access keys and long runs of hexadecimal digits. Any
other unbroken run of at least ``TOKEN_CHARS`` letters, digits and ``+/_-`` is a candidate and goes through three tests.
Each asks how likely names, words or paths of that length look as random as the candidate:

- chi-squared: are the symbols of its encoding as evenly used? Ordinary text prefers some letters by far.
- runs: does it change as often between capitals, small letters, digits and signs? Names rarely do.
- serial correlation: are neighbouring symbols as unrelated? Counters, padding and alphabets are not.

The encoding (decimal, hexadecimal, letters and digits, or base64) is inferred from the symbols, since it fixes what even
use means. A candidate is only as random as its least random side, so its largest p-value counts. Of a text's candidates
those are secrets whose p-values pass the Benjamini-Hochberg procedure at ``FALSE_SHARE`` false discoveries, in which a
candidate's share of the allowed errors grows with its length: long tokens tell more than short ones.

All of it is column expressions on one row: no shuffle, no Python and no other text has a say in a text's result.

Defined results: null and empty texts have no spans. Offsets count code points, the end excluded. Spans of different
kinds may overlap. A column named ``secrets`` in the input is replaced.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
ASSIGNED_CHARS = 6

TOKEN_CHARS = 20
TOKEN = rf"[A-Za-z0-9+/_-]{{{TOKEN_CHARS},}}"
FALSE_SHARE = 0.01
#: Encodings from narrow to wide: symbols, how many there are, and how often two symbols of ordinary text are equal.
ENCODINGS = [(r"^[0-9]+$", 10, 0.2), (r"^([0-9a-f]+|[0-9A-F]+)$", 16, 0.12), (r"^[A-Za-z0-9]+$", 62, 0.06), (r"^[A-Za-z0-9+/_-]+$", 64, 0.06)]
#: How often ordinary names change between capitals, small letters, digits and signs, and how related neighbours may be.
CHANGES, RELATED = 0.3, 0.6

KINDS = ["assign", "access", "hex", "random"]
CHUNK = 256
SPANS = "array<struct<start: bigint, kind: int, end: bigint, found: string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it occurs."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches as ``(start, kind, end, found)``.

    The pieces between matches and the matches themselves add up to offsets. They are added up in chunks, so that a
    text with very many matches doesn't copy one growing list for each of them.
    """
    none = F.array().cast(SPANS)
    state = lambda at, done, part: F.struct(at.alias("at"), done.alias("done"), part.alias("part"))

    def add(s, pair):
        start = s["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        own = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), pair["found"].alias("found"))
        return state(end, s["done"], F.concat(s["part"], F.array(own)))

    def add_chunk(s, chunk):
        return F.aggregate(chunk, s, add, lambda e: state(e["at"], F.concat(e["done"], F.array(e["part"])), none))

    def spans(pairs):  # one more piece than matches
        firsts = F.sequence(F.lit(1), F.size(pairs) - 1, F.lit(CHUNK))
        chunks = F.transform(firsts, lambda k: F.slice(pairs, k, F.least(F.lit(CHUNK), F.size(pairs) - k)))
        return F.aggregate(chunks, state(F.lit(0).cast("long"), F.array().cast(f"array<{SPANS}>"), none), add_chunk, lambda s: F.flatten(s["done"]))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(pattern), _let(pairs, spans)).otherwise(none)


def _tail(z: Column) -> Column:
    """The chance that a normal variable lies below ``z``, to about one part in a hundred."""
    half = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z < 0, half).otherwise(1 - half)


def _by_encoding(token: Column, which: int) -> Column:
    value = F.lit(float(ENCODINGS[-1][which]))
    for row in reversed(ENCODINGS[:-1]):
        value = F.when(token.rlike(row[0]), float(row[which])).otherwise(value)
    return value


def evenness(token: Column) -> Column:
    """How likely ordinary text has a chi-squared statistic as low as the token's, against even use of all symbols."""
    n, symbols, equal = F.length(token).cast("double"), _by_encoding(token, 1), _by_encoding(token, 2)
    squares = F.aggregate(F.array_distinct(F.split(token, "")), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    excess = n * (symbols * equal - 1)
    return _tail((symbols / n * squares - n - (symbols - 1 + excess)) / F.sqrt(2 * (symbols - 1 + 2 * excess)))


def changeability(token: Column) -> Column:
    """How likely ordinary names change as often between kinds of symbols."""
    classes = F.translate(token, string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-", "a" * 26 + "A" * 26 + "0" * 10 + "-" * 4)
    changes, n = F.length(F.regexp_replace(classes, "a+|A+|0+|-+", "x")) - 1, F.length(token) - 1
    return _tail((n * CHANGES - changes) / F.sqrt(n * CHANGES * (1 - CHANGES)))


def unrelatedness(token: Column) -> Column:
    """How likely a sequence with related neighbours has a serial correlation as near to zero."""
    zero = F.lit(0.0)
    sums = lambda last, x, xx, xy: F.struct(last.alias("last"), x.alias("x"), xx.alias("xx"), xy.alias("xy"))

    def add(s, c):
        v = F.ascii(c) - 80.0
        return sums(v, s["x"] + v, s["xx"] + v * v, s["xy"] + s["last"] * v)

    def correlation(s):
        n = F.length(token)
        spread = s["xx"] - s["x"] * s["x"] / n
        return F.when(spread > 0, (s["xy"] - s["x"] * s["x"] / n) / spread).otherwise(1.0)

    r = F.least(F.abs(F.aggregate(F.split(token, ""), sums(zero, zero, zero, zero), add, correlation)), F.lit(0.999))
    return _tail((F.atanh(r) - F.atanh(F.lit(RELATED))) * F.sqrt(F.length(token) - 3))


def _random(candidates: Column) -> Column:
    """The candidates that look random, with control of false discoveries weighted by length."""

    def weigh(c, chars):
        p = F.greatest(evenness(c["found"]), changeability(c["found"]), unrelatedness(c["found"]))
        return F.struct((p * chars / (c["end"] - c["start"])).alias("p"), c.alias("span"))

    def passed(ranked):  # up to the last one that keeps to its share of errors
        last = F.array_max(F.transform(ranked, lambda c, i: F.when(c["p"] <= FALSE_SHARE * (i + 1), i + 1)))
        return F.transform(F.slice(ranked, 1, F.coalesce(last, F.lit(0))), lambda c: c["span"])

    chars = F.aggregate(candidates, F.lit(0).cast("long"), lambda s, c: s + c["end"] - c["start"])
    return _let(chars, lambda chars: _let(F.array_sort(F.transform(candidates, lambda c: weigh(c, chars))), passed))


def find_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with ``secrets``, the ``(kind, start, end)`` of each, by start and kind."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    assigned = F.filter(_matches(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= ASSIGNED_CHARS)
    random = _let(_matches(text, TOKEN, "random"), _random)
    spans = F.array_sort(F.concat(assigned, _matches(text, ACCESS, "access"), _matches(text, HEX, "hex"), random))
    names = F.array(*map(F.lit, KINDS))
    return docs.withColumn("secrets", F.transform(spans, lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
