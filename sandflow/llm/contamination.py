"""Benchmark items inside documents, found by an index of the items' words and confirmed word by word.

A document is contaminated if the longest common subsequence of an item's words and the words of some window of the
document covers ``VERBATIM`` of the item, or ``PARAPHRASE`` of it together with the item's answer, which is its last
sentence. Windows are passages of ``PASSAGE`` words that overlap by half, with as many words as the item has on either
side, so a leak may be spread over twice the item's length wherever it stands.

No such window is missed. A subsequence that covers ``PARAPHRASE`` of an item leaves out only so many of its words, so
of any choice of more words than that, some must stand in the window. The index holds such a choice for every item, the
words that fewest items share, and only windows with enough of them are compared with the item. How common words are
decides how many windows that is, never what is found.

Defined results: null, empty and blank texts and items match nothing. Items shorter than ``MIN_WORDS`` are skipped: a
few words in a row are no leak. Rows that repeat an item or a document are compared like others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandflow.llm.batches import ranges, sliced, span_hashes, text_bytes, word_spans
from sandflow.session import ship_package

PASSAGE = 32
SLICE = 250_000  # bytes of text that a task looks up at a time
VERBATIM, PARAPHRASE, MIN_WORDS = 0.8, 0.6, 8
_INDEXED = 0.3  # share of the words that a match needs which must be among the indexed ones
_HELD = 1 << 23  # places of indexed words that a task holds at a time, at most
_ITEM = 40  # bits of a place below the item's number


@dataclass(frozen=True)
class ItemIndex:
    """Items as word hashes, and for each indexed word the items ``of[first[k]:first[k + 1]]`` that it stands for."""

    items: list[np.ndarray]
    sizes: np.ndarray  # words of each item
    needed: np.ndarray  # places of indexed words that a window with a match has at least
    words: np.ndarray
    first: np.ndarray
    of: np.ndarray


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends), first


def index_items(column: pa.Array) -> ItemIndex:
    """The index of the given items; those shorter than ``MIN_WORDS`` have no indexed words."""
    own, first = _words(column)
    items, sizes = [own[a:b] for a, b in zip(first[:-1], first[1:])], np.diff(first)
    matched = np.ceil(PARAPHRASE * sizes - 1e-9).astype(np.int64)
    needed = np.maximum((_INDEXED * matched).astype(np.int64), 1)
    _, which, shared = np.unique(own, return_inverse=True, return_counts=True)
    pairs = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for i in np.flatnonzero(sizes >= MIN_WORDS):
        # A match leaves out sizes - matched words at most, so needed of these are in it.
        rarest = np.argsort(shared[which[first[i]:first[i + 1]]], kind="stable")[:sizes[i] - matched[i] + needed[i]]
        kinds = np.unique(items[i][rarest])
        pairs.append((kinds, np.full(len(kinds), i)))
    words, of = (np.concatenate(x) for x in zip(*pairs))
    order = np.argsort(words, kind="stable")
    words, begins = np.unique(words[order], return_index=True)
    return ItemIndex(items, sizes, needed, words, np.append(begins, len(of)), of[order])


def windows(words: np.ndarray, first: np.ndarray, index: ItemIndex) -> Iterator[tuple[int, int, int, int]]:
    """``(row, item, begin, end)`` of every window with enough indexed words of an item. Some may come twice."""
    if not len(index.words) or not len(words):
        return
    step, widths = PASSAGE // 2, PASSAGE + 2 * index.sizes
    widest = int(widths.max())
    stride = max(4 * widest, _HELD // len(index.items))
    for start in range(0, len(words), stride):
        part = words[start:start + stride + widest]
        kind = np.minimum(np.searchsorted(index.words, part), len(index.words) - 1)
        at = np.flatnonzero(index.words[kind] == part)
        kind, at = kind[at], at + start
        counts = index.first[kind + 1] - index.first[kind]
        item = index.of[np.repeat(index.first[kind], counts) + ranges(counts)]
        # Places by item, with a gap between rows that no window spans.
        row = np.searchsorted(first, at, "right") - 1
        places = np.sort((item << _ITEM) + np.repeat(at + row * widest, counts))
        item = places >> _ITEM
        last = np.arange(len(places)) + index.needed[item] - 1
        inside = last < len(places)
        item, begin, end = item[inside], places[inside], places[last[inside]]
        near = end - begin < widths[item]
        item, begin, end = item[near], begin[near] - (item[near] << _ITEM), end[near] - (item[near] << _ITEM)
        row = np.searchsorted(first[:-1] + np.arange(len(first) - 1) * widest, begin, "right") - 1
        begin, end = (x - row * widest - first[row] for x in (begin, end))
        # The passages whose windows hold all of these places.
        lengths = np.diff(first)[row]
        low = np.maximum(-((PASSAGE - 1 + index.sizes[item] - end) // step), 0)
        high = np.minimum((begin + index.sizes[item]) // step, np.maximum(-((PASSAGE - lengths) // step), 0))
        counts = np.maximum(high - low + 1, 0)
        found = np.stack([np.repeat(row, counts), np.repeat(item, counts), np.repeat(low, counts) + ranges(counts)])
        found = found[:, np.lexsort(found[::-1])]
        row, item, passage = found[:, np.append(True, (np.diff(found) != 0).any(axis=0))[:found.shape[1]]]
        middle = first[row] + passage * step
        begins = np.maximum(first[row], middle - index.sizes[item])
        ends = np.minimum(first[row + 1], middle + PASSAGE + index.sizes[item])
        yield from zip(row.tolist(), item.tolist(), begins.tolist(), ends.tolist())


def common_subsequence(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words of ``item`` are in a longest common subsequence with ``text``."""
    text = text[np.isin(text, item)]
    best = np.zeros((len(item) + 1, len(text) + 1), np.int32)
    for i, word in enumerate(item):
        # One line at a time: a match adds to the diagonal, and the running maximum carries it on.
        best[i + 1, 1:] = np.maximum.accumulate(np.maximum(best[i, 1:], (best[i, :-1] + 1) * (text == word)))
    used, i, j = np.zeros(len(item), bool), len(item), len(text)
    while i and j:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            used[i - 1] = True
            i, j = i - 1, j - 1
    return used


def _answer(text: str) -> int:
    """Number of words in the last sentence."""
    return len(re.split(r"(?<=[.!?])\s+|\n", text.strip())[-1].encode().split())


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, block: int = 5_000) -> DataFrame:
    """``(doc_id, item_id, coverage, answered)`` for every benchmark item found in a document.

    ``coverage`` is the largest share of the item's words in a common subsequence. Items are taken in blocks of about
    ``block``, each broadcast on its own and looked for in all documents.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    blocks = max(1, -(-items.count() // block))
    found = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toPandas()
        part = docs.mapInArrow(_finder(spark, rows), "doc_id long, item_id long, coverage double, answered boolean")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.max("answered").alias("answered"))


def _finder(spark, rows):
    """The task that looks for some items in its documents."""
    index = index_items(pa.array(rows.text.tolist(), pa.string()))
    held = spark.sparkContext.broadcast((index, [_answer(t) for t in rows.text], rows.item_id.tolist()))

    def find(batches):
        index, answers, ids = held.value
        listed = [item.tolist() for item in index.items]
        for batch in sliced(batches, "text", SLICE):
            words, first = _words(batch["text"])
            found, docs = {}, batch["doc_id"].to_pylist()
            for row, i, a, b in windows(words, first, index):
                item, (coverage, answered) = index.items[i], found.get((row, i), (0.0, False))
                if coverage == 1.0:
                    continue
                near = set(words[a:b].tolist())
                if sum(w in near for w in listed[i]) < PARAPHRASE * len(item):  # more than these can't be in order
                    continue
                used = common_subsequence(item, words[a:b])
                whole = bool(used[-answers[i]:].mean() >= 0.8) if answers[i] else False
                if used.mean() >= VERBATIM or (whole and used.mean() >= PARAPHRASE):
                    found[row, i] = max(coverage, float(used.mean())), answered or whole
            keys = list(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([docs[r] for r, _ in keys], pa.int64()), pa.array([ids[i] for _, i in keys], pa.int64()),
                 pa.array([found[k][0] for k in keys], pa.float64()), pa.array([found[k][1] for k in keys], pa.bool_())],
                names=["doc_id", "item_id", "coverage", "answered"])

    return find


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found; rows without an id stay."""
    found = contaminated_documents(docs, benchmark).where("doc_id is not null").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
