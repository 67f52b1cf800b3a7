"""Language identification by prediction with partial matching (PPM) over bytes.

For each language a context tree counts which byte follows the last three, two, one and no bytes. The code length
of a byte is that of the longest context that knows it, plus the escapes from the longer ones; an escape takes as
much weight as a context has different followers. A text's language is the one whose tree codes it in fewest bits.

The counts are frozen once learned. Every context is then a state with one exact cost for each next byte, and a
text's code length is a sum of table entries: no counting and no search is left in the scoring tasks.

Defined results: a null text, or one without a letter, is ``und`` with score 0. Of languages with equal code
lengths the alphabetically first wins. Rows without a language are not learned from, and equal texts of one language
count once. A model that learned from no text calls every text ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandflow.llm.batches import extended, sliced, text_bytes
from sandflow.session import ship_package

ORDER = 3
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[list(b"\t\n\x0b\x0c\r0123456789")] = 32  # digits and line ends say nothing about a language


@dataclass(frozen=True)
class LanguageModel:
    """Frozen context trees of all languages.

    ``symbols`` gives each byte a small number (0: never seen). ``states`` leads from the last three symbols to a
    state, and ``costs`` holds the bits of each next symbol, [state * symbols + symbol, language].
    """

    languages: list[str]
    symbols: np.ndarray
    states: np.ndarray
    costs: np.ndarray


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it as one number, the latest lowest; a text begins after spaces."""
    data = _LOWER[data]
    gram = data.astype(np.uint32)
    places = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, ORDER + 1):
        earlier = np.full(len(data), 32, np.uint32)
        earlier[back:] = data[:-back] if back < len(data) else 0
        gram |= np.where(places >= back, earlier, np.uint32(32)) << np.uint32(8 * back)
    return gram


def _frozen(languages: list[str], counted: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Cost tables from each language's four-byte sequences and their counts."""
    grams = np.unique(np.concatenate([g for g, _ in counted.values()]))
    seen = np.unique(grams & 0xFF)
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    n = len(seen) + 1
    number = lambda keys, length: sum(symbols[(keys >> (8 * b)) & 0xFF] * n**b for b in range(length))
    contexts = [np.zeros(1, np.int64), *(np.unique(number(grams >> 8, length)) for length in range(1, ORDER + 1))]
    first = np.concatenate([[0], np.cumsum([len(c) for c in contexts])])
    costs = np.empty((first[-1], n, len(languages)), np.float32)
    unknown = np.log2(256.0)
    for k, language in enumerate(languages):
        keys, counts = counted[language]
        shorter = np.full((1, n), unknown)
        for length in range(ORDER + 1):
            table = np.zeros((len(contexts[length]), n))
            np.add.at(table, (np.searchsorted(contexts[length], number(keys >> 8, length)) if length else np.zeros(len(keys), int), symbols[keys & 0xFF]), counts)
            if length:  # the context without its earliest byte
                shorter = costs[first[length - 1]:first[length], :, k][np.searchsorted(contexts[length - 1], contexts[length] % n ** (length - 1))].astype(float)
            kinds, total = (table > 0).sum(1, keepdims=True), table.sum(1, keepdims=True)
            escape = np.where(kinds > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0.0)
            found = -np.log2(np.maximum(table, 1) / np.maximum(total + kinds, 1))
            costs[first[length]:first[length + 1], :, k] = np.where(table > 0, found, escape + shorter)
    states = np.zeros(n**ORDER, np.int32)
    for length in range(1, ORDER + 1):  # longer contexts overwrite shorter ones
        ends = np.arange(n ** (ORDER - length)) * n**length
        for begin in range(0, len(contexts[length]), 4096):
            some = contexts[length][begin:begin + 4096]
            states[(some[:, None] + ends).ravel()] = np.repeat(first[length] + begin + np.arange(len(some)), len(ends))
    return LanguageModel(languages, symbols, states, costs.reshape(-1, len(languages)))


def train_language_model(docs: DataFrame, max_docs: int = 1_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``max_docs`` documents of each language, by hash of the text."""
    ship_package(docs.sparkSession)
    known = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("order"))
    places = known.select("lang", "order").distinct().withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
    chosen = F.broadcast(places.where(F.col("place") <= max_docs).select("lang", "order"))  # max_docs hashes a language
    sample = known.join(chosen, ["lang", "order"]).groupBy("lang", "order").agg(F.min("text").alias("text")).select("lang", "text")

    def count(batches):
        for batch in sliced(batches, "text"):
            for language in pc.unique(batch["lang"]).to_pylist():
                grams, counts = np.unique(_grams(*text_bytes(batch.filter(pc.equal(batch["lang"], language))["text"])), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if not len(counts):
        return LanguageModel([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    return _frozen(sorted(counts.lang.unique()), {k: (g.gram.to_numpy(), g.n.to_numpy(float)) for k, g in counts.groupby("lang")})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``lang_score``, the probability of that language."""
    ship_package(docs.sparkSession)
    docs = docs.withColumn("text", F.col("text").cast("string")).drop("lang_pred", "lang_score")
    held = docs.sparkSession.sparkContext.broadcast(model)  # grows with the number of byte sequences, not with the data

    def identify(batches):
        model = held.value
        n, by_language = int(model.symbols.max()) + 1, [np.ascontiguousarray(c) for c in model.costs.T]
        for batch in sliced(batches, "text"):
            if not model.languages:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(["und"] * batch.num_rows), pa.array(np.zeros(batch.num_rows))],
                                                 names=[*batch.schema.names, "lang_pred", "lang_score"])
                continue
            data, offsets = text_bytes(batch["text"])
            bits = np.zeros((batch.num_rows, len(model.languages)))
            full = np.flatnonzero(np.diff(offsets))
            if len(full):
                codes = model.symbols[_LOWER[data]]
                space, context = int(model.symbols[32]), np.zeros(len(codes), np.int64)
                for back in range(1, ORDER + 1):
                    earlier = np.concatenate([np.full(min(back, len(codes)), space), codes[:-back]])
                    for i in range(back):  # the first bytes of each text come after spaces
                        at = offsets[full] + i
                        earlier[at[at < offsets[full + 1]]] = space
                    context += earlier * n ** (back - 1)
                place = model.states[context] * np.int64(n) + codes
                for k, costs in enumerate(by_language):
                    bits[full, k] = np.add.reduceat(costs[place], offsets[full], dtype=np.float64)
            best = bits.argmin(1)
            score = 1 / np.exp2(np.minimum(bits[np.arange(len(bits)), best][:, None] - bits, 0)).sum(1)
            letters = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            names = np.where(letters, np.array(model.languages, object)[best], "und")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0))],
                                             names=[*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(identify, extended(docs, "lang_pred string, lang_score double"))
