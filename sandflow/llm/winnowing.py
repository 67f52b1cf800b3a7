"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points is hashed. Of each window of ``WINDOW`` neighbouring hashes the smallest is kept,
the rightmost where several are smallest, so two texts that share ``GRAM + WINDOW - 1`` code points in a row always
share a fingerprint hash. Kept hashes come with their positions, which say where texts match.

Defined results: null counts as empty and has an empty fingerprint. A text shorter than a run is hashed whole; one
with fewer runs than a window keeps its smallest hash. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandflow.llm.batches import extended, mix, seeds, sliced
from sandflow.session import ship_package, target_partitions

GRAM, WINDOW = 8, 24
_FACTORS = seeds(GRAM, 7)


def gram_hashes(text: str) -> np.ndarray:
    """32-bit hashes of all runs of ``GRAM`` code points, or of the whole of a shorter text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(points) < GRAM:
        return (mix((points * _FACTORS[:len(points)]).sum(keepdims=True)) >> np.uint64(32)).astype(np.uint32)[:len(points)]
    runs = points[:len(points) - GRAM + 1] * _FACTORS[0]
    for j in range(1, GRAM):
        runs += points[j:len(points) - GRAM + 1 + j] * _FACTORS[j]
    return (mix(runs) >> np.uint64(32)).astype(np.uint32)


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash of every window, the rightmost of equal ones, each position once."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    # The hash above and the distance from the end below: one minimum settles both rules.
    least = (hashes.astype(np.uint64) << np.uint64(32)) | np.arange(len(hashes) - 1, -1, -1, dtype=np.uint64)
    width, want = 1, min(WINDOW, len(hashes))
    while width < want:  # minima over twice as many hashes each time
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    kept = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return len(hashes) - 1 - (kept & np.uint64(0xFFFFFFFF)).astype(np.int64)


def fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of a text in order, and their positions."""
    hashes = gram_hashes(text)
    at = winnow(hashes)
    return hashes[at], at


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of distinct hashes that two fingerprints have in common, 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    both = np.sort(np.concatenate([a, b]))
    return float(2 * np.count_nonzero(both[1:] == both[:-1]) / (len(a) + len(b)))


def fingerprints(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with ``fingerprint`` and ``positions``."""
    ship_package(docs.sparkSession)
    docs = docs.withColumn("text", F.col("text").cast("string")).drop("fingerprint", "positions")

    def mark(batches):
        for batch in sliced(batches, "text"):
            found = [fingerprint(t or "") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64())), pa.array([p.astype(np.int32) for _, p in found], pa.list_(pa.int32()))],
                names=[*batch.schema.names, "fingerprint", "positions"])

    return docs.mapInArrow(mark, extended(docs, "fingerprint array<bigint>, positions array<int>"))


def _ordered_parts(docs: DataFrame) -> DataFrame:
    """``docs`` in parts of falling ``doc_id``, each ended by the row that comes next in the order.

    Adds ``part`` and ``guest``; a guest is the first row of the next part (of the first, for the last part).
    """
    parts = target_partitions(docs.sparkSession)
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 1 / (4 * parts))), reverse=True)
    part = F.lit(0)
    if cuts:
        part = F.size(F.filter(F.array(*(F.lit(int(c)) for c in cuts)), lambda c: F.col("doc_id") < c))
        part = F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(part)
    docs = docs.withColumn("part", part)
    heads = {r.part: r.head for r in docs.groupBy("part").agg(F.max("doc_id").alias("head")).collect()}  # one row a part
    if not heads:
        return docs.withColumn("guest", F.lit(False))
    used = sorted(heads)
    guests = [(heads[k], used[i - 1]) for i, k in enumerate(used)]  # the head of part k ends the part before it
    hosts = F.filter(F.array(*(F.struct(F.lit(h).cast("long").alias("head"), F.lit(k).alias("part")) for h, k in guests)), lambda g: g["head"].eqNullSafe(F.col("doc_id")))
    places = F.concat(F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))),
                      F.transform(hosts, lambda g: F.struct(g["part"].alias("part"), F.lit(True).alias("guest"))))
    dealt = docs.withColumn("place", F.explode(places)).drop("part").select("*", "place.part", "place.guest").drop("place")
    return (dealt.repartition(max(parts, len(used)), "part")
            .sortWithinPartitions("part", "guest", F.col("doc_id").desc_nulls_last(), F.xxhash64("text")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the same text after an edit, and the text that follows in falling ``doc_id``.

    The edit replaces the last third of a text by as many code points from the beginning of the next one.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next`` and
    ``positions``; fingerprints are texts of eight hexadecimal digits for each hash.
    Rows without a ``doc_id`` come last; rows that repeat one are ordered by their text's hash.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "positions"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.int32())]
    written = lambda hashes: hashes.astype(">u4").tobytes().hex()

    def compare(batches):
        last = None  # part, guest, doc_id, text, fingerprint, positions: waits for the row after it
        for batch in sliced(batches, "text"):
            rows = []
            for doc, text, part, guest in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "part", "guest"))):
                own, at = fingerprint(text)
                if last and not last[1] and last[0] == part:
                    _, _, before, words, hashes, places = last
                    third = len(words) // 3
                    edited = words[:len(words) - third] + text[:third]
                    changed = hashes if edited == words else fingerprint(edited)[0]
                    rows.append((before, len(words), hashlib.sha256(edited.encode()).hexdigest(), written(hashes), written(changed),
                                 likeness(hashes, changed), likeness(hashes, own), places.astype(np.int32)))
                last = part, guest, doc, text, own, at
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return _ordered_parts(docs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, positions array<int>")
