"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct word shingles. Under each random permutation of all shingles both
the smallest and the largest of the set are kept, so one pass of hashing gives two signature values.
Runs of signature values (bands) are bucket keys: two documents whose sets have the similarity asked for
share a bucket with a probability above 0.99999.

Inside a bucket no list of all pairs is made. Every bucket has a centre, and first every document is compared with
the best centre among its buckets only, which is enough for most groups of copies, whatever their size. Where this
leaves a document and another of its centres apart, the two are compared. Buckets with the same centre are then one
place, and only documents outside the largest component of a place are compared with the other components there, block
by block. Every link is confirmed on the full shingle sets. Documents with equal sets are one node from the start.

Defined results: null, empty and blank texts have no shingles and are linked with nothing. Rows without a
``doc_id`` take no part and get a null component. Rows that repeat a ``doc_id`` are one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandflow.llm.batches import mix, seeds, shingle_hashes, sliced, span_hashes, text_bytes, word_spans
from sandflow.operators.components import connected_components
from sandflow.session import reliable_checkpoint, ship_package, shuffles_released

BANDS, BAND_VALUES = 42, 6
BLOCK = 2_000_000  # shingles of each side that one task compares at a time, about


def _distinct(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row end to end, and the number before each row and the end."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    hashes, rows = shingle_hashes(span_hashes(data, starts, ends), first, size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def band_keys(values: np.ndarray, rows: np.ndarray, bands: int, width: int) -> np.ndarray:
    """Bucket keys, one line of ``bands`` for each set; ``rows`` are the offsets of non-empty sets in ``values``."""
    n = bands * width // 2
    signature = np.empty((2 * n, len(rows)), np.uint64)
    for k, (flip, factor) in enumerate(zip(seeds(n, 2), seeds(n, 3))):
        order = (values ^ flip) * factor
        signature[k] = np.minimum.reduceat(order, rows)
        signature[n + (k + 1) % n] = np.maximum.reduceat(order, rows)  # so a band holds no permutation twice
    keys = np.zeros((bands, len(rows)), np.uint64)
    for j, factor in enumerate(seeds(width, 4)):
        keys += signature[j * bands:(j + 1) * bands] * factor
    return mix(keys + np.arange(1, bands + 1, dtype=np.uint64)[:, None] * seeds(1, 5)[0]).T


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, bands)``; the two set hashes are equal for equal sets only."""
    ship_package(docs.sparkSession)

    def sign(batches):
        for batch in sliced(batches, "text"):
            values, rows = _distinct(batch["text"], shingle_words)
            sizes, full = np.diff(rows), np.flatnonzero(np.diff(rows))
            sums = np.zeros((2, len(sizes)), np.int64)
            bands = [None] * len(sizes)
            if len(full):
                for k, s in enumerate(seeds(2, 6)):
                    sums[k, full] = np.add.reduceat(mix(values ^ s), rows[full]).view(np.int64)
                for i, line in zip(full, band_keys(values, rows[full], BANDS, BAND_VALUES).view(np.int64)):
                    bands[i] = line
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sizes), pa.array(sums[0]), pa.array(sums[1]), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def shingle_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``(node, members)``: the sorted shingle hashes of the documents in ``nodes``, packed as 64-bit numbers."""

    def whole(batches):
        for batch in sliced(batches, "text"):
            values, rows = _distinct(batch["text"], shingle_words)
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([values[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:])], pa.binary())], names=["node", "members"])

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string").alias("text"))
    return reliable_checkpoint(texts.join(nodes, "node").mapInArrow(whole, "node long, members binary"))


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``(src, dst)`` pairs whose full sets have at least ``percent`` % of their union in common."""

    def compare(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch["a"], batch["b"]):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both) and both > 0)
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("node").alias("src"), F.col("members").alias("a")), "src")
            .join(sets.select(F.col("node").alias("dst"), F.col("members").alias("b")), "dst")
            .select("src", "dst", "a", "b").mapInArrow(compare, "src long, dst long").distinct())


def left_over_links(places: DataFrame, components: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between components that share a place, one end outside the place's largest component.

    ``places`` holds ``(place, node, size)``, the size in shingles. Both sides are dealt into blocks of about ``BLOCK``
    shingles, so memory is bounded, and a set is sent more than once to a place only where that holds several blocks.
    """
    members = places.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = members.groupBy("place", "component").agg(F.sum("size").alias("size"))
    main = parts.groupBy("place").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("all"), F.count(F.lit(1)).alias("parts"))
    main = reliable_checkpoint(main.where("parts > 1").select(
        "place", F.col("main.component").alias("main"), F.ceil(F.col("all") / BLOCK).alias("columns"),
        F.ceil((F.col("all") - F.col("main.size")) / BLOCK).alias("lines")))
    members = reliable_checkpoint(members.join(main, "place"))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    outside = members.where("component != main").withColumns({"line": own("lines"), "outside": F.lit(True)}).withColumn("column", every("columns"))
    # In a place of one block the sets outside the largest component are there already.
    inside = members.where("component = main or lines * columns > 1").withColumns({"column": own("columns"), "outside": F.lit(False)}).withColumn("line", every("lines"))
    sets = shingle_sets(docs, members.select("node").distinct(), shingle_words)
    dealt = outside.unionByName(inside).withColumn("single", F.expr("lines * columns = 1")).select(
        "node", "component", "place", "line", "column", "outside", "single").join(sets, "node")

    def compare(block: pa.Table) -> pa.Table:
        nodes, components, outside, single = (block[c].to_numpy() for c in ("node", "component", "outside", "single"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["members"]]
        others, found = np.flatnonzero(~outside | single), []
        if len(others):
            sizes = np.array([len(sets[i]) for i in others])
            starts = np.cumsum(sizes) - sizes
            kinds, which = np.unique(np.concatenate([sets[i] for i in others]), return_inverse=True)
            held = np.zeros(len(kinds), bool)
            for i in np.flatnonzero(outside):
                at = np.minimum(np.searchsorted(kinds, sets[i]), len(kinds) - 1)
                at = at[kinds[at] == sets[i]]
                held[at] = True
                both = np.add.reduceat(held[which], starts, dtype=np.int64)
                held[at] = False
                near = others[(100 * both >= percent * (sizes + len(sets[i]) - both)) & (components[others] != components[i])]
                # One link joins two components.
                found += [(min(nodes[i], x), max(nodes[i], x)) for x in nodes[near[np.unique(components[near], return_index=True)[1]]]]
        return pa.table({"src": pa.array([a for a, _ in found], pa.int64()), "dst": pa.array([b for _, b in found], pa.int64())})

    return dealt.groupBy("place", "line", "column").applyInArrow(compare, "src long, dst long").distinct()


def _linked(docs: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Signatures of all documents, ``(set_a, set_b, node, size)`` of distinct sets, and ``(node, component)`` of linked ones."""
    signed = reliable_checkpoint(signatures(docs, shingle_words))
    full = signed.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = reliable_checkpoint(full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("size")))
    firsts = full.join(classes.drop("size"), ["set_a", "set_b"]).where(F.col("doc_id") == F.col("node"))
    buckets = firsts.select("node", F.explode("bands").alias("bucket")).distinct()
    shared = reliable_checkpoint(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    buckets = reliable_checkpoint(buckets.join(shared, "bucket"))
    # The text that others were copied from meets most of them: it makes the best centre.
    weights = buckets.groupBy("node").agg(F.sum("n").alias("weight"))
    centres = reliable_checkpoint(buckets.join(weights, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("centre")))
    stars = reliable_checkpoint(buckets.join(centres, "bucket").where("node != centre.node").select("node", "centre").distinct())
    nodes = lambda links: links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()

    def confirmed(pairs: DataFrame) -> DataFrame:
        return reliable_checkpoint(confirmed_links(pairs, shingle_sets(docs, nodes(pairs), shingle_words), percent))

    best = reliable_checkpoint(stars.groupBy("node").agg(F.max("centre")["node"].alias("dst")).withColumnRenamed("node", "src"))
    links = confirmed(best)
    # Two documents with the same centre, or a document and its centre, need no further comparison.
    side = lambda name: links.select(F.col("src").alias(name), F.col("dst").alias(f"{name}_centre"))
    others = (stars.select(F.col("node").alias("a"), F.col("centre.node").alias("b")).join(side("a"), "a", "left").join(side("b"), "b", "left")
              .where(F.coalesce("a_centre", "a") != F.coalesce("b_centre", "b")).join(best.toDF("a", "b"), ["a", "b"], "left_anti"))
    links = links.unionByName(confirmed(reliable_checkpoint(others.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())))
    components = connected_components(nodes(links), links)
    # Buckets with one centre are one place: documents that share many buckets meet there once.
    places = stars.select("node", F.col("centre.node").alias("place")).unionByName(centres.select(F.col("centre.node").alias("node"), F.col("centre.node").alias("place")).distinct())
    more = reliable_checkpoint(left_over_links(places.join(classes.select("node", "size"), "node"), components, docs, shingle_words, percent))
    if not more.isEmpty():
        links = links.unionByName(more)
        components = connected_components(nodes(links), links)
    return signed, classes, components


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the smallest ``doc_id`` that links of near-duplicates lead to.

    Documents are linked when their shingle sets have at least ``percent`` % of their union in common.
    The bands are chosen for 80 % and more.
    """
    if percent < 80:
        raise ValueError("the bands find similarities of 80 % and more")
    with shuffles_released(docs.sparkSession):
        signed, classes, components = _linked(docs, shingle_words, percent)
    classes = classes.join(components, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those whose component has a smaller ``doc_id``; rows without an id stay."""
    found = near_duplicates(docs, shingle_words, percent).where(F.col("component_id") < F.col("doc_id")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
