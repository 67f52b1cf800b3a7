"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each of them.

Rows become leaves, and the leaves of each group (such as a language) a tree of their own in the order of a key: every
``WIDTH`` consecutive nodes, or the fewer at the end, have a parent that hashes them. The trees' tops ("subroots"), in
the order of their groups, are the leaves of one last tree.

A tree is cut into aligned blocks of ``BLOCK`` leaves. One task builds a block's subtree, whose top is a leaf of the
blocks above, so a dataset of any size takes a few short rounds and no tree is ever in one place. To check a row, its
present digest makes a new version of the block's tree: it copies the ancestors of that leaf and shares all other nodes
with the tree as recorded. The copied top then goes on through the siblings above the block, which are worked out once
for the block and not for each row.

Defined results: a group of null comes first. Rows with equal keys follow their digests; a null key comes first. An
empty table gives no rows. Of the input's columns only the named ones are read.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandflow.session import ship_package, stored

WIDTH = 8
BLOCK_LEVELS = 4
BLOCK = WIDTH**BLOCK_LEVELS
PATH = "tree string, place long, lefts array<string>, rights array<string>, subroot string, root string"


def row_digest(*values: Column | str) -> Column:
    """The SHA-256 of some values as text, each after its number of bytes; null is a dash."""
    texts = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# A node is its digest and its children; a leaf has none. Nodes never change, so versions of a tree share them.
Node = tuple[str, tuple]


def _parent(children: tuple[Node, ...]) -> Node:
    return _hash("".join(c[0] for c in children)), children


def subtree(digests: list[str], size: int) -> tuple[Node, int]:
    """The top over the nodes of one block, and its height; ``size`` nodes are in the tree at this level."""
    nodes, height = [(d, ()) for d in digests], 0
    while height < BLOCK_LEVELS if size > BLOCK else len(nodes) > 1:
        nodes = [_parent(tuple(nodes[i:i + WIDTH])) for i in range(0, len(nodes), WIDTH)]
        height += 1
    return nodes[0], height


def _turns(place: int, height: int) -> list[int]:
    """Which child leads to a leaf, from the top down."""
    return [place // WIDTH**level % WIDTH for level in reversed(range(height))]


def changed(top: Node, turns: list[int], leaf: str) -> Node:
    """The version of a tree in which one leaf differs: its ancestors are copied, all else is shared."""
    if not turns:
        return leaf, ()
    children, k = top[1], turns[0]
    return _parent((*children[:k], changed(children[k], turns[1:], leaf), *children[k + 1:]))


def siblings(top: Node, turns: list[int]) -> tuple[list[str], list[str]]:
    """What stands left and right of a leaf and of its ancestors, each level's digests as one text, from the leaf up."""
    lefts, rights = [], []
    for k in turns:
        children = top[1]
        lefts.append("".join(c[0] for c in children[:k]))
        rights.append("".join(c[0] for c in children[k + 1:]))
        top = children[k]
    return lefts[::-1], rights[::-1]


def _block(nodes: pa.Table) -> tuple[pa.Table, Node, int]:
    nodes = nodes.sort_by("place")
    return nodes, *subtree(nodes["digest"].to_pylist(), nodes["size"][0].as_py())


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place`` in their tree, by ``key`` and digest, and the tree's ``size``.

    Leaves are sorted over many tasks and written, so that a lost task can't change their order. A tree's leaves in
    earlier parts are then added up from one row per part.
    """
    order = ["tree", F.col("key").asc_nulls_first(), "digest"]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "manifest_leaves")
    part = F.shiftright("row", 33).alias("part")
    runs = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.select("*", part).join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The nodes at the foot of each round of blocks: all leaves first, and one top for each tree last."""

    def top(nodes: pa.Table) -> pa.Table:
        nodes, node, _ = _block(nodes)
        return pa.table({"tree": nodes["tree"][:1], "place": [nodes["place"][0].as_py() // BLOCK], "size": [-(-nodes["size"][0].as_py() // BLOCK)], "digest": [node[0]]})

    rounds = [_numbered(leaves)]
    size = rounds[0].agg(F.max("size")).first()[0] or 1
    while size > 1:
        blocks = rounds[-1].select("tree", "place", "size", "digest").groupBy("tree", F.expr(f"place div {BLOCK}"))
        rounds.append(stored(blocks.applyInArrow(top, "tree string, place long, size long, digest string"), "manifest_nodes"))
        size = -(-size // BLOCK)
    return rounds


def _with_blocks(nodes: DataFrame, above: DataFrame):
    """Each block's nodes together with the one path that leads from its top to the root."""
    above = above.withColumnsRenamed({"tree": "top_tree", "place": "top_place"})
    return nodes.groupBy("tree", F.expr(f"place div {BLOCK}")).cogroup(above.groupBy("top_tree", "top_place"))


def _path_down(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """From the paths of the trees' tops to those of the nodes just above the leaves' blocks."""

    def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, top, height = _block(nodes)
        up = above.to_pylist()[0]
        own = [siblings(top, _turns(place % BLOCK, height)) for place in nodes["place"].to_pylist()]
        return pa.table({"tree": nodes["tree"], "place": nodes["place"], "lefts": [a + up["lefts"] for a, _ in own], "rights": [b + up["rights"] for _, b in own],
                         "subroot": [up["subroot"]] * len(own), "root": [up["root"]] * len(own)},
                        schema=pa.schema([("tree", pa.string()), ("place", pa.int64()), ("lefts", pa.list_(pa.string())), ("rights", pa.list_(pa.string())), ("subroot", pa.string()), ("root", pa.string())]))

    for nodes in reversed(rounds):
        above = _with_blocks(nodes.select("tree", "place", "size", "digest"), above).applyInArrow(extend, PATH)
    return above


def verify_rows(rows: DataFrame, key: str = "doc_id", group: str = "lang", recorded: str = "leaf", found: str = "found") -> DataFrame:
    """Check each row's present digest ``found`` against the manifest of all digests ``recorded``.

    Returns ``key``, the recorded ``leaf``, ``subroot`` and ``root``, ``proof_sha256`` (the digest of all siblings on the
    way up), ``folded_root`` (the root of the version with the digest found) and ``verified``, whether the two roots are equal.
    """
    ship_package(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null comes before the empty text
    rounds = _grown(rows.select(tree.alias("tree"), F.col(key).cast("long").alias("key"), F.col(recorded).alias("digest"), F.col(found).alias("found")))

    order = Window.orderBy("tree")  # one row for each group
    tops = rounds[-1].select("tree", "digest")
    places = stored(tops.select("tree", "digest", (F.row_number().over(order) - 1).cast("long").alias("key")), "manifest_subroots")
    last = _grown(places.select(F.lit("").alias("tree"), "key", "digest"))
    none = F.array().cast("array<string>")
    root = last[-1].select("tree", F.lit(0).cast("long").alias("place"), none.alias("lefts"), none.alias("rights"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    paths = _path_down(last[:-1] or last, root).select(F.col("place").alias("key"), "lefts", "rights", "root")
    above = places.join(paths, "key").select("tree", F.lit(0).cast("long").alias("place"), "lefts", "rights", F.col("digest").alias("subroot"), "root")
    above = _path_down(rounds[1:-1], above)

    def check(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, top, height = _block(nodes)
        up = above.to_pylist()[0]
        proofs, roots = [], []
        for place, found in zip(nodes["place"].to_pylist(), nodes["found"].to_pylist()):
            turns = _turns(place % BLOCK, height)
            lefts, rights = siblings(top, turns)
            proofs.append(_hash("".join(a + b for a, b in zip(lefts + up["lefts"], rights + up["rights"]))))
            folded = changed(top, turns, found)[0]
            for left, right in zip(up["lefts"], up["rights"]):
                folded = _hash(left + folded + right)
            roots.append(folded)
        n = len(nodes)
        return pa.table({key: nodes["key"], "leaf": nodes["digest"], "subroot": [up["subroot"]] * n, "root": [up["root"]] * n,
                         "proof_sha256": proofs, "folded_root": roots, "verified": [r == up["root"] for r in roots]})

    return _with_blocks(rounds[0], above).applyInArrow(check, f"`{key}` long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
