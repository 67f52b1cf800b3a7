"""The Merkle manifest against a plain version that holds whole trees. All rows are made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from sandflow.llm import manifest


def plain_hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([plain_hash("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_path(levels, k):
    """Left and right siblings of node ``k``, level by level."""
    for level in levels[:-1]:
        run = level[k - k % 8:k - k % 8 + 8]
        yield "".join(run[:k % 8]), "".join(run[k % 8 + 1:])
        k //= 8


def plain_manifest(rows):
    """``(doc_id, leaf, subroot, root, proof, folded root)`` for rows of ``(doc_id, lang, leaf, found)``."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    trees = [plain_levels([r[2] for r in group]) for group in groups.values()]
    upper = plain_levels([t[-1][0] for t in trees])
    for g, (tree, group) in enumerate(zip(trees, groups.values())):
        for k, (doc, _, leaf, found) in enumerate(group):
            path = [*plain_path(tree, k), *plain_path(upper, g)]
            folded = found
            for left, right in path:
                folded = plain_hash(left + folded + right)
            yield doc, leaf, tree[-1][0], upper[-1][0], plain_hash("".join(a + b for a, b in path)), folded


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 8, "": 1, "Å": 65}, {"a": 4097, "b": 4096, "c": 1}, {f"l{i}": 2 for i in range(70)}])
def test_equals_whole_trees(spark, sizes):
    rows = [(k * 3, lang, plain_hash(f"{lang} {k}"), plain_hash(f"{lang} {k}" + "!" * (k % 5 == 0))) for lang, n in sizes.items() for k in range(n)]
    rows += rows[:1] + [(None, lang, plain_hash("no id"), plain_hash("no id")) for lang in list(sizes)[:1]]  # a repeated row and a null key
    found = manifest.verify_rows(spark.createDataFrame(rows, "doc_id long, lang string, leaf string, found string").repartition(5)).collect()
    text = lambda rows: sorted(map(str, rows))
    assert text(tuple(r)[:6] for r in found) == text(plain_manifest(rows))
    assert all(r.verified == (r.folded_root == r.root) for r in found) and {r.verified for r in found} == {True, False}


def test_versions_share_untouched_nodes():
    top, height = manifest.subtree([plain_hash(str(k)) for k in range(64)], 64)
    version = manifest.changed(top, [2, 5], plain_hash("new"))
    assert height == 2 and version[0] != top[0] and manifest.changed(version, [2, 5], plain_hash("21")) == top
    assert [k for k in range(8) if version[1][k] is not top[1][k]] == [2]
    assert [k for k in range(8) if version[1][2][1][k] is not top[1][2][1][k]] == [5]


def test_empty_table_and_row_digests(spark):
    docs = spark.createDataFrame([(1, None, "é:"), (None, "x", "")], "a long, b string, c string")
    assert [r.d for r in docs.select(manifest.row_digest("a", "b", "c").alias("d")).collect()] == [plain_hash("1:1-3:é:"), plain_hash("-1:x0:")]
    none = docs.where("false").select(F.col("a").alias("doc_id"), F.col("b").alias("lang"), F.col("b").alias("leaf"), F.col("b").alias("found"))
    assert manifest.verify_rows(none).count() == 0
