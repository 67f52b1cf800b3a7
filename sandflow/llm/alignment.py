"""Alignment of the tokens that two tokenizers make of the same texts, with statistics of aligned pairs.

The first tokenizer (A) is byte-level BPE in a ``tokenizers`` file and reads a space and the text; the second (B) is a
SentencePiece model, which adds that space itself. Tokens are compared by the bytes that they cover. Places where a
token of A and a token of B both end cut a text into groups, and two tokens are linked when their bytes overlap.

How many documents link a pair of ids is counted with an inverted index. Documents are numbered in containers of about
``CONTAINER_BYTES`` of text. For every pair a container holds a compressed bitmap of its documents, and bitmaps with
the binary digits of how often they link it, less one ("planes"). Population counts of the bitmaps give documents and
links; a pair's score goes back to its documents through the same bitmaps. A pair has a few short rows in each
container however common it is, so no pair is a hot spot, and no row is written per pair and document.

Defined results: a text that is null or empty, or that either tokenizer doesn't give back byte by byte, has no tokens:
zero counts and an empty list of groups. Every row is a document, also where rows repeat a ``doc_id``.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sandflow.llm.batches import sliced
from sandflow.session import ship_package, stored

CONTAINER_BYTES = 16_000_000
CONTAINER_DOCS = 65_536  # numbers of documents in a container take two bytes
#: How byte-level BPE cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
INDEX = f"container long, doc int, doc_id long, {COUNTS}, pair long, plane int, dense boolean, docs binary"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_level_tokens(tokenizer_file: str) -> list[bytes]:
    """The bytes of every id of a byte-level BPE file; its ids must follow the order of its merges."""
    with open(tokenizer_file, encoding="utf-8") as f:
        model = json.load(f)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; others follow from U+0100
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    tokens = sorted(model["vocab"], key=model["vocab"].get)
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if tokens[256:256 + len(merged)] != merged:
        raise ValueError(f"the ids of {tokenizer_file} don't follow the order of its merges")
    return [bytes(letters[c] for c in token) for token in tokens[:256 + len(merged)]]


class _Tokenizers:
    """Both tokenizers of a task, and the bytes and decimal names of their ids."""

    def __init__(self, a: list[bytes], b_model: bytes):
        import sentencepiece
        import tiktoken

        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks={token: i for i, token in enumerate(a)}, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes = a, [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = [np.array([len(t) for t in side]) for side in self.bytes]
        name = lambda n, end: np.array([f"{i}{end}" for i in range(n)], object)
        self.names = [(name(len(side), ","), name(len(side), end)) for side, end in zip(self.bytes, "|;")]

    def encode(self, texts: list[str | None]) -> tuple[list, list]:
        """The ids of each text from both tokenizers; none where the bytes differ from the text's."""
        a = [self.a.encode_ordinary(" " + t) if t else [] for t in texts]
        b = self.b.encode([t or "" for t in texts], num_threads=1)
        for k, text in enumerate(texts):
            whole = b" " + text.encode() if text else None
            if any(b"".join(map(side.__getitem__, ids[k])) != whole for side, ids in zip(self.bytes, (a, b))):
                a[k] = b[k] = []
        return a, b


class Aligned(NamedTuple):
    """Tokens, groups and links of some documents: counts per document, and one entry per link."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    link_doc: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(tokenizers: _Tokenizers, texts: list[str | None]) -> Aligned:
    """Align the tokens of all texts at once, on the bytes of all texts end to end."""
    sides = tokenizers.encode(texts)
    counts = [np.array([len(ids) for ids in side]) for side in sides]
    last = [np.cumsum(n) for n in counts]
    ids = [np.fromiter(chain.from_iterable(side), np.int64, int(n[-1])) for side, n in zip(sides, last)]
    ends = [np.cumsum(lengths[i]) for lengths, i in zip(tokenizers.lengths, ids)]
    text_ends = np.concatenate([[0], ends[0]])[last[0]]
    cut = np.zeros(int(text_ends[-1]) + 1, bool)
    cut[ends[0]] = True
    common = ends[1][cut[ends[1]]]
    cut[ends[1]] = True
    cuts = np.flatnonzero(cut)  # between two cuts lies one link
    inside = [np.searchsorted(e, common, "right") for e in ends]  # tokens up to the end of each group
    group = [np.searchsorted(common, e) for e in ends]
    names = np.empty(len(ids[0]) + len(ids[1]), object)
    earlier = np.concatenate([[0], inside[1]])[group[0]], inside[0][group[1]]  # tokens of the other side named before
    for (inner, final), i, e, g, before in zip(tokenizers.names, ids, ends, group, earlier):
        names[np.arange(len(i)) + before] = np.where(e == common[g], final[i], inner[i])
    to = np.concatenate([[0], last[0] + last[1]])
    groups = ["".join(names[a:b].tolist())[:-1] for a, b in zip(to[:-1], to[1:])]
    per_text = lambda places: np.diff(np.searchsorted(places, text_ends, "right"), prepend=0)
    return Aligned(*counts, per_text(common), per_text(cuts), groups, np.searchsorted(text_ends, cuts),
                   ids[0][np.searchsorted(ends[0], cuts)], ids[1][np.searchsorted(ends[1], cuts)])


def bitmaps(pair: np.ndarray, doc: np.ndarray, n_docs: int) -> Iterator[tuple[np.ndarray, bool, pa.Array]]:
    """Each pair's documents as a list of two-byte numbers or, where that is shorter, as one bit for each document.

    ``pair`` and ``doc`` are in order. Yields the pairs of either form with their bitmaps.
    """
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    n = np.diff(first, append=len(pair))
    dense = 2 * n > -(-n_docs // 8)
    short = np.repeat(~dense, n)
    places = np.concatenate([[0], np.cumsum(2 * n[~dense])]).astype(np.int32)
    yield pair[first[~dense]], False, pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(doc[short].astype("<u2"))])
    bits = []
    for a, count in zip(first[dense], n[dense]):
        held = np.zeros(n_docs, bool)
        held[doc[a:a + count]] = True
        bits.append(np.packbits(held, bitorder="little").tobytes())
    yield pair[first[dense]], True, pa.array(bits, pa.binary())


def documents_of(dense: np.ndarray, docs: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The reverse of ``bitmaps``: rows, how many documents each holds, and these documents."""
    rows = np.flatnonzero(~dense)
    short = [docs[r] for r in rows]
    yield rows, np.array([len(d) // 2 for d in short], np.int64), np.frombuffer(b"".join(short), "<u2").astype(np.int64)
    for row in np.flatnonzero(dense):
        held = np.flatnonzero(np.unpackbits(np.frombuffer(docs[row], np.uint8), bitorder="little"))
        yield np.array([row]), np.array([len(held)]), held


def _postings(container: int, n_docs: int, links: list[np.ndarray], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The bitmaps of one container: plane 0 says which documents link a pair, plane k holds digit k - 1 of the further links.

    Each link is one number: its pair's times ``CONTAINER_DOCS``, plus its document's. The list is emptied.
    """
    held = np.concatenate(links)
    links.clear()
    held.sort()
    first = np.flatnonzero(np.diff(held, prepend=-1))
    further = np.diff(first, append=len(held)) - 1
    pair, doc = np.divmod(held[first], CONTAINER_DOCS)
    del held, first
    for plane in range(1 + int(further.max(initial=0)).bit_length()):
        chosen = further >> (plane - 1) & 1 == 1 if plane else slice(None)
        for pairs, dense, docs in bitmaps(pair[chosen], doc[chosen], n_docs):
            if len(pairs):
                own = {"container": container, "plane": plane, "dense": dense}
                columns = {k: pa.repeat(pa.scalar(v, schema.field(k).type), len(pairs)) for k, v in own.items()} | {"pair": pa.array(pairs), "docs": docs}
                yield pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(len(pairs), f.type)) for f in schema], schema=schema)


def token_index(docs: DataFrame, a_file: str, b_file: str) -> tuple[DataFrame, int]:
    """Align every text of ``docs`` and store the counts of each document and the bitmaps of each pair.

    Returns one written table, whose rows have a ``pair`` or a ``doc``, and the number of ids of B; a pair's number is
    that times its A id, plus its B id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(b_file, "rb") as f:
        held = spark.sparkContext.broadcast((byte_level_tokens(a_file), f.read()))  # two vocabularies; they don't grow with the data
    schema = to_arrow_schema(StructType.fromDDL(INDEX))

    def index(batches):
        tokenizers = _Tokenizers(*held.value)
        n_b = len(tokenizers.bytes[1])
        container, links, n_docs, size = TaskContext.get().partitionId() << 32, [], 0, 0
        for batch in sliced(batches, "text"):
            for start in range(0, batch.num_rows, CONTAINER_DOCS):
                part = batch.slice(start, CONTAINER_DOCS)
                if links and (n_docs + part.num_rows > CONTAINER_DOCS or size >= CONTAINER_BYTES):
                    yield from _postings(container, n_docs, links, schema)
                    container, n_docs, size = container + 1, 0, 0
                texts = part["text"].to_pylist()
                own = align(tokenizers, texts)
                hashes = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in own.groups]
                columns = [pa.repeat(pa.scalar(container, pa.int64()), len(texts)), pa.array(np.arange(n_docs, n_docs + len(texts)), pa.int32()), part["doc_id"],
                           *(pa.array(n, pa.int64()) for n in own[:4]), pa.array(hashes), *(pa.nulls(len(texts), f.type) for f in list(schema)[8:])]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
                links.append((own.link_a * n_b + own.link_b) * CONTAINER_DOCS + own.link_doc + n_docs)
                n_docs, size = n_docs + len(texts), size + sum(map(len, filter(None, texts)))
        if links:
            yield from _postings(container, n_docs, links, schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(rows.mapInArrow(index, INDEX), "token_alignment"), len(_Tokenizers(*held.value).bytes[1])


def pair_counts(index: DataFrame, n_b: int) -> DataFrame:
    """``(pair, a, b, docs, links)``: how many documents link each pair of ids, and how many links they hold."""
    held = F.when(F.col("dense"), F.bitmap_count("docs")).otherwise(F.octet_length("docs") / 2).cast("long")
    weight = F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    counted = index.where("pair is not null").groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, held)).alias("docs"), F.sum(held * weight).alias("links"))
    return counted.select("pair", F.expr(f"pair div {n_b}").alias("a"), (F.col("pair") % n_b).alias("b"), "docs", "links")


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Per document: tokens of A and B, groups, links, and how usual its links are in all documents.

    ``count_sum`` adds up, over the document's links, the number of documents that link the same pair of ids; ``n_best``
    counts links whose number is the highest of their A id, ties included.
    """
    index, n_b = token_index(docs, a_file, b_file)
    counted = pair_counts(index, n_b).withColumn("most", F.max("docs").over(Window.partitionBy("a")))
    weight = F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    postings = index.where("pair is not null").select(F.col("container").alias("part"), "pair", weight.alias("weight"), "dense", F.col("docs").alias("held"))
    scored = postings.join(counted, "pair").select(
        "part", (F.col("weight") * F.col("docs")).alias("score"), F.when(F.col("docs") == F.col("most"), F.col("weight")).otherwise(0).alias("best"), "dense", "held")
    result = to_arrow_schema(StructType.fromDDL(RESULT))

    def add_up(documents: pa.Table, scores: pa.Table) -> pa.Table:
        totals = np.zeros((2, documents.num_rows), np.int64)
        values = [scores[c].to_numpy() for c in ("best", "score")]
        for rows, n, held in documents_of(scores["dense"].to_numpy(), scores["held"].to_pylist()):
            for total, value in zip(totals, values):
                np.add.at(total, held, np.repeat(value[rows], n))
        places = documents["doc"].to_numpy()
        sums = {"n_best": pa.array(totals[0][places]), "count_sum": pa.array(totals[1][places])}
        return pa.table([sums.get(f.name, documents[f.name] if f.name in documents.schema.names else None) for f in result], schema=result)

    documents = index.where("pair is null").select("container", "doc", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return documents.groupBy("container").cogroup(scored.groupBy("part")).applyInArrow(add_up, RESULT)
