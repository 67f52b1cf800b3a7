"""Removal of lines that many documents share, such as menus, notices and repeated passages.

A line's key is the line without white space at its ends and with A-Z lower-cased. Keys of at least
``min_chars`` code points that at least ``min_docs`` documents hold are boilerplate: their lines go from every
document except the one with the largest ``doc_id``, which keeps all of its own.

Each document gives every long key once, as a 128-bit hash. Counts combine before the shuffle. The narrow rows of a
very common line, an id and a hash for each document, do meet in one place when they are joined with the counts, where
adaptive execution splits them. Only hashes of lines to drop return to their documents; the text is shuffled once.

Defined results: a null or empty text is one empty line. Rows without a ``doc_id`` keep all lines and are not
counted. Rows that repeat a ``doc_id`` count as one document. A column named ``line_report`` is replaced.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandflow.llm.batches import extended, sliced, spare_name
from sandflow.session import reliable_checkpoint, ship_package

ENDS = " \t\n\x0b\x0c\r"


def long_line_key(line: str, min_chars: int) -> bytes | None:
    """The hash of a line's key, or nothing for a short one."""
    line = line.strip(ENDS)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_chars else None


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``(doc_id, drop)``: the key hashes whose lines a document loses."""

    def keys(batches):
        for batch in sliced(batches, "text"):
            ids, found = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                own = {long_line_key(line, min_chars) for line in text.split("\n")} - {None}
                ids += [doc] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], names=["doc_id", "key"])

    held = reliable_checkpoint(docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(keys, "doc_id long, key binary"))
    # Most keys occur once: they go before distinct documents are counted.
    often = held.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.max("doc_id").alias("last")).where(F.col("rows") >= min_docs)
    often = reliable_checkpoint(often.select("key", "last"))
    candidates = held.join(often, "key")
    spread = candidates.groupBy("key").agg(F.count_distinct("doc_id").alias("docs")).where(F.col("docs") >= min_docs).select("key")
    return (candidates.join(spread, "key").where(F.col("doc_id") != F.col("last"))
            .groupBy("doc_id").agg(F.collect_set("key").alias("drop")))


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """All rows and columns of ``docs`` with shared lines taken out of ``text``, and ``line_report``.

    ``line_report`` holds ``n_lines`` before dropping, ``n_dropped`` and the ``sha256`` of the text that stays.
    """
    ship_package(docs.sparkSession)
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")}).drop("line_report")
    gone = spare_name(docs, "drop")
    marked = docs.join(repeated_lines(docs, min_chars, min_docs).withColumnRenamed("drop", gone), "doc_id", "left").select(*(f"`{c}`" for c in docs.columns), gone)
    schema = extended(docs, "line_report struct<n_lines: bigint, n_dropped: bigint, sha256: string>")

    def clean(batches):
        for batch in sliced(batches, "text"):
            texts, reports = [], []
            for text, drop in zip(batch["text"].to_pylist(), batch[gone].to_pylist()):
                lines, drop = (text or "").split("\n"), set(drop or ())
                kept = [line for line in lines if long_line_key(line, min_chars) not in drop] if drop else lines
                whole = "\n".join(kept)
                texts.append(text if len(kept) == len(lines) else whole)
                reports.append({"n_lines": len(lines), "n_dropped": len(lines) - len(kept), "sha256": hashlib.sha256(whole.encode()).hexdigest()})
            at = batch.schema.get_field_index("text")
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns[:-1])]
            report = pa.array(reports, pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("sha256", pa.string())]))
            yield pa.RecordBatch.from_arrays([*columns, report], names=[*batch.schema.names[:-1], "line_report"])

    return marked.mapInArrow(clean, schema)
