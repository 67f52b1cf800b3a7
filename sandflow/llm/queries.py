"""Jobs over a folder of parquet tables, one for each operator on text corpora.

Every job takes ``(spark, tables_folder)``, reads whole tables and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandflow.llm.alignment import align_tokenizers
from sandflow.llm.archives import archive_folder, capture_histories, write_archives
from sandflow.llm.contamination import contaminated_documents
from sandflow.llm.language import identify_languages, train_language_model
from sandflow.llm.lines import dedup_lines
from sandflow.llm.near_duplicates import near_duplicates
from sandflow.llm.pieces import decode, encode
from sandflow.llm.secret_scan import find_secrets, span_list
from sandflow.llm.token_files import read_token_files, token_folder, write_token_files
from sandflow.llm.toxicity import score_toxicity, train_toxicity
from sandflow.llm.url_rules import judge_urls
from sandflow.llm.winnowing import compare_with_edits

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _share(remainder: int, of: int) -> F.Column:
    """Whether a document belongs to one fixed share of all, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(of)) == remainder, F.lit(False))


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are near copies of each other, by runs of four words, and which one of them stays?"""
    found = near_duplicates(_table(spark, tables, "documents"), shingle_words=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic is each document, learned from four fifths of the labelled ones?"""
    docs = _table(spark, tables, "documents")
    held_out = _share(0, 5)
    model = train_toxicity(docs.where(~held_out), _table(spark, tables, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans"))


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines does each document lose because five or more documents hold them?"""
    found = dedup_lines(_table(spark, tables, "documents").select("doc_id", "text"), min_chars=40, min_docs=5)
    return found.select("doc_id", "line_report.n_lines", "line_report.n_dropped", F.col("line_report.sha256").alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages may be used, by rules for hosts and paths?"""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables, "pages").select("page_id", "url"), rules).drop("url")


def edited_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """How much of a document's fingerprint survives an edit, and how much does another document share?"""
    return compare_with_edits(_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """In which language is each document, learned from two thirds of them?"""
    docs = _table(spark, tables, "documents")
    held_out = _share(1, 3)
    found = identify_languages(docs.select("doc_id", "text"), train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def sentence_pieces(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document and the text that they decode to.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode(encode(_table(spark, tables, "documents").select("doc_id", "text"), model_file).drop("text"), model_file)


def token_id_files(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where do the token ids of each document stand in the compressed files, and what is their checksum?

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = token_folder(spark)
    write_token_files(_table(spark, tables, "documents"), tokenizer_file, folder)
    return read_token_files(spark, folder)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """What do the archives of all pages hold for each page, and which pages only refer to an equal one?"""
    folder = archive_folder(spark)
    write_archives(_table(spark, tables, "pages"), folder)
    return capture_histories(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "archive", "offset")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold which benchmark items, how much of them, and with the answer?"""
    return contaminated_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def aligned_tokenizers(spark: SparkSession, tables: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """How do the tokens of two tokenizers fit together in each document, and how usual are its pairs of tokens?

    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    a_file = a_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b_file = b_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokenizers(_table(spark, tables, "documents"), a_file, b_file)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Which passwords, keys and random tokens stand in each document, and where?"""
    found = find_secrets(_table(spark, tables, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(span_list(known), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))
