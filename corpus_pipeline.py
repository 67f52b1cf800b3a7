"""Prepare a table of documents for training a language model, stage by stage.

Each stage reads the documents that the one before it kept and returns those that stay, with the same columns; the
last one adds the ids of SentencePiece pieces. Every stage's result is written as Parquet before the next one reads
it, so a stage that fails is repeated from the last table and not from the beginning.

Defined results: rows with a null ``doc_id`` or text pass all stages unless their text is toxic; an empty table stays
empty. Further columns are kept as they are, also those that bear the name of a stage's own report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandflow.llm.batches import spare_name
from sandflow.llm.contamination import without_benchmark
from sandflow.llm.lines import dedup_lines
from sandflow.llm.near_duplicates import without_near_duplicates
from sandflow.llm.pieces import encode
from sandflow.llm.toxicity import score_toxicity, train_toxicity
from sandflow.session import run_dir


def _with_spare(docs: DataFrame, name: str) -> tuple[DataFrame, list[F.Column]]:
    """``docs`` without the name of a column that a stage adds, and the columns that restore them afterwards."""
    spare = spare_name(docs, name)
    restored = [F.col(f"`{spare}`").alias(c) if c.lower() == name else F.col(f"`{c}`") for c in docs.columns]
    return docs.withColumnRenamed(name, spare), restored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go; the labels come from the table ``labels``."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    docs, columns = _with_spare(docs, "toxicity")
    return score_toxicity(docs, model).where("toxicity.score < 0.5").select(columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Long lines that five or more documents hold stay in one of them; ``n_chars`` follows the text."""
    docs, columns = _with_spare(docs, "line_report")
    cleaned = dedup_lines(docs).withColumn("n_chars", F.when(F.col("line_report.n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their runs of five words, the one with the smallest id stays."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold an item of the table ``benchmark`` go."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def add_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``piece_ids`` from the model ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("sentence pieces", add_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, from the table ``documents`` in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
