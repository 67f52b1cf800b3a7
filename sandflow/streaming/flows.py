"""Streaming ingestion, running family counts and cleaning of flow records.

Samples land as parquet files, each holding whole samples, in a landing folder. The
file source picks up whole files, so a sample's rows always travel in one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sandflow.operators import cleaning
from sandflow.schema import FLOW_COLUMNS, FLOW_SCHEMA, SAMPLE_KEY
from sandflow.sources.dataset import path_exists


def flow_file_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Flow records from the parquet files that land in ``landing``, oldest files first."""
    reader = spark.readStream.schema(FLOW_SCHEMA).format("parquet").option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(landing)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------------------- ingestion


def ingest_flow_files(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the streamed rows to the dataset table at ``table``.

    The parquet sink records each batch's files in its commit log, and readers of
    ``table`` see only committed batches: a batch, and every sample in it, becomes
    visible at once, and a restart after a stop neither loses nor repeats a batch.
    """
    return _start(stream.writeStream.format("parquet").option("path", table), checkpoint, available_now)


def ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(FLOW_SCHEMA).parquet(table).select(*FLOW_COLUMNS)


# ---------------------------------------------------------------------------- running counts


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def family_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-sample flow counts in the checkpointed state store; write each batch's changes.

    State holds one count per (family, sample), spread over the shuffle partitions.
    Every batch writes the counts it changed to ``<out>/batch_id=<n>``; a replayed batch
    overwrites its own folder.
    """
    per_sample = stream.groupBy(*SAMPLE_KEY).agg(F.count(F.lit(1)).alias("flows"))
    writer = per_sample.writeStream.outputMode("update").foreachBatch(_batch_writer(out))
    return _start(writer, checkpoint, available_now)


def current_family_counts(spark: SparkSession, out: str) -> DataFrame:
    """Flows and distinct samples per family, from the latest count of every sample."""
    schema = "family string, sample string, flows long, batch_id long"
    if not path_exists(spark, out):
        return spark.createDataFrame([], "family string, flows long, samples long")
    changes = spark.read.schema(schema).parquet(out)
    latest = changes.groupBy(*SAMPLE_KEY).agg(F.max_by("flows", "batch_id").alias("flows"))
    return latest.groupBy("family").agg(
        F.sum("flows").cast("long").alias("flows"), F.count(F.lit(1)).alias("samples"))


# ---------------------------------------------------------------------------- cleaning


def fix_lists(spark: SparkSession, ips: DataFrame, ranking: DataFrame, keep_patterns: list[str], out: str) -> None:
    """Write the address list and the effective domain list once, for the whole run."""
    if not path_exists(spark, f"{out}/lists/_COMPLETE"):
        cleaning.listed_addresses(ips).write.mode("overwrite").parquet(f"{out}/lists/ips")
        cleaning.removable_domains(ranking, keep_patterns).write.mode("overwrite").parquet(f"{out}/lists/domains")
        spark.createDataFrame([("fixed",)], "state string").write.mode("overwrite").json(f"{out}/lists/_COMPLETE")


def _cleaning_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ips = spark.read.parquet(f"{out}/lists/ips")
        domains = spark.read.parquet(f"{out}/lists/domains")
        fates = cleaning.clean_flows(batch.select(*FLOW_COLUMNS), ips, None, [], removable=domains).fates
        survivors = fates.where(F.col("fate").isin(cleaning.KEPT, cleaning.SHARED_PTR)).drop("fate")
        survivors.write.mode("overwrite").parquet(f"{out}/survivors/batch_id={batch_id}")
        stored = spark.read.parquet(f"{out}/survivors/batch_id={batch_id}")
        ptr = stored.where((F.col("dns_qtype") == cleaning.PTR_QTYPE) & F.col("dns_name").isNotNull())
        ptr.select("dns_name", "family").distinct().write.mode("overwrite").parquet(f"{out}/ptr/batch_id={batch_id}")

    return write


def clean_flow_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean each batch with the fixed lists; record its survivors and its reverse-lookup names.

    The first two filters are final per row. Whether a reverse-lookup name is shared
    depends on every family seen so far, so survivors are kept with their names and the
    third filter is applied when the cleaned table is read (``cleaned``): a row kept at
    first drops out as soon as a later sample of another family queries its name.
    """
    return _start(stream.writeStream.foreachBatch(_cleaning_writer(out)), checkpoint, available_now)


def cleaned(spark: SparkSession, out: str, min_families: int = 2) -> DataFrame:
    """The cleaned rows of everything processed so far."""
    if not path_exists(spark, f"{out}/survivors"):
        return spark.createDataFrame([], FLOW_SCHEMA)
    survivors = spark.read.schema(FLOW_SCHEMA).parquet(f"{out}/survivors").select(*FLOW_COLUMNS)
    names = spark.read.schema("dns_name string, family string").parquet(f"{out}/ptr")
    shared = names.groupBy("dns_name").agg(F.count_distinct("family").alias("families")).where(
        F.col("families") >= min_families)
    return cleaning.mark_shared(survivors, shared).where(
        ~(F.col("_shared") & (F.col("dns_qtype") == cleaning.PTR_QTYPE))).select(*FLOW_COLUMNS)
