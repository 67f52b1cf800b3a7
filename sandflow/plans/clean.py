"""Cleaning jobs: the cleaned dataset with its audit tables, and the lists behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sandflow.operators import cleaning
from sandflow.operators.cleaning import CleanResult
from sandflow.plans import inputs
from sandflow.session import run_dir
from sandflow.sources.dataset import CSV_OPTIONS


def build(spark: SparkSession, tables: str, compat: bool = False, flows: DataFrame | None = None) -> CleanResult:
    """The cleaning plan over ``flows`` (else the flow records) and the lists in ``tables``."""
    return cleaning.clean_flows(
        inputs.flows(spark, tables) if flows is None else flows,
        inputs.table(spark, tables, "ip_blocklist"),
        inputs.table(spark, tables, "domain_ranking"),
        inputs.keep_patterns(spark, tables),
        compat=compat,
    )


def write_clean_result(result: CleanResult, out: str) -> CleanResult:
    """Write the marked flows once, then every output from that written table.

    ``fates/`` holds all rows partitioned by fate (``kept`` is the cleaned dataset),
    ``removable_domains/`` the effective domain list, ``removed_dns/`` the names of
    flows removed as popular lookups, ``removed_ptr/`` the whole rows removed as shared
    reverse lookups, and ``funnel/`` the rows in and removed per filter.
    """
    spark = result.fates.sparkSession
    counted = Observation()  # counts the rows as they are written
    result.fates.observe(counted, *cleaning.funnel_counts()).write.mode("errorifexists").partitionBy("fate").parquet(f"{out}/fates")
    written = result.with_fates(spark.read.parquet(f"{out}/fates"))
    result.removable.write.mode("errorifexists").options(**CSV_OPTIONS).csv(f"{out}/removable_domains")
    written.removed_dns.write.mode("errorifexists").options(**CSV_OPTIONS).csv(f"{out}/removed_dns")
    written.removed_ptr.write.mode("errorifexists").parquet(f"{out}/removed_ptr")
    counts = spark.createDataFrame([tuple(counted.get.values())], ", ".join(f"{name} long" for name in counted.get))
    cleaning.funnel_steps(counts).write.mode("errorifexists").json(f"{out}/funnel")
    return written


def clean_dataset(spark: SparkSession, tables: str, compat: bool = False) -> DataFrame:
    """Remove background traffic and write the cleaned dataset with its audit tables."""
    written = write_clean_result(build(spark, tables, compat), run_dir(spark, "clean_dataset"))
    return written.kept


def clean_dataset_compat(spark: SparkSession, tables: str) -> DataFrame:
    """As ``clean_dataset``, with the original tool's character-set stripping of PTR names."""
    return clean_dataset(spark, tables, compat=True)


def cleaned_flows(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned rows as a lazy plan, for jobs that continue from them."""
    return build(spark, tables).kept


def cleaning_funnel(spark: SparkSession, tables: str) -> DataFrame:
    return build(spark, tables).funnel()


def cleaning_funnel_by_family(spark: SparkSession, tables: str) -> DataFrame:
    return build(spark, tables).funnel_by_family()


def cleaning_impact_by_sample(spark: SparkSession, tables: str) -> DataFrame:
    """What each filter removes from every sample, quiet samples included, and which samples it empties."""
    return cleaning.cleaning_impact_by_sample(build(spark, tables, flows=inputs.all_flows(spark, tables)).fates)


def removable_domains(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.removable_domains(inputs.table(spark, tables, "domain_ranking"), inputs.keep_patterns(spark, tables))


def drop_listed_ips(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.drop_listed_ips(inputs.flows(spark, tables), inputs.table(spark, tables, "ip_blocklist"))


def split_popular_dns(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.split_popular_dns(inputs.flows(spark, tables), removable_domains(spark, tables))


def split_shared_ptr(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.split_shared_ptr(inputs.flows(spark, tables))


def removed_dns_names(spark: SparkSession, tables: str) -> DataFrame:
    return build(spark, tables).removed_dns


def removed_ptr_flows(spark: SparkSession, tables: str) -> DataFrame:
    return build(spark, tables).removed_ptr


def shared_ptr_names(spark: SparkSession, tables: str) -> DataFrame:
    """PTR names shared by families among the rows left by the first two filters."""
    return build(spark, tables).shared_ptr.select("dns_name", F.col("family_count").cast("long"))


def ptr_name_normalized(spark: SparkSession, tables: str) -> DataFrame:
    from sandflow.functions.keys import normalize_ptr_name

    names = inputs.flows(spark, tables).select("dns_name").where(F.col("dns_name").isNotNull()).distinct()
    return names.select(
        "dns_name",
        normalize_ptr_name("dns_name").alias("normalized"),
        normalize_ptr_name("dns_name", compat=True).alias("compat"),
    )
