"""The address removal list and the popular-domain ranking in their CSV forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

IP_LIST_SCHEMA = "ip string, family_count long"
RANKING_SCHEMA = "rank long, domain string"


def read_ip_list(spark: SparkSession, path: str) -> DataFrame:
    """A CSV list with header ``DST_IP,family``: address text and a family count."""
    return spark.read.csv(path, schema=IP_LIST_SCHEMA, header=True, enforceSchema=True)


def write_ip_list(ips: DataFrame, path: str) -> None:
    ips.selectExpr("ip AS DST_IP", "family_count AS family").write.csv(path, header=True)


def read_domain_ranking(spark: SparkSession, path: str) -> DataFrame:
    """A headerless ``rank,domain`` CSV, with no rank cut-off; an empty field is null."""
    return spark.read.csv(path, schema=RANKING_SCHEMA, header=False)
