"""Removal of background traffic from the flow dataset.

Three filters run in a fixed order, and each later one sees only what the earlier ones
left:

1. flows with a listed address at either end;
2. flows that look up a popular domain that no keep pattern protects;
3. reverse lookups (query type 12) whose name, with ``.in-addr.arpa`` removed, is
   queried by at least two families among the remaining rows.

Rather than three successive filtered copies, every row gets one ``fate`` column in a
single pass. The cleaned dataset, both audit tables and the funnel counts are views
of that one marked table, so a job that writes them all reads the flows once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandflow.functions.keys import normalize_ptr_name
from sandflow.session import stored

KEPT = "kept"
LISTED = "listed_ips"
POPULAR = "popular_dns"
SHARED_PTR = "shared_ptr"
STAGES = [("loaded", None), (LISTED, LISTED), (POPULAR, POPULAR), (SHARED_PTR, SHARED_PTR)]

PTR_QTYPE = 12


def _null_safe_key(value: Column) -> Column:
    """A join key that spreads null values over many partitions and never matches.

    Null keys would all hash to one shuffle partition; a text starting with NUL never
    equals a DNS name from the lists, so the rows keep their outcome and lose their skew.
    """
    salt = F.pmod(F.xxhash64("family", "sample", "seq"), F.lit(4096)).cast("string")
    return F.coalesce(value, F.concat(F.lit("\u0000"), salt))


def listed_addresses(ips: DataFrame) -> DataFrame:
    return ips.select(F.col("ip").cast("string").alias("ip")).where(F.col("ip").isNotNull()).distinct()


def drop_listed_ips(flows: DataFrame, ips: DataFrame) -> DataFrame:
    """Flows whose source and destination both differ from every listed address."""
    listed = listed_addresses(ips)
    kept = flows.join(listed.withColumnRenamed("ip", "src_ip"), "src_ip", "left_anti")
    kept = kept.join(listed.withColumnRenamed("ip", "dst_ip"), "dst_ip", "left_anti")
    return kept.select(*flows.columns)


def keep_regex(patterns: list[str]) -> str | None:
    """One alternation of all keep patterns, each a separate group, or None when empty."""
    parts = [p for p in patterns if p is not None]
    if not parts:
        return None
    return "|".join(f"({p})" for p in parts)


def removable_domains(ranking: DataFrame, keep_patterns: list[str]) -> DataFrame:
    """Ranking rows with a non-null domain that no keep pattern matches anywhere."""
    out = ranking.where(F.col("domain").isNotNull())
    regex = keep_regex(keep_patterns)
    if regex is not None:
        out = out.where(~F.col("domain").rlike(regex))
    return out.select(F.col("rank").cast("long").alias("rank"), F.col("domain"))


def _domain_set(removable: DataFrame) -> DataFrame:
    return removable.where("domain != ''").select(F.col("domain").alias("_dom")).distinct()


def looked_up_domains(flows: DataFrame, removable: DataFrame) -> DataFrame:
    """The removable domains that some flow looks up, written as a table of their own.

    Of the flows only the distinct names meet the ranking, which may be too long to broadcast. The flows themselves are
    then joined with this much shorter list, whose true size Spark knows.
    """
    names = flows.where("dns_name != ''").select(F.col("dns_name").alias("_dom")).distinct()
    return stored(names.join(_domain_set(removable), "_dom", "left_semi"), "looked_up_domains")


def split_popular_dns(flows: DataFrame, removable: DataFrame) -> DataFrame:
    """All flows plus ``removed``: true when the name equals a removable domain exactly."""
    marked = flows.withColumn("_dom", _null_safe_key(F.col("dns_name"))).join(
        looked_up_domains(flows, removable).withColumn("_hit", F.lit(True)), "_dom", "left"
    )
    return marked.select(*flows.columns, F.coalesce(F.col("_hit"), F.lit(False)).alias("removed"))


def shared_ptr_names(flows: DataFrame, min_families: int = 2, compat: bool = False,
                     normalized: bool = False) -> DataFrame:
    """Normalized PTR names queried by at least ``min_families`` distinct family labels."""
    name = F.col("dns_name") if normalized else normalize_ptr_name("dns_name", compat)
    return (
        flows.where((F.col("dns_qtype") == PTR_QTYPE) & F.col("dns_name").isNotNull())
        .select(name.alias("dns_name"), "family")
        .distinct()
        .groupBy("dns_name")
        .agg(F.count(F.lit(1)).alias("family_count"))
        .where(F.col("family_count") >= min_families)
    )


def split_shared_ptr(flows: DataFrame, min_families: int = 2, compat: bool = False) -> DataFrame:
    """All flows, names normalized, plus ``removed`` for PTR lookups of a shared name."""
    norm = flows.withColumn("dns_name", normalize_ptr_name("dns_name", compat))
    shared = stored(shared_ptr_names(norm, min_families, normalized=True), "shared_ptr_names")
    return mark_shared(norm, shared).withColumnRenamed("_shared", "removed").select(*flows.columns, "removed")


def mark_shared(norm: DataFrame, shared: DataFrame) -> DataFrame:
    key = F.when(F.col("dns_qtype") == PTR_QTYPE, F.col("dns_name"))
    lookup = shared.select(F.col("dns_name").alias("_ptr"), F.lit(True).alias("_hit"))
    marked = norm.withColumn("_ptr", _null_safe_key(key)).join(lookup, "_ptr", "left")
    return marked.withColumn("_shared", F.coalesce(F.col("_hit"), F.lit(False))).drop("_ptr", "_hit")


@dataclass
class CleanResult:
    """The marked flows and the lists that decided their fate."""

    fates: DataFrame
    removable: DataFrame
    shared_ptr: DataFrame
    columns: list[str]

    @property
    def kept(self) -> DataFrame:
        return self.fates.where(F.col("fate") == KEPT).select(*self.columns)

    @property
    def removed_dns(self) -> DataFrame:
        """One row per flow removed as a popular lookup, with its name as stored."""
        return self.fates.where(F.col("fate") == POPULAR).select("family", "sample", "seq", "dns_name")

    @property
    def removed_ptr(self) -> DataFrame:
        """Whole rows removed as shared reverse lookups, names already normalized."""
        return self.fates.where(F.col("fate") == SHARED_PTR).select(*self.columns)

    def funnel(self) -> DataFrame:
        return cleaning_funnel(self.fates)

    def funnel_by_family(self) -> DataFrame:
        return cleaning_funnel(self.fates, by=["family"])

    def with_fates(self, fates: DataFrame) -> "CleanResult":
        return CleanResult(fates, self.removable, self.shared_ptr, self.columns)


def clean_flows(flows: DataFrame, ips: DataFrame, ranking: DataFrame | None, keep_patterns: list[str],
                compat: bool = False, min_families: int = 2, removable: DataFrame | None = None) -> CleanResult:
    """Mark every flow with the first filter that removes it, or ``kept``.

    Names of rows that reach the third filter are normalized; rows removed earlier
    keep their name as stored. ``removable`` may hold the effective domain list computed
    once beforehand (a stream reuses it for every batch); otherwise it is derived from
    ``ranking`` and ``keep_patterns``.
    """
    columns = list(flows.columns)
    listed = listed_addresses(ips)
    if removable is None:
        removable = removable_domains(ranking, keep_patterns)

    marked = (
        flows.join(listed.select(F.col("ip").alias("src_ip"), F.lit(True).alias("_ls")), "src_ip", "left")
        .join(listed.select(F.col("ip").alias("dst_ip"), F.lit(True).alias("_ld")), "dst_ip", "left")
        .withColumn("_dom", _null_safe_key(F.col("dns_name")))
        .join(looked_up_domains(flows, removable).withColumn("_pop", F.lit(True)), "_dom", "left")
        .withColumn(
            "_stage",
            F.when(F.col("_ls") | F.col("_ld"), F.lit(LISTED))
            .when(F.col("_pop"), F.lit(POPULAR)),
        )
        .withColumn("_orig_name", F.col("dns_name"))
        .withColumn("dns_name", normalize_ptr_name("dns_name", compat))
        .drop("_ls", "_ld", "_dom", "_pop")
    )
    survivors = marked.where(F.col("_stage").isNull())
    # Written first: the join then knows the true size of this short list, and nothing computes it again.
    shared = stored(shared_ptr_names(survivors, min_families, normalized=True), "shared_ptr_names")
    fates = (
        mark_shared(marked, shared)
        .withColumn(
            "fate",
            F.coalesce(
                F.col("_stage"),
                F.when(F.col("_shared") & (F.col("dns_qtype") == PTR_QTYPE), F.lit(SHARED_PTR)),
                F.lit(KEPT),
            ),
        )
        .withColumn(
            "dns_name",
            F.when(F.col("fate").isin(KEPT, SHARED_PTR), F.col("dns_name")).otherwise(F.col("_orig_name")),
        )
        .select(*columns, "fate")
    )
    return CleanResult(fates, removable, shared, columns)


def cleaning_impact_by_sample(fates: DataFrame) -> DataFrame:
    """Per sample: rows in, rows each filter removed, rows left, and whether cleaning emptied it."""
    removed = [F.count_if(F.col("fate") == stage).alias(stage) for stage in (LISTED, POPULAR, SHARED_PTR)]
    return fates.groupBy("family", "sample").agg(
        F.count(F.lit(1)).alias("rows_in"), *removed, F.count_if(F.col("fate") == KEPT).alias("rows_out")
    ).withColumn("emptied", F.col("rows_out") == 0)


def funnel_counts() -> list[Column]:
    """Aggregates over a table with a ``fate`` column from which ``funnel_steps`` makes the funnel."""
    return [F.count(F.lit(1)).alias("_loaded")] + [F.count_if(F.col("fate") == stage).alias(f"_r{i}") for i, (_, stage) in enumerate(STAGES) if stage]


def funnel_steps(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows in, removed and out per stage, one row for each, from the counts of ``funnel_counts``."""
    by = by or []
    rows_in = F.col("_loaded")
    steps = []
    for i, (name, _) in enumerate(STAGES):
        removed = F.col(f"_r{i}") if i else F.lit(0)
        steps.append(F.struct(F.lit(i).cast("int").alias("step"), F.lit(name).alias("stage"), rows_in.cast("long").alias("rows_in"),
                              removed.cast("long").alias("removed"), (rows_in - removed).cast("long").alias("rows_out")))
        rows_in = rows_in - removed
    return counts.select(*by, F.inline(F.array(*steps)))


def cleaning_funnel(fates: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows in, removed and out per stage, from a table with a ``fate`` column."""
    return funnel_steps(fates.groupBy(*(by or [])).agg(*funnel_counts()), by)
