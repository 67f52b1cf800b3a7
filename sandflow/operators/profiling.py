"""Per-sample profiles: the monitored host, destinations, and addresses shared across families.

All of these are partial-then-final aggregations, so a hot sample or a hot destination
(such as a shared resolver) is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandflow.functions.keys import epoch_micros_to_ntz, normalize_ptr_name, ntz_to_epoch_micros
from sandflow.schema import SAMPLE_KEY

K = SAMPLE_KEY


def infer_host_ip(flows: DataFrame) -> DataFrame:
    """The address that takes part in every flow of its sample.

    An address counts once per row as source and once as destination. Among several
    candidates the first seen as source wins (smallest seq), then those never seen as
    source, then the smallest address text. No candidate gives a null host.
    """
    rows = flows.groupBy(*K).agg(F.count(F.lit(1)).alias("_rows"))
    ends = flows.select(
        *K,
        F.explode(
            F.array(
                F.struct(F.col("src_ip").alias("ip"), F.col("seq").alias("src_seq")),
                F.struct(F.col("dst_ip").alias("ip"), F.lit(None).cast("long").alias("src_seq")),
            )
        ).alias("_e"),
    ).select(*K, "_e.ip", "_e.src_seq")
    counts = ends.groupBy(*K, "ip").agg(
        F.count(F.lit(1)).alias("_n"), F.min("src_seq").alias("_first_src")
    )
    candidates = counts.join(rows, K).where(F.col("_n") == F.col("_rows"))
    order = F.struct(F.col("_first_src").isNull(), F.col("_first_src"), F.col("ip"))
    host = candidates.groupBy(*K).agg(
        F.min_by("ip", order).alias("host_ip"), F.count(F.lit(1)).cast("int").alias("candidates")
    )
    return rows.select(*K).join(host, K, "left").select(
        *K, "host_ip", F.coalesce(F.col("candidates"), F.lit(0)).alias("candidates")
    )


def sample_destinations(flows: DataFrame) -> DataFrame:
    return flows.select(*K, "dst_ip").distinct()


def remote_destinations(flows: DataFrame, hosts: DataFrame | None = None) -> DataFrame:
    """Each sample's distinct destinations other than its own monitored host."""
    hosts = hosts if hosts is not None else infer_host_ip(flows)
    return (
        sample_destinations(flows)
        .join(hosts.select(*K, "host_ip"), K, "left")
        .where(~F.col("dst_ip").eqNullSafe(F.col("host_ip")))
        .select(*K, "dst_ip", "host_ip")
    )


def shared_ips(flows: DataFrame, min_families: int = 2, exempt: list[str] | tuple = ()) -> DataFrame:
    """Remote destinations contacted by samples of at least ``min_families`` family labels."""
    remote = remote_destinations(flows)
    if exempt:
        remote = remote.where(~F.col("dst_ip").isin(list(exempt)))
    return (
        remote.select("dst_ip", "family")
        .distinct()
        .groupBy(F.col("dst_ip").alias("ip"))
        .agg(F.count(F.lit(1)).alias("family_count"))
        .where(F.col("family_count") >= min_families)
    )


def ip_list_drift(listed: DataFrame, mined: DataFrame) -> DataFrame:
    """Compare a removal list with mined shared addresses: both, list_only or mined_only."""
    lst = listed.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.max("family_count").cast("long").alias("listed_count")
    ).withColumn("_l", F.lit(True))
    mnd = mined.select("ip", F.col("family_count").cast("long").alias("mined_count")).withColumn("_m", F.lit(True))
    both = lst.join(mnd, "ip", "full")
    status = (
        F.when(F.col("_l") & F.col("_m"), "both").when(F.col("_l"), "list_only").otherwise("mined_only")
    )
    return both.select("ip", status.alias("status"), "listed_count", "mined_count")


def family_pair_shared_ips(flows: DataFrame) -> DataFrame:
    """Per unordered pair of family labels: shared remote addresses and their Jaccard index.

    Addresses are first reduced to their set of families, and identical sets are counted
    together, so pairs are formed once per distinct family set rather than per address.
    """
    fam_ip = remote_destinations(flows).select("family", "dst_ip").distinct()
    sizes = fam_ip.groupBy("family").agg(F.count(F.lit(1)).alias("_size"))
    sets = (
        fam_ip.groupBy("dst_ip")
        .agg(F.array_sort(F.collect_set("family")).alias("_fams"))
        .where(F.size("_fams") >= 2)
        .groupBy("_fams")
        .agg(F.count(F.lit(1)).alias("_addresses"))
    )
    pairs = sets.select(
        "_addresses",
        F.explode(
            F.flatten(
                F.transform(
                    "_fams",
                    lambda a, i: F.transform(
                        F.slice("_fams", i + 2, F.greatest(F.size("_fams") - i - 1, F.lit(1))),
                        lambda b: F.struct(a.alias("family_a"), b.alias("family_b")),
                    ),
                )
            )
        ).alias("_p"),
    ).where(F.col("_p.family_a") < F.col("_p.family_b"))
    shared = pairs.groupBy(F.col("_p.family_a").alias("family_a"), F.col("_p.family_b").alias("family_b")).agg(
        F.sum("_addresses").cast("long").alias("shared")
    )
    sa = sizes.select(F.col("family").alias("family_a"), F.col("_size").alias("_sa"))
    sb = sizes.select(F.col("family").alias("family_b"), F.col("_size").alias("_sb"))
    return (
        shared.join(sa, "family_a")
        .join(sb, "family_b")
        .select(
            "family_a",
            "family_b",
            "shared",
            (F.col("shared") / (F.col("_sa") + F.col("_sb") - F.col("shared"))).cast("double").alias("jaccard"),
        )
    )


def sample_profile(flows: DataFrame) -> DataFrame:
    """Flows, DNS flows, distinct destinations, time span, volume and host of every sample."""
    stats = flows.groupBy(*K).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if((F.col("src_port") == 53) | (F.col("dst_port") == 53)).alias("dns_flows"),
        F.countDistinct("dst_ip").alias("destinations"),
        F.min("time_first").alias("first_seen"),
        F.max("time_last").alias("last_seen"),
        F.sum(F.coalesce(F.col("bytes"), F.lit(0)) + F.coalesce(F.col("bytes_rev"), F.lit(0)))
        .cast("long")
        .alias("total_bytes"),
    )
    return stats.join(infer_host_ip(flows).select(*K, "host_ip"), K, "left").select(
        *K, "flows", "dns_flows", "destinations", "first_seen", "last_seen", "total_bytes", "host_ip"
    )


def far_end(local_prefix: str = "10.127.1.") -> Column:
    """A flow's remote address: its source when the destination is a local host."""
    return F.when(F.col("dst_ip").startswith(local_prefix), F.col("src_ip")).otherwise(F.col("dst_ip"))


def family_indicators(cleaned: DataFrame, local_prefix: str = "10.127.1.") -> DataFrame:
    """Remote addresses and looked-up names that only one family has, with their samples, flows and time span.

    ``cleaned`` holds flows without background traffic. Reverse lookups name no infrastructure and give no name.
    """
    far = far_end(local_prefix)
    name = F.when((F.col("dns_name") != "") & ~F.col("dns_qtype").eqNullSafe(12), F.col("dns_name"))
    found = F.array(
        F.struct(F.lit("ip").alias("kind"), F.when(~far.startswith(local_prefix), far).alias("indicator")),
        F.struct(F.lit("name").alias("kind"), name.alias("indicator")))
    # Counting per sample first keeps an indicator with very many flows small before it meets in one task.
    per_sample = (
        cleaned.select("family", "sample", "time_first", F.inline(found)).where(F.col("indicator").isNotNull())
        .groupBy("kind", "indicator", "family", "sample")
        .agg(F.count(F.lit(1)).alias("flows"), F.min("time_first").alias("first"), F.max("time_first").alias("last")))
    return (
        per_sample.groupBy("kind", "indicator")
        .agg(F.min("family").alias("family"), F.max("family").alias("_other"), F.count(F.lit(1)).alias("samples"),
             F.sum("flows").alias("flows"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
        .where(F.col("family") == F.col("_other"))
        .select("family", "kind", "indicator", "samples", "flows", "first_seen", "last_seen"))


def hunt_indicators(flows: DataFrame, indicators: DataFrame, local_prefix: str = "10.127.1.") -> DataFrame:
    """Per sample and family: the family's indicators that the sample's flows contact, these flows and their time span.

    ``indicators`` is the result of ``family_indicators``, where each belongs to one family. ``flows`` may come from
    anywhere and need no cleaning; their own family labels play no part. Reverse lookups match no name.
    """
    name = F.when(~F.col("dns_qtype").eqNullSafe(12), normalize_ptr_name("dns_name"))
    # Most flows have no name. Keys that match nothing spread them over all tasks where the join shuffles.
    name = F.coalesce(name, F.concat(F.lit("\0"), F.pmod(F.xxhash64("time_first"), F.lit(4096)).cast("string")))
    of_kind = lambda kind: indicators.where(F.col("kind") == kind).select(F.col("indicator").alias(kind), F.col("family").alias(f"{kind}_family"))
    hits = (
        flows.select("family", "sample", "time_first", far_end(local_prefix).alias("ip"), name.alias("name"))
        .join(of_kind("ip"), "ip", "left").join(of_kind("name"), "name", "left")
        .select("*", F.explode(F.array_distinct(F.array_compact(F.array("ip_family", "name_family")))).alias("matched_family")))
    hit = lambda kind: F.when(F.col(f"{kind}_family") == F.col("matched_family"), F.col(kind))
    return hits.groupBy("family", "sample", "matched_family").agg(
        F.count_distinct(hit("ip")).alias("ips"), F.count_distinct(hit("name")).alias("names"), F.count(F.lit(1)).alias("flows"),
        F.min("time_first").alias("first_seen"), F.max("time_first").alias("last_seen"))


def _lower_median(values: Column) -> Column:
    """The middle value, of an even number the lower of the middle two."""
    ordered = F.array_sort(values)
    return F.get(ordered, F.floor((F.size(ordered) - 1) / 2).cast("int"))


def find_beacons(cleaned: DataFrame, min_contacts: int = 3, local_prefix: str = "10.127.1.") -> DataFrame:
    """How evenly each sample calls each remote service, among flows without background traffic.

    All flows from one source port are one contact, which starts with the first of them. ``median_gap_us`` is the median
    time from one contact's start to the next, and ``deviation_us`` the median difference from it: 0 for even intervals.
    A service has at most one contact for each of 65,536 ports, so its starts fit in one row.
    """
    service = ["family", "sample", "src_ip", "dst_ip", "dst_port", "protocol"]
    contacts = cleaned.where(~F.col("dst_ip").startswith(local_prefix)).groupBy(*service, "src_port").agg(F.min("time_first").alias("start"))
    services = contacts.groupBy(*service).agg(F.array_sort(F.collect_list(ntz_to_epoch_micros("start"))).alias("starts")).where(F.size("starts") >= min_contacts)
    gaps = F.transform(F.slice("starts", 2, F.size("starts") - 1), lambda start, i: start - F.get("starts", i))
    measured = services.withColumn("gaps", gaps).withColumn("median_gap_us", _lower_median(F.col("gaps")))
    return measured.select(
        *service, F.size("starts").cast("long").alias("contacts"), epoch_micros_to_ntz(F.element_at("starts", 1)).alias("first_contact"),
        epoch_micros_to_ntz(F.element_at("starts", -1)).alias("last_contact"), "median_gap_us",
        _lower_median(F.transform("gaps", lambda g: F.abs(g - F.col("median_gap_us")))).alias("deviation_us"))
