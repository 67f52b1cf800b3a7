"""Allow and block rules for urls, applied by a sort-merge range join.

A rule names a host and the beginning of a path; it fits the host itself and all subdomains. Hosts are written
backwards, label by label, so everything below a host is one interval of keys. Urls and rules are sorted by key
together. One sweep keeps the rules whose interval is open on a stack: a url only looks at the rules of its own
host and the hosts above it.

Parts of the key range are cut at quantiles of the urls, with a hash behind the key, so one host with a third of
all urls is spread over many parts. A rule goes to every part that its interval reaches.

The rule with the longest host and path together wins; of equally long ones that with the longer host, and of two
verdicts for one rule ``block``. Without a rule the verdict is ``default``. A null url, or one without ``://``, has
an empty host and path and fits no rule. A rule with a null or empty host is left out; a null path is empty.
"""

from __future__ import annotations

import bisect

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandflow.llm.batches import extended
from sandflow.session import ship_package, target_partitions

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_key(host: F.Column) -> F.Column:
    """The host's labels backwards, each followed by a dot: ``example.net`` becomes ``net.example.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host``, from the first ``://`` and with A-Z lower-cased, and ``path``, up to ``?`` or ``#``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    part = lambda group: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return pages.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def _cuts(urls: DataFrame, parts: int) -> list[tuple[str, int]]:
    """First key and hash of each part of equally many urls: one row for each part reaches the driver."""
    ranged = urls.select("key", "spread").repartitionByRange(parts, "key", "spread")
    firsts = ranged.groupBy(F.spark_partition_id()).agg(F.min(F.struct("key", "spread")).alias("first")).collect()
    return sorted((r["first"]["key"], r["first"]["spread"]) for r in firsts)[1:]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """All rows and columns of ``pages`` with ``host``, ``path``, ``rule`` (host and path as one text) and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    urls = with_host_and_path(pages.select(F.struct(*columns).alias("page"), "url")).drop("url")
    urls = urls.withColumns({"key": host_key(F.col("host")), "spread": F.xxhash64("path", "page")})
    rules = rules.select(F.translate(F.col("host"), _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.where("host != ''").withColumn("key", host_key(F.col("host")))
    cuts = _cuts(urls, target_partitions(spark))

    def place(batches):
        """The part of each url, and the first and last part of each rule's interval."""
        for batch in batches:
            keys, lows, highs = (batch[c].to_pylist() for c in ("key", "low", "high"))
            ends = [bisect.bisect_right(cuts, (k + "\U0010ffff", 0)) if low is None else None for k, low in zip(keys, lows)]
            starts = [bisect.bisect_right(cuts, (k, -(2**63) if low is None else low)) for k, low in zip(keys, lows)]
            parts = [list(range(a, (a if b is None else b) + 1)) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.list_(pa.int32()))], names=[*batch.schema.names, "parts"])

    page = urls.schema["page"].dataType
    every = (urls.select("key", F.col("spread").alias("low"), F.lit(1).alias("high"), "host", "path", F.lit(None).cast("string").alias("verdict"), "page")
             .unionByName(rules.select("key", F.lit(None).cast("long").alias("low"), F.lit(0).alias("high"), "host", "path", "verdict", F.lit(None).cast(page).alias("page"))))
    schema = extended(every, "parts array<int>")
    dealt = (every.mapInArrow(place, schema).withColumn("part", F.explode("parts")).drop("parts")
             .repartitionById(len(cuts) + 1, "part").sortWithinPartitions("part", "key", "high"))

    def sweep(batches):
        stack: list[tuple[str, dict[str, str], list[int]]] = []  # key, verdict by path, lengths of paths
        here = None
        for batch in batches:
            found, verdicts, urls_at = [], [], []
            rows = zip(*(batch[c].to_pylist() for c in ("part", "key", "high", "host", "path", "verdict")))
            for i, (part, key, is_url, host, path, verdict) in enumerate(rows):
                if part != here:
                    stack, here = [], part
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_url:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}, []))
                    _, own, lengths = stack[-1]
                    if len(path) not in lengths:
                        lengths.append(len(path))
                        lengths.sort(reverse=True)
                    own[path] = "block" if own.get(path) == "block" else verdict
                    continue
                best = None
                for top, own, lengths in stack:
                    hit = next((path[:n] for n in lengths if n <= len(path) and path[:n] in own), None)
                    if hit is not None and (best is None or len(top) + len(hit) >= best[0]):
                        best = len(top) + len(hit), host[len(host) - len(top) + 1:] + hit, own[hit]
                urls_at.append(i)
                found.append(best and best[1])
                verdicts.append(best[2] if best else default)
            own = batch.take(pa.array(urls_at, pa.int64()))
            yield pa.RecordBatch.from_arrays([own["page"], own["host"], own["path"], pa.array(found, pa.string()), pa.array(verdicts, pa.string())],
                                             names=["page", "host", "path", "rule", "verdict"])

    judged = dealt.mapInArrow(sweep, extended(urls.select("page", "host", "path"), "rule string, verdict string"))
    return judged.select("page.*", "host", "path", "rule", "verdict")
