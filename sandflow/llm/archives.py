"""WARC archives of web pages and a globally ordered index of their captures.

Writing: of pages with equal payloads the one with the smallest ``page_id`` is stored whole, the others as revisits
that refer to it. Each task writes archives of bounded size, every record a gzip member of its own, so a single
record can be read from its offset.

Reading: each archive gives one run of index entries, sorted by url key and time. The runs are merged with a loser
tree: the range of keys is cut into parts, and each part merges its share of every run, smallest entry first. The
result holds the history of every url in order, and the order holds across parts.

Defined results: null and empty pages have an empty payload. Pages without a ``page_id`` are stored whole and come
back with a null id; rows that repeat an id are stored as often. Null urls have an empty key. Captures without a time
get the beginning of 1970; equal keys and times are ordered by ``page_id``.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandflow.llm.batches import sliced
from sandflow.session import reliable_checkpoint, run_dir, ship_package, target_partitions
from sandflow.sources.files import filesystem_for, qualified

ARCHIVE_BYTES = 64_000_000  # of records before compression; an archive ends with the record that reaches it
EPOCH = "1970-01-01T00:00:00Z"
ENTRY = "url_key string, captured string, page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, archive string, offset long"


def url_key(url: F.Column) -> F.Column:
    """The sort key of a url: host labels backwards, then path and query, without scheme, port and fragment."""
    url = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_extract(url, r"(?s)^[^:/?#]*://([^/?#:]*)", 1)
    rest = F.regexp_extract(url, r"(?s)^[^:/?#]*://[^/?#]*([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _record(kind: str, fields: list[tuple[str, str]], payload: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", *(f"{name}: {value}" for name, value in fields), f"Content-Length: {len(payload)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def _header_text(value: str | None) -> str:
    """A header value in one line: control characters and % as in urls."""
    return "".join(c if c > " " and c != "%" and c != "\x7f" else f"%{ord(c):02X}" for c in value or "")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100) -> None:
    """Write one record for each row of ``pages`` (``page_id, url, html`` and, if there, ``captured``) below ``folder``."""
    spark = pages.sparkSession
    ship_package(spark)
    folder = qualified(spark, folder)
    time = F.date_format(F.to_utc_timestamp("captured", spark.conf.get("spark.sql.session.timeZone")), "yyyy-MM-dd'T'HH:mm:ss'Z'") if "captured" in pages.columns else F.lit(None)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"),
                         F.coalesce(time, F.lit(EPOCH)).alias("captured"), url_key(F.col("url")).alias("url_key"), F.sha2(html, 256).alias("digest"))
    # Copies are found on narrow rows, and pages meet the result by their own id: no payload's copies share a task.
    payloads = pages.where(F.col("page_id").isNotNull() & (F.octet_length("html") >= min_revisit_bytes)).select("page_id", "digest")
    first = payloads.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last")
    revisits = payloads.join(first, "digest").where("page_id != first").distinct()
    marked = pages.join(revisits, ["page_id", "digest"], "left")

    def write(batches):
        store, root = filesystem_for(folder)
        store.create_dir(root, recursive=True)
        names, out, size = [], None, 0
        for batch in sliced(batches, "html"):
            for page, url, html, captured, key, digest, first in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "captured", "url_key", "digest", "first"))):
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
                payload = html.encode()
                again = first is not None
                fields = [("WARC-Record-ID", f"<urn:page:{'' if page is None else page}>"), ("WARC-Date", captured), ("WARC-Target-URI", _header_text(url)),
                          ("X-Url-Key", _header_text(key)), ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "text/html; charset=utf-8")]
                if again:
                    fields += [("WARC-Refers-To", f"<urn:page:{first}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
                record = _record("revisit" if again else "response", fields, b"" if again else payload)
                out.write(gzip.compress(record, 5, mtime=0))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["archive"])

    # A task that runs twice writes archives of its own; this list says which ones count.
    marked.mapInArrow(write, "archive string").write.parquet(f"{folder}/archives.parquet")


def read_records(stream) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and payload of each record of an archive, whose records are gzip members."""
    offset, waiting = 0, b""
    while waiting or (waiting := stream.read(1 << 20)):
        member, parts, taken = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not waiting and not (waiting := stream.read(1 << 20)):
                raise EOFError("the archive ends inside a record")
            parts.append(member.decompress(waiting))
            taken += len(waiting) - len(member.unused_data)
            waiting = member.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield offset, headers, rest[:int(headers["Content-Length"])]
        offset += taken


def merge_runs(runs: Iterable[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: each step replays only the winner's path, log2(runs) comparisons."""
    sources = [iter(run) for run in runs]
    n = len(sources)
    if not n:
        return
    heads = [next(s, None) for s in sources]
    before = lambda a, b: heads[b] is None or (heads[a] is not None and (heads[a], a) <= (heads[b], b))
    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    winner = winners[1] if n > 1 else 0
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = (winner + n) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted run of index entries of every archive; digests and lengths are those of the payload as read."""
    ship_package(spark)
    folder = qualified(spark, folder)
    names = [f.split(" ") for f in ENTRY.split(", ")]

    def read(batches):
        store, root = filesystem_for(folder)
        kinds = {"string": pa.string(), "long": pa.int64()}
        number = lambda text: int(text[10:-1]) if text and len(text) > 11 else None
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                run = []
                with store.open_input_stream(f"{root}/{archive}", compression=None) as stream:
                    for offset, headers, payload in read_records(stream):
                        whole = headers["WARC-Type"] == "response"
                        digest = hashlib.sha256(payload).hexdigest()
                        if whole and headers["WARC-Payload-Digest"] != f"sha256:{digest}":
                            raise ValueError(f"{archive}: the record at {offset} is damaged")
                        run.append((headers["X-Url-Key"], headers["WARC-Date"], number(headers["WARC-Record-ID"]), headers["WARC-Type"], number(headers.get("WARC-Refers-To")),
                                    digest if whole else None, len(payload) if whole else None, archive, offset))
                run.sort(key=lambda e: (e[0], e[1], -1 if e[2] is None else e[2]))
                if run:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*run), names)], names=[n for n, _ in names])

    archives = spark.read.parquet(f"{folder}/archives.parquet")
    return archives.repartition(target_partitions(spark)).mapInArrow(read, ENTRY)


def capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in order of url key, time and ``page_id``: the history of each url, urls in order.

    Revisits get the digest and length of the payload that they refer to.
    """
    entries = reliable_checkpoint(read_index(spark, folder))
    stored = entries.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("digest"), F.col("payload_bytes").alias("bytes"))
    wanted = entries.where("record_type = 'revisit'").select("refers_to").distinct()
    stored = stored.join(wanted, "refers_to", "left_semi").groupBy("refers_to").agg(F.max(F.struct("bytes", "digest")).alias("stored"))
    order = ["url_key", "captured", "page_id"]
    columns = [f.split(" ")[0] for f in ENTRY.split(", ")]
    # Whole records refer to nothing and stay out of the join.
    revisits = entries.where("record_type = 'revisit'").join(stored, "refers_to", "left").withColumns(
        {"payload_digest": F.col("stored.digest"), "payload_bytes": F.col("stored.bytes")})
    entries = entries.where("record_type = 'response'").select(columns).unionByName(revisits.select(columns))
    ranged = entries.repartitionByRange(target_partitions(spark), *order).sortWithinPartitions("archive", *order)

    def merge(batches):
        batches = list(batches)  # one part of the index: entries, no payloads
        if not batches:
            return
        table, runs = pa.Table.from_batches(batches), {}
        for i, (archive, key, captured, page) in enumerate(zip(*(table[c].to_pylist() for c in ("archive", *order)))):
            runs.setdefault(archive, []).append((key, captured, -(2**63) if page is None else page, i))
        yield from table.take(pa.array([e[-1] for e in merge_runs(runs.values())])).to_batches()

    return ranged.mapInArrow(merge, ENTRY)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives where all executors can write, as a URI."""
    return qualified(spark, run_dir(spark, "archives"))
