"""Names of remote servers, from the DNS answers that a sample got before it called them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandflow.functions.dns import decode_addresses
from sandflow.functions.keys import ntz_to_epoch_micros
from sandflow.operators.metering import DNS_PORT
from sandflow.operators.profiling import far_end
from sandflow.session import ship_package, stored

HOUR = 3_600_000_000
SERVER = ["family", "sample", "ip"]


def answered_addresses(packets: DataFrame) -> DataFrame:
    """``(family, sample, ip, ts_us, packet_no, name)``: which answers tied an address to a name, and when."""
    ship_package(packets.sparkSession)

    def decode(batches):
        for batch in batches:
            found = [(row, *answer) for row, answer in enumerate(map(decode_addresses, batch["dns_payload"].to_pylist())) if answer]
            rows = [row for row, _, addresses in found for _ in addresses]
            kept = batch.select(["family", "sample", "ts_us", "packet_no"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([ip for _, _, addresses in found for ip in addresses], pa.string()), pa.array([name for _, name, addresses in found for _ in addresses], pa.string())],
                names=["family", "sample", "ts_us", "packet_no", "ip", "name"])

    answers = packets.where((F.col("src_port") == DNS_PORT) & F.col("dns_payload").isNotNull())
    return answers.select("family", "sample", F.col("ts_us").cast("long"), F.col("packet_no").cast("long"), "dns_payload").mapInArrow(
        decode, "family string, sample string, ts_us long, packet_no long, ip string, name string")


def name_remote_hosts(flows: DataFrame, answers: DataFrame, local_prefix: str = "10.127.1.") -> DataFrame:
    """Each flow's remote address and the name that the sample's latest answer before the flow gave it, else null.

    Flows to or from port 53 are left out. Answers and flows of one server are put in order within each hour; the last
    name of the hours before comes from a table with one row per hour, so a server that is called all the time is
    spread over many tasks.
    """
    called = flows.where(~F.lit(DNS_PORT).isin(F.col("src_port"), F.col("dst_port"))).select(
        "family", "sample", far_end(local_prefix).alias("ip"), ntz_to_epoch_micros("time_first").alias("ts_us"),
        F.col("flow_id").alias("packet_no"), F.lit(None).cast("string").alias("name"), F.lit(0).alias("answer"))
    # Read twice below, so written once: the flows may come straight from metering.
    events = stored(called.unionByName(answers.withColumn("answer", F.lit(1))).withColumn("hour", F.floor(F.col("ts_us") / HOUR)), "server_events")
    order = ["ts_us", "packet_no", "answer"]
    upto = Window.partitionBy(*SERVER, "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*SERVER).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*SERVER, "hour").agg(F.max_by("name", F.when(F.col("answer") == 1, F.struct("ts_us", "packet_no"))).alias("last"))
    hours = hours.select(*SERVER, "hour", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    named = events.withColumn("now", F.last("name", ignorenulls=True).over(upto)).where("answer = 0").join(hours, [*SERVER, "hour"])
    return named.select("family", "sample", F.col("packet_no").alias("flow_id"), F.col("ip").alias("remote_ip"), F.coalesce("now", "before").alias("remote_name"))
