"""Streaming flow metering: packets become flows as they are captured.

Packets arrive in capture order per sample, with timestamps that may go back by up to
``disorder`` seconds. Each sample keeps a clock, the latest timestamp seen; a packet at
or before ``clock - disorder`` is settled, since no later arrival can sort before it.
Every micro-batch meters the settled packets of each conversation, starting at the
first packet of its open flow, with the same operator as batch metering. A flow is
final, and emitted once, when a later flow of its conversation has begun, when its
last packet lies ``inactive`` seconds or more before the settled boundary, or when its
first packet lies ``active`` seconds or more before it: any later packet would start a
new flow. Packets of flows that may still grow, and unsettled packets, are carried to
the next batch.

State lives in ``<out>/state/batch_id=<n>`` and emitted flows in
``<out>/flows/batch_id=<n>``; batch ``n`` reads the state of the batch before it and
overwrites only its own folders, so a replay after a restart repeats it exactly. At the
end of a capture, ``expire_open_flows`` emits what is still open.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sandflow.functions.keys import ntz_to_epoch_micros
from sandflow.operators import metering
from sandflow.schema import PACKET_COLUMNS, PACKET_SCHEMA, SAMPLE_KEY
from sandflow.sources.dataset import path_exists

DISORDER_S = 2
CLOCK_SCHEMA = "family string, sample string, clock long"
FLOW_OUTPUT = ["family", "sample", "flow_id", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "time_first",
               "time_last", "packets", "bytes", "packets_rev", "bytes_rev"]


def packet_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PACKET_SCHEMA).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(landing)


def _previous_state(spark: SparkSession, out: str, batch_id: int) -> int | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{out}/state")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_COMPLETE")):
            k = int(name.split("=", 1)[1])
            if k < batch_id:
                ids.append(k)
    return max(ids) if ids else None


def _state(spark: SparkSession, out: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    prev = _previous_state(spark, out, batch_id)
    if prev is None:
        return spark.createDataFrame([], PACKET_SCHEMA), spark.createDataFrame([], CLOCK_SCHEMA)
    base = f"{out}/state/batch_id={prev}"
    return spark.read.schema(PACKET_SCHEMA).parquet(f"{base}/packets"), spark.read.schema(CLOCK_SCHEMA).parquet(
        f"{base}/clocks")


def _conversation() -> list:
    a = F.struct(F.col("src_ip").alias("ip"), F.col("src_port").alias("port"))
    b = F.struct(F.col("dst_ip").alias("ip"), F.col("dst_port").alias("port"))
    return [F.col("protocol").alias("_p"), F.least(a, b).alias("_a"), F.greatest(a, b).alias("_b")]


def meter_step(packets: DataFrame, limit: DataFrame | None, inactive_s: int, active_s: int):
    """Meter ``packets`` into flows, marked ``final`` or not, and find the packets still carried.

    ``limit`` holds the settled boundary per sample (``bound``); None settles everything. Also returns the metered
    packets. These and the flows are read several times; both stay on the executors' disks until the caller unpersists
    them.
    """
    if limit is not None:
        with_bound = packets.join(limit, SAMPLE_KEY, "left")
        settled = with_bound.where(F.col("ts_us") <= F.col("bound")).select(*PACKET_COLUMNS)
        waiting = with_bound.where(F.col("bound").isNull() | (F.col("ts_us") > F.col("bound"))).select(
            *PACKET_COLUMNS)
    else:
        settled, waiting = packets, packets.limit(0)
    metered = metering.meter_packets(settled, inactive_s, active_s).persist(StorageLevel.DISK_ONLY)
    flows = metering.packet_flows(metered).select(*FLOW_OUTPUT, *_conversation())
    flows = flows.withColumn("_t0", ntz_to_epoch_micros("time_first"))
    flows = flows.withColumn("_t1", ntz_to_epoch_micros("time_last"))
    # Flows of one conversation begin at least ``inactive_s`` or ``active_s`` apart, so few of them meet here.
    conv = [*SAMPLE_KEY, "_p", "_a", "_b"]
    last = F.max(F.struct("_t0", "flow_id")).over(Window.partitionBy(*conv))
    flows = flows.dropna(subset=[*SAMPLE_KEY, "_p"]).withColumn("_last", last["flow_id"])
    if limit is not None:
        flows = flows.join(limit, SAMPLE_KEY, "left")
        final = (F.col("flow_id") != F.col("_last")) | (F.col("bound") - F.col("_t1") >= inactive_s * 1_000_000) | (
            F.col("bound") - F.col("_t0") >= active_s * 1_000_000)
    else:
        final = F.lit(True)
    flows = flows.select(*FLOW_OUTPUT, final.alias("final")).persist(StorageLevel.DISK_ONLY)
    open_ids = flows.where(~F.col("final")).select(*SAMPLE_KEY, "flow_id")
    carried = metered.join(open_ids, [*SAMPLE_KEY, "flow_id"], "left_semi").select(*PACKET_COLUMNS)
    return flows, carried.unionByName(waiting), metered


def _metering_writer(out: str, disorder_s: int, inactive_s: int, active_s: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried, clocks = _state(spark, out, batch_id)
        # Read for the clocks, for metering and for what waits. Carried packets never move a clock: it has seen them.
        packets = carried.unionByName(batch.select(*PACKET_COLUMNS)).persist(StorageLevel.DISK_ONLY)
        seen = packets.groupBy(*SAMPLE_KEY).agg(F.max("ts_us").alias("clock"))
        clocks = clocks.unionByName(seen).groupBy(*SAMPLE_KEY).agg(F.max("clock").alias("clock"))
        base = f"{out}/state/batch_id={batch_id}"
        clocks.write.mode("overwrite").parquet(f"{base}/clocks")
        clocks = spark.read.schema(CLOCK_SCHEMA).parquet(f"{base}/clocks")
        limit = clocks.select(*SAMPLE_KEY, (F.col("clock") - disorder_s * 1_000_000).alias("bound"))
        flows, still, metered = meter_step(packets, limit, inactive_s, active_s)
        flows.where("final").select(*FLOW_OUTPUT).write.mode("overwrite").parquet(f"{out}/flows/batch_id={batch_id}")
        still.write.mode("overwrite").parquet(f"{base}/packets")
        for kept in (flows, metered, packets):
            kept.unpersist()
        spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").json(f"{base}/_COMPLETE")

    return write


def meter_packet_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                        disorder_s: int = DISORDER_S, inactive_s: int = metering.INACTIVE_S,
                        active_s: int = metering.ACTIVE_S) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(_metering_writer(out, disorder_s, inactive_s, active_s))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def expire_open_flows(spark: SparkSession, out: str, inactive_s: int = metering.INACTIVE_S,
                      active_s: int = metering.ACTIVE_S) -> None:
    """End of capture: emit every flow still open, as its timeouts would at capture end."""
    carried, _ = _state(spark, out, 1 << 62)
    flows, _, metered = meter_step(carried, None, inactive_s, active_s)
    flows.select(*FLOW_OUTPUT).write.mode("overwrite").parquet(f"{out}/expired")
    flows.unpersist()
    metered.unpersist()


def emitted_flows(spark: SparkSession, out: str) -> DataFrame:
    """Every flow emitted so far, each once."""
    parts = []
    for folder in ("flows", "expired"):
        if path_exists(spark, f"{out}/{folder}"):
            parts.append(spark.read.parquet(f"{out}/{folder}").select(*FLOW_OUTPUT))
    if not parts:
        return metering.packet_flows(metering.meter_packets(spark.createDataFrame([], PACKET_SCHEMA)))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
