"""Column layout of the flow dataset, the packet table and the flow-file header."""

from __future__ import annotations

from pyspark.sql import types as T

SAMPLE_KEY = ["family", "sample"]

PACKET_STAT = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("flags", T.IntegerType()),
    ]
)

FLOW_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("sample", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("protocol", T.IntegerType()),
        T.StructField("time_first", T.TimestampNTZType()),
        T.StructField("time_last", T.TimestampNTZType()),
        T.StructField("dns_name", T.StringType()),
        T.StructField("dns_qtype", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("bytes_rev", T.LongType()),
        T.StructField("packets", T.LongType()),
        T.StructField("packets_rev", T.LongType()),
        T.StructField("tcp_flags", T.IntegerType()),
        T.StructField("tcp_flags_rev", T.IntegerType()),
        T.StructField("packet_stats", T.ArrayType(PACKET_STAT)),
    ]
)
FLOW_COLUMNS = FLOW_SCHEMA.fieldNames()

PACKET_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("sample", T.StringType()),
        T.StructField("packet_no", T.LongType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("protocol", T.IntegerType()),
        T.StructField("ip_len", T.IntegerType()),
        T.StructField("payload_len", T.IntegerType()),
        T.StructField("tcp_flags", T.IntegerType()),
        T.StructField("dns_payload", T.BinaryType()),
    ]
)
PACKET_COLUMNS = PACKET_SCHEMA.fieldNames()

METERED_STAT = T.StructType(
    [
        T.StructField("ts_us", T.LongType()),
        T.StructField("packet_no", T.LongType()),
        T.StructField("payload_len", T.IntegerType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("tcp_flags", T.IntegerType()),
    ]
)

METERED_FLOW_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("sample", T.StringType()),
        T.StructField("flow_id", T.LongType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("protocol", T.IntegerType()),
        T.StructField("time_first", T.TimestampNTZType()),
        T.StructField("time_last", T.TimestampNTZType()),
        T.StructField("packets", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("packets_rev", T.LongType()),
        T.StructField("bytes_rev", T.LongType()),
        T.StructField("dns_name", T.StringType()),
        T.StructField("dns_qtype", T.IntegerType()),
        T.StructField("packet_stats", T.ArrayType(METERED_STAT)),
    ]
)
METERED_FLOW_COLUMNS = METERED_FLOW_SCHEMA.fieldNames()

# Type token of each column in a flow-file header cell "<type> <NAME>", as the flow meter writes them.
HEADER_TYPE_TOKENS = {
    "src_ip": "ipaddr",
    "dst_ip": "ipaddr",
    "src_port": "uint16",
    "dst_port": "uint16",
    "protocol": "uint8",
    "time_first": "time",
    "time_last": "time",
    "packets": "uint32",
    "bytes": "uint64",
    "packets_rev": "uint32",
    "bytes_rev": "uint64",
    "tcp_flags": "uint8",
    "tcp_flags_rev": "uint8",
    "dns_name": "string",
    "dns_qtype": "uint16",
    "packet_stats": "pstats",
    "flow_id": "uint64",
}

# Header column order of the newest flow-meter layout, used when writing flow files.
WRITE_ORDER = [
    "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "time_first", "time_last",
    "packets", "bytes", "packets_rev", "bytes_rev", "tcp_flags", "tcp_flags_rev",
    "dns_name", "dns_qtype", "packet_stats",
]
