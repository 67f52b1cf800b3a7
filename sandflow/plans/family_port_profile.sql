-- Flows and samples per family, protocol and destination port.
SELECT family, protocol, dst_port, count(*) AS flows, count(DISTINCT sample) AS samples FROM flow_records GROUP BY ALL
