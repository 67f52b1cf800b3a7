-- Flows, samples and bytes per family and hour of flow start.
SELECT family, date_trunc('hour', time_first) AS hour, count(*) AS flows, count(DISTINCT sample) AS samples,
       sum(coalesce(bytes, 0) + coalesce(bytes_rev, 0))::BIGINT AS total_bytes
FROM flow_records GROUP BY ALL
