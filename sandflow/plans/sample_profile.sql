-- Per sample: flows, DNS flows, destinations, time span, volume and monitored host.
WITH n AS (SELECT family, sample, count(*) AS rows FROM flow_records GROUP BY ALL),
e AS (SELECT family, sample, src_ip AS ip, seq AS src_seq FROM flow_records
      UNION ALL SELECT family, sample, dst_ip, NULL FROM flow_records),
c AS (SELECT family, sample, ip, count(*) AS k, min(src_seq) AS first_src FROM e GROUP BY ALL),
cand AS (SELECT c.*, row_number() OVER (PARTITION BY c.family, c.sample
                 ORDER BY first_src IS NULL, first_src, ip) AS r
         FROM c JOIN n USING (family, sample) WHERE k = rows),
host AS (SELECT family, sample, ip AS host_ip FROM cand WHERE r = 1),
remote AS (SELECT d.family, d.sample, d.dst_ip, h.host_ip
           FROM (SELECT DISTINCT family, sample, dst_ip FROM flow_records) d
           LEFT JOIN host h USING (family, sample)
           WHERE h.host_ip IS NULL OR d.dst_ip <> h.host_ip)
SELECT f.family, f.sample, count(*) AS flows,
       count(*) FILTER (WHERE src_port = 53 OR dst_port = 53) AS dns_flows,
       count(DISTINCT dst_ip) AS destinations, min(time_first) AS first_seen, max(time_last) AS last_seen,
       sum(coalesce(bytes, 0) + coalesce(bytes_rev, 0))::BIGINT AS total_bytes, any_value(h.host_ip) AS host_ip
FROM flow_records f LEFT JOIN host h USING (family, sample)
GROUP BY f.family, f.sample
