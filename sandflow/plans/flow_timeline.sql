-- Start rank, end rank and end-order column of each deduplicated flow.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY family, sample, least(src_ip, dst_ip), greatest(src_ip, dst_ip),
                                 least(src_port, dst_port), greatest(src_port, dst_port), dns_name
      ORDER BY seq, src_ip, dst_ip, src_port, dst_port, protocol, time_first, time_last IS NULL, time_last,
        dns_name IS NULL, dns_name, dns_qtype IS NULL, dns_qtype, bytes IS NULL, bytes, bytes_rev IS NULL, bytes_rev,
        packets IS NULL, packets, packets_rev IS NULL, packets_rev, tcp_flags IS NULL, tcp_flags,
        tcp_flags_rev IS NULL, tcp_flags_rev, packet_stats IS NOT NULL, packet_stats) AS rn
    FROM flow_records) WHERE rn = 1),
o1 AS (SELECT *, src_ip || ':' || src_port || chr(10) || dst_ip || ':' || dst_port || '-' || protocol AS node,
              row_number() OVER (PARTITION BY family, sample ORDER BY seq) - 1 AS file_pos,
              row_number() OVER (PARTITION BY family, sample ORDER BY time_first, seq) - 1 AS start_rank
       FROM d),
o AS (SELECT *, row_number() OVER (PARTITION BY family, sample ORDER BY time_last NULLS LAST, start_rank) - 1
                AS end_rank FROM o1),
a AS (SELECT ip, any_value(alias) AS alias FROM host_aliases GROUP BY ip HAVING count(*) = 1),
x AS (SELECT 1)
SELECT o.family, o.sample, o.start_rank::INT AS start_rank, o.end_rank::INT AS end_rank, f.start_rank::INT AS end_order, o.dst_ip, o.dst_port, coalesce(a.alias, o.dst_ip) AS label
FROM o LEFT JOIN o f ON f.family = o.family AND f.sample = o.sample AND f.end_rank = o.start_rank
LEFT JOIN a ON a.ip = o.dst_ip
