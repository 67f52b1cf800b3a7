-- The first row (smallest seq) of each repeated flow within a sample.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY family, sample, least(src_ip, dst_ip), greatest(src_ip, dst_ip),
                               least(src_port, dst_port), greatest(src_port, dst_port), dns_name
      ORDER BY seq, src_ip, dst_ip, src_port, dst_port, protocol, time_first, time_last IS NULL, time_last,
        dns_name IS NULL, dns_name, dns_qtype IS NULL, dns_qtype, bytes IS NULL, bytes, bytes_rev IS NULL, bytes_rev,
        packets IS NULL, packets, packets_rev IS NULL, packets_rev, tcp_flags IS NULL, tcp_flags,
        tcp_flags_rev IS NULL, tcp_flags_rev, packet_stats IS NOT NULL, packet_stats) AS rn
  FROM flow_records) WHERE rn = 1
