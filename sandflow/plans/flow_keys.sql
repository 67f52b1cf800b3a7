-- Directional node key and direction-free conversation key of each flow.
SELECT family, sample, seq, src_ip || ':' || src_port || chr(10) || dst_ip || ':' || dst_port || '-' || protocol AS node_key,
       least(src_ip, dst_ip) AS ip_lo, greatest(src_ip, dst_ip) AS ip_hi,
       least(src_port, dst_port) AS port_lo, greatest(src_port, dst_port) AS port_hi
FROM flow_records
