-- Nodes and edges of each sample's three graphs.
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
hg AS (SELECT DISTINCT family, sample, least(sa, da) AS node_a, greatest(sa, da) AS node_b FROM (
        SELECT o.family, o.sample, coalesce(s.alias, o.src_ip) AS sa, coalesce(t.alias, o.dst_ip) AS da
        FROM o LEFT JOIN a s ON s.ip = o.src_ip LEFT JOIN a t ON t.ip = o.dst_ip)),
hgn AS (SELECT DISTINCT family, sample, node_a AS node FROM hg UNION SELECT family, sample, node_b FROM hg),
hfe AS (SELECT DISTINCT family, sample, src, dst FROM (
         SELECT family, sample, src_ip AS src, node AS dst FROM o
         UNION ALL SELECT family, sample, node, dst_ip FROM o
         UNION ALL SELECT family, sample, node, lag(node) OVER (PARTITION BY family, sample ORDER BY seq) FROM o
         UNION ALL SELECT family, sample, lag(node) OVER (PARTITION BY family, sample ORDER BY seq), node FROM o)
       WHERE src IS NOT NULL AND dst IS NOT NULL),
hfn AS (SELECT DISTINCT o.family, o.sample, h.ip AS node, 'host' AS kind, a.alias AS label
        FROM o, LATERAL (SELECT o.src_ip AS ip UNION ALL SELECT o.dst_ip) h LEFT JOIN a ON a.ip = h.ip
        UNION SELECT DISTINCT family, sample, node, 'flow', NULL FROM o),
se AS (SELECT family, sample, start_rank::INT AS position, node AS src, nxt AS dst, 'start' AS kind FROM (
         SELECT *, lead(node) OVER (PARTITION BY family, sample ORDER BY start_rank) AS nxt FROM o)
       WHERE nxt IS NOT NULL),
ee0 AS (SELECT *, lag(node) OVER (PARTITION BY family, sample ORDER BY end_rank) AS pnode,
               lag(start_rank) OVER (PARTITION BY family, sample ORDER BY end_rank) AS pstart FROM o),
ee AS (SELECT family, sample, end_rank::INT AS end_position, 'end' AS kind, node AS src, pnode AS dst,
              start_rank - pstart > 1 AS is_jump FROM ee0 WHERE pnode IS NOT NULL
       UNION ALL
       SELECT family, sample, end_rank::INT, 'return', pnode, node, true FROM ee0
       WHERE pnode IS NOT NULL AND start_rank - pstart < -1),
te AS (SELECT family, sample, src, dst, list_sort(list(DISTINCT kind)) AS kinds, bool_or(is_jump) AS is_jump FROM (
         SELECT family, sample, src, dst, kind, false AS is_jump FROM se
         UNION ALL SELECT family, sample, src, dst, kind, is_jump FROM ee) GROUP BY ALL),
lbl AS (SELECT DISTINCT o.family, o.sample, o.node,
          CASE WHEN starts_with(o.dst_ip, '10.127.1.') THEN coalesce(s.alias, o.src_ip) || chr(10) || ':' || o.src_port
               ELSE coalesce(t.alias, o.dst_ip) || chr(10) || ':' || o.dst_port END AS label
        FROM o LEFT JOIN a s ON s.ip = o.src_ip LEFT JOIN a t ON t.ip = o.dst_ip),
tn AS (SELECT e.family, e.sample, e.node, l.label FROM (
         SELECT family, sample, src AS node FROM te UNION SELECT family, sample, dst FROM te) e
       LEFT JOIN lbl l USING (family, sample, node)),
s AS (SELECT DISTINCT family, sample FROM flow_records),
c AS (SELECT family, sample, 'host' AS graph, (SELECT count(*) FROM hgn WHERE hgn.family = s.family AND hgn.sample = s.sample) AS nodes,
             (SELECT count(*) FROM hg WHERE hg.family = s.family AND hg.sample = s.sample) AS edges FROM s
      UNION ALL
      SELECT family, sample, 'host_flow', (SELECT count(*) FROM hfn WHERE hfn.family = s.family AND hfn.sample = s.sample),
             (SELECT count(*) FROM hfe WHERE hfe.family = s.family AND hfe.sample = s.sample) FROM s
      UNION ALL
      SELECT family, sample, 'temporal', (SELECT count(*) FROM tn WHERE tn.family = s.family AND tn.sample = s.sample),
             (SELECT count(*) FROM te WHERE te.family = s.family AND te.sample = s.sample) FROM s)
SELECT family, sample, graph, nodes, edges FROM c
