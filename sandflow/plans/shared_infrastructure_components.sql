-- Components of cleaned samples linked through shared indicators, by transitive closure.
WITH RECURSIVE listed AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL),
removable AS (
  SELECT DISTINCT domain FROM domain_ranking r
  WHERE domain IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM keep_patterns k WHERE regexp_matches(r.domain, k.pattern))),
s1 AS (SELECT * FROM flow_records
       WHERE src_ip NOT IN (SELECT ip FROM listed) AND dst_ip NOT IN (SELECT ip FROM listed)),
s2 AS (SELECT * FROM s1 WHERE dns_name IS NULL OR dns_name NOT IN (SELECT domain FROM removable)),
s3 AS (SELECT * REPLACE (regexp_replace(dns_name, '\.in-addr\.arpa$', '') AS dns_name) FROM s2),
shared AS (SELECT dns_name FROM s3 WHERE dns_qtype = 12 AND dns_name IS NOT NULL
           GROUP BY dns_name HAVING count(DISTINCT family) >= 2),
cleaned AS (SELECT * FROM s3 WHERE NOT coalesce(dns_qtype = 12 AND dns_name IN (SELECT dns_name FROM shared), false)),
n AS (SELECT family, sample, count(*) AS rows FROM cleaned GROUP BY ALL),
e AS (SELECT family, sample, src_ip AS ip, seq AS src_seq FROM cleaned
      UNION ALL SELECT family, sample, dst_ip, NULL FROM cleaned),
c AS (SELECT family, sample, ip, count(*) AS k, min(src_seq) AS first_src FROM e GROUP BY ALL),
cand AS (SELECT c.*, row_number() OVER (PARTITION BY c.family, c.sample
                 ORDER BY first_src IS NULL, first_src, ip) AS r
         FROM c JOIN n USING (family, sample) WHERE k = rows),
host AS (SELECT family, sample, ip AS host_ip FROM cand WHERE r = 1),
ind AS (
  SELECT DISTINCT d.family || '/' || d.sample AS node, 'ip:' || d.dst_ip AS indicator
  FROM (SELECT DISTINCT family, sample, dst_ip FROM cleaned) d LEFT JOIN host h USING (family, sample)
  WHERE h.host_ip IS NULL OR d.dst_ip <> h.host_ip
  UNION
  SELECT DISTINCT family || '/' || sample, 'dns:' || dns_name FROM cleaned
  WHERE dns_name IS NOT NULL AND dns_name <> '' AND (dns_qtype IS NULL OR dns_qtype <> 12)),
link AS (SELECT DISTINCT a.node AS src, b.node AS dst FROM ind a JOIN ind b USING (indicator)),
reach(src, dst) AS (
  SELECT src, dst FROM link
  UNION
  SELECT r.src, l.dst FROM reach r JOIN link l ON r.dst = l.src),
nodes AS (SELECT DISTINCT family, sample, family || '/' || sample AS node FROM cleaned),
comp AS (SELECT n.family, n.sample, n.node,
                least(n.node, coalesce((SELECT min(dst) FROM reach WHERE reach.src = n.node), n.node)) AS component
         FROM nodes n)
SELECT family, sample, component,
       count(*) OVER (PARTITION BY component) AS size,
       (SELECT count(DISTINCT c2.family) FROM comp c2 WHERE c2.component = comp.component) AS families
FROM comp
