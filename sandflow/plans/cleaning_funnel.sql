-- Rows loaded, and rows removed by each cleaning filter in turn.
WITH listed AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL),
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
s4 AS (SELECT * FROM s3 WHERE NOT coalesce(dns_qtype = 12 AND dns_name IN (SELECT dns_name FROM shared), false)),
n AS (SELECT (SELECT count(*) FROM flow_records) AS n0, (SELECT count(*) FROM s1) AS n1,
             (SELECT count(*) FROM s2) AS n2, (SELECT count(*) FROM s4) AS n3)
SELECT 0 AS step, 'loaded' AS stage, n0 AS rows_in, 0 AS removed, n0 AS rows_out FROM n
UNION ALL SELECT 1, 'listed_ips', n0, n0 - n1, n1 FROM n
UNION ALL SELECT 2, 'popular_dns', n1, n1 - n2, n2 FROM n
UNION ALL SELECT 3, 'shared_ptr', n2, n2 - n3, n3 FROM n
