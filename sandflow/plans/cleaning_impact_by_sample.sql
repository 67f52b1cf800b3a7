-- What each cleaning filter removes from every sample, quiet samples included.
WITH flows AS (
  SELECT * FROM flow_records UNION ALL BY NAME SELECT * FROM quiet_records),
listed AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL),
removable AS (
  SELECT DISTINCT domain FROM domain_ranking r
  WHERE domain IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM keep_patterns k WHERE regexp_matches(r.domain, k.pattern))),
s1 AS (SELECT * FROM flows
       WHERE src_ip NOT IN (SELECT ip FROM listed) AND dst_ip NOT IN (SELECT ip FROM listed)),
s2 AS (SELECT * FROM s1 WHERE dns_name IS NULL OR dns_name NOT IN (SELECT domain FROM removable)),
s3 AS (SELECT * REPLACE (regexp_replace(dns_name, '\.in-addr\.arpa$', '') AS dns_name) FROM s2),
shared AS (SELECT dns_name FROM s3 WHERE dns_qtype = 12 AND dns_name IS NOT NULL
           GROUP BY dns_name HAVING count(DISTINCT family) >= 2),
s4 AS (SELECT * FROM s3 WHERE NOT coalesce(dns_qtype = 12 AND dns_name IN (SELECT dns_name FROM shared), false)),
c AS (SELECT family, sample, sum(n0)::BIGINT AS n0, sum(n1)::BIGINT AS n1, sum(n2)::BIGINT AS n2, sum(n3)::BIGINT AS n3 FROM (
        SELECT family, sample, 1 AS n0, 0 AS n1, 0 AS n2, 0 AS n3 FROM flows
        UNION ALL SELECT family, sample, 0, 1, 0, 0 FROM s1
        UNION ALL SELECT family, sample, 0, 0, 1, 0 FROM s2
        UNION ALL SELECT family, sample, 0, 0, 0, 1 FROM s4) GROUP BY family, sample)
SELECT family, sample, n0 AS rows_in, n0 - n1 AS listed_ips, n1 - n2 AS popular_dns, n2 - n3 AS shared_ptr,
       n3 AS rows_out, n3 = 0 AS emptied FROM c
