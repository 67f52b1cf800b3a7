-- Remote addresses and looked-up names that only one family has once background traffic is removed.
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
far AS (SELECT *, CASE WHEN starts_with(dst_ip, '10.127.1.') THEN src_ip ELSE dst_ip END AS far_ip FROM s4),
i AS (SELECT family, sample, time_first, 'ip' AS kind, far_ip AS indicator FROM far WHERE NOT starts_with(far_ip, '10.127.1.')
      UNION ALL SELECT family, sample, time_first, 'name', dns_name FROM far
      WHERE dns_name <> '' AND dns_qtype IS DISTINCT FROM 12)
SELECT min(family) AS family, kind, indicator, count(DISTINCT sample) AS samples, count(*) AS flows,
       min(time_first) AS first_seen, max(time_first) AS last_seen
FROM i GROUP BY kind, indicator HAVING count(DISTINCT family) = 1
