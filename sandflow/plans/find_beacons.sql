-- How regularly each sample calls each remote service, once background traffic is removed.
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
contacts AS (
  SELECT family, sample, src_ip, dst_ip, dst_port, protocol, src_port, min(time_first) AS start
  FROM s4 WHERE NOT starts_with(dst_ip, '10.127.1.') GROUP BY ALL),
ordered AS (
  SELECT *, epoch_us(start) - epoch_us(lag(start) OVER (PARTITION BY family, sample, src_ip, dst_ip, dst_port, protocol ORDER BY start)) AS gap
  FROM contacts),
services AS (
  SELECT family, sample, src_ip, dst_ip, dst_port, protocol, count(*) AS contacts, min(start) AS first_contact, max(start) AS last_contact,
         list_sort(list(gap) FILTER (gap IS NOT NULL)) AS gaps
  FROM ordered GROUP BY ALL HAVING count(*) >= 3),
medians AS (SELECT *, gaps[(len(gaps) + 1) // 2] AS median_gap_us FROM services)
SELECT family, sample, src_ip, dst_ip, dst_port, protocol, contacts, first_contact, last_contact, median_gap_us,
       list_sort(list_transform(gaps, lambda g: abs(g - median_gap_us)))[(len(gaps) + 1) // 2] AS deviation_us
FROM medians
