-- Normalized PTR names queried by at least two families after the first two filters.
WITH listed AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL),
removable AS (
  SELECT DISTINCT domain FROM domain_ranking r
  WHERE domain IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM keep_patterns k WHERE regexp_matches(r.domain, k.pattern))),
s1 AS (SELECT * FROM flow_records
       WHERE src_ip NOT IN (SELECT ip FROM listed) AND dst_ip NOT IN (SELECT ip FROM listed)),
s2 AS (SELECT * FROM s1 WHERE dns_name IS NULL OR dns_name NOT IN (SELECT domain FROM removable))
SELECT regexp_replace(dns_name, '\.in-addr\.arpa$', '') AS dns_name, count(DISTINCT family) AS family_count
FROM s2 WHERE dns_qtype = 12 AND dns_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT family) >= 2
