-- Names of the flows that the popular-domain filter removes, after the address filter.
WITH listed AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL),
removable AS (
  SELECT DISTINCT domain FROM domain_ranking r
  WHERE domain IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM keep_patterns k WHERE regexp_matches(r.domain, k.pattern))),
s1 AS (SELECT * FROM flow_records
       WHERE src_ip NOT IN (SELECT ip FROM listed) AND dst_ip NOT IN (SELECT ip FROM listed))
SELECT family, sample, seq, dns_name FROM s1 WHERE dns_name IN (SELECT domain FROM removable)
