-- The family table of the cleaned dataset.
WITH names AS (SELECT family, any_value(name) AS name FROM family_names GROUP BY family HAVING count(*) = 1),
types AS (SELECT name, any_value(type) AS type FROM family_types GROUP BY name HAVING count(*) = 1),
listed AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL),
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
d AS (SELECT coalesce(n.name, f.family) AS family, count(DISTINCT sample) AS samples, count(*) AS flows
      FROM cleaned f LEFT JOIN names n USING (family) GROUP BY 1 HAVING count(*) > 100),
r AS (SELECT d.family, t.type, d.samples, d.flows FROM d LEFT JOIN types t ON t.name = d.family)
SELECT (row_number() OVER (ORDER BY lower(family), family))::INT AS position, family, type, samples, flows,
       false AS is_total FROM r
UNION ALL
SELECT ((SELECT count(*) FROM r) + 1)::INT, NULL, NULL, coalesce(sum(samples), 0)::BIGINT,
       coalesce(sum(flows), 0)::BIGINT, true FROM r
