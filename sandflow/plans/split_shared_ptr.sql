-- Every flow with its name normalized, marked when it is a PTR lookup of a name shared by families.
WITH s AS (SELECT * REPLACE (regexp_replace(dns_name, '\.in-addr\.arpa$', '') AS dns_name) FROM flow_records),
shared AS (SELECT dns_name FROM s WHERE dns_qtype = 12 AND dns_name IS NOT NULL
           GROUP BY dns_name HAVING count(DISTINCT family) >= 2)
SELECT *, coalesce(dns_qtype = 12 AND dns_name IN (SELECT dns_name FROM shared), false) AS removed FROM s
