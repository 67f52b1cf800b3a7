-- Every address seen in the flows with its single alias, or itself.
WITH a AS (SELECT ip, any_value(alias) AS alias FROM host_aliases GROUP BY ip HAVING count(*) = 1),
ips AS (SELECT src_ip AS ip FROM flow_records UNION SELECT dst_ip FROM flow_records)
SELECT ips.ip, coalesce(a.alias, ips.ip) AS label FROM ips LEFT JOIN a USING (ip)
