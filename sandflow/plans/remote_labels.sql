-- Each flow's far end: friendly name and port.
WITH a AS (SELECT ip, any_value(alias) AS alias FROM host_aliases GROUP BY ip HAVING count(*) = 1)
SELECT f.family, f.sample, f.seq,
       CASE WHEN starts_with(f.dst_ip, '10.127.1.') THEN coalesce(s.alias, f.src_ip) || chr(10) || ':' || f.src_port
            ELSE coalesce(d.alias, f.dst_ip) || chr(10) || ':' || f.dst_port END AS label
FROM flow_records f LEFT JOIN a s ON s.ip = f.src_ip LEFT JOIN a d ON d.ip = f.dst_ip
