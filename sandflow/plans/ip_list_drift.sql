-- The removal list against the mined shared addresses.
WITH n AS (SELECT family, sample, count(*) AS rows FROM flow_records GROUP BY ALL),
e AS (SELECT family, sample, src_ip AS ip, seq AS src_seq FROM flow_records
      UNION ALL SELECT family, sample, dst_ip, NULL FROM flow_records),
c AS (SELECT family, sample, ip, count(*) AS k, min(src_seq) AS first_src FROM e GROUP BY ALL),
cand AS (SELECT c.*, row_number() OVER (PARTITION BY c.family, c.sample
                 ORDER BY first_src IS NULL, first_src, ip) AS r
         FROM c JOIN n USING (family, sample) WHERE k = rows),
host AS (SELECT family, sample, ip AS host_ip FROM cand WHERE r = 1),
remote AS (SELECT d.family, d.sample, d.dst_ip, h.host_ip
           FROM (SELECT DISTINCT family, sample, dst_ip FROM flow_records) d
           LEFT JOIN host h USING (family, sample)
           WHERE h.host_ip IS NULL OR d.dst_ip <> h.host_ip),
mined AS (SELECT dst_ip AS ip, count(DISTINCT family) AS mined_count FROM remote GROUP BY 1
          HAVING count(DISTINCT family) >= 2),
listed AS (SELECT ip, max(family_count) AS listed_count FROM ip_blocklist WHERE ip IS NOT NULL GROUP BY 1)
SELECT coalesce(l.ip, m.ip) AS ip,
       CASE WHEN l.ip IS NOT NULL AND m.ip IS NOT NULL THEN 'both' WHEN l.ip IS NOT NULL THEN 'list_only'
            ELSE 'mined_only' END AS status,
       l.listed_count, m.mined_count
FROM listed l FULL OUTER JOIN mined m ON l.ip = m.ip
