-- Shared remote addresses and Jaccard index of each pair of family labels.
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
fi AS (SELECT DISTINCT family, dst_ip FROM remote),
sz AS (SELECT family, count(*) AS n FROM fi GROUP BY 1),
pairs AS (SELECT a.family AS family_a, b.family AS family_b, count(*) AS shared
          FROM fi a JOIN fi b ON a.dst_ip = b.dst_ip AND a.family < b.family GROUP BY 1, 2)
SELECT family_a, family_b, shared, shared / (sa.n + sb.n - shared) AS jaccard
FROM pairs JOIN sz sa ON sa.family = family_a JOIN sz sb ON sb.family = family_b
