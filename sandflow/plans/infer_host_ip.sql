-- The address that takes part in every flow of its sample, with the number of such addresses.
WITH n AS (SELECT family, sample, count(*) AS rows FROM flow_records GROUP BY ALL),
e AS (SELECT family, sample, src_ip AS ip, seq AS src_seq FROM flow_records
      UNION ALL SELECT family, sample, dst_ip, NULL FROM flow_records),
c AS (SELECT family, sample, ip, count(*) AS k, min(src_seq) AS first_src FROM e GROUP BY ALL),
cand AS (SELECT c.*, row_number() OVER (PARTITION BY c.family, c.sample
                 ORDER BY first_src IS NULL, first_src, ip) AS r,
                count(*) OVER (PARTITION BY c.family, c.sample) AS m
         FROM c JOIN n USING (family, sample) WHERE k = rows)
SELECT n.family, n.sample, cand.ip AS host_ip, coalesce(cand.m, 0)::INT AS candidates
FROM n LEFT JOIN cand ON n.family = cand.family AND n.sample = cand.sample AND cand.r = 1
