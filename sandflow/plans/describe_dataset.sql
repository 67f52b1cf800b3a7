-- The family table as it describes the dataset, counted before deduplication.
WITH names AS (SELECT family, any_value(name) AS name FROM family_names GROUP BY family HAVING count(*) = 1),
types AS (SELECT name, any_value(type) AS type FROM family_types GROUP BY name HAVING count(*) = 1),
d AS (SELECT coalesce(n.name, f.family) AS family, count(DISTINCT sample) AS samples, count(*) AS flows
      FROM flow_records f LEFT JOIN names n USING (family) GROUP BY 1 HAVING count(*) > 100),
r AS (SELECT d.family, t.type, d.samples, d.flows FROM d LEFT JOIN types t ON t.name = d.family)
SELECT (row_number() OVER (ORDER BY lower(family), family))::INT AS position, family, type, samples, flows,
       false AS is_total FROM r
UNION ALL
SELECT ((SELECT count(*) FROM r) + 1)::INT, NULL, NULL, coalesce(sum(samples), 0)::BIGINT,
       coalesce(sum(flows), 0)::BIGINT, true FROM r
