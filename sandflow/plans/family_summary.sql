-- Flows and distinct samples per family label, above 100 flows.
SELECT family, count(DISTINCT sample) AS samples, count(*) AS flows FROM flow_records
GROUP BY family HAVING count(*) > 100
