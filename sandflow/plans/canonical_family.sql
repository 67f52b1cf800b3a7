-- Display name and rows of each raw family label.
WITH names AS (SELECT family, any_value(name) AS name FROM family_names GROUP BY family HAVING count(*) = 1),
types AS (SELECT name, any_value(type) AS type FROM family_types GROUP BY name HAVING count(*) = 1)
SELECT f.family, coalesce(n.name, f.family) AS display, count(*) AS flows FROM flow_records f LEFT JOIN names n USING (family) GROUP BY ALL
