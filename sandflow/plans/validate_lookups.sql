-- Lookup keys listed more than once, with their distinct values.
SELECT 'family_names' AS lookup, family AS key, count(*) AS entries, list_sort(list(DISTINCT name)) AS "values"
FROM family_names GROUP BY family HAVING count(*) > 1
UNION ALL
SELECT 'family_types', name, count(*), list_sort(list(DISTINCT type)) FROM family_types GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'host_aliases', ip, count(*), list_sort(list(DISTINCT alias)) FROM host_aliases GROUP BY ip HAVING count(*) > 1
