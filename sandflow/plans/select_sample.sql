-- All rows of the largest sample, ties to the smallest family and sample.
WITH s AS (SELECT family, sample FROM flow_records GROUP BY ALL ORDER BY count(*) DESC, family, sample LIMIT 1)
SELECT f.* FROM flow_records f JOIN s USING (family, sample)
