-- The ten most looked-up non-empty names per family.
WITH c AS (SELECT family, dns_name, count(*) AS flows FROM flow_records
           WHERE dns_name IS NOT NULL AND dns_name <> '' GROUP BY ALL)
SELECT family, rank::INT AS rank, dns_name, flows FROM (
  SELECT *, row_number() OVER (PARTITION BY family ORDER BY flows DESC, dns_name) AS rank FROM c)
WHERE rank <= 10
